"""Each stage's decisions take effect, and clean documents come through."""

import random

import corpus_pipeline
from roadpulse.llm.tables import read_table


def made_up_tables(spark, root):
    rng = random.Random(11)
    plain = lambda n: " ".join(rng.choices([f"word{i}" for i in range(500)], k=n)).capitalize() + "."
    texts = {i: plain(60) for i in range(120)}
    texts |= {i: "### $$$ " * 30 + str(i) for i in range(120, 150)}
    texts |= {200: texts[3], 201: texts[3].replace("word1 ", "WORD1 "), 202: f"{plain(30)} benchmark " + (item := plain(40)), 203: f'{plain(50)} password = "k3XbQ9vT2mLp"'}
    docs = [(i, t, "en", "src1", len(t)) for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i < 120), 0) for i in range(0, 150, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def test_stages(spark, tmp_path):
    made_up_tables(spark, root := str(tmp_path))
    docs, ids = read_table(spark, root, "documents"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        found = stage(spark, docs, root)
        assert found.columns == docs.columns
        found.write.parquet(f"{root}/{k}.parquet")
        docs = spark.read.parquet(f"{root}/{k}.parquet")
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    clean = set(range(120))
    assert ids == [clean | {200, 201, 202, 203}, clean | {202, 203}, clean | {203}, clean | {203}]
    text = docs.where("doc_id = 203").first()
    assert "k3XbQ9vT2mLp" not in text.text and text.n_chars == len(text.text)
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == clean | {203}


def test_empty_tables(spark, tmp_path):
    made_up_tables(spark, full := str(tmp_path / "full"))
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, full, name).limit(0).write.parquet(f"{tmp_path}/none/{name}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
