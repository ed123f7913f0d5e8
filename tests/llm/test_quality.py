from pyspark.sql import functions as F

from roadpulse.llm.quality import judged_documents


def test_documents_without_their_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.hash("doc_id"), F.lit(4)) == 0
    found = judged_documents(docs, labels.where(~held_out)).join(labels.where(held_out), "doc_id").groupBy("quality", "keep").count().collect()
    counts = {(r.quality, r.keep): r["count"] for r in found}
    good, bad = (sum(n for (q, _), n in counts.items() if q == k) for k in (1, 0))
    assert counts.get((1, True), 0) >= 0.98 * good
    assert counts.get((0, False), 0) >= 0.85 * bad


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, source string, quality string"
    rows = [(1, None, None, None, "x"), (1, None, None, None, "x"), (None, "", "en", "a", None), (3, "|" * 5000, "en", None, None)]
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(1, 1), (1, 0), (3, None), (None, 0)], "doc_id long, quality int")
    found = judged_documents(docs, labels).collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "3", "None"] and all(0 <= r.score <= 1 for r in found)
    assert all(r.keep for r in judged_documents(docs, labels.limit(0)).collect())
    assert judged_documents(docs.limit(0), labels).count() == 0


def test_opinions_are_formed_once(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "a") for i in range(20)], "doc_id long, text string, lang string, source string")
    found = judged_documents(docs, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    # What is left to do reads them from files, without Python workers.
    assert "MapInArrow" not in found._jdf.queryExecution().toString()
    assert found.count() == 20
