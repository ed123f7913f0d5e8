"""Dropped lines against a plain loop over all documents."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from roadpulse.llm import lines
from roadpulse.llm.lines import document_lines, without_repeated_lines

SPACE = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def plain_loop(docs, min_chars=10, min_documents=2):
    holders = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[key_of(line)].add(doc_id)
    found = []
    for doc_id, text in docs:
        held = (text or "").split("\n")
        gone = [doc_id is not None and len(key_of(x)) >= min_chars and len(holders[key_of(x)]) >= min_documents
                and min(holders[key_of(x)]) != doc_id for x in held]
        found.append((doc_id, "\n".join(x for x, g in zip(held, gone, strict=True) if not g), len(held), sum(gone)))
    return sorted(found, key=str)


def made_up_documents():
    rng = random.Random(5)
    pool = ["All rights reserved", " all RIGHTS reserved\t", "éÉ nine..", "ten chars!", "ÀÉÎ accents stay as they are", "àéî accents stay as they are",
            "", "  ", "a\x0b", "\x0bten chars!\r", "short", "Home | About | Contact", " not ascii space ", "not ascii space"]
    docs = [(i, "\n".join(rng.choices(pool + [f"own line number {i}"], k=rng.randint(0, 12)))) for i in range(60)]
    return docs + [(100, None), (101, ""), (102, "\n\n"), (103, docs[3][1]), (103, docs[3][1]), (103, "All rights reserved\nother text here"),
                   (None, "All rights reserved"), (104, "All rights reserved\n" * 5000 + "end of a long text")]


def rows(frame):
    return sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in frame.collect()], key=str)


def test_equal_to_a_plain_loop(spark, monkeypatch):
    docs = made_up_documents()
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({"a": F.lit(1), "line": F.lit("x"), "row": F.lit(2), "first": F.lit(0)})
    assert rows(without_repeated_lines(frame)) == plain_loop(docs)
    monkeypatch.setattr(lines, "HOT_PARTS", 5)
    assert rows(without_repeated_lines(frame, 5, 4)) == plain_loop(docs, 5, 4)


def test_no_documents(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_all_documents_of_a_table(spark, tmp_path):
    spark.createDataFrame([(2, "Menu of the site\nmine"), (1, "menu of the site")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = document_lines(spark, str(tmp_path)).withColumn("of_mine", F.sha2(F.lit("mine"), 256)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_lines, r.n_dropped, r.kept_sha256 == r.of_mine) for r in found] == [(1, 1, 0, False), (2, 2, 1, True)]
