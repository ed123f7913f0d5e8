"""Segments against all intervals, and accuracy on texts that were not learned from."""

import random

import numpy as np
from pyspark.sql import functions as F

from roadpulse.llm.toxicity import document_toxicity, learn, maximal_segments, toxic_passages


def by_definition(scores):
    """Take the best segment, then the best ones of what lies to its left and right."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, i, j = best
    return by_definition(scores[:i]) + [(i, j, total)] + [(a + j, b + j, t) for a, b, t in by_definition(scores[j:])]


def test_segments_are_the_maximal_ones():
    rng = np.random.default_rng(6)
    for _ in range(200):
        scores = np.zeros(rng.integers(0, 25))
        scores = np.where(rng.random(len(scores)) < 0.5, -0.25, rng.normal(size=len(scores)))
        places = np.flatnonzero(scores != -0.25)
        found = maximal_segments(places, scores[places], 0.25)
        expected = by_definition(scores.tolist())
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert np.allclose([f[2] for f in found], [e[2] for e in expected])


def test_held_out_documents(spark, data_dir):
    found = document_toxicity(spark, f"{data_dir}/sf0.1").drop("passages")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic")
    rows = found.where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    counts = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert counts.get((1, 1), 0) >= 0.8 * sum(n for (t, _), n in counts.items() if t == 1)
    assert counts.get((0, 1), 0) <= 0.01 * sum(n for (t, _), n in counts.items() if t == 0)


def test_odd_rows(spark):
    rng = random.Random(1)
    plain = [(i, " ".join(f"w{rng.randrange(300)}" for _ in range(30)), 0) for i in range(200)]
    made_up = [(i, t + " blip zorg blip zorg" * (i % 10 == 0), 9) for i, t, _ in plain] + [(300, None, 0), (301, "", 0), (None, "blip zorg blip", 0)]
    docs = spark.createDataFrame(made_up, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)] + [(5, None), (None, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxic_passages(docs, learn(docs, labels)).collect()}
    assert len(scores) == 203 and scores[None] > 0.5 and scores[0] > 0.5
    assert max(scores[300], scores[301], scores[1]) < 0.2
    assert toxic_passages(docs.limit(0), learn(docs.limit(0), labels.limit(0))).count() == 0


def test_partitioning_does_not_change_scores(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    score = lambda d: {r.doc_id: r.score for r in toxic_passages(d, learn(d, labels)).select("doc_id", "score").collect()}
    once, again = score(docs.select("doc_id", "text")), score(docs.select("doc_id", "text").repartition(7, "text"))
    assert once.keys() == again.keys() and all(abs(once[k] - again[k]) < 1e-9 for k in once)
