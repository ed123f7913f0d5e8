"""Mined negatives against all scores of all rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import hard_negatives as mining
from roadpulse.llm.hard_negatives import hard_negatives, scores_above

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_loop(rows, every=5, positives=5, negatives=5):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    found = set()
    for i, v, label in usable:
        if i % every:
            continue
        scored = sorted((-score(v, w), j, other) for j, w, other in usable if j != i)
        for p, j, _ in [x for x in scored if x[2] == label][:positives]:
            near = [(n, k) for n, k, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p][:negatives]
            found |= {(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(near, 1)}
    return found


def made_up_vectors(size=24, rows=400):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(6, size)) / size ** 0.5
    return [(i, [float(np.float32(x)) for x in centres[i % 6] * rng.choice([0.2, 1]) + rng.normal(size=size) * 0.6 / size ** 0.5], int(rng.integers(0, 4)))
            for i in range(rows)]


@pytest.mark.parametrize("block_bytes", [8 << 20, 4000])
def test_equal_to_all_scores(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(mining, "ANCHOR_BYTES", block_bytes)
    rows = made_up_vectors()
    # Ties, a label with few rows, zero and short vectors, and rows that take no part.
    rows += [(1000 + k, rows[5][1], rows[5][2] if k % 2 else 3) for k in range(8)] + [(1010, rows[7][1], 9), (1011, rows[8][1], 9)]
    rows += [(1015, [0.0] * 24, 1), (1020, [0.5], 1), (1025, [], 2), (1030, None, 1), (1035, [None] * 24, 1), (1040, [float("nan")] * 24, 1),
             (1045, rows[1][1], None), (1050, [float("inf")] * 24, 0), (1055, rows[2][1] + [1.0] * 4, 0)]
    random.Random(3).shuffle(rows)
    frame = spark.createDataFrame(rows, SCHEMA).withColumns({"rank": F.lit("x"), "score": F.lit(1), "chosen": F.lit(None)})
    found = hard_negatives(frame, F.col("vec_id") % 5 == 0)
    assert {tuple(r) for r in found.collect()} == plain_loop(rows) and found.count() == len(plain_loop(rows))


def test_repeated_rows_are_ranked_each(spark):
    rows = [(0, [1.0, 0.0], 0), (0, [1.0, 0.0], 0), (1, [0.5, 0.0], 0), (2, [0.5, 0.0], 1), (2, [0.5, 0.0], 1)]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert sorted(map(tuple, found)) == [(0, 1, rank, 2, 32768, 32768) for rank in (1, 2)]


def test_no_anchors(spark):
    frame = spark.createDataFrame(made_up_vectors(rows=5), SCHEMA)
    assert hard_negatives(frame, F.lit(False)).count() == 0 and hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_scores_that_reach_a_floor_are_exact():
    rng = np.random.default_rng(2)
    anchors, rows = rng.integers(-256, 256, (30, 70)).astype(float), rng.integers(-256, 256, (200, 70)) * rng.choice([0.1, 1, 3], (200, 1)) // 1
    exact = anchors @ rows.T
    for floors in (np.full(30, -np.inf), np.quantile(exact, 0.99, axis=1), np.full(30, exact.max() + 1), np.full(30, 1e5)):
        found = scores_above(anchors, floors, rows)
        reached = exact >= floors[:, None]
        assert (found[reached] == exact[reached]).all() and not (found[~reached] >= np.maximum(floors, -1e300)[:, None].repeat(200, 1)[~reached]).any()
