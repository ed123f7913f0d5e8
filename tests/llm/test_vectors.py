"""Linked vectors against all cosines."""

import numpy as np

from roadpulse.llm import vectors
from roadpulse.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, threshold):
    unit = {}
    for i, v, label in rows:
        v = None if v is None or None in v or label is None else np.array(v, float)
        if v is not None and len(v) and np.isfinite(v).all() and v.any():
            unit[i] = (label, v / np.linalg.norm(v))
    links = {i: {j for j in unit if j != i and i in unit and unit[i][0] == unit[j][0]
                 and len(unit[i][1]) == len(unit[j][1]) and unit[i][1] @ unit[j][1] >= threshold} for i, _, _ in rows}
    found = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            fresh = links[todo.pop()] - seen
            seen |= fresh
            todo += fresh
        found[i] = (len(links[i]), min(seen))
    return found


def test_links_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 7)
    random = np.random.default_rng(3)
    centres = random.normal(size=(12, 24))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 12] + random.normal(size=24) * random.choice([0, 0.1, 0.25])], i % 12 % 3)
            for i in range(300)]
    rows += [(500, None, 1), (501, [0.0] * 24, 1), (502, [None] * 24, 1), (503, [float("nan")] * 24, 1), (504, [], 1),
             (505, rows[0][1], None), (506, rows[0][1][:5], 0), (507, [float("inf")] * 24, 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, SCHEMA), 0.93, 0.9999).collect()}
    expected = brute_force(rows, 0.93)
    assert found.keys() == expected.keys()
    missed = sum(expected[i][0] - found[i][0] for i in found)
    assert all(found[i][0] <= expected[i][0] for i in found)
    assert missed <= 0.01 * sum(n for n, _ in expected.values())
    assert sum(found[i][1] == expected[i][1] for i in found) >= 0.99 * len(found)


def test_no_rows(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
