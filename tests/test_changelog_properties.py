"""Random changelogs through compaction, latest windows, deltas and law checks, against brute force."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadpulse.operators import changelog as ops

LOG_DDL = ("line_no BIGINT, batch_id BIGINT, window_start TIMESTAMP, num_of_rows BIGINT, num_of_black BIGINT, "
           "num_of_white BIGINT, num_of_silver BIGINT, maximum_speed INT, maximum_gear INT, maximum_rpm INT")
BASE = dt.datetime(2026, 3, 2, 6, 0)

rows = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 5), st.integers(0, 9), st.integers(0, 4),
                          st.integers(0, 4), st.integers(0, 4), st.one_of(st.none(), st.integers(0, 260)),
                          st.one_of(st.none(), st.integers(0, 7)), st.one_of(st.none(), st.integers(0, 9000))),
                min_size=1, max_size=25)


def build(raw):
    return [(i, b, BASE + dt.timedelta(minutes=m), n, k, w, s, sp, g, r) for i, (b, m, n, k, w, s, sp, g, r) in
            enumerate(raw)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=rows)
def test_changelog_operators_match_brute_force(spark, raw):
    log = build(raw)
    df = spark.createDataFrame(log, LOG_DDL)

    newest = {}
    for r in log:
        if r[2] not in newest or (r[1], r[0]) > (newest[r[2]][1], newest[r[2]][0]):
            newest[r[2]] = r
    got = {r["window_start"]: r["line_no"] for r in ops.compact(df).collect()}
    assert got == {w: r[0] for w, r in newest.items()}

    latest = {}
    for r in log:
        if r[1] not in latest or (r[2], r[0]) > (latest[r[1]][2], latest[r[1]][0]):
            latest[r[1]] = r
    got = {r["batch_id"]: (r["window_start"], r["num_of_rows"]) for r in ops.latest_windows(df).collect()}
    assert got == {b: (r[2], r[3]) for b, r in latest.items()}

    ordered = sorted(log, key=lambda r: (r[1], r[2], r[0]))
    want = {}
    for i, r in enumerate(ordered):
        p = ordered[i - 1] if i else r
        sub = (lambda a, b: None if a is None or b is None else a - b)
        want[r[0]] = (r[3] - p[3], sub(r[7], p[7]), sub(r[9], p[9]))
    got = {r["line_no"]: (r["delta_alerts"], r["delta_speed"], r["delta_rpm"]) for r in ops.deltas(df).collect()}
    assert got == want

    broken = set()
    for r in log:
        earlier = [e for e in log if e[2] == r[2] and e[1] < r[1]]
        if any(r[3] < e[3] for e in earlier):
            broken.add((r[0], "count_decreased"))
        if any(a is not None and b is not None and a < b for e in earlier for a, b in zip(r[7:10], e[7:10])):
            broken.add((r[0], "max_decreased"))
        if r[4] + r[5] + r[6] > r[3]:
            broken.add((r[0], "colors_exceed"))
    assert {(r["line_no"], r["rule"]) for r in ops.consistency_violations(df).collect()} == broken
