"""Changelog storage, compaction, log order and checks on small built logs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from roadpulse.operators import changelog as ops
from roadpulse.operators.ordering import with_previous

LOG_DDL = ("line_no BIGINT, batch_id BIGINT, window_start STRING, num_of_rows BIGINT, num_of_black BIGINT, "
           "num_of_white BIGINT, num_of_silver BIGINT, maximum_speed INT, maximum_gear INT, maximum_rpm INT")

# Made-up log: batch 0 replays two windows out of order, batch 2 is written twice after a retry,
# 06:02 has no row, and one row has a null peak speed.
LOG = [
    (0, 0, "2026-03-02 06:01:00", 5, 1, 1, 0, 150, 5, 6600),
    (1, 0, "2026-03-02 06:00:00", 9, 2, 1, 1, 120, 6, 7000),
    (2, 1, "2026-03-02 06:01:00", 7, 2, 1, 0, 165, 5, 6600),
    (3, 2, "2026-03-02 06:03:00", 2, 0, 0, 0, None, 3, 6000),
    (4, 2, "2026-03-02 06:01:00", 8, 2, 2, 0, 165, 6, 6600),
    (5, 2, "2026-03-02 06:03:00", 2, 0, 0, 0, None, 3, 6000),
    (6, 2, "2026-03-02 06:01:00", 8, 2, 2, 0, 165, 6, 6600),
]


def log(spark):
    return ops.parse_log(spark.createDataFrame(LOG, LOG_DDL))


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def test_compact_takes_newest_batch_then_line(spark):
    rows = {r["window_start"]: (r["batch_id"], r["line_no"], r["num_of_rows"]) for r in ops.compact(log(spark)).collect()}
    assert rows == {ts("2026-03-02 06:00:00"): (0, 1, 9), ts("2026-03-02 06:01:00"): (2, 6, 8),
                    ts("2026-03-02 06:03:00"): (2, 5, 2)}


def test_totals_and_critical_counts(spark):
    assert tuple(ops.totals(log(spark)).first()) == (41, 19)
    assert tuple(ops.critical_rpm_counts(log(spark)).first()) == (5, 2)
    empty = log(spark).limit(0)
    assert tuple(ops.totals(empty).first()) == (0, 0)
    assert tuple(ops.critical_rpm_counts(empty).first()) == (0, 0)


def test_current_kpis_and_empty_log(spark):
    row = ops.current_kpis(log(spark)).first()
    # Log order ends with (2, 06:03, 5) preceded by (2, 06:03, 3).
    assert (row["batch_id"], row["current_alerts"], row["alerts_delta"], row["alerts_delta_text"]) == (2, 2, 0, "+0")
    assert row["max_speed"] is None and row["speed_delta"] is None and row["rpm_delta"] == 0
    assert ops.current_kpis(log(spark).limit(0)).count() == 0
    assert ops.dashboard_kpis(log(spark).limit(0)).count() == 0
    assert ops.color_breakdown(log(spark).limit(0)).count() == 0


def test_trailing_and_trend(spark):
    assert ops.trailing(log(spark)).count() == len(LOG)
    trend = {r["window_start"]: (r["stacked_alerts"], r["alerts"]) for r in ops.trend(log(spark)).collect()}
    assert trend[ts("2026-03-02 06:01:00")] == (28, 8)


def test_missing_minutes(spark):
    got = [r[0] for r in ops.missing_minutes(log(spark)).collect()]
    assert got == [ts("2026-03-02 06:02:00")]
    assert ops.missing_minutes(log(spark).limit(0)).count() == 0


def test_consistency_rules(spark):
    rows = LOG + [(7, 3, "2026-03-02 06:01:00", 6, 3, 3, 1, 160, 7, 6600)]
    assert ops.consistency_violations(log(spark)).count() == 0
    got = {(r["line_no"], r["rule"]) for r in
           ops.consistency_violations(ops.parse_log(spark.createDataFrame(rows, LOG_DDL))).collect()}
    assert got == {(7, "count_decreased"), (7, "max_decreased"), (7, "colors_exceed")}


def test_with_previous_matches_a_sort(spark):
    rng = random.Random(7)
    rows = [(i, rng.randrange(0, 40), rng.randrange(0, 5), rng.randrange(0, 100)) for i in range(400)]
    df = spark.createDataFrame(rows, "line_no BIGINT, batch_id BIGINT, minute BIGINT, v BIGINT")
    order = ["batch_id", "minute", "line_no"]
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    want = {r[0]: (ordered[i - 1][3] if i else None) for i, r in enumerate(ordered)}
    for levels in ([], [lambda c: F.floor(c / 4)], [lambda c: F.floor(c / 3), lambda c: F.floor(c / 2)]):
        out = with_previous(df, order, ["v"], levels=levels).select("line_no", "previous.v").collect()
        assert {r[0]: r[1] for r in out} == want
    keyed = df.withColumn("g", F.struct(F.col("batch_id").alias("b"), F.floor(F.col("minute") / 2).alias("m")))
    out = with_previous(keyed, order, ["v"], group="g", levels=[lambda g: g.getField("b"), lambda b: F.floor(b / 8)])
    assert {r[0]: r[1] for r in out.select("line_no", "previous.v").collect()} == want
