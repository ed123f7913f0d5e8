"""Supervised stages, reports of micro-batches, snapshots and repairs of the changelog. All records are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadpulse.operators.changelog import compact, trailing
from roadpulse.schemas import SUMMARY
from roadpulse.streaming.chain import StageFailure, supervise


def windows(spark, *rows):
    start = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(start + dt.timedelta(minutes=m), n, 0, 0, 0, 200, 5, 3000) for m, n in rows], SUMMARY)


def counts(log):
    return sorted((r.window_start.minute, r.num_of_rows) for r in log.select("window_start", "num_of_rows").collect())


def test_stages_stop_together(spark, scratch):
    def start(name, fails=False):
        rows = spark.readStream.format("rate").option("rowsPerSecond", 20).load()
        rows = rows.where(F.assert_true(F.col("value") < 20, "too many").isNull()) if fails else rows
        return lambda: rows.writeStream.format("noop").queryName(name).option("checkpointLocation", f"{scratch}/{name}").start()

    with pytest.raises(StageFailure, match="too many") as failure:
        supervise({"steady": start("steady"), "failing": start("failing", fails=True)})
    assert list(failure.value.errors) == ["failing"]
    assert not {q.name for q in spark.streams.active} & {"steady", "failing"}

    def cannot_start():
        raise ValueError("no such topic")
    with pytest.raises(StageFailure, match="later: no such topic"):
        supervise({"steady": start("steady"), "later": cannot_start})
    assert "steady" not in {q.name for q in spark.streams.active}
