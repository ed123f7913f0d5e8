"""What each micro-batch of the alert counter did, reported while the stream runs."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from roadpulse.streaming.stages import ALERT_METRICS

log = logging.getLogger(__name__)
_FIGURES = "batch_id LONG, alerts LONG, timed LONG, newest TIMESTAMP"


@dataclass
class BatchReports(StreamingQueryListener):
    """Collects the figures of each finished micro-batch of the counter called ``name``, over all its runs."""

    name: str
    figures: dict[int, tuple[int, int, datetime | None]] = field(default_factory=dict)
    started: int = 0
    ended: int = 0

    def onQueryStarted(self, event):
        if event.name == self.name:
            self.started += 1
            self.query_id = event.id

    def onQueryProgress(self, event):
        progress = event.progress
        if progress.name == self.name and ALERT_METRICS in progress.observedMetrics:
            found = progress.observedMetrics[ALERT_METRICS]
            self.figures[progress.batchId] = (found["alerts"], found["timed"], found["newest"])
            log.info("batch %d: %d alerts, %d with a time", progress.batchId, found["alerts"], found["timed"])

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        if self.started and event.id == self.query_id:
            self.ended += 1


@contextmanager
def watched_batches(spark: SparkSession, name: str, patience_s: float = 60) -> Iterator[BatchReports]:
    """Report the batches of the counter called ``name`` while the block runs, and until Spark has delivered the last report."""
    reports = BatchReports(name)
    spark.streams.addListener(reports)
    try:
        yield reports
        deadline = time.monotonic() + patience_s
        while reports.ended < max(reports.started, 1) and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(reports)


def batch_figures(spark: SparkSession, reports: BatchReports, delay: str) -> DataFrame:
    """(batch_id, alerts, timed, watermark): alerts taken in, those with a time, and the watermark after each batch.

    The watermark trails the newest alert so far by ``delay``, in whole milliseconds, and starts at 1970.
    """
    rows = spark.createDataFrame([(batch, *found) for batch, found in reports.figures.items()], _FIGURES)
    behind = F.date_trunc("millisecond", "newest") - F.expr(f"INTERVAL {delay}")
    so_far = F.max(behind).over(Window.orderBy("batch_id"))
    return rows.select("batch_id", "alerts", "timed", F.greatest(so_far, F.timestamp_seconds(F.lit(0))).alias("watermark"))
