"""Batch backfill of the whole chain, and a publish-and-read-back round trip."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.codec import decode, encode
from roadpulse.operators.alerts import detect_alerts
from roadpulse.operators.enrich import enrich
from roadpulse.operators.summary import summarise, with_event_ts
from roadpulse.plans import common
from roadpulse.schemas import ENRICHED, ENRICHED_FIELDS, MEASURES
from roadpulse.session import new_run_folder
from roadpulse.sources.runs import finish_run, read_newest, run_folder
from roadpulse.sources.tables import Dimensions
from roadpulse.sources.topics import publish, read_published


@dataclass(frozen=True)
class BackfillTables:
    enriched: str
    alerts: str
    summary: str


def write_backfill(readings: DataFrame, dims: Dimensions, out: str) -> BackfillTables:
    """Decode-to-summary in batch: write enriched readings, alerts and the per-minute summary.

    Each step reads the table the previous step wrote, so no step recomputes
    JSON decoding or the fleet join, and a lost executor costs at most the
    step it was in. Once all are written they take the place of earlier output
    under ``out``. No watermark applies: late readings count in their own minute.
    """
    base = run_folder(out)
    tables = BackfillTables(f"{base}/enriched_readings", f"{base}/alerts", f"{base}/alert_summary")
    spark = readings.sparkSession
    enrich(readings, dims).write.parquet(tables.enriched)
    detect_alerts(spark.read.parquet(tables.enriched)).write.parquet(tables.alerts)
    alerts = with_event_ts(spark.read.parquet(tables.alerts))
    summarise(alerts).select("window_start", *MEASURES).write.parquet(tables.summary)
    finish_run(spark, out, base)
    return tables


def telemetry_backfill(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Backfill the landed topic into enriched, alert and summary tables under ``target``; the summary, read back."""
    target = target or new_run_folder(spark, "backfill")
    write_backfill(common.readings(spark, root), common.dimensions(spark, root), target)
    return read_newest(spark, target, "alert_summary")


def topic_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Publish enriched readings as JSON records to a topic folder, then read them back and decode."""
    topic = new_run_folder(spark, "topic")
    records = common.enriched(spark, root).select("partition", "offset", encode(ENRICHED_FIELDS).alias("value"))
    publish(records, topic)
    return decode(read_published(spark, topic), ENRICHED)
