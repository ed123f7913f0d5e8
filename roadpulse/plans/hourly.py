"""Incremental load: one hour of arrived messages per run, late readings included.

A run adds its hour's enriched readings and alerts to the tables and brings the
per-minute summary up to date. Late readings correct the minute they belong to,
however long ago it was.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.codec import decode
from roadpulse.operators.alerts import detect_alerts
from roadpulse.operators.enrich import enrich
from roadpulse.operators.sizing import spread
from roadpulse.operators.summary import summarise, with_event_ts
from roadpulse.plans import common
from roadpulse.schemas import MEASURES, READING
from roadpulse.session import new_run_folder, use_utc
from roadpulse.sources.tables import Dimensions, read_messages

HOUR_S = 3600


def arrival_hours(messages: DataFrame) -> list[int]:
    """The UTC hours, counted from 1970, in which messages arrived."""
    hours = messages.select(F.floor(F.unix_seconds("timestamp") / HOUR_S).alias("hour")).where("hour is not null")
    return sorted(row["hour"] for row in hours.distinct().collect())


def load_hour(messages: DataFrame, dims: Dimensions, hour: int, target: str) -> None:
    """Take in the messages that arrived in ``hour``; loading an hour again replaces what it had added.

    What each hour adds to a minute is stored by the minute's day. Only days to
    which this hour adds, or had added before, are summed up anew, so a run
    costs the same however many hours came before it. A load that fails
    halfway is mended by loading its hour again.
    """
    spark, load = messages.sparkSession, time.time_ns()
    arrived = messages.where((F.col("timestamp") >= F.timestamp_seconds(F.lit(hour * HOUR_S)))
                             & (F.col("timestamp") < F.timestamp_seconds(F.lit((hour + 1) * HOUR_S))))
    readings = decode(spread(arrived.select("value", *common.ENVELOPE)), READING, keep=common.ENVELOPE)
    enriched, alerts = (f"{target}/{table}/hour={hour}/load={load}" for table in ("enriched", "alerts"))
    enrich(readings, dims).write.parquet(enriched)
    detect_alerts(spark.read.parquet(enriched)).write.parquet(alerts)

    added = summarise(with_event_ts(spark.read.parquet(alerts))).withColumn("day", F.date_format("window_start", "yyyy-MM-dd")).persist()
    days = [row["day"] for row in added.select("day").distinct().collect()]
    before = _read_if_any(spark, f"{target}/loads/hour={hour}")
    # A row without a minute tells that this load has nothing left of a day to which an earlier one had added.
    emptied = [row["day"] for row in before.select("day").distinct().collect() if row["day"] not in [None, *days]] if before else []
    marks = spark.createDataFrame([(day,) for day in emptied], "day STRING")
    (added.unionByName(marks, allowMissingColumns=True).withColumns({"hour": F.lit(hour), "load": F.lit(load)})
     .write.mode("append").partitionBy("day").parquet(f"{target}/minutes"))
    added.unpersist()

    touched = spark.createDataFrame([(load, day) for day in [None, *days]], "load LONG, day STRING")
    touched.coalesce(1).write.mode("append").parquet(f"{target}/loads/hour={hour}")
    for day in [*days, *emptied]:
        minutes = spark.read.parquet(f"{target}/minutes/day={day}")
        merged_minutes(_of_newest_loads(minutes, minutes, "hour")).coalesce(1).write.parquet(f"{target}/summary/day={day}/load={load}")


def _read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _of_newest_loads(rows: DataFrame, loads: DataFrame, part: str) -> DataFrame:
    """``rows`` that belong to the newest of ``loads`` of their ``part``, an hour or a day."""
    newest = loads.groupBy(F.col(part).alias("__part")).agg(F.max("load").alias("__load"))
    return rows.join(newest, (F.col(part) == F.col("__part")) & (F.col("load") == F.col("__load")), "left_semi")


def read_loaded(spark: SparkSession, target: str, table: str) -> DataFrame:
    """``enriched`` or ``alerts`` of all hours loaded to ``target``, or the ``summary`` per minute."""
    rows = spark.read.parquet(f"{target}/{table}")
    if table == "summary":
        return _of_newest_loads(rows, rows, "day").where("window_start is not null").drop("day", "load")
    return _of_newest_loads(rows, spark.read.parquet(f"{target}/loads"), "hour").drop("hour", "load")


def merged_minutes(minutes: DataFrame) -> DataFrame:
    """One row per minute from what each hour added to it, with the first, the last and the number of these hours."""
    counts, maxima = MEASURES[:4], MEASURES[4:]
    run = F.timestamp_seconds(F.col("hour") * HOUR_S)
    return minutes.groupBy("window_start").agg(
        *[F.sum(c).alias(c) for c in counts], *[F.max(c).alias(c) for c in maxima],
        F.min(run).alias("first_run"), F.max(run).alias("last_run"), F.count(F.lit(1)).alias("runs"))


def hourly_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the landed topic hour by hour, in order of arrival; the stored summary after the last run."""
    use_utc(spark)
    target = target or new_run_folder(spark, "hourly")
    messages, dims = read_messages(spark, root), common.dimensions(spark, root)
    for hour in arrival_hours(messages):
        load_hour(messages, dims, hour, target)
    if _read_if_any(spark, f"{target}/summary") is not None:
        return read_loaded(spark, target, "summary")
    nothing = enrich(decode(messages, READING), dims).limit(0)
    return merged_minutes(summarise(with_event_ts(nothing)).withColumn("hour", F.lit(0)))


# DuckDB statement of the job above, used to check it on an independent engine.
HOURLY_LOAD_CHECK_SQL = "WITH " + common.ENRICHED_READINGS_SQL + """
SELECT date_trunc('minute', event_ts) AS window_start, count(*) AS num_of_rows,
       count(*) FILTER (WHERE color_name = 'Black') AS num_of_black,
       count(*) FILTER (WHERE color_name = 'White') AS num_of_white,
       count(*) FILTER (WHERE color_name = 'Silver') AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm,
       date_trunc('hour', min(broker_ts)) AS first_run, date_trunc('hour', max(broker_ts)) AS last_run,
       count(DISTINCT date_trunc('hour', broker_ts)) AS runs
FROM alerts WHERE event_ts IS NOT NULL GROUP BY 1"""
