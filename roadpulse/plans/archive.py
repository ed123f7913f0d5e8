"""Archive of the readings topic: clean readings by event hour, everything else set apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.codec import decode_fields, payload_text
from roadpulse.functions.times import hour_start, parse_event_time
from roadpulse.operators.sizing import broadcast_if_small, spread
from roadpulse.plans import common
from roadpulse.schemas import READING
from roadpulse.session import new_run_folder, use_utc
from roadpulse.sources.runs import finish_run, newest_runs, run_folder
from roadpulse.sources.tables import read_messages

# Repeated payloads, as digests of about 100 bytes each, that are looked up by broadcast.
REPEATED_BROADCAST_ROWS = 1_000_000
# Clean readings have no payload left, quarantined messages no fields; the last two columns are folders.
ARCHIVE = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY, "
           + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in READING.fields)
           + ", destination STRING, event_hour TIMESTAMP")


def archive_messages(messages: DataFrame, target: str) -> None:
    """Store each message once under ``target``, in place of what an earlier run archived there.

    ``destination`` is 'quarantine' for payloads that are not a JSON object,
    'repeat' for all but one of the messages with the same payload, else
    'readings'. Payloads are decoded once, to a staged table whose rows get a
    number; the lowest number of each payload digest stays. Only digests that
    occur more than once are looked up again, by broadcast up to a million of them,
    so payloads aren't shuffled to find repeats, and one sent very often is no hot key.
    """
    spark, folder = messages.sparkSession, run_folder(target)
    reading = decode_fields(payload_text("value"), READING)
    staged = (spread(messages.select("topic", "partition", "offset", "timestamp", "value"))
              .withColumn("reading", reading)
              .withColumn("digest", F.when(F.col("reading").isNotNull(), F.sha2("value", 256)))
              .withColumn("event_hour", hour_start(parse_event_time("reading.event_time")))
              .withColumn("row", F.monotonically_increasing_id()))
    staged.write.parquet(f"{folder}/staged")
    staged = spark.read.parquet(f"{folder}/staged")

    counts = staged.where("digest is not null").groupBy("digest").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies"))
    counts.where("copies > 1").select("digest", "first").write.parquet(f"{folder}/repeated")
    repeated = broadcast_if_small(spark.read.parquet(f"{folder}/repeated"), REPEATED_BROADCAST_ROWS)
    marked = staged.join(repeated, "digest", "left")
    destination = F.when(F.col("digest").isNull(), "quarantine").when(F.col("row") != F.col("first"), "repeat").otherwise("readings")
    rows = marked.withColumn("destination", destination).select(
        "topic", "partition", "offset", "timestamp", F.when(F.col("destination") != "readings", F.col("value")).alias("value"),
        *[f"reading.{name}" for name in READING.fieldNames()], "destination", "event_hour")
    # Files of even size: small hours share a task, a large hour is split over several.
    (rows.hint("rebalance", F.col("destination"), F.col("event_hour"))
     .write.partitionBy("destination", "event_hour").parquet(f"{folder}/messages"))
    finish_run(spark, target, folder)


def read_archive(spark: SparkSession, target: str) -> DataFrame:
    """Every archived message with its destination and event hour."""
    return spark.read.schema(ARCHIVE).parquet(*[f"{folder}/messages" for folder in newest_runs(spark, target)])


def readings_archive(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Archive the landed topic; messages per destination and event hour, counted in what was stored."""
    use_utc(spark)
    target = target or new_run_folder(spark, "archive")
    archive_messages(read_messages(spark, root), target)
    return read_archive(spark, target).groupBy("destination", "event_hour").agg(F.count(F.lit(1)).alias("messages"))


# DuckDB statement of the job above, used to check it on an independent engine.
READINGS_ARCHIVE_CHECK_SQL = "WITH " + common.DECODED_READINGS_SQL + """,
placed AS (SELECT CASE WHEN NOT is_obj THEN 'quarantine'
                       WHEN row_number() OVER (PARTITION BY is_obj, value) > 1 THEN 'repeat' ELSE 'readings' END AS destination,
                  date_trunc('hour', event_ts) AS event_hour FROM timed_readings)
SELECT destination, event_hour, count(*) AS messages FROM placed GROUP BY ALL"""
