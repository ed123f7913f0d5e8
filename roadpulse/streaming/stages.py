"""The three streaming stages: enrichment, detection and alert counting.

Each stage reads one topic and writes one output, owns its checkpoint, and
returns a running :class:`StreamingQuery` without blocking. Enrichment and
detection are stateless appends; the counter keeps per-window aggregation
state behind a 30-second watermark and logs, per micro-batch, the running
totals of every window it changed.

Restarting a stage with the same checkpoint resumes where it stopped: the
file source and sink (or Kafka offsets) record what each batch read and
wrote, so nothing is lost or published twice. Dimensions are not part of the
checkpoint; a restart reads the current tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadpulse.functions.codec import decode, encode
from roadpulse.functions.times import parse_event_time
from roadpulse.operators.alerts import alert_feed, detect_alerts
from roadpulse.operators.enrich import enrich, fleet_side
from roadpulse.operators.summary import TRACKED_COLORS, WATERMARK, WINDOW, summarise
from roadpulse.schemas import ENRICHED, ENRICHED_FIELDS, PUBLISHED, READING, TOPIC_MESSAGE
from roadpulse.session import new_run_folder, settings
from roadpulse.sources.changelog import append_batch, write_snapshot
from roadpulse.sources.dimensions import write_dimensions
from roadpulse.sources.tables import Dimensions
from roadpulse.sources.topics import folder_sink, kafka_sink, read_folder_stream, read_kafka, start_positions

log = logging.getLogger(__name__)

# What a published record keeps of the message it came from.
ENVELOPE = ("partition", "offset", "timestamp")
# Partitions of a stateful query's state: some open minutes, or a row per car. Fixed by its first start.
STATE_PARTITIONS = 8
# Micro-batches after which the counter adds a snapshot of its changelog.
SNAPSHOT_BATCHES = 200
# What each micro-batch of the counter reports of its alerts.
ALERT_METRICS = "alerts"


@dataclass
class Trigger:
    """How a stage is triggered: a processing-time interval, or until the input available at start is done."""

    processing_time: str | None = None
    available_now: bool = False
    max_files_per_trigger: int | None = None

    def apply(self, writer):
        if self.available_now:
            return writer.trigger(availableNow=True)
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer


@dataclass
class StageIO:
    """Where a stage reads, writes and checkpoints.

    ``source`` and ``sink`` are topic folders, or Kafka topic names when
    ``kafka_servers`` is set (the counter's sink is always a changelog folder).
    """

    source: str
    sink: str
    checkpoint: str
    name: str | None = None
    starting: str = "earliest"
    kafka_servers: str | None = None


def _read(spark: SparkSession, io: StageIO, schema, trigger: Trigger) -> DataFrame:
    if io.kafka_servers:
        return read_kafka(spark, io.kafka_servers, io.source, io.starting)
    return _positioned(spark, read_folder_stream(spark, io.source, schema, trigger.max_files_per_trigger), io, schema)


def _publish(records: DataFrame, io: StageIO):
    if io.kafka_servers:
        return kafka_sink(records.select("value"), io.kafka_servers, io.sink, io.checkpoint, io.name)
    writer = folder_sink(records, io.sink, io.checkpoint)
    return writer.queryName(io.name) if io.name else writer


def _positioned(spark: SparkSession, stream: DataFrame, io: StageIO, schema) -> DataFrame:
    """Apply the start position: 'latest' skips records present at the stage's first start."""
    if io.starting != "latest":
        return stream
    existing = spark.read.schema(schema).parquet(io.source)
    start = F.broadcast(start_positions(spark, existing, io.checkpoint.rstrip("/") + "_start"))
    joined = stream.join(start, F.col("partition") == F.col("__start_partition"), "left")
    return (joined.filter(F.col("__start_offset").isNull() | (F.col("offset") > F.col("__start_offset")))
            .drop("__start_partition", "__start_offset"))


def drop_repeated_deliveries(messages: DataFrame, watermark: str) -> DataFrame:
    """Topic messages with repeats of the same payload dropped while the broker-time watermark remembers it.

    Messages without a payload never count as repeats of each other. The
    state per payload is released once the watermark passes it, so memory
    stays bounded by the delivery rate times the watermark delay.
    """
    key = F.coalesce(F.col("value"), F.concat(F.lit(b"\x00no-payload:"),
                                              F.concat_ws(":", "partition", "offset").cast("binary")))
    return (messages.withColumn("__key", key).withWatermark("timestamp", watermark)
            .dropDuplicatesWithinWatermark(["__key"]).drop("__key"))


def enrichment_stream(messages: DataFrame, dims: Dimensions, fleet: DataFrame | None = None,
                      hot: Sequence[str] | None = None) -> DataFrame:
    """Topic messages to published enriched records: partition, offset, timestamp, value (JSON)."""
    readings = decode(messages, READING, keep=ENVELOPE)
    return enrich(readings, dims, fleet=fleet, hot=hot).select(*ENVELOPE, encode(ENRICHED_FIELDS).alias("value"))


def detection_stream(enriched_records: DataFrame) -> DataFrame:
    """Published enriched records to published alert records, each alert unchanged."""
    rows = decode(enriched_records, ENRICHED, keep=ENVELOPE)
    return detect_alerts(rows).select(*ENVELOPE, encode(ENRICHED_FIELDS).alias("value"))


def summary_stream(alert_records: DataFrame, duration: str = WINDOW, watermark: str = WATERMARK,
                   colors: tuple[str, ...] = TRACKED_COLORS) -> DataFrame:
    """Published alert records to per-window running summaries behind a watermark."""
    alerts = decode(alert_records, ENRICHED).withColumn("event_ts", parse_event_time("event_time"))
    alerts = alerts.observe(ALERT_METRICS, F.count(F.lit(1)).alias("alerts"), F.count("event_ts").alias("timed"),
                            F.max("event_ts").alias("newest"))
    return summarise(alerts.withWatermark("event_ts", watermark), duration=duration, colors=colors)


def start_enrichment(spark: SparkSession, io: StageIO, dims: Dimensions, trigger: Trigger = Trigger(),
                     hot: Sequence[str] | None = None) -> StreamingQuery:
    """Stream topic messages, enrich them and publish JSON records to the enriched topic folder.

    The dimensions are landed in a folder of this start and fixed for the run,
    so a later start never meets rows cached for an earlier one. Pass newly read
    dimensions at each start to pick up fleet changes. ``hot`` names the cars that
    send most (see :func:`hot_cars`), which matters for fleets too large to broadcast.
    """
    dims = write_dimensions(dims, new_run_folder(spark, "fleet")).cache()
    log.info("enrichment dimensions: cars=%d car_colors=%d car_models=%d",
             dims.row_count("cars"), dims.row_count("colors"), dims.row_count("models"))
    fleet = fleet_side(dims, partitions=int(spark.conf.get("spark.sql.shuffle.partitions")), hot=hot)
    out = enrichment_stream(_read(spark, io, TOPIC_MESSAGE, trigger), dims, fleet, hot)
    return trigger.apply(_publish(out, io)).start()


def start_detection(spark: SparkSession, io: StageIO, trigger: Trigger = Trigger()) -> StreamingQuery:
    """Stream the enriched topic, keep alerts and publish them to the alert topic folder."""
    records = _read(spark, io, PUBLISHED, trigger)
    return trigger.apply(_publish(detection_stream(records), io)).start()


def start_stateful(spark: SparkSession, writer: DataStreamWriter, partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Start a query that keeps state, in ``partitions`` partitions rather than the session's number for large shuffles.

    Batches without data are left out: they would only move the watermark,
    so that which late rows count would depend on pauses in the input. A query
    copies the session's settings when it starts; they are put back afterwards.
    """
    wanted = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    with settings(spark, wanted):
        return writer.start()


def changelog_writer(path: str, snapshot_batches: int = SNAPSHOT_BATCHES):
    """foreachBatch callback: log a micro-batch's changed windows, skipping empty batches.

    The batch is persisted so the emptiness check and the write evaluate the
    stateful aggregation once. Every ``snapshot_batches`` batches, the log gets a snapshot.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                append_batch(batch, batch_id, path)
        finally:
            batch.unpersist()
        if (batch_id + 1) % snapshot_batches == 0:
            write_snapshot(batch.sparkSession, path)
    return write


def start_counter(spark: SparkSession, io: StageIO, trigger: Trigger = Trigger(processing_time="1 second"),
                  duration: str = WINDOW, watermark: str = WATERMARK,
                  state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Stream the alert topic and append each micro-batch's updated windows to the changelog folder."""
    summary = summary_stream(_read(spark, io, PUBLISHED, trigger), duration, watermark)
    writer = (summary.writeStream.outputMode("update").option("checkpointLocation", io.checkpoint)
              .foreachBatch(changelog_writer(io.sink)))
    if io.name:
        writer = writer.queryName(io.name)
    return start_stateful(spark, trigger.apply(writer), state_partitions)


def newest_readings(messages: DataFrame) -> DataFrame:
    """Per car id, its reading with the greatest event time; ties go to the message that the broker took last."""
    readings = (decode(messages, READING, keep=("topic", *ENVELOPE)).withColumn("event_ts", parse_event_time("event_time"))
                .where("car_id is not null and event_ts is not null"))
    newest = F.max(F.struct("event_ts", "timestamp", "topic", "partition", "offset", "speed", "rpm", "gear"))
    return readings.groupBy("car_id").agg(newest.alias("newest"))


def start_fleet_state(spark: SparkSession, io: StageIO, trigger: Trigger = Trigger(),
                      state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Keep each car's newest reading in the query's state, where :func:`fleet_state` finds it.

    Nothing is written to ``io.sink``, so what is stored grows with the fleet only, not with time.
    """
    changed = newest_readings(_read(spark, io, TOPIC_MESSAGE, trigger))
    writer = changed.writeStream.format("noop").outputMode("update").option("checkpointLocation", io.checkpoint)
    return start_stateful(spark, trigger.apply(writer), state_partitions)


def fleet_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The newest reading of each car, after the last finished micro-batch of :func:`start_fleet_state`; it may be running."""
    state = spark.read.format("statestore").option("path", checkpoint).load()
    newest, = state.schema["value"].dataType.names
    return state.select("key.car_id", F.col("value")[newest].alias("newest"))


def start_alert_console(spark: SparkSession, alert_topic: str, trigger: Trigger = Trigger(),
                        kafka_servers: str | None = None) -> StreamingQuery:
    """Print the eight-column alert feed of the alert topic to the console, for an operator watching live."""
    records = (read_kafka(spark, kafka_servers, alert_topic, "latest") if kafka_servers
               else read_folder_stream(spark, alert_topic, PUBLISHED, trigger.max_files_per_trigger))
    feed = alert_feed(decode(records, ENRICHED))
    writer = feed.writeStream.format("console").option("truncate", "false").outputMode("append")
    return trigger.apply(writer).start()
