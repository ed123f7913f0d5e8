"""Streaming jobs over the landed readings topic: the stages, their chain, restarts and replays.

Each job runs its streams to the end of the input available at start and
returns what they published, read back. Streams, topics and checkpoints live
in a fresh folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.codec import decode
from roadpulse.functions.rules import any_rule, expected_gear, fired
from roadpulse.operators import changelog as log_ops
from roadpulse.operators.enrich import car_attributes
from roadpulse.operators.changelog import added_alerts, compact, missed_alerts
from roadpulse.operators.summary import WATERMARK
from roadpulse.plans import common, summaries
from roadpulse.schemas import ENRICHED, MEASURES, READING, TOPIC_MESSAGE
from roadpulse.session import new_run_folder, use_utc
from roadpulse.sources.changelog import append_batch, read_changelog, read_compacted, read_trailing
from roadpulse.sources.tables import MESSAGES, read_messages, table_path
from roadpulse.sources.topics import arrival_slices, folder_sink, published_by_arrival, read_folder_stream, read_published
from roadpulse.streaming.chain import ChainLayout, drain, run_bounded, run_to_end, start_chain
from roadpulse.streaming.progress import batch_figures, watched_batches
from roadpulse.streaming.stages import (StageIO, Trigger, drop_repeated_deliveries, fleet_state, start_counter,
                                        start_detection, start_enrichment, start_fleet_state, start_stateful)

# Slices of a topic replayed in arrival order, one micro-batch each.
REPLAY_SLICES = 12
# Slices after which a job that shows a restart stops its running streams.
SLICES_BEFORE_STOP = 4
# How long a delivered payload is remembered to drop its repeats (copies trail by up to 30 s).
DEDUP_WATERMARK = "2 minutes"


def _layout(spark: SparkSession, root: str, label: str, messages: str | None = None) -> ChainLayout:
    use_utc(spark)
    return ChainLayout(new_run_folder(spark, label), messages or table_path(root, MESSAGES))


def _compacted(spark: SparkSession, path: str) -> DataFrame:
    return read_compacted(spark, path).select("window_start", *MEASURES)


def _decoded_alerts(spark: SparkSession, path: str) -> DataFrame:
    return decode(read_published(spark, path), ENRICHED, keep=("partition", "offset"))


def enrichment_service(spark: SparkSession, root: str) -> DataFrame:
    """Stream the readings topic through enrichment; the published enriched records."""
    layout = _layout(spark, root, "enrichment")
    run_bounded(spark, layout, common.dimensions(spark, root), stages=("enrichment",))
    return read_published(spark, layout.enriched).select("partition", "offset", "value")


def detection_service(spark: SparkSession, root: str) -> DataFrame:
    """Stream the enriched topic through detection; the published alert records."""
    layout = _layout(spark, root, "detection")
    run_bounded(spark, layout, common.dimensions(spark, root), stages=("enrichment", "detection"))
    return read_published(spark, layout.alerts).select("partition", "offset", "value")


def alert_counter_service(spark: SparkSession, root: str) -> DataFrame:
    """Stream the alert topic through the watermarked counter; the compacted changelog."""
    layout = _layout(spark, root, "counter")
    run_bounded(spark, layout, common.dimensions(spark, root))
    return _compacted(spark, layout.changelog())


def fleet_stream_chain(spark: SparkSession, root: str) -> DataFrame:
    """Start the three chained stages together and drain them; the compacted changelog.

    The stages run concurrently, each with its own checkpoint, and are
    drained upstream first.
    """
    layout = _layout(spark, root, "chain")
    drain(start_chain(spark, layout, common.dimensions(spark, root), starting="earliest"))
    return _compacted(spark, layout.changelog())


def stream_restart(spark: SparkSession, root: str) -> DataFrame:
    """Stop enrichment and detection while their topic grows, restart both from their checkpoints; all alert records."""
    layout = _layout(spark, root, "restart")
    layout = replace(layout, messages=layout.path("topic"))
    messages = read_messages(spark, root)
    for i in published_by_arrival(messages, layout.messages, arrival_slices(messages, REPLAY_SLICES)):
        if i + 1 == SLICES_BEFORE_STOP:
            drain([start_enrichment(spark, layout.enrichment_io(), common.dimensions(spark, root)),
                   start_detection(spark, layout.detection_io())])
    # A restart reads the fleet as it is by then.
    run_bounded(spark, layout, common.dimensions(spark, root), stages=("enrichment", "detection"))
    return _decoded_alerts(spark, layout.alerts)


def _counted_by_arrival(spark: SparkSession, root: str, label: str, stop_after: int | None = None, name: str | None = None) -> str:
    """The changelog of the alerts counted in order of arrival, one micro-batch per slice of the topic's broker time.

    The counter, called ``name``, picks up its state from its checkpoint for each slice. The
    slice ``stop_after`` is counted by a continuous query, which is then stopped.
    """
    layout = _layout(spark, root, label)
    run_bounded(spark, layout, common.dimensions(spark, root), stages=("enrichment", "detection"))
    io = replace(layout.counter_io(), source=layout.path("alerts_by_arrival"), name=name)
    begins = arrival_slices(read_messages(spark, root), REPLAY_SLICES)
    for i in published_by_arrival(read_published(spark, layout.alerts), io.source, begins):
        if i + 1 == stop_after:
            drain([start_counter(spark, io)])
        else:
            run_to_end(start_counter(spark, io, Trigger(available_now=True)))
    return io.sink


def summary_restart(spark: SparkSession, root: str) -> DataFrame:
    """Stop the running counter and restart it from its checkpoint, appending to the same changelog."""
    return _compacted(spark, _counted_by_arrival(spark, root, "summary-restart", SLICES_BEFORE_STOP))


def summary_replay(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the summary from the earliest alert with a new checkpoint and changelog folder.

    The first changelog is left as it was; the replay reads the whole alert
    topic in one micro-batch.
    """
    layout = _layout(spark, root, "replay")
    run_bounded(spark, layout, common.dimensions(spark, root))
    replay = layout.counter_io(run="changelog-replay")
    run_to_end(start_counter(spark, replay, Trigger(available_now=True)))
    return _compacted(spark, replay.sink)


def stream_late_data(spark: SparkSession, root: str) -> DataFrame:
    """Alerts replayed in arrival order through the watermarked counter; the compacted changelog.

    Alerts that arrive after the watermark passed their window are dropped
    without a side output, so a window's count may fall short of the batch summary.
    """
    return _compacted(spark, _counted_by_arrival(spark, root, "late-data"))


def stream_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The update-mode changelog of alerts replayed in arrival order: batch_id, window and running totals."""
    return read_changelog(spark, _counted_by_arrival(spark, root, "changelog-stream"))


def stream_dedup_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings streamed in arrival order with repeated deliveries dropped within a watermark.

    A payload seen again while the watermark on broker time still remembers
    it is dropped; messages without a payload are all kept.
    """
    layout = _layout(spark, root, "dedup")
    topic, out = layout.path("topic"), layout.path("readings")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))  # the state holds a row per recent payload
    landed = read_messages(spark, root)
    for _ in published_by_arrival(landed, topic, arrival_slices(landed, REPLAY_SLICES)):
        messages = drop_repeated_deliveries(read_folder_stream(spark, topic, TOPIC_MESSAGE), DEDUP_WATERMARK)
        writer = folder_sink(decode(messages, READING, keep=("partition", "offset")), out, layout.checkpoint("dedup"))
        run_to_end(start_stateful(spark, writer.trigger(availableNow=True), partitions))
    return spark.read.parquet(out).select("partition", "offset", *READING.fieldNames())


def fleet_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each fleet row with its car's newest reading, kept while the topic streams in.

    The stream is stopped between the parts of the topic and resumes with the
    state of its checkpoint. A reading that arrives late never replaces a newer one.
    """
    layout = _layout(spark, root, "fleet-state")
    io = StageIO(layout.path("topic"), sink="", checkpoint=layout.checkpoint("state"))
    messages = read_messages(spark, root)
    for _ in published_by_arrival(messages, io.source, arrival_slices(messages, 3)):
        run_to_end(start_fleet_state(spark, io, Trigger(available_now=True)))
    state = fleet_state(spark, io.checkpoint).select(F.col("car_id").alias("__car"), "newest.*")
    cars = car_attributes(common.dimensions(spark, root))
    joined = cars.join(state, F.col("car_id") == F.col("__car"), "left").withColumn("expected_gear", expected_gear("speed"))
    return joined.select("car_id", "driver_id", "brand_name", "model_name", "color_name", "event_ts", "speed", "rpm",
                         "gear", F.when(F.col("__car").isNotNull(), fired(any_rule())).alias("alerting"))


def live_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Count the alerts as they arrive, then refresh the dashboard from the counter's own changelog.

    Writes the 30-minute trend, the live table and the list of broken log laws
    next to each other and returns the headline figures, one row.
    """
    layout = _layout(spark, root, "dashboard")
    path = _counted_by_arrival(spark, root, "dashboard-log")
    log, recent = read_changelog(spark, path), read_trailing(spark, path)

    def rows(name: str, table: DataFrame):
        table.write.parquet(layout.path(name))
        return spark.read.schema(table.schema).parquet(layout.path(name)).agg(F.count(F.lit(1))).scalar()

    parts = {"trend_windows": rows("trend", log_ops.trend(recent)), "feed_rows": rows("feed", log_ops.recent_feed(recent)),
             "broken_laws": rows("broken_laws", log_ops.consistency_violations(log))}
    return log_ops.dashboard_kpis(log).select(
        "window_start", "current_alerts", "alerts_delta", "session_total", log_ops.logged_total(read_compacted(spark, path)).alias("window_total"),
        "critical_rpm_rows", "max_speed", "max_rpm", "black", "white", "silver",
        *[count.alias(name) for name, count in parts.items()])


def watermark_loss(spark: SparkSession, root: str) -> DataFrame:
    """Per minute: alerts in the batch summary, alerts the watermarked stream kept, and the difference dropped.

    The stream replays the topic in arrival order, so alerts that arrive after
    the 30-second watermark passed their minute are missing from its changelog.
    Both sides hold one row per minute.
    """
    batch = summaries.alert_summary(spark, root).select("window_start", F.col("num_of_rows").alias("batch_alerts"))
    streamed = stream_late_data(spark, root).select("window_start", F.col("num_of_rows").alias("streamed_alerts"))
    joined = batch.join(streamed, "window_start", "left")
    kept = F.coalesce(F.col("streamed_alerts"), F.lit(0)).cast("bigint")
    return joined.select("window_start", "batch_alerts", kept.alias("streamed_alerts"),
                         (F.col("batch_alerts") - kept).alias("dropped"))


def repair_changelog(summary: DataFrame, path: str) -> DataFrame:
    """Append one batch to a changelog that corrects every window in which ``summary`` counts more alerts.

    Returns the rows of that batch with the alerts each window had missed.
    Earlier batches stay as they are, and a log that is right gets none. Run it
    on the log of a counter that has ended: one that goes on would use the
    batch's number again.
    """
    spark = summary.sparkSession
    before = read_compacted(spark, path)
    last = before.agg(F.max("batch_id")).first()[0]
    batch_id = 0 if last is None else last + 1
    append_if_any = missed_alerts(summary, before).persist()
    try:
        if not append_if_any.isEmpty():
            append_batch(append_if_any, batch_id, path)
    finally:
        append_if_any.unpersist()
    # What the log held before is still told apart by its batch numbers.
    earlier = compact(read_changelog(spark, path).where(F.col("batch_id") < batch_id))
    return missed_alerts(read_changelog(spark, path, after=batch_id - 1), earlier).select("batch_id", "window_start", *MEASURES, "missed_alerts")


def changelog_repair(spark: SparkSession, root: str) -> DataFrame:
    """Count the topic's alerts in order of arrival, then add those that the watermark dropped; the added rows."""
    path = _counted_by_arrival(spark, root, "changelog-repair")
    return repair_changelog(summaries.alert_summary(spark, root), path)


def stream_progress_report(spark: SparkSession, root: str) -> DataFrame:
    """What each micro-batch of the alert counter took in, dropped and changed, one row per slice of the topic.

    The figures of a batch come from the running stream, which reports them as
    it finishes the batch; dropped alerts are those it took in but did not
    add to any window of its changelog.
    """
    name = f"counter-{uuid.uuid4().hex}"
    with watched_batches(spark, name) as reports:
        path = _counted_by_arrival(spark, root, "progress", name=name)
    messages = read_messages(spark, root)
    begins = F.array(*[F.lit(b) for b in arrival_slices(messages, REPLAY_SLICES)])
    arrived = F.coalesce(F.unix_micros("timestamp"), F.element_at(begins, 1))
    slices = messages.groupBy((F.size(F.filter(begins, lambda b: b <= arrived)) - 1).cast("long").alias("batch_id")).agg(F.count(F.lit(1)).alias("messages"))
    taken = batch_figures(spark, reports, WATERMARK)
    counted = added_alerts(read_changelog(spark, path))
    joined = slices.join(F.broadcast(taken), "batch_id", "left").join(counted, "batch_id", "left")
    def known(column):
        return F.coalesce(column, F.lit(0)).cast("long")
    return joined.select("batch_id", "messages", known("alerts").alias("alerts"), known(F.col("alerts") - F.col("timed")).alias("untimed_alerts"),
                         known(F.col("timed") - known("added")).alias("dropped_alerts"), known("changed_windows").alias("changed_windows"), "watermark")


# DuckDB statement of the fleet's newest readings, used to check them on an independent engine.
FLEET_LATEST_STATE_CHECK_SQL = "WITH " + common.DECODED_READINGS_SQL + """,
newest AS (SELECT * FROM timed_readings WHERE car_id IS NOT NULL AND event_ts IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY car_id ORDER BY event_ts DESC, broker_ts DESC, partition DESC, "offset" DESC) = 1)
SELECT c.car_id, c.driver_id, m.car_brand AS brand_name, m.car_model AS model_name, k.color_name, n.event_ts, n.speed, n.rpm, n.gear,
       CASE WHEN n.event_ts IS NOT NULL
            THEN coalesce(n.speed > 200 OR n.gear <> CAST(round(n.speed / 30) AS INTEGER) OR n.rpm > 6000, false) END AS alerting
FROM cars c LEFT JOIN newest n ON c.car_id = n.car_id
LEFT JOIN car_colors k ON CAST(c.color_id AS BIGINT) = CAST(k.color_id AS BIGINT)
LEFT JOIN car_models m ON CAST(c.model_id AS BIGINT) = CAST(m.model_id AS BIGINT)"""
