"""Structured Streaming stages on folder topics: lateness, restarts, chain handles."""

import json
from collections import Counter

from roadpulse.functions.codec import decode
from roadpulse.operators.changelog import compact
from roadpulse.schemas import ENRICHED
from roadpulse.plans import common
from roadpulse.sources.topics import read_published
from roadpulse.streaming.chain import ChainLayout, run_to_end
from roadpulse.streaming.stages import Trigger

# Event times of alert records arriving in eight micro-batches (the last one empty).
LATE_BATCHES = [["16:00:10", "16:00:50"], ["16:01:20"], ["16:00:05"], ["16:01:40"], ["16:00:20"],
                ["16:00:30", "16:01:05"], ["16:03:00"]]
# Windows each batch updates and their running counts: a row behind the watermark still counts while
# its window is open, 16:00:30 is dropped once the watermark passed 16:01, and no row appears for 16:02.
LATE_EMITTED = [{"16:00": 2}, {"16:01": 1}, {"16:00": 3}, {"16:01": 2}, {"16:00": 4}, {"16:01": 3}, {"16:03": 1}]


def _alert_record(offset, clock):
    # Made-up alert: every record on the alert topic is counted.
    return (0, offset, json.dumps({"event_id": f"c|{clock}", "car_id": "c", "event_time": f"2026-01-24T{clock}",
                                   "speed": 250, "rpm": 7000, "gear": 1, "color_name": "Black",
                                   "expected_gear": 8}, separators=(",", ":")))


def test_restarted_stages_neither_lose_nor_repeat(spark, sf001, scratch):
    from roadpulse.plans import streams
    restarted = streams.stream_restart(spark, sf001)
    whole = common.alerts(spark, sf001)
    assert Counter(map(tuple, restarted.collect())) == Counter(map(tuple, whole.select(*restarted.columns).collect()))


def test_latest_start_skips_existing_messages(spark, data_dir, scratch):
    from roadpulse.sources.tables import read_messages
    from roadpulse.streaming.stages import start_enrichment
    root = f"{data_dir}/sf0.001"
    topic = f"{scratch}/topic"
    messages = read_messages(spark, root)
    messages.filter("offset < 100").write.parquet(topic)
    layout = ChainLayout(scratch, topic)
    dims = common.dimensions(spark, root)
    run_to_end(start_enrichment(spark, layout.enrichment_io("latest"), dims, Trigger(available_now=True)))
    assert read_published(spark, layout.enriched).count() == 0
    messages.filter("offset >= 100").write.mode("append").parquet(topic)
    run_to_end(start_enrichment(spark, layout.enrichment_io("latest"), dims, Trigger(available_now=True)))
    published = read_published(spark, layout.enriched)
    assert published.count() > 0 and published.filter("offset < 100").count() == 0


def test_arrival_order_changelog_obeys_its_laws(spark, sf001):
    from pyspark.sql import functions as F
    from roadpulse.operators.changelog import consistency_violations
    from roadpulse.plans import streams, summaries
    log = streams.stream_changelog(spark, sf001)
    assert consistency_violations(log.withColumn("line_no", F.monotonically_increasing_id())).count() == 0
    batch = {r["window_start"]: r for r in summaries.alert_summary(spark, sf001).collect()}
    streamed = compact(log).collect()
    assert {r["window_start"] for r in streamed} <= set(batch)
    for r in streamed:
        full = batch[r["window_start"]]
        assert r["num_of_rows"] <= full["num_of_rows"]
        assert r["num_of_black"] <= full["num_of_black"] and r["num_of_white"] <= full["num_of_white"]
    assert sum(r["num_of_rows"] for r in streamed) > 0.9 * sum(r["num_of_rows"] for r in batch.values())


def test_dedup_stream_drops_repeats_within_the_watermark(spark, sf001):
    from pyspark.sql import functions as F
    from roadpulse.plans import streams
    from roadpulse.sources.tables import read_messages
    out = streams.stream_dedup_readings(spark, sf001)
    messages = read_messages(spark, sf001).select("partition", "offset", "value", "timestamp")
    kept = out.join(messages, ["partition", "offset"])
    assert kept.count() == out.count()
    distinct_payloads = messages.filter("value IS NOT NULL").select("value").distinct().count()
    assert kept.filter("value IS NOT NULL").select("value").distinct().count() == distinct_payloads
    assert kept.filter("value IS NULL").count() == messages.filter("value IS NULL").count()
    spans = (kept.filter("value IS NOT NULL").groupBy("value")
             .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("a"), F.max("timestamp").alias("b"))
             .filter("n > 1").collect())
    assert all((r["b"] - r["a"]).total_seconds() > 120 for r in spans)


def test_watermark_loss_accounts_for_every_alert(spark, sf001):
    from roadpulse.plans import streams
    rows = streams.watermark_loss(spark, sf001).collect()
    assert rows and all(r["dropped"] >= 0 and r["streamed_alerts"] + r["dropped"] == r["batch_alerts"] for r in rows)


def test_console_feed_runs_over_an_alert_folder(spark, scratch):
    from roadpulse.streaming.stages import start_alert_console
    topic = f"{scratch}/alerts"
    spark.createDataFrame([_alert_record(0, "16:00:10")], "partition INT, offset BIGINT, value STRING") \
        .write.parquet(topic)
    query = start_alert_console(spark, topic, Trigger(available_now=True))
    run_to_end(query)
    assert query.lastProgress["numInputRows"] == 1


def test_object_store_settings_carry_the_callers_credentials():
    from roadpulse.session import object_store_conf
    # Made-up endpoint and keys for the test.
    conf = object_store_conf("http://store:9000", "key-id", "key-secret")
    assert conf["spark.hadoop.fs.s3a.endpoint"] == "http://store:9000"
    assert conf["spark.hadoop.fs.s3a.access.key"] == "key-id"
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"


def test_counter_restart_equals_an_uninterrupted_run(spark, sf001):
    from roadpulse.plans import streams
    restarted = Counter(map(tuple, streams.summary_restart(spark, sf001).collect()))
    uninterrupted = Counter(map(tuple, streams.stream_late_data(spark, sf001).collect()))
    assert restarted == uninterrupted


def test_downstream_stage_may_start_first(spark, data_dir, scratch):
    from roadpulse.streaming.chain import drain
    from roadpulse.streaming.stages import start_detection, start_enrichment
    root = f"{data_dir}/sf0.001"
    layout = ChainLayout(scratch, f"{root}/sensor_messages.parquet")
    dims = common.dimensions(spark, root)
    detection = start_detection(spark, layout.detection_io())
    enrichment = start_enrichment(spark, layout.enrichment_io(), dims)
    drain([enrichment, detection])
    published = decode(read_published(spark, layout.alerts), ENRICHED, keep=("partition", "offset"))
    whole = common.alerts(spark, root)
    assert Counter(map(tuple, published.collect())) == Counter(map(tuple, whole.select(*published.columns).collect()))
