"""Generated fleets and load: unique ids, ranges, independence from partitioning, alert share."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from roadpulse.functions.rules import any_rule, expected_gear
from roadpulse.sources.synthetic import as_messages, generate_fleet, generate_telemetry
from roadpulse.functions.codec import decode
from roadpulse.schemas import READING

START = dt.datetime(2026, 3, 2, 6, 0, 0)


def test_fleet_ids_unique_and_in_range(spark):
    fleet = generate_fleet(spark, 5000, seed=3)
    rows = fleet.collect()
    assert len({r.car_id for r in rows}) == len({r.driver_id for r in rows}) == 5000
    assert all(len(r.car_id) == 7 and r.car_id[0] != "0" and len(r.driver_id) == 9 for r in rows)
    assert {r.model_id for r in rows} == set(range(1, 8)) and {r.color_id for r in rows} == set(range(1, 8))


def test_generation_does_not_depend_on_partitioning(spark):
    one = generate_telemetry(spark, 50, 40, START, seed=1, partitions=1).collect()
    many = generate_telemetry(spark, 50, 40, START, seed=1, partitions=7).collect()
    assert Counter(map(tuple, one)) == Counter(map(tuple, many))
    fleet_ids = {r.car_id for r in generate_fleet(spark, 50, seed=1).collect()}
    assert {r.car_id for r in one} == fleet_ids


def test_load_ranges_and_alert_share(spark):
    load = generate_telemetry(spark, 100, 1000, START, seed=5)
    stats = load.withColumn("expected_gear", expected_gear("speed")).agg(
        F.min("speed"), F.max("speed"), F.min("rpm"), F.max("rpm"), F.min("gear"), F.max("gear"),
        F.avg(F.coalesce(any_rule(), F.lit(False)).cast("int"))).first()
    assert tuple(stats)[:6] == (0, 200, 0, 8000, 1, 7)
    assert abs(stats[6] - (1 - (186 / 201) * (1 / 7) * (6001 / 8001))) < 0.01


def test_messages_round_trip(spark):
    load = generate_telemetry(spark, 10, 30, START, seed=2)
    messages = as_messages(load, partitions=3)
    offsets = messages.groupBy("partition").agg(F.min("offset"), F.max("offset"), F.count(F.lit(1))).collect()
    assert all(r[1] == 0 and r[2] == r[3] - 1 for r in offsets)
    back = decode(messages, READING)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, load.collect()))


def test_rate_driven_stream_yields_the_generated_load(spark, scratch):
    from roadpulse.sources.synthetic import telemetry_stream
    stream = telemetry_stream(spark, 10, START, seed=4, ticks_per_batch=3)
    query = (stream.writeStream.format("parquet").option("path", f"{scratch}/load")
             .option("checkpointLocation", f"{scratch}/cp").trigger(processingTime="0 seconds").start())
    while query.isActive and sum(p.numInputRows for p in query.recentProgress) < 60:
        query.awaitTermination(0.5)
    query.stop()
    got = spark.read.parquet(f"{scratch}/load")
    expected = generate_telemetry(spark, 10, got.count() // 10, START, seed=4)
    assert got.count() >= 60
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
