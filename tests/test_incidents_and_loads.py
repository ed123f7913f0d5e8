"""Incidents, limit reviews, archives and loads on rows made up for the test, with results written by hand."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from roadpulse.operators.changelog import consistency_violations, recent_feed
from roadpulse.operators.enrich import enrich, fleet_side, hot_cars
from roadpulse.plans import archive, dashboard, hourly, review
from roadpulse.schemas import CAR_COLORS, CAR_MODELS, CARS, READING, TOPIC_MESSAGE
from roadpulse.sources.dimensions import write_dimensions
from roadpulse.sources.runs import newest_runs
from roadpulse.sources.tables import Dimensions
from roadpulse.streaming.stages import newest_readings


def reading(car, clock, speed=90, rpm=2000, gear=3):
    return (f"{car}|{clock}", car, f"2026-03-02T{clock}" if clock else None, speed, rpm, gear)


def message(offset, value, arrived):
    body = value if isinstance(value, (bytes, type(None))) else json.dumps(dict(zip(READING.fieldNames(), value))).encode()
    return (None, body, "readings", 0, offset, arrived, 0)


@pytest.fixture(scope="module")
def dims(spark):
    # Car "b" is listed twice.
    return Dimensions(spark.createDataFrame([("a", "d1", 1, 1), ("b", "d2", 1, 2), ("b", "d3", 1, 1)], CARS),
                      spark.createDataFrame([(1, "Black"), (2, "Orange")], CAR_COLORS),
                      spark.createDataFrame([(1, "Skoda", "Fabia")], CAR_MODELS))


def test_alerts_join_while_pauses_are_short(spark):
    rows = [reading("a", "10:00:00", speed=210, gear=7), reading("a", "10:05:00", rpm=7000), reading("a", "10:10:00.000001", gear=1),
            reading("a", "10:02:00"), reading("b", "10:00:00", speed=None, gear=None, rpm=6001), reading(None, "10:00:00", gear=1),
            reading("a", None, gear=1)]
    found = review.incidents(spark.createDataFrame(rows, READING))
    assert sorted((r.car_id, r.started.minute, r.ended.minute, r.alerts, r.overspeed, r.wrong_gear, r.high_rpm, r.maximum_speed,
                   r.maximum_rpm) for r in found.collect()) == [
        ("a", 0, 5, 2, 1, 0, 1, 210, 7000), ("a", 10, 10, 1, 0, 1, 0, 90, 2000), ("b", 0, 0, 1, 0, 0, 1, None, 6001)]


def test_alerts_by_limits_counts_fleet_rows_and_holds_without_readings(spark, dims):
    rows = [reading("a", "10:00:00", speed=120, gear=4), reading("b", "10:00:00", gear=1), reading(None, None, None, None, None)]
    got = review.alerts_by_limits(spark.createDataFrame(rows, READING), dims, [110, 120], [5000]).orderBy("speed_limit").collect()
    assert [tuple(r) for r in got] == [(110, 5000, 3, 1, 0.75), (120, 5000, 2, 0, 0.5)]
    empty = review.alerts_by_limits(spark.createDataFrame([], READING), dims).collect()
    assert len(empty) == 144 and {(r.alerts, r.limit_alerts, r.alert_share) for r in empty} == {(0, 0, None)}


def test_archive_accounts_for_every_message_and_replaces_earlier_runs(spark, scratch):
    import datetime as dt
    at = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)
    good, late = reading("a", "10:20:00"), reading("a", None)
    rows = [message(i, v, at) for i, v in enumerate([good, good, good, late, b"not json", b"not json", None, b"{}"])]
    messages = spark.createDataFrame(rows, TOPIC_MESSAGE)
    for _ in range(2):
        archive.archive_messages(messages, scratch)
        stored = archive.read_archive(spark, scratch).groupBy("destination", "event_hour").count().collect()
        assert {(r.destination, r.event_hour and r.event_hour.hour): r["count"] for r in stored} == {
            ("readings", 10): 1, ("repeat", 10): 2, ("readings", None): 2, ("quarantine", None): 3}
    assert len(newest_runs(spark, scratch)) == 1
    archive.archive_messages(messages.limit(0), scratch)
    assert archive.read_archive(spark, scratch).count() == 0


def test_an_hour_loaded_again_replaces_what_it_had_added(spark, dims, scratch):
    import datetime as dt
    first, second = (dt.datetime(2026, 3, 2, h, 30, tzinfo=dt.timezone.utc) for h in (10, 11))
    early, late = reading("a", "10:20:00", gear=1), reading("b", "10:20:30", speed=210, gear=7)
    messages = spark.createDataFrame([message(0, early, first), message(1, late, second)], TOPIC_MESSAGE)
    hours = hourly.arrival_hours(messages)
    for hour in [*hours, hours[0]]:
        hourly.load_hour(messages, dims, hour, scratch)
    row, = hourly.read_loaded(spark, scratch, "summary").collect()
    assert (row.num_of_rows, row.num_of_black, row.maximum_speed, row.runs) == (3, 2, 210, 2)
    assert (row.first_run.hour, row.last_run.hour) == (10, 11)
    assert hourly.read_loaded(spark, scratch, "enriched").count() == 3
    # The first hour turns out to hold nothing of that day.
    hourly.load_hour(messages.where("offset = 1"), dims, hours[0], scratch)
    row, = hourly.read_loaded(spark, scratch, "summary").collect()
    assert (row.num_of_rows, row.runs, row.first_run.hour) == (2, 1, 11)
    hourly.load_hour(messages.where("offset = 0"), dims, hours[1], scratch)
    assert hourly.read_loaded(spark, scratch, "summary").count() == 0 == hourly.read_loaded(spark, scratch, "alerts").count()


def test_newest_reading_breaks_ties_by_arrival(spark):
    import datetime as dt
    at = dt.datetime(2026, 3, 2, 10, 30, tzinfo=dt.timezone.utc)
    rows = [message(0, reading("a", "10:20:00", speed=1), at), message(1, reading("a", "10:20:00", speed=2), at),
            message(2, reading("a", "10:19:00", speed=3), at), message(3, reading("b", None), at)]
    got = newest_readings(spark.createDataFrame(rows, TOPIC_MESSAGE)).collect()
    assert [(r.car_id, r.newest.speed) for r in got] == [("a", 2)]


def test_dimensions_land_in_folders_of_their_own_and_replace_earlier_ones(spark, dims, scratch):
    for cars in (dims.cars, dims.cars.where("driver_id != 'd1'")):
        write_dimensions(Dimensions(cars, dims.colors, dims.models), scratch)
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/cars").collect())) == [("b", "d2", 1, 2), ("b", "d3", 1, 1)]
    assert [spark.read.parquet(f"{scratch}/{name}").count() for name in ("car_colors", "car_models")] == [2, 1]


def test_dimensions_that_were_there_before_are_not_removed(spark, dims, scratch):
    dims.cars.write.parquet(f"{scratch}/cars")
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        write_dimensions(dims, scratch)
    assert spark.read.parquet(f"{scratch}/cars").count() == 3


def test_a_hot_car_is_dealt_over_several_tasks_when_the_fleet_is_large(spark, dims):
    rows = spark.range(4000).selectExpr("case when id % 4 = 0 then null else 'b' end car_id", "id offset", "90 speed")
    joined = enrich(rows, dims, fleet=fleet_side(dims, broadcast_rows=0, partitions=16))
    assert joined.count() == 7000 and joined.where("driver_id is null").count() == 1000
    largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < 3500


def test_only_hot_cars_are_repeated_in_a_large_fleet(spark, dims):
    rows = spark.range(4000).selectExpr("case when id % 2 = 0 then 'b' when id % 4 = 1 then 'a' when id % 8 = 3 then null else 'x' || id end car_id",
                                        "id offset", "90 speed")
    hot = hot_cars(rows)
    assert hot == ["a", "b"]
    fleet = fleet_side(dims, broadcast_rows=0, partitions=16, hot=["b"])
    assert fleet.count() == 1 + 2 * 8
    joined = enrich(rows, dims, fleet=fleet, hot=["b"])
    assert joined.count() == 6000 and joined.where("driver_id is null").count() == 1000
    assert joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 3000
    assert hot_cars(rows.limit(0)) == [] and fleet_side(dims, broadcast_rows=0, partitions=16, hot=[]).count() == 3


def test_live_table_and_log_checks_need_no_line_numbers(spark, sf001):
    log = dashboard.alert_log(spark, sf001).drop("line_no")
    assert recent_feed(log).count() == 20
    assert "line_no" not in consistency_violations(log).columns
