"""Enrichment joins and window summaries on small built fleets and readings."""

from collections import Counter

from pyspark.sql import functions as F

from roadpulse.operators.alerts import detect_alerts
from roadpulse.operators.enrich import enrich, join_cars, join_colors, join_models
from roadpulse.operators.summary import summarise, summarise_readings, with_event_ts
from roadpulse.plans import common
from roadpulse.schemas import CAR_COLORS, CAR_MODELS, CARS, READING
from roadpulse.sources.tables import Dimensions

COLORS = [(1, "Black"), (2, "White"), (3, "Silver"), (8, "Matte Black")]
MODELS = [(1, "Orvane", "Tessa"), (2, "Kestrel", "K4")]
# Made-up fleet: car 3 is listed twice, car 4 has an orphan colour, car 5 an orphan model.
FLEET = [("1", "d1", 1, 1), ("2", "d2", 2, 2), ("3", "d3", 1, 3), ("3", "d9", 2, 8), ("4", "d4", 1, 99),
         ("5", "d5", 77, 1)]
# Made-up readings; car 6 is unknown, one car id is null, one time does not parse.
READINGS = [
    ("e1", "1", "2026-03-02T06:00:10", 90, 3000, 4),
    ("e2", "2", "2026-03-02T06:00:50", 201, 3000, 7),
    ("e3", "3", "2026-03-02T06:01:00", 90, 7000, 3),
    ("e4", "4", "2026-03-02T06:01:59.999999", 14, 900, 1),
    ("e5", "5", "2026-03-02T06:02:00", 15, 900, 1),
    ("e6", "6", "2026-03-02T06:02:30Z", None, 7000, 3),
    ("e7", None, "2026-03-02 06:02:31", 90, 3000, 2),
    ("e8", "1", "junk", 250, 9000, 1),
    ("e9", "3", "2026-03-02T06:03:00", 90, 3000, None),
]


def dims(spark):
    return Dimensions(spark.createDataFrame(FLEET, CARS), spark.createDataFrame(COLORS, CAR_COLORS),
                      spark.createDataFrame(MODELS, CAR_MODELS))


def test_left_joins_keep_unknown_null_and_orphan_rows(spark):
    d = dims(spark)
    readings = spark.createDataFrame(READINGS, READING)
    cars = join_cars(readings, d.cars)
    assert cars.count() == len(READINGS) + 2
    colors = {(r["event_id"], r["color_name"]) for r in join_colors(cars, d.colors).collect()}
    assert ("e3", "Silver") in colors and ("e3", "Matte Black") in colors and ("e4", None) in colors
    models = {(r["event_id"], r["brand_name"]) for r in join_models(cars, d.models).collect()}
    assert ("e5", None) in models and ("e6", None) in models and ("e7", None) in models


def test_enrich_matches_joining_lookups_in_turn(spark):
    d = dims(spark)
    readings = spark.createDataFrame(READINGS, READING)
    direct = enrich(readings, d).collect()
    stepwise = (join_models(join_colors(join_cars(readings, d.cars), d.colors), d.models)
                .select(*READING.fieldNames(), "driver_id", "brand_name", "model_name", "color_name",
                        F.round(F.col("speed") / 30).cast("int").alias("expected_gear")))
    assert Counter(map(tuple, direct)) == Counter(map(tuple, stepwise.collect()))


def _expected_summary(spark, d, readings):
    alerts = with_event_ts(detect_alerts(enrich(readings, d)))
    return Counter(map(tuple, summarise(alerts).collect()))


def test_summary_paths_agree_on_built_rows(spark):
    d = dims(spark)
    readings = spark.createDataFrame(READINGS, READING)
    want = _expected_summary(spark, d, readings)
    assert Counter(map(tuple, summarise_readings(readings, d).collect())) == want
    assert Counter(map(tuple, summarise_readings(readings, d, broadcast_rows=0).collect())) == want
    by_minute = {r[0].minute: r for r in want}
    # 06:00: e1 wrong gear on the Black car (90 km/h expects 3), e2 overspeed on the White car.
    assert by_minute[0][1:5] == (2, 1, 1, 0)
    # 06:01: e3 high rpm on the twice-listed car (Silver and Matte Black rows), e4 crawling: 3 rows.
    assert by_minute[1][1:5] == (3, 0, 0, 1)


def test_summary_paths_agree_on_landed_tables(spark, sf001):
    rows = common.readings(spark, sf001, keep=())
    d = common.dimensions(spark, sf001)
    fast = Counter(map(tuple, summarise_readings(rows, d).collect()))
    big_fleet = Counter(map(tuple, summarise_readings(rows, d, broadcast_rows=0).collect()))
    plain = Counter(map(tuple, summarise(with_event_ts(detect_alerts(enrich(rows, d)))).collect()))
    assert fast == big_fleet == plain


def test_ten_minute_windows_sum_minutes(spark, sf001):
    rows = common.readings(spark, sf001, keep=())
    d = common.dimensions(spark, sf001)
    minutes = summarise_readings(rows, d).groupBy(
        F.window("window_start", "10 minutes").start.alias("w")).agg(F.sum("num_of_rows").alias("n"))
    tens = summarise_readings(rows, d, duration="10 minutes").select(F.col("window_start").alias("w"),
                                                                    F.col("num_of_rows").alias("n"))
    assert Counter(map(tuple, minutes.collect())) == Counter(map(tuple, tens.collect()))


def test_partitioned_fleet_side_matches_broadcast(spark):
    from roadpulse.operators.enrich import fleet_side
    d = dims(spark)
    readings = spark.createDataFrame(READINGS, READING)
    prepared = fleet_side(d, broadcast_rows=0, partitions=4)
    assert Counter(map(tuple, enrich(readings, d, fleet=prepared).collect())) == \
        Counter(map(tuple, enrich(readings, d).collect()))


def test_alert_share_paths_agree(spark, sf001):
    from roadpulse.operators.summary import alert_share
    rows = common.readings(spark, sf001, keep=())
    d = common.dimensions(spark, sf001)
    assert Counter(map(tuple, alert_share(rows, d).collect())) == \
        Counter(map(tuple, alert_share(rows, d, broadcast_rows=0).collect()))
