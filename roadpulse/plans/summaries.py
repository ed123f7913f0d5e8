"""Aggregate jobs over readings and alerts: window summaries, rankings, lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.rules import any_rule, default_rules, expected_gear, fired
from roadpulse.functions.times import hour_start, parse_event_time, seconds_between, window_start
from roadpulse.operators.sizing import FLEET_BROADCAST_ROWS, broadcast_if, spread
from roadpulse.operators.fanout import weigh_by_fleet, with_fleet_attributes
from roadpulse.operators.summary import alert_share, summarise_readings
from roadpulse.plans import common
from roadpulse.schemas import MEASURES, READING
from roadpulse.functions.codec import decode_fields, payload_text
from roadpulse.sources.tables import read_messages

# Arrival lag past which a 30-second watermark may drop a reading, and "very late".
LATE_SECONDS = 30
VERY_LATE_SECONDS = 3600
# Rank accuracy of approximate quantiles (1 / accuracy of the rank).
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of approximate distinct counts.
DISTINCT_RSD = 0.01


def alert_summary(spark: SparkSession, root: str, duration: str = "1 minute") -> DataFrame:
    """Per UTC minute: alerts, alerts on Black, White and Silver cars, peak speed, gear and rpm."""
    rows = common.readings(spark, root, keep=())
    return summarise_readings(rows, common.dimensions(spark, root), duration=duration).select(
        "window_start", *MEASURES)


def alert_summary_10min(spark: SparkSession, root: str) -> DataFrame:
    """The alert summary over epoch-aligned ten-minute windows."""
    return alert_summary(spark, root, duration="10 minutes")


def window_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    return alert_summary(spark, root).select("window_start", "num_of_rows")


def window_color_counts(spark: SparkSession, root: str) -> DataFrame:
    return alert_summary(spark, root).select("window_start", "num_of_black", "num_of_white", "num_of_silver")


def window_maxima(spark: SparkSession, root: str) -> DataFrame:
    """Peak speed, gear and rpm per minute. Maxima ignore fleet fan-out, so no join is needed."""
    alerts = _timed_alerts(spark, root)
    return alerts.groupBy("window_start").agg(
        F.max("speed").alias("maximum_speed"), F.max("gear").alias("maximum_gear"),
        F.max("rpm").alias("maximum_rpm"))


def deduplicated_alert_summary(spark: SparkSession, root: str) -> DataFrame:
    """Alert summary counting each distinct payload once (at-least-once delivery undone).

    Copies decode alike, so alerts are picked first; rows that are equal in
    payload digest and fields are then counted once, by hash and partially
    where they are read.
    """
    alerts = (common.readings(spark, root, keep=("value",)).withColumn("expected_gear", expected_gear("speed"))
              .where(any_rule()).select(F.sha2("value", 256).alias("digest"), *READING.fieldNames()))
    rows = alerts.distinct().drop("digest")
    return summarise_readings(rows, common.dimensions(spark, root)).select("window_start", *MEASURES)


def _timed_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts (fleet-independent) with their minute; unparsable times dropped."""
    rows = common.readings(spark, root, keep=())
    return (rows.withColumn("expected_gear", expected_gear("speed")).filter(any_rule())
            .withColumn("window_start", window_start(parse_event_time("event_time")))
            .filter(F.col("window_start").isNotNull()))


def alert_share_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Per minute: enriched readings, alerts and the share that alert."""
    return alert_share(common.readings(spark, root, keep=()), common.dimensions(spark, root))


def distinct_alert_cars_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct alerting car ids per minute.

    Fleet fan-out only repeats a car id, so the fleet join is skipped. The
    distinct count first groups by (minute, car), collapsing a hot sender.
    """
    alerts = _timed_alerts(spark, root).filter(F.col("car_id").isNotNull())
    return alerts.groupBy("window_start").agg(F.count_distinct("car_id").alias("cars"))


def distinct_alert_cars_approx(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct alerting cars per minute (1% standard error)."""
    alerts = _timed_alerts(spark, root).filter(F.col("car_id").isNotNull())
    return alerts.groupBy("window_start").agg(
        F.approx_count_distinct("car_id", DISTINCT_RSD).cast("double").alias("cars_estimate"))


def _lags(spark: SparkSession, root: str) -> DataFrame:
    """Readings with parsable event time and their broker arrival lag in seconds."""
    rows = common.readings(spark, root, keep=("timestamp",))
    return (rows.withColumn("event_ts", parse_event_time("event_time"))
            .filter(F.col("event_ts").isNotNull())
            .withColumn("lag_s", seconds_between("timestamp", "event_ts")))


def arrival_lag_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per event hour: readings, late share past the watermark, mean and extreme lags."""
    return _lags(spark, root).groupBy(hour_start("event_ts").alias("event_hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("lag_s") > LATE_SECONDS).alias("late"),
        F.avg("lag_s").alias("mean_lag_s"),
        F.min("lag_s").alias("min_lag_s"),
        F.max("lag_s").alias("max_lag_s"))


def late_readings_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Per event minute: readings, those over 30 s late and those over an hour late."""
    return _lags(spark, root).groupBy(window_start("event_ts").alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("lag_s") > LATE_SECONDS).alias("late"),
        F.count_if(F.col("lag_s") > VERY_LATE_SECONDS).alias("very_late"))


def lag_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival lag per event hour."""
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    per_hour = _lags(spark, root).groupBy(hour_start("event_ts").alias("event_hour")).agg(q.alias("q"))
    return per_hour.select("event_hour", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"),
                           F.col("q")[2].alias("p99_s"))


def speed_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of reported speed per event hour."""
    rows = (common.readings(spark, root, keep=())
            .withColumn("event_ts", parse_event_time("event_time"))
            .filter(F.col("event_ts").isNotNull() & F.col("speed").isNotNull()))
    q = F.percentile_approx("speed", [0.5, 0.9], QUANTILE_ACCURACY)
    per_hour = rows.groupBy(hour_start("event_ts").alias("event_hour")).agg(q.alias("q"))
    return per_hour.select("event_hour", F.col("q")[0].cast("double").alias("p50_speed"),
                           F.col("q")[1].cast("double").alias("p90_speed"))


def top_reporting_cars(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k car ids with most readings and their share of all readings with a car id."""
    per_car = (common.readings(spark, root, keep=()).filter(F.col("car_id").isNotNull())
               .groupBy("car_id").agg(F.count(F.lit(1)).alias("readings")))
    total = per_car.agg(F.sum("readings"))
    top = common.top_k(per_car, k, [F.desc("readings"), F.asc("car_id")])
    return top.select("rank", "car_id", "readings", (F.col("readings") / total.scalar()).alias("share"))


def partition_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages, offset range, gaps, repeats and broker time range.

    Distinct offsets are counted exactly, as bits of one small bitmap per range of offsets.
    """
    ranges = read_messages(spark, root).groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("range")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("offset"))).alias("distinct"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    stats = ranges.groupBy("topic", "partition").agg(
        F.sum("messages").alias("messages"), F.min("min_offset").alias("min_offset"), F.max("max_offset").alias("max_offset"),
        F.sum("distinct").alias("__distinct"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return stats.select(
        "topic", "partition", "messages", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("__distinct")).alias("missing"),
        (F.col("messages") - F.col("__distinct")).alias("repeated"), "first_ts", "last_ts")


def gear_mismatch_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Readings per (reported gear, expected gear), flagging the pairs that alert."""
    rows = (common.readings(spark, root, keep=())
            .filter(F.col("gear").isNotNull() & F.col("speed").isNotNull())
            .withColumn("expected_gear", expected_gear("speed")))
    counts = rows.groupBy("gear", "expected_gear").agg(F.count(F.lit(1)).alias("readings"))
    return counts.withColumn("mismatch", F.col("gear") != F.col("expected_gear"))


def decode_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row profile of the landed topic's data quality.

    Readings are counted per car id before these meet the fleet, and repeated
    payloads are found by digest.
    """
    messages = read_messages(spark, root).select("value")
    reading = decode_fields(payload_text("value"), READING)
    rows = spread(messages).select(F.inline(F.array(F.struct(reading.alias("reading")))))
    field, names = "reading.{}".format, READING.fieldNames()
    per_car = rows.groupBy(F.col("reading.car_id").alias("car_id")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reading").isNull()).alias("not_object"),
        *[F.count_if(F.col(field(f)).isNull()).alias(f"null_{f}") for f in names],
        F.count_if(F.col(field("event_time")).isNotNull() & parse_event_time(field("event_time")).isNull()).alias("bad_event_time"))
    dims = common.dimensions(spark, root)
    known = broadcast_if(dims.cars.select(F.col("car_id").alias("__car_key")).distinct(),
                         dims.within("cars", FLEET_BROADCAST_ROWS)).withColumn("__known", F.lit(True))
    unknown = F.col("car_id").isNotNull() & F.col("__known").isNull()
    counts = [c for c in per_car.columns if c != "car_id"]

    def total(count):
        return F.coalesce(F.sum(count), F.lit(0)).cast("bigint")

    payloads = messages.where("length(value) > 0").groupBy(F.sha2("value", 256)).agg((F.count(F.lit(1)) - 1).alias("more"))
    return (per_car.join(known, F.col("car_id") == F.col("__car_key"), "left")
            .agg(*[total(c).alias(c) for c in counts], total(F.when(unknown, F.col("messages"))).alias("unknown_car"))
            .withColumn("repeated", payloads.agg(total("more")).scalar()))


def _rule_readings(spark: SparkSession, root: str) -> DataFrame:
    """Decoded readings with the expected gear the rules compare against."""
    return common.readings(spark, root, keep=()).withColumn("expected_gear", expected_gear("speed"))


def car_alert_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per car id: readings, alerts, alerts by rule and peak speed, counted over enriched rows.

    Readings are counted per car id first, then weighed by the car's fleet rows.
    """
    rules = default_rules()
    counts = ["readings", "alerts", *rules]
    per_car = _rule_readings(spark, root).filter(F.col("car_id").isNotNull()).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(any_rule(rules)).alias("alerts"),
        *[F.count_if(fired(rule)).alias(name) for name, rule in rules.items()],
        F.max("speed").alias("max_speed"))
    return weigh_by_fleet(per_car, common.dimensions(spark, root), counts).select("car_id", *counts, "max_speed")


def driver_alert_ranking(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k drivers with most alerts, with how many of their cars raised them.

    Alerts are counted per car id, then credited to every driver listed for that car.
    """
    per_car = _rule_readings(spark, root).filter(any_rule()).groupBy("car_id").agg(F.count(F.lit(1)).alias("__alerts"))
    rows = with_fleet_attributes(per_car, common.dimensions(spark, root)).filter(F.col("driver_id").isNotNull())
    per_driver = rows.groupBy("driver_id").agg(F.sum("__alerts").alias("alerts"),
                                               F.count_distinct("car_id").alias("cars"))
    return common.top_k(per_driver, k, [F.desc("alerts"), F.asc("driver_id")]).select(
        "rank", "driver_id", "alerts", "cars")


def brand_model_alert_rates(spark: SparkSession, root: str) -> DataFrame:
    """Readings, alerts and alert share per (brand, model); NULL names form their own group."""
    per_car = _rule_readings(spark, root).groupBy("car_id").agg(F.count(F.lit(1)).alias("__readings"),
                                                              F.count_if(any_rule()).alias("__alerts"))
    rows = with_fleet_attributes(per_car, common.dimensions(spark, root))
    counts = rows.groupBy("brand_name", "model_name").agg(F.sum("__readings").alias("readings"),
                                                          F.sum("__alerts").alias("alerts"))
    return counts.withColumn("alert_share", F.col("alerts") / F.col("readings"))


def color_alert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per exact colour name; NULL colours form one group."""
    per_car = _rule_readings(spark, root).filter(any_rule()).groupBy("car_id").agg(F.count(F.lit(1)).alias("__alerts"))
    rows = with_fleet_attributes(per_car, common.dimensions(spark, root))
    return rows.groupBy("color_name").agg(F.sum("__alerts").alias("alerts"))


def unknown_car_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings per car id that has no row in the fleet table.

    Readings are counted per car id before the anti-join, so the join sees one row per car.
    """
    dims = common.dimensions(spark, root)
    known = broadcast_if(dims.cars.select(F.col("car_id").alias("__car_key")), dims.within("cars", FLEET_BROADCAST_ROWS))
    per_car = (common.readings(spark, root, keep=()).filter(F.col("car_id").isNotNull())
               .groupBy("car_id").agg(F.count(F.lit(1)).alias("readings")))
    return per_car.join(known, F.col("car_id") == F.col("__car_key"), "left_anti")


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Payloads landed more than once: copies and the broker time range of the copies.

    Repeats are found by digest; only their payloads are fetched.
    """
    messages = read_messages(spark, root).where("length(value) > 0").withColumn("digest", F.sha2("value", 256))
    repeated = messages.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp")).where("copies > 1")
    payloads = (messages.select("digest", "value").join(repeated.select("digest"), "digest", "left_semi")
                .groupBy("digest").agg(F.any_value("value").alias("value")))
    return payloads.join(repeated, "digest").select(payload_text("value").alias("value_text"), "copies",
                                                    "first_timestamp", "last_timestamp")


# DuckDB statements of the jobs above, used to check them on an independent engine.
def _summary_check_sql(minutes: int, source: str = "alerts") -> str:
    return f"""
SELECT time_bucket(INTERVAL '{minutes} minutes', event_ts) AS window_start, count(*) AS num_of_rows,
       count(*) FILTER (WHERE color_name = 'Black') AS num_of_black,
       count(*) FILTER (WHERE color_name = 'White') AS num_of_white,
       count(*) FILTER (WHERE color_name = 'Silver') AS num_of_silver,
       max(speed) AS maximum_speed, max(gear) AS maximum_gear, max(rpm) AS maximum_rpm
FROM {source} WHERE event_ts IS NOT NULL GROUP BY 1"""


ALERT_SUMMARY_CHECK_SQL = "WITH " + common.ENRICHED_READINGS_SQL + _summary_check_sql(1)
ALERT_SUMMARY_10MIN_CHECK_SQL = "WITH " + common.ENRICHED_READINGS_SQL + _summary_check_sql(10)
WINDOW_ALERT_COUNTS_CHECK_SQL = f"SELECT window_start, num_of_rows FROM ({ALERT_SUMMARY_CHECK_SQL})"
WINDOW_COLOR_COUNTS_CHECK_SQL = (f"SELECT window_start, num_of_black, num_of_white, num_of_silver "
                                 f"FROM ({ALERT_SUMMARY_CHECK_SQL})")
WINDOW_MAXIMA_CHECK_SQL = (f"SELECT window_start, maximum_speed, maximum_gear, maximum_rpm "
                           f"FROM ({ALERT_SUMMARY_CHECK_SQL})")
DEDUPLICATED_ALERT_SUMMARY_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL.replace(
    "FROM sensor_messages)",
    "FROM (SELECT * FROM sensor_messages WHERE value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY value) = 1))")
    + _summary_check_sql(1))
ALERT_SHARE_PER_WINDOW_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL + """
SELECT time_bucket(INTERVAL '1 minute', event_ts) AS window_start, count(*) AS readings,
       count(*) FILTER (WHERE speed > 200 OR gear <> expected_gear OR rpm > 6000) AS alerts,
       count(*) FILTER (WHERE speed > 200 OR gear <> expected_gear OR rpm > 6000) / count(*) AS alert_share
FROM enriched WHERE event_ts IS NOT NULL GROUP BY 1""")
DISTINCT_ALERT_CARS_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL + """
SELECT time_bucket(INTERVAL '1 minute', event_ts) AS window_start, count(DISTINCT car_id) AS cars
FROM alerts WHERE event_ts IS NOT NULL AND car_id IS NOT NULL GROUP BY 1""")
_LAGS_SQL = "WITH " + common.DECODED_READINGS_SQL + """,
lags AS (SELECT *, (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 AS lag_s FROM timed_readings
         WHERE event_ts IS NOT NULL)"""
ARRIVAL_LAG_BY_HOUR_CHECK_SQL = _LAGS_SQL + """
SELECT date_trunc('hour', event_ts) AS event_hour, count(*) AS readings, count(*) FILTER (WHERE lag_s > 30) AS late,
       avg(lag_s) AS mean_lag_s, min(lag_s) AS min_lag_s, max(lag_s) AS max_lag_s FROM lags GROUP BY 1"""
LATE_READINGS_PER_WINDOW_CHECK_SQL = _LAGS_SQL + """
SELECT date_trunc('minute', event_ts) AS window_start, count(*) AS readings,
       count(*) FILTER (WHERE lag_s > 30) AS late, count(*) FILTER (WHERE lag_s > 3600) AS very_late
FROM lags GROUP BY 1"""
TOP_REPORTING_CARS_CHECK_SQL = "WITH " + common.DECODED_READINGS_SQL + """,
per_car AS (SELECT car_id, count(*) AS readings FROM readings WHERE car_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, car_id) AS INTEGER) AS rank, car_id, readings,
       readings / (SELECT sum(readings) FROM per_car) AS share
FROM per_car ORDER BY readings DESC, car_id LIMIT 10"""
PARTITION_OFFSET_AUDIT_CHECK_SQL = """
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated,
       min("timestamp")::TIMESTAMP AS first_ts, max("timestamp")::TIMESTAMP AS last_ts
FROM sensor_messages GROUP BY 1, 2"""
GEAR_MISMATCH_MATRIX_CHECK_SQL = "WITH " + common.DECODED_READINGS_SQL + """
SELECT gear, CAST(round(speed / 30) AS INTEGER) AS expected_gear, count(*) AS readings,
       gear <> CAST(round(speed / 30) AS INTEGER) AS mismatch
FROM readings WHERE gear IS NOT NULL AND speed IS NOT NULL GROUP BY 1, 2"""
DECODE_QUALITY_PROFILE_CHECK_SQL = "WITH " + common.DECODED_READINGS_SQL + """,
joined AS (SELECT *, car_id IN (SELECT car_id FROM cars) AS known FROM timed_readings)
SELECT count(*) AS messages, count(*) FILTER (WHERE NOT is_obj) AS not_object,
       count(*) FILTER (WHERE event_id IS NULL) AS null_event_id, count(*) FILTER (WHERE car_id IS NULL) AS null_car_id,
       count(*) FILTER (WHERE event_time IS NULL) AS null_event_time, count(*) FILTER (WHERE speed IS NULL) AS null_speed,
       count(*) FILTER (WHERE rpm IS NULL) AS null_rpm, count(*) FILTER (WHERE gear IS NULL) AS null_gear,
       count(*) FILTER (WHERE event_time IS NOT NULL AND event_ts IS NULL) AS bad_event_time,
       count(*) FILTER (WHERE car_id IS NOT NULL AND NOT known) AS unknown_car,
       count(*) FILTER (WHERE octet_length(value) > 0)
         - count(DISTINCT value) FILTER (WHERE octet_length(value) > 0) AS repeated
FROM joined"""
CAR_ALERT_PROFILE_CHECK_SQL = "WITH " + common.ENRICHED_READINGS_SQL + """
SELECT car_id, count(*) AS readings,
       count(*) FILTER (WHERE speed > 200 OR gear <> expected_gear OR rpm > 6000) AS alerts,
       count(*) FILTER (WHERE speed > 200) AS overspeed, count(*) FILTER (WHERE gear <> expected_gear) AS wrong_gear,
       count(*) FILTER (WHERE rpm > 6000) AS high_rpm, max(speed) AS max_speed
FROM enriched WHERE car_id IS NOT NULL GROUP BY 1"""
DRIVER_ALERT_RANKING_CHECK_SQL = "WITH " + common.ENRICHED_READINGS_SQL + """,
per_driver AS (SELECT driver_id, count(*) AS alerts, count(DISTINCT car_id) AS cars
               FROM alerts WHERE driver_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY alerts DESC, driver_id) AS INTEGER) AS rank, driver_id, alerts, cars
FROM per_driver ORDER BY alerts DESC, driver_id LIMIT 20"""
BRAND_MODEL_ALERT_RATES_CHECK_SQL = "WITH " + common.ENRICHED_READINGS_SQL + """
SELECT brand_name, model_name, count(*) AS readings,
       count(*) FILTER (WHERE speed > 200 OR gear <> expected_gear OR rpm > 6000) AS alerts,
       count(*) FILTER (WHERE speed > 200 OR gear <> expected_gear OR rpm > 6000) / count(*) AS alert_share
FROM enriched GROUP BY 1, 2"""
COLOR_ALERT_COUNTS_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL +
                                "\nSELECT color_name, count(*) AS alerts FROM alerts GROUP BY 1")
UNKNOWN_CAR_READINGS_CHECK_SQL = "WITH " + common.DECODED_READINGS_SQL + """
SELECT car_id, count(*) AS readings FROM readings
WHERE car_id IS NOT NULL AND car_id NOT IN (SELECT car_id FROM cars) GROUP BY 1"""
DUPLICATE_DELIVERIES_CHECK_SQL = "WITH " + common.DECODED_READINGS_SQL + """
SELECT any_value(txt) AS value_text, count(*) AS copies, min(broker_ts) AS first_timestamp,
       max(broker_ts) AS last_timestamp
FROM messages_text WHERE octet_length(value) > 0 GROUP BY value HAVING count(*) > 1"""


def hourly_alert_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC event hour: enriched readings, alerts, alert share and distinct reporting cars."""
    per_car = (_rule_readings(spark, root).withColumn("event_hour", hour_start(parse_event_time("event_time")))
               .filter(F.col("event_hour").isNotNull())
               .groupBy("event_hour", "car_id").agg(F.count(F.lit(1)).alias("readings"),
                                                    F.count_if(any_rule()).alias("alerts")))
    weighed = weigh_by_fleet(per_car, common.dimensions(spark, root), ["readings", "alerts"])
    hourly = weighed.groupBy("event_hour").agg(F.sum("readings").alias("readings"), F.sum("alerts").alias("alerts"),
                                               F.count("car_id").alias("cars"))
    return hourly.withColumn("alert_share", F.col("alerts") / F.col("readings")).select(
        "event_hour", "readings", "alerts", "alert_share", "cars")


def silent_cars(spark: SparkSession, root: str) -> DataFrame:
    """Fleet rows whose car id sent no reading at all, to find vehicles that stopped reporting."""
    reporting = (common.readings(spark, root, keep=()).filter(F.col("car_id").isNotNull())
                 .select(F.col("car_id").alias("__car_key")).distinct())
    cars = common.dimensions(spark, root).cars.select("car_id", "driver_id", F.col("model_id").cast("int"),
                                                      F.col("color_id").cast("int"))
    return cars.join(reporting, F.col("car_id") == F.col("__car_key"), "left_anti")


def driver_fleet_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per driver: cars listed, readings and alerts over all of them (enriched rows, fan-out included)."""
    per_car = _rule_readings(spark, root).filter(F.col("car_id").isNotNull()).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("__readings"), F.count_if(any_rule()).alias("__alerts"))
    cars = common.dimensions(spark, root).cars.select("car_id", "driver_id")
    fleet = cars.groupBy("driver_id").agg(F.count_distinct("car_id").alias("cars"))
    usage = (cars.join(per_car.withColumnRenamed("car_id", "__car_key"), F.col("car_id") == F.col("__car_key"))
             .groupBy("driver_id").agg(F.sum("__readings").alias("readings"), F.sum("__alerts").alias("alerts")))
    return (fleet.join(usage, "driver_id", "left")
            .select("driver_id", "cars", F.coalesce("readings", F.lit(0)).alias("readings"),
                    F.coalesce("alerts", F.lit(0)).alias("alerts")))


HOURLY_ALERT_RATES_CHECK_SQL = "WITH " + common.ENRICHED_READINGS_SQL + """
SELECT date_trunc('hour', event_ts) AS event_hour, count(*) AS readings,
       count(*) FILTER (WHERE speed > 200 OR gear <> expected_gear OR rpm > 6000) AS alerts,
       count(*) FILTER (WHERE speed > 200 OR gear <> expected_gear OR rpm > 6000) / count(*) AS alert_share,
       count(DISTINCT car_id) AS cars
FROM enriched WHERE event_ts IS NOT NULL GROUP BY 1"""
SILENT_CARS_CHECK_SQL = "WITH " + common.DECODED_READINGS_SQL + """
SELECT car_id, driver_id, CAST(model_id AS INTEGER) AS model_id, CAST(color_id AS INTEGER) AS color_id FROM cars
WHERE car_id NOT IN (SELECT car_id FROM readings WHERE car_id IS NOT NULL)"""
DRIVER_FLEET_PROFILE_CHECK_SQL = "WITH " + common.ENRICHED_READINGS_SQL + """,
fleet AS (SELECT driver_id, count(DISTINCT car_id) AS cars FROM cars GROUP BY 1),
usage AS (SELECT driver_id, count(*) AS readings,
                 count(*) FILTER (WHERE speed > 200 OR gear <> expected_gear OR rpm > 6000) AS alerts
          FROM enriched WHERE driver_id IS NOT NULL GROUP BY 1)
SELECT f.driver_id, f.cars, coalesce(u.readings, 0) AS readings, coalesce(u.alerts, 0) AS alerts
FROM fleet f LEFT JOIN usage u USING (driver_id)"""
