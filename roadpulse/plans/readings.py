"""Jobs over the readings topic: decoding, enrichment, rules and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.codec import encode, is_json_object, payload_text
from roadpulse.functions.rules import expected_gear, high_rpm, overspeed, prose_rules, wrong_gear
from roadpulse.functions.times import iso_time, parse_event_time
from roadpulse.operators import alerts as alert_ops
from roadpulse.operators.enrich import join_cars, join_colors, join_models
from roadpulse.plans import common
from roadpulse.schemas import ENRICHED_FIELDS, READING_FIELDS
from roadpulse.session import new_run_folder, use_utc
from roadpulse.sources.tables import read_messages


def decoded_readings(spark: SparkSession, root: str) -> DataFrame:
    """Each landed message as partition, offset and the six typed reading fields."""
    return common.readings(spark, root).select(*common.ENVELOPE, *READING_FIELDS)


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not a JSON object: partition, offset, value_text."""
    text = payload_text("value")
    return (messages.select("partition", "offset", text.alias("value_text"))
            .filter(~is_json_object("value_text")))


def quarantined_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write the messages that are not JSON objects to a quarantine table and return it."""
    use_utc(spark)
    target = new_run_folder(spark, "quarantine")
    undecodable_messages(read_messages(spark, root)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def encoded_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each enriched reading as the compact JSON the stages publish."""
    return common.enriched(spark, root).select(*common.ENVELOPE, encode(ENRICHED_FIELDS).alias("json"))


def parsed_event_times(spark: SparkSession, root: str) -> DataFrame:
    """event_time text, its UTC timestamp (NULL if unparsable) and its six-digit ISO rendering."""
    ts = parse_event_time("event_time")
    return (common.readings(spark, root)
            .select(*common.ENVELOPE, "event_time", ts.alias("event_ts"))
            .withColumn("event_time_iso", iso_time("event_ts")))


def event_id_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose event_id is not car_id, a vertical bar, then event_time."""
    expected = F.concat(F.col("car_id"), F.lit("|"), F.col("event_time"))
    return (common.readings(spark, root)
            .filter(~F.col("event_id").eqNullSafe(expected))
            .select(*common.ENVELOPE, "event_id", "car_id", "event_time"))


def readings_with_cars(spark: SparkSession, root: str) -> DataFrame:
    """Readings left-joined to the fleet: partition, offset, car_id, driver_id, model_id, color_id."""
    dims = common.dimensions(spark, root)
    joined = join_cars(common.readings(spark, root).select(*common.ENVELOPE, "car_id"), dims.cars)
    return joined.select(*common.ENVELOPE, "car_id", "driver_id", "model_id", "color_id")


def readings_with_colors(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-matched readings left-joined to the colour lookup."""
    dims = common.dimensions(spark, root)
    return (join_colors(readings_with_cars(spark, root), dims.colors)
            .select(*common.ENVELOPE, "car_id", "color_id", "color_name"))


def readings_with_models(spark: SparkSession, root: str) -> DataFrame:
    """Fleet-matched readings left-joined to the model lookup."""
    dims = common.dimensions(spark, root)
    return (join_models(readings_with_cars(spark, root), dims.models)
            .select(*common.ENVELOPE, "car_id", "model_id", "brand_name", "model_name"))


def expected_gears(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's speed and the gear expected at that speed."""
    return common.readings(spark, root).select(*common.ENVELOPE, "speed", expected_gear("speed").alias("expected_gear"))


def enriched_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every decoded reading with driver, brand, model, colour and expected gear."""
    return common.enriched(spark, root).select(*common.enriched_columns())


def overspeed_results(spark: SparkSession, root: str) -> DataFrame:
    return alert_ops.rule_results(common.enriched(spark, root), overspeed())


def wrong_gear_results(spark: SparkSession, root: str) -> DataFrame:
    return alert_ops.rule_results(common.enriched(spark, root), wrong_gear())


def high_rpm_results(spark: SparkSession, root: str) -> DataFrame:
    return alert_ops.rule_results(common.enriched(spark, root), high_rpm())


def alerts(spark: SparkSession, root: str) -> DataFrame:
    """Enriched readings on which any of the three rules fires."""
    return common.alerts(spark, root).select(*common.enriched_columns())


def prose_rule_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Variant alerts: speed above 120 or wrong gear."""
    return common.alerts(spark, root, rules=prose_rules()).select(*common.enriched_columns())


def alert_feed(spark: SparkSession, root: str) -> DataFrame:
    return alert_ops.alert_feed(common.alerts(spark, root))


def alerts_by_rule(spark: SparkSession, root: str) -> DataFrame:
    return alert_ops.alerts_by_rule(rule_combinations(spark, root))


def rule_combinations(spark: SparkSession, root: str) -> DataFrame:
    return alert_ops.rule_combinations(common.readings(spark, root, keep=()), common.dimensions(spark, root))


# DuckDB statements of the jobs above, used to check them on an independent engine.
DECODED_READINGS_CHECK_SQL = ("WITH " + common.DECODED_READINGS_SQL +
                              "\nSELECT partition, \"offset\", event_id, car_id, event_time, speed, rpm, gear FROM readings")
MALFORMED_MESSAGES_CHECK_SQL = ("WITH " + common.DECODED_READINGS_SQL +
                                "\nSELECT partition, \"offset\", txt AS value_text FROM messages_json WHERE NOT is_obj")
PARSED_EVENT_TIMES_CHECK_SQL = ("WITH " + common.DECODED_READINGS_SQL + """
SELECT partition, "offset", event_time, event_ts, strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%f') AS event_time_iso
FROM timed_readings""")
EVENT_ID_MISMATCHES_CHECK_SQL = ("WITH " + common.DECODED_READINGS_SQL + """
SELECT partition, "offset", event_id, car_id, event_time FROM readings
WHERE event_id IS DISTINCT FROM (car_id || '|' || event_time)""")
READINGS_WITH_CARS_CHECK_SQL = ("WITH " + common.DECODED_READINGS_SQL + """
SELECT r.partition, r."offset", r.car_id, c.driver_id, CAST(c.model_id AS INTEGER) AS model_id,
       CAST(c.color_id AS INTEGER) AS color_id
FROM readings r LEFT JOIN cars c ON r.car_id = c.car_id""")
READINGS_WITH_COLORS_CHECK_SQL = ("WITH " + common.DECODED_READINGS_SQL + """
SELECT r.partition, r."offset", r.car_id, CAST(c.color_id AS INTEGER) AS color_id, k.color_name
FROM readings r LEFT JOIN cars c ON r.car_id = c.car_id
LEFT JOIN car_colors k ON CAST(c.color_id AS BIGINT) = CAST(k.color_id AS BIGINT)""")
READINGS_WITH_MODELS_CHECK_SQL = ("WITH " + common.DECODED_READINGS_SQL + """
SELECT r.partition, r."offset", r.car_id, CAST(c.model_id AS INTEGER) AS model_id,
       m.car_brand AS brand_name, m.car_model AS model_name
FROM readings r LEFT JOIN cars c ON r.car_id = c.car_id
LEFT JOIN car_models m ON CAST(c.model_id AS BIGINT) = CAST(m.model_id AS BIGINT)""")
EXPECTED_GEARS_CHECK_SQL = ("WITH " + common.DECODED_READINGS_SQL + """
SELECT partition, "offset", speed, CAST(round(speed / 30) AS INTEGER) AS expected_gear FROM readings""")
ENRICHED_COLUMNS_SQL = ("partition, \"offset\", event_id, car_id, event_time, speed, rpm, gear, driver_id, "
                        "brand_name, model_name, color_name, expected_gear")
ENRICHED_READINGS_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL +
                               f"\nSELECT {ENRICHED_COLUMNS_SQL} FROM enriched")
ALERTS_CHECK_SQL = "WITH " + common.ENRICHED_READINGS_SQL + f"\nSELECT {ENRICHED_COLUMNS_SQL} FROM alerts"
PROSE_RULE_ALERTS_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL +
                               f"\nSELECT {ENRICHED_COLUMNS_SQL} FROM enriched WHERE speed > 120 OR gear <> expected_gear")
ALERT_FEED_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL +
                        "\nSELECT event_time, car_id, brand_name, speed, gear, expected_gear, driver_id, rpm FROM alerts")
OVERSPEED_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL +
                       "\nSELECT partition, \"offset\", speed, rpm, gear, expected_gear, speed > 200 AS fires FROM enriched")
WRONG_GEAR_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL + "\nSELECT partition, \"offset\", speed, rpm, gear, "
                        "expected_gear, gear <> expected_gear AS fires FROM enriched")
HIGH_RPM_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL +
                      "\nSELECT partition, \"offset\", speed, rpm, gear, expected_gear, rpm > 6000 AS fires FROM enriched")
ALERTS_BY_RULE_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL + """,
counts AS (SELECT count(*) AS total, count(*) FILTER (WHERE speed > 200) AS overspeed,
                  count(*) FILTER (WHERE gear <> expected_gear) AS wrong_gear,
                  count(*) FILTER (WHERE rpm > 6000) AS high_rpm FROM alerts)
SELECT 'overspeed' AS rule, overspeed AS alerts, overspeed / nullif(total, 0) AS share FROM counts
UNION ALL SELECT 'wrong_gear', wrong_gear, wrong_gear / nullif(total, 0) FROM counts
UNION ALL SELECT 'high_rpm', high_rpm, high_rpm / nullif(total, 0) FROM counts""")
RULE_COMBINATIONS_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL + """
SELECT coalesce(speed > 200, false) AS overspeed, coalesce(gear <> expected_gear, false) AS wrong_gear,
       coalesce(rpm > 6000, false) AS high_rpm, count(*) AS alerts
FROM alerts GROUP BY ALL""")
ROUNDTRIP_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL + "\nSELECT event_id, car_id, event_time, speed, rpm, "
                       "gear, driver_id, brand_name, model_name, color_name, expected_gear FROM enriched")
ENCODED_ENRICHED_CHECK_SQL = ("WITH " + common.ENRICHED_READINGS_SQL + """
SELECT partition, "offset", json_merge_patch('{}', to_json({'event_id': event_id, 'car_id': car_id,
       'event_time': event_time, 'speed': speed, 'rpm': rpm, 'gear': gear, 'driver_id': driver_id,
       'brand_name': brand_name, 'model_name': model_name, 'color_name': color_name,
       'expected_gear': expected_gear}))::VARCHAR AS json
FROM enriched""")
PUBLISHED_ENRICHED_CHECK_SQL = ENCODED_ENRICHED_CHECK_SQL.replace("AS json\nFROM enriched", "AS value\nFROM enriched")
PUBLISHED_ALERTS_CHECK_SQL = ENCODED_ENRICHED_CHECK_SQL.replace("AS json\nFROM enriched", "AS value\nFROM alerts")
