"""Inputs shared by the jobs: decoded readings, enriched readings, alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from roadpulse.functions.codec import decode
from roadpulse.operators.alerts import detect_alerts
from roadpulse.operators.enrich import enrich
from roadpulse.operators.sizing import spread
from roadpulse.schemas import ENRICHED_FIELDS, READING
from roadpulse.session import use_utc
from roadpulse.sources.tables import Dimensions, read_dimensions, read_messages

ENVELOPE = ("partition", "offset")


def readings(spark: SparkSession, root: str, keep: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """Every landed message decoded to the six reading fields, after ``keep``."""
    use_utc(spark)
    messages = read_messages(spark, root).select("value", *keep)
    return decode(spread(messages), READING, keep=keep)


def dimensions(spark: SparkSession, root: str) -> Dimensions:
    use_utc(spark)
    return read_dimensions(spark, root)


def enriched(spark: SparkSession, root: str, keep: tuple[str, ...] = ENVELOPE) -> DataFrame:
    """Decoded readings with driver, brand, model, colour and expected gear."""
    return enrich(readings(spark, root, keep), dimensions(spark, root))


def alerts(spark: SparkSession, root: str, rules: dict[str, Column] | None = None,
           keep: tuple[str, ...] = ENVELOPE) -> DataFrame:
    return detect_alerts(enriched(spark, root, keep), rules)


def enriched_columns(keep: tuple[str, ...] = ENVELOPE) -> list[str]:
    return [*keep, *ENRICHED_FIELDS]


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` with a 1-based rank.

    ``limit`` after ``orderBy`` runs as a distributed top-k (each task keeps
    ``k`` rows); the rank is then numbered over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


# DuckDB statement of the decoded readings, for checking the jobs against an
# independent engine. Payload bytes that are not UTF-8 are replaced by U+FFFD;
# only JSON objects decode; a STRING field takes a JSON string or the text of
# a JSON number; an INT field takes only a JSON integer in range.
def _sql_string_field(name: str) -> str:
    return (f"CASE WHEN is_obj THEN CASE json_type(txt, '$.{name}') "
            f"WHEN 'VARCHAR' THEN json_extract_string(txt, '$.{name}') "
            f"WHEN 'BIGINT' THEN json_extract(txt, '$.{name}')::VARCHAR "
            f"WHEN 'UBIGINT' THEN json_extract(txt, '$.{name}')::VARCHAR END END AS {name}")


def _sql_int_field(name: str) -> str:
    return (f"CASE WHEN is_obj AND json_type(txt, '$.{name}') IN ('BIGINT', 'UBIGINT') "
            f"THEN try_cast(json_extract(txt, '$.{name}')::VARCHAR AS INTEGER) END AS {name}")


DECODED_READINGS_SQL = f"""
messages_text AS (
  SELECT partition, "offset", "timestamp"::TIMESTAMP AS broker_ts, value,
         coalesce(try(decode(value)), replace(replace(replace(
           regexp_replace(value::VARCHAR, '\\\\x[89A-F][0-9A-F]', chr(65533), 'g'),
           '\\x22', '"'), '\\x27', ''''), '\\x5C', '\\')) AS txt
  FROM sensor_messages),
messages_json AS (
  SELECT *, coalesce(try(json_valid(txt) AND json_type(txt) = 'OBJECT'), false) AS is_obj FROM messages_text),
readings AS (
  SELECT partition, "offset", broker_ts, value, txt, is_obj,
         {_sql_string_field('event_id')}, {_sql_string_field('car_id')}, {_sql_string_field('event_time')},
         {_sql_int_field('speed')}, {_sql_int_field('rpm')}, {_sql_int_field('gear')}
  FROM messages_json),
timed_readings AS (
  SELECT *, CASE WHEN regexp_full_match(event_time,
                 '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?')
            THEN (try_cast(event_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS event_ts
  FROM readings)"""

ENRICHED_READINGS_SQL = DECODED_READINGS_SQL + """,
enriched AS (
  SELECT r.partition, r."offset", r.broker_ts, r.event_ts, r.event_id, r.car_id, r.event_time, r.speed, r.rpm, r.gear,
         c.driver_id, m.car_brand AS brand_name, m.car_model AS model_name, k.color_name,
         CAST(round(r.speed / 30) AS INTEGER) AS expected_gear
  FROM timed_readings r
  LEFT JOIN cars c ON r.car_id = c.car_id
  LEFT JOIN car_colors k ON CAST(c.color_id AS BIGINT) = CAST(k.color_id AS BIGINT)
  LEFT JOIN car_models m ON CAST(c.model_id AS BIGINT) = CAST(m.model_id AS BIGINT)),
alerts AS (
  SELECT * FROM enriched WHERE speed > 200 OR gear <> expected_gear OR rpm > 6000)"""
