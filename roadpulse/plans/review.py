"""Reports for operators: alerts joined into incidents, and the alerts that other limits would raise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.rules import any_rule, default_rules, expected_gear, fired, wrong_gear
from roadpulse.functions.times import parse_event_time
from roadpulse.operators.fanout import weigh_by_fleet
from roadpulse.operators.trips import trips
from roadpulse.plans import common
from roadpulse.sources.tables import Dimensions

# Longest pause between two alerts of one incident.
INCIDENT_GAP_S = 300
SPEED_LIMITS = range(100, 251, 10)
RPM_LIMITS = range(5000, 9001, 500)


def incidents(readings: DataFrame, gap_s: int = INCIDENT_GAP_S) -> DataFrame:
    """Each car's alerts joined into incidents: an alert at most ``gap_s`` seconds after the one before belongs to it.

    Alerts of one car within one slot of ``gap_s`` seconds always belong
    together, so they are first reduced to a row per slot where they are read.
    Only these rows are ordered per car, however many alerts a car sends.
    """
    rules = default_rules()
    alerts = (readings.withColumn("expected_gear", expected_gear("speed")).where(any_rule(rules))
              .withColumn("event_ts", parse_event_time("event_time"))
              .where("car_id is not null and event_ts is not null"))
    slot = F.floor(F.unix_seconds("event_ts") / gap_s)
    slots = alerts.groupBy("car_id", slot.alias("slot")).agg(
        F.min("event_ts").alias("started"), F.max("event_ts").alias("ended"), F.count(F.lit(1)).alias("alerts"),
        *[F.count_if(fired(rule)).alias(name) for name, rule in rules.items()],
        F.max("speed").alias("maximum_speed"), F.max("rpm").alias("maximum_rpm"))
    in_order = Window.partitionBy("car_id").orderBy("slot")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    numbered = (slots.withColumn("opens", F.coalesce(pause > gap_s * 1_000_000, F.lit(True)).cast("int"))
                .withColumn("incident", F.sum("opens").over(in_order)))
    return numbered.groupBy("car_id", "incident").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"),
        *[F.sum(c).alias(c) for c in ("alerts", *rules)],
        F.max("maximum_speed").alias("maximum_speed"), F.max("maximum_rpm").alias("maximum_rpm")).drop("incident")


def alert_incidents(spark: SparkSession, root: str) -> DataFrame:
    """One row per incident of each car in the landed topic."""
    return incidents(common.readings(spark, root, keep=()))


def car_trips(spark: SparkSession, root: str) -> DataFrame:
    """The driving log: every car's trips with start, end, distance and top speed."""
    return trips(common.readings(spark, root, keep=()))


def alerts_by_limits(readings: DataFrame, dims: Dimensions, speed_limits: Sequence[int] = SPEED_LIMITS,
                     rpm_limits: Sequence[int] = RPM_LIMITS) -> DataFrame:
    """Alerts that each pair of limits would raise, and those of them that a limit raises by itself.

    A reading matters only by how many speed and rpm limits it exceeds and
    whether its gear is wrong. Readings are counted by these three where they
    are read; the pairs of limits meet a few hundred counts, not the readings.
    """
    def exceeded(name: str, limits: Sequence[int]):
        return F.size(F.filter(F.array(*map(F.lit, sorted(limits))), lambda limit: limit < F.coalesce(name, limit)))

    def by_rank(limits: Sequence[int]):
        return F.explode(F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(v).alias("limit"))
                                   for i, v in enumerate(sorted(limits))]))

    kinds = ["speeds", "rpms", "wrong_gear"]
    per_car = (readings.withColumn("expected_gear", expected_gear("speed"))
               .select("car_id", exceeded("speed", speed_limits).alias("speeds"), exceeded("rpm", rpm_limits).alias("rpms"),
                       fired(wrong_gear()).alias("wrong_gear"))
               .groupBy("car_id", *kinds).agg(F.count(F.lit(1)).alias("readings")))
    counts = weigh_by_fleet(per_car, dims, ["readings"]).groupBy(*kinds).agg(F.sum("readings").alias("readings"))
    # A count of zero, so that every pair has a row even without readings.
    none = readings.sparkSession.range(1).selectExpr("0 speeds", "0 rpms", "false wrong_gear", "0L readings")
    pairs = counts.select(*kinds, "readings").union(none).withColumn("s", by_rank(speed_limits)).withColumn("r", by_rank(rpm_limits))
    limit_alert = (F.col("speeds") > F.col("s.rank")) | (F.col("rpms") > F.col("r.rank"))

    def total(condition):
        return F.sum(F.when(condition, F.col("readings")).otherwise(0))

    return pairs.groupBy(F.col("s.limit").alias("speed_limit"), F.col("r.limit").alias("rpm_limit")).agg(
        total(limit_alert | F.col("wrong_gear")).alias("alerts"), total(limit_alert).alias("limit_alerts"),
        F.try_divide(total(limit_alert | F.col("wrong_gear")), F.sum("readings")).alias("alert_share"))


def alert_limit_review(spark: SparkSession, root: str) -> DataFrame:
    """What speed limits from 100 to 250 and rpm limits from 5000 to 9000 would raise on the landed topic."""
    return alerts_by_limits(common.readings(spark, root, keep=()), common.dimensions(spark, root))


# DuckDB statements of the jobs above, used to check them on an independent engine.
ALERT_INCIDENTS_CHECK_SQL = "WITH " + common.DECODED_READINGS_SQL + f""",
fired AS (SELECT *, speed > 200 AS fast, gear <> CAST(round(speed / 30) AS INTEGER) AS geared, rpm > 6000 AS revved
          FROM timed_readings WHERE car_id IS NOT NULL AND event_ts IS NOT NULL),
opened AS (SELECT *, coalesce(epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) > {INCIDENT_GAP_S}000000, true) AS opens
           FROM fired WHERE fast OR geared OR revved WINDOW w AS (PARTITION BY car_id ORDER BY event_ts)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY car_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS n FROM opened)
SELECT car_id, min(event_ts) AS started, max(event_ts) AS ended, count(*) AS alerts, count(*) FILTER (WHERE fast) AS overspeed,
       count(*) FILTER (WHERE geared) AS wrong_gear, count(*) FILTER (WHERE revved) AS high_rpm,
       max(speed) AS maximum_speed, max(rpm) AS maximum_rpm
FROM numbered GROUP BY car_id, n"""
ALERT_LIMIT_REVIEW_CHECK_SQL = "WITH " + common.ENRICHED_READINGS_SQL + """,
limits AS (SELECT s::INT AS speed_limit, r::INT AS rpm_limit FROM range(100, 251, 10) a(s), range(5000, 9001, 500) b(r))
SELECT speed_limit, rpm_limit, count(*) FILTER (WHERE speed > speed_limit OR gear <> expected_gear OR rpm > rpm_limit) AS alerts,
       count(*) FILTER (WHERE speed > speed_limit OR rpm > rpm_limit) AS limit_alerts,
       count(*) FILTER (WHERE speed > speed_limit OR gear <> expected_gear OR rpm > rpm_limit) / count(*) AS alert_share
FROM limits, enriched GROUP BY ALL"""
CAR_TRIPS_CHECK_SQL = "WITH " + common.DECODED_READINGS_SQL + """,
moments AS (SELECT car_id, event_ts, max(speed) AS speed FROM timed_readings
       WHERE car_id IS NOT NULL AND event_ts IS NOT NULL AND speed >= 0 GROUP BY ALL),
steps AS (SELECT *, epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) AS pause, lag(speed) OVER w AS before
          FROM moments WINDOW w AS (PARTITION BY car_id ORDER BY event_ts)),
numbered AS (SELECT *, coalesce(pause <= 300000000, false) AS goes_on,
                    sum(CASE WHEN pause <= 300000000 THEN 0 ELSE 1 END) OVER (PARTITION BY car_id ORDER BY event_ts) AS trip FROM steps)
SELECT car_id, min(event_ts) AS started, max(event_ts) AS ended,
       CAST(sum(CASE WHEN goes_on THEN (before + speed) * pause ELSE 0 END) AS DOUBLE) / 7200000000 AS distance_km, max(speed) AS maximum_speed
FROM numbered GROUP BY car_id, trip"""
