"""Per-window alert summaries.

The summary of a window is the number of alerts, the alerts on each tracked
colour (exact, case-sensitive names) and independent maxima of speed, gear
and rpm. Every measure is algebraic, so Spark aggregates partially on the map
side and each task ships one row per window, however hot a window or a car.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.rules import any_rule, expected_gear
from roadpulse.functions.times import parse_event_time, window_start
from roadpulse.operators.enrich import car_attributes, enrich
from roadpulse.operators.fanout import weigh_by_fleet
from roadpulse.operators.sizing import FLEET_BROADCAST_ROWS
from roadpulse.sources.tables import Dimensions

# The colours the summary tracks, by exact name.
TRACKED_COLORS = ("Black", "White", "Silver")
WINDOW = "1 minute"
WATERMARK = "30 seconds"


def color_column(color: str) -> str:
    return "num_of_" + color.lower().replace(" ", "_")


def with_event_ts(df: DataFrame, text: str = "event_time", out: str = "event_ts") -> DataFrame:
    return df.withColumn(out, parse_event_time(text))


def summary_measures(colors: tuple[str, ...] = TRACKED_COLORS) -> list[Column]:
    return ([F.count(F.lit(1)).alias("num_of_rows")]
            + [F.count_if(F.col("color_name") == F.lit(c)).alias(color_column(c)) for c in colors]
            + [F.max("speed").alias("maximum_speed"), F.max("gear").alias("maximum_gear"),
               F.max("rpm").alias("maximum_rpm")])


def summarise(alerts: DataFrame, duration: str = WINDOW, colors: tuple[str, ...] = TRACKED_COLORS,
              time_col: str = "event_ts") -> DataFrame:
    """Summarise enriched alerts per epoch-aligned window of ``time_col``.

    Alerts with a NULL time fall in no window. A window without alerts has no
    row. Works on a watermarked stream as well as on a batch.
    """
    grouped = alerts.groupBy(F.window(time_col, duration).alias("__w")).agg(*summary_measures(colors))
    return grouped.select(F.col("__w.start").alias("window_start"),
                          *[c for c in grouped.columns if c != "__w"])


def car_color_profile(dims: Dimensions, colors: tuple[str, ...] = TRACKED_COLORS) -> DataFrame:
    """Per car id: its fleet rows and how many of them have each tracked colour."""
    attrs = car_attributes(dims)
    return attrs.groupBy(F.col("car_id").alias("__car_key")).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col("color_name") == F.lit(c)).alias(color_column(c)) for c in colors])


def summarise_readings(readings: DataFrame, dims: Dimensions, duration: str = WINDOW,
                       colors: tuple[str, ...] = TRACKED_COLORS, rules: dict[str, Column] | None = None,
                       broadcast_rows: int = FLEET_BROADCAST_ROWS) -> DataFrame:
    """Alert summary straight from decoded readings, for batch backfills.

    Same rows as ``summarise(detect_alerts(enrich(readings)))`` with parsed
    times. The rules need no fleet data, so alerts are filtered first. With a
    fleet under the broadcast bound, alerts meet a broadcast car table and are
    aggregated map-side. A larger fleet is not joined row by row: alerts are
    first reduced to one row per (window, car), which also collapses a hot
    sender, and that meets a one-row-per-car colour profile whose counts
    weigh each car's alerts by its fleet rows.
    """
    alerts = (readings.withColumn("expected_gear", expected_gear("speed"))
              .filter(any_rule(rules))
              .withColumn("window_start", window_start(parse_event_time("event_time"), duration))
              .filter(F.col("window_start").isNotNull()))
    if dims.within("cars", broadcast_rows):
        attrs = F.broadcast(car_attributes(dims).select(F.col("car_id").alias("__car_key"), "color_name"))
        enriched = alerts.join(attrs, F.col("car_id") == F.col("__car_key"), "left")
        return enriched.groupBy("window_start").agg(*summary_measures(colors))

    per_car = alerts.groupBy("window_start", "car_id").agg(
        F.count(F.lit(1)).alias("__n"), F.max("speed").alias("__speed"), F.max("gear").alias("__gear"),
        F.max("rpm").alias("__rpm"))
    profile = car_color_profile(dims, colors)
    joined = per_car.join(profile, F.col("car_id") == F.col("__car_key"), "left")
    weight = F.coalesce(F.col("__rows"), F.lit(1))
    return joined.groupBy("window_start").agg(
        F.sum(F.col("__n") * weight).alias("num_of_rows"),
        *[F.coalesce(F.sum(F.col("__n") * F.col(color_column(c))), F.lit(0)).cast("bigint").alias(color_column(c))
          for c in colors],
        F.max("__speed").alias("maximum_speed"), F.max("__gear").alias("maximum_gear"),
        F.max("__rpm").alias("maximum_rpm"))


def alert_share(readings: DataFrame, dims: Dimensions, duration: str = WINDOW,
                broadcast_rows: int = FLEET_BROADCAST_ROWS) -> DataFrame:
    """Per window: enriched readings, alerts and the share that alert (fleet fan-out counted).

    With a broadcastable fleet, readings meet the fleet map-side; otherwise
    they are first counted per (window, car) and weighed by the car's fleet rows.
    """
    rows = (readings.withColumn("window_start", window_start(parse_event_time("event_time"), duration))
            .filter(F.col("window_start").isNotNull()))
    if dims.within("cars", broadcast_rows):
        counts = enrich(rows, dims, broadcast_rows).groupBy("window_start").agg(
            F.count(F.lit(1)).alias("readings"), F.count_if(any_rule()).alias("alerts"))
    else:
        per_car = rows.withColumn("expected_gear", expected_gear("speed")).groupBy("window_start", "car_id").agg(
            F.count(F.lit(1)).alias("readings"), F.count_if(any_rule()).alias("alerts"))
        counts = (weigh_by_fleet(per_car, dims, ["readings", "alerts"], broadcast_rows).groupBy("window_start")
                  .agg(F.sum("readings").alias("readings"), F.sum("alerts").alias("alerts")))
    return counts.withColumn("alert_share", F.col("alerts") / F.col("readings"))
