"""Trips of each car, from its speed readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.functions.times import parse_event_time

# Longest pause between two readings of one trip.
TRIP_GAP_S = 300
# Readings of a car are put in order within slots of so many seconds, each in a task of its own.
SLOT_S = 3600


# Twice the distance in km/h times microseconds, as whole numbers, so that any order of summing gives the same kilometres.
KM = 2 * 3_600_000_000


def _distance(speed: Column, next_speed: Column, pause_us: Column) -> Column:
    return ((speed.cast("long") + next_speed) * pause_us).cast("decimal(20,0)")


def trips(readings: DataFrame, gap_s: int = TRIP_GAP_S) -> DataFrame:
    """One row per trip: a car's readings as long as each follows the one before by at most ``gap_s`` seconds.

    ``readings`` holds car_id, event_time and speed. Those without a car, a time
    or a speed of 0 or more are left out; of readings at the same time, the
    fastest counts. The distance assumes an even change of speed in between.

    Readings are joined to parts of trips within an hour first, so a car that
    sends very many is spread over its hours. Only the parts, which are at least
    ``gap_s`` apart or an hour long, are then put in order per car.
    """
    us = F.unix_micros
    valid = (readings.select("car_id", parse_event_time("event_time").alias("event_ts"), "speed")
             .where("car_id is not null and event_ts is not null and speed >= 0"))
    at = valid.groupBy("car_id", "event_ts").agg(F.max("speed").alias("speed"))
    slotted = at.withColumn("slot", F.floor(F.unix_seconds("event_ts") / SLOT_S))

    in_slot = Window.partitionBy("car_id", "slot").orderBy("event_ts")
    pause = us("event_ts") - us(F.lag("event_ts").over(in_slot))
    goes_on = F.coalesce(pause <= gap_s * 1_000_000, F.lit(False))
    stepped = (slotted.withColumn("way", F.when(goes_on, _distance(F.lag("speed").over(in_slot), F.col("speed"), pause)).otherwise(0))
               .withColumn("opens", (~goes_on).cast("int")).withColumn("part", F.sum("opens").over(in_slot)))
    parts = stepped.groupBy("car_id", "slot", "part").agg(
        F.min("event_ts").alias("started"), F.max("event_ts").alias("ended"), F.sum("way").alias("way"), F.max("speed").alias("top"),
        F.min_by("speed", "event_ts").alias("first_speed"), F.max_by("speed", "event_ts").alias("last_speed"))

    in_order = Window.partitionBy("car_id").orderBy("started")
    pause = us("started") - us(F.lag("ended").over(in_order))
    goes_on = F.coalesce(pause <= gap_s * 1_000_000, F.lit(False))
    link = F.when(goes_on, _distance(F.lag("last_speed").over(in_order), F.col("first_speed"), pause)).otherwise(0)
    linked = (parts.withColumn("way", F.col("way") + link).withColumn("opens", (~goes_on).cast("int"))
              .withColumn("trip", F.sum("opens").over(in_order)))
    return linked.groupBy("car_id", "trip").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), (F.sum("way").cast("double") / KM).alias("distance_km"),
        F.max("top").alias("maximum_speed")).drop("trip")
