"""Distributed test fleets and telemetry load.

Every value is a function of the row's key, the column and a seed (hashed in
the JVM with ``xxhash64``), so generated data does not depend on partitioning
or executor count, and a run can be reproduced exactly. Nothing is collected:
a fleet is ``spark.range(n)`` and a load of ``ticks`` readings per car is
``spark.range(ticks * cars)``, each row deriving its own car and tick.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.codec import encode
from roadpulse.functions.times import ISO_MICROS
from roadpulse.schemas import READING_FIELDS

# Ranges of the standard test load, inclusive: speed km/h, rpm, gear; a fleet of 20 cars,
# 7 models and 7 colours; 7-digit car ids and 9-digit driver ids.
SPEED_RANGE = (0, 200)
RPM_RANGE = (0, 8000)
GEAR_RANGE = (1, 7)
FLEET_SIZE = 20
MODEL_COUNT = 7
COLOR_COUNT = 7
CAR_ID_DIGITS = 7
DRIVER_ID_DIGITS = 9
# Multiplier of the id permutation; a prime that divides no 9 * 10^k, so ids never repeat.
ID_MULTIPLIER = 7919


def uniform_int(key: Column, lo: int, hi: int, seed: int, name: str) -> Column:
    """Integer uniform on [lo, hi], fixed by the row key, the column name and the seed."""
    h = F.xxhash64(key, F.lit(name), F.lit(seed))
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")


def digit_id(index: Column, digits: int, seed: int) -> Column:
    """A distinct ``digits``-digit decimal id (no leading zero) for each index below 9 * 10^(digits-1)."""
    low, span = 10 ** (digits - 1), 9 * 10 ** (digits - 1)
    offset = seed % span
    return (F.lit(low) + F.pmod(index.cast("decimal(38,0)") * ID_MULTIPLIER + offset, F.lit(span))).cast("bigint") \
        .cast("string")


def generate_fleet(spark: SparkSession, n: int = FLEET_SIZE, seed: int = 0, models: int = MODEL_COUNT,
                   colors: int = COLOR_COUNT, partitions: int | None = None) -> DataFrame:
    """A fleet of ``n`` cars: unique car ids, unique driver ids, uniform model and colour keys."""
    if n > 9 * 10 ** (CAR_ID_DIGITS - 1):
        raise ValueError(f"at most {9 * 10 ** (CAR_ID_DIGITS - 1)} cars have distinct {CAR_ID_DIGITS}-digit ids")
    idx = F.col("id")
    return spark.range(0, n, 1, partitions).select(
        digit_id(idx, CAR_ID_DIGITS, seed).alias("car_id"),
        digit_id(idx, DRIVER_ID_DIGITS, seed + 1).alias("driver_id"),
        uniform_int(idx, 1, models, seed, "model_id").alias("model_id"),
        uniform_int(idx, 1, colors, seed, "color_id").alias("color_id"))


def _load_rows(rows: DataFrame, index: Column, cars: int, start_s: int, seed: int, tick_seconds: int) -> DataFrame:
    car, tick = F.pmod(index, F.lit(cars)), F.floor(index / F.lit(cars))
    event_time = F.date_format(F.timestamp_seconds(F.lit(start_s) + tick * F.lit(tick_seconds)), ISO_MICROS)
    car_id = digit_id(car, CAR_ID_DIGITS, seed)
    return rows.select(
        F.concat(car_id, F.lit("|"), event_time).alias("event_id"), car_id.alias("car_id"),
        event_time.alias("event_time"),
        uniform_int(index, *SPEED_RANGE, seed, "speed").alias("speed"),
        uniform_int(index, *RPM_RANGE, seed, "rpm").alias("rpm"),
        uniform_int(index, *GEAR_RANGE, seed, "gear").alias("gear"))


def generate_telemetry(spark: SparkSession, cars: int, ticks: int, start: dt.datetime, seed: int = 0,
                       tick_seconds: int = 1, partitions: int | None = None) -> DataFrame:
    """One reading per car per tick for the fleet ``generate_fleet(spark, cars, seed)``.

    Speed, rpm and gear are independent and uniform on the load's ranges.
    event_time is written with six fraction digits; event_id is car id, a
    vertical bar, then event_time.
    """
    if cars > 9 * 10 ** (CAR_ID_DIGITS - 1):
        raise ValueError(f"at most {9 * 10 ** (CAR_ID_DIGITS - 1)} cars have distinct {CAR_ID_DIGITS}-digit ids")
    start_s = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    return _load_rows(spark.range(0, ticks * cars, 1, partitions), F.col("id"), cars, start_s, seed, tick_seconds)


def telemetry_stream(spark: SparkSession, cars: int, start: dt.datetime, seed: int = 0, tick_seconds: int = 1,
                     ticks_per_batch: int = 1) -> DataFrame:
    """An unbounded load: each micro-batch carries ``ticks_per_batch`` ticks of the whole fleet.

    Driven by the ``rate-micro-batch`` source, whose row numbers play the
    part of ``spark.range`` ids, so the stream yields exactly the rows of
    :func:`generate_telemetry`, batch after batch.
    """
    start_s = int(start.replace(tzinfo=dt.timezone.utc).timestamp())
    rows = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", cars * ticks_per_batch)
            .option("advanceMillisPerBatch", 1000 * tick_seconds * ticks_per_batch).load())
    return _load_rows(rows, F.col("value"), cars, start_s, seed, tick_seconds)


def as_messages(readings: DataFrame, topic: str = "vehicle-readings", partitions: int = 6) -> DataFrame:
    """Readings as landed topic records: JSON value, no key, topic partition by car.

    Offsets count from 0 within each topic partition in event-time order, as
    a broker assigns them; the broker time is the event time.
    """
    part = F.pmod(F.xxhash64("car_id"), F.lit(partitions)).cast("int")
    arrival = F.try_to_timestamp("event_time")
    order = Window.partitionBy("partition").orderBy("timestamp", "car_id")
    records = readings.select(
        F.lit(None).cast("binary").alias("key"), encode(READING_FIELDS).cast("binary").alias("value"),
        F.lit(topic).alias("topic"), part.alias("partition"), arrival.alias("timestamp"), "car_id")
    return records.select("key", "value", "topic", "partition",
                          (F.row_number().over(order) - 1).alias("offset"), "timestamp",
                          F.lit(0).alias("timestampType"))
