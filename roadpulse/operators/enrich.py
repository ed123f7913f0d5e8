"""Enrichment: readings joined to the fleet and its lookups.

Every join is a left outer equi-join, so a reading from an unknown car, or a
car with an orphan model or colour key, keeps its row with NULL names. A car
id that occurs k times in the fleet table yields k rows per reading, as a
join does; nothing is deduplicated here.

The lookups are joined to the fleet first, then readings are joined once to
that car table. For left joins keyed on the fleet's own columns this gives
the same rows as joining readings to cars, colours and models in turn, but
the large side passes through a single join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.rules import expected_gear
from roadpulse.operators.sizing import FLEET_BROADCAST_ROWS, LOOKUP_BROADCAST_ROWS, broadcast_if, broadcast_if_small
from roadpulse.sources.tables import Dimensions

# Parts into which one car's readings are dealt when a stream joins a large fleet.
SALTS = 8
# A car with more than this share of the readings is hot.
HOT_SHARE = 0.02
ENRICHMENT_COLUMNS = ("driver_id", "brand_name", "model_name", "color_name", "expected_gear")


def _cars(cars: DataFrame) -> DataFrame:
    return cars.select("car_id", "driver_id", F.col("model_id").cast("int").alias("model_id"),
                       F.col("color_id").cast("int").alias("color_id"))


def _colors(colors: DataFrame) -> DataFrame:
    # Keys compare by integer value: INT in the fleet, BIGINT in the lookup.
    return colors.select(F.col("color_id").cast("bigint").alias("__color_key"), "color_name")


def _models(models: DataFrame) -> DataFrame:
    return models.select(F.col("model_id").cast("bigint").alias("__model_key"),
                         F.col("car_brand").alias("brand_name"), F.col("car_model").alias("model_name"))


def join_cars(readings: DataFrame, cars: DataFrame, broadcast_rows: int = FLEET_BROADCAST_ROWS) -> DataFrame:
    """Readings left-joined to cars on exact car_id: adds driver_id, model_id, color_id."""
    fleet = _cars(cars).withColumnRenamed("car_id", "__car_key")
    fleet = broadcast_if_small(fleet, broadcast_rows)
    return (readings.join(fleet, F.col("car_id") == F.col("__car_key"), "left")
            .drop("__car_key"))


def join_colors(df: DataFrame, colors: DataFrame, broadcast_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Rows holding color_id left-joined to the colour lookup: adds color_name."""
    lookup = broadcast_if_small(_colors(colors), broadcast_rows)
    return (df.join(lookup, F.col("color_id").cast("bigint") == F.col("__color_key"), "left")
            .drop("__color_key"))


def join_models(df: DataFrame, models: DataFrame, broadcast_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """Rows holding model_id left-joined to the model lookup: adds brand_name, model_name."""
    lookup = broadcast_if_small(_models(models), broadcast_rows)
    return (df.join(lookup, F.col("model_id").cast("bigint") == F.col("__model_key"), "left")
            .drop("__model_key"))


def car_attributes(dims: Dimensions, broadcast_rows: int = LOOKUP_BROADCAST_ROWS) -> DataFrame:
    """One row per fleet row: car_id, driver_id, model_id, color_id, brand_name, model_name, color_name.

    The lookups are keyed tables, so this has exactly as many rows as the
    fleet table; callers size their broadcasts by the fleet's row count.
    """
    colors = broadcast_if(_colors(dims.colors), dims.within("colors", broadcast_rows))
    models = broadcast_if(_models(dims.models), dims.within("models", broadcast_rows))
    with_colors = (_cars(dims.cars).join(colors, F.col("color_id").cast("bigint") == F.col("__color_key"), "left")
                   .drop("__color_key"))
    return (with_colors.join(models, F.col("model_id").cast("bigint") == F.col("__model_key"), "left")
            .drop("__model_key"))


def hot_cars(readings: DataFrame, share: float = HOT_SHARE) -> list[str]:
    """Car ids that send more than about ``share`` of the readings, by a sketch that each task fills for itself."""
    found = readings.agg(F.count(F.lit(1)).alias("all"), F.expr(f"approx_top_k(car_id, {round(1 / share)})").alias("top")).first()
    return sorted(car["item"] for car in found["top"] or [] if car["item"] is not None and car["count"] > share * found["all"])


def _salt(car_id: str, hot: Sequence[str] | None, dealt: Column, single: Column) -> Column:
    """``dealt`` for hot cars, all if they aren't known, and ``single`` for the others."""
    return dealt if hot is None else F.when(F.col(car_id).isin(*hot), dealt).otherwise(single) if hot else single


def fleet_side(dims: Dimensions, broadcast_rows: int = FLEET_BROADCAST_ROWS, partitions: int | None = None,
               hot: Sequence[str] | None = None) -> DataFrame:
    """The fleet side of the enrichment join: __car_key and the four names.

    Broadcast when the fleet is within the bound. Otherwise, if
    ``partitions`` is given, it is hash-partitioned and cached, so a stream
    joining it every micro-batch shuffles only its own rows. The rows of each car in
    ``hot``, or of every car if that isn't known, are then repeated under ``SALTS``
    values of __salt, over which the car's readings are dealt: Spark does not
    split a hot key that meets a cached side.
    """
    attrs = (car_attributes(dims)
             .select(F.col("car_id").alias("__car_key"), "driver_id", "brand_name", "model_name", "color_name"))
    if dims.within("cars", broadcast_rows):
        return F.broadcast(attrs)
    if not partitions:
        return attrs
    zero = F.lit(0).cast("long")
    salts = _salt("__car_key", hot, F.sequence(zero, F.lit(SALTS - 1).cast("long")), F.array(zero))
    salted = attrs.withColumn("__salt", F.explode(salts))
    return salted.repartition(partitions, "__car_key", "__salt").cache()


def enrich(readings: DataFrame, dims: Dimensions, broadcast_rows: int = FLEET_BROADCAST_ROWS,
           fleet: DataFrame | None = None, hot: Sequence[str] | None = None) -> DataFrame:
    """Append driver_id, brand_name, model_name, color_name and expected_gear.

    ``readings`` holds at least car_id and speed; all its columns are kept in
    front, unchanged. Works on batch and streaming readings alike (the fleet
    side is static); ``fleet`` passes a :func:`fleet_side` prepared for the same ``hot`` cars.
    """
    attrs = fleet if fleet is not None else fleet_side(dims, broadcast_rows)
    same_car = F.col("car_id") == F.col("__car_key")
    columns = readings.columns
    if "__salt" in attrs.columns:
        row = F.xxhash64(*columns)
        # Readings without a car match nothing; any salt spreads them.
        readings = readings.withColumn("__part", F.when(F.col("car_id").isNull(), row)
                                       .otherwise(_salt("car_id", hot, F.pmod(row, F.lit(SALTS)), F.lit(0).cast("long"))))
        same_car &= F.col("__part") == F.col("__salt")
    joined = readings.join(attrs, same_car, "left")
    return joined.select(*[F.col(c) for c in columns], "driver_id", "brand_name", "model_name",
                         "color_name", expected_gear("speed").alias("expected_gear"))
