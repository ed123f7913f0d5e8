"""Dimension tables: the fixed lookups and their Parquet landing.

The lookup rows below are the model and colour catalogue the fleet generator
draws from when no landed lookup tables exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.schemas import CAR_COLORS, CAR_MODELS, CARS
from roadpulse.sources.tables import CAR_COLORS as COLORS_NAME
from roadpulse.sources.tables import CAR_MODELS as MODELS_NAME
from roadpulse.sources.tables import CARS as CARS_NAME
from roadpulse.sources.tables import Dimensions

# Folders that this process has landed tables in, and may land them in again.
_landed: set[str] = set()

# Default car models: (model_id, brand, model).
DEFAULT_MODELS = [
    (1, "Skoda", "Octavia"),
    (2, "Skoda", "Fabia"),
    (3, "Renault", "Clio"),
    (4, "Volvo", "V60"),
    (5, "Fiat", "Panda"),
    (6, "Fiat", "Tipo"),
    (7, "Seat", "Leon"),
]

# Default car colours: (color_id, name).
DEFAULT_COLORS = [
    (1, "Black"),
    (2, "Orange"),
    (3, "Beige"),
    (4, "White"),
    (5, "Brown"),
    (6, "Purple"),
    (7, "Gold"),
]


def default_models(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_MODELS, CAR_MODELS)


def default_colors(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_COLORS, CAR_COLORS)


def conform(dims: Dimensions) -> Dimensions:
    """Dimensions with the declared column order and INT keys throughout."""
    def cast(df, schema):
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return Dimensions(cast(dims.cars, CARS), cast(dims.colors, CAR_COLORS), cast(dims.models, CAR_MODELS))


def write_dimensions(dims: Dimensions, root: str, fleet_files: int | None = None) -> Dimensions:
    """Write all rows of each table as Parquet to ``root``/cars, ``root``/car_colors and ``root``/car_models.

    Tables that this process landed there are replaced. Anything older is not
    this library's to remove: the write fails, and nothing is changed. ``fleet_files``
    coalesces the fleet table to that many files (the lookups are tiny and
    always one file). Returns the written tables, read back.
    """
    dims, spark = conform(dims), dims.cars.sparkSession
    cars = dims.cars.coalesce(fleet_files) if fleet_files else dims.cars
    for name, table in ((CARS_NAME, cars), (COLORS_NAME, dims.colors.coalesce(1)), (MODELS_NAME, dims.models.coalesce(1))):
        folder = f"{root.rstrip('/')}/{name}"
        table.write.mode("overwrite" if folder in _landed else "errorifexists").parquet(folder)
        _landed.add(folder)
    return read_written_dimensions(spark, root)


def read_written_dimensions(spark: SparkSession, root: str) -> Dimensions:
    """The tables that :func:`write_dimensions` left under ``root``."""
    return Dimensions(*[spark.read.parquet(f"{root.rstrip('/')}/{name}") for name in (CARS_NAME, COLORS_NAME, MODELS_NAME)])
