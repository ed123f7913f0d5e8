"""Landed tables under a table root.

A root is any folder or URI (local, HDFS, S3A) holding one Parquet dataset per
table, ``<root>/<name>.parquet``. Reads are lazy, so Catalyst prunes columns
and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "sensor_messages"
CARS = "cars"
CAR_COLORS = "car_colors"
CAR_MODELS = "car_models"
ALERT_LOG = "alert_window_log"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The landed readings topic: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, root, MESSAGES)


@dataclass(frozen=True)
class Dimensions:
    """The fleet and its two lookup tables."""

    cars: DataFrame
    colors: DataFrame
    models: DataFrame
    _counts: dict = field(default_factory=dict, compare=False, repr=False)

    def row_count(self, table: str) -> int:
        """Rows of ``cars``, ``colors`` or ``models``, counted once per Dimensions object."""
        if table not in self._counts:
            self._counts[table] = getattr(self, table).count()
        return self._counts[table]

    def within(self, table: str, max_rows: int) -> bool:
        """TRUE when the table has at most ``max_rows`` rows (a checked broadcast bound)."""
        return max_rows > 0 and self.row_count(table) <= max_rows

    def cache(self) -> "Dimensions":
        """Cache all three, for long-running streams that join every batch."""
        return Dimensions(self.cars.cache(), self.colors.cache(), self.models.cache())


def read_dimensions(spark: SparkSession, root: str) -> Dimensions:
    return Dimensions(read_table(spark, root, CARS), read_table(spark, root, CAR_COLORS),
                      read_table(spark, root, CAR_MODELS))
