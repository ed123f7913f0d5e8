"""Fleet attributes for pre-aggregated readings.

Enrichment is a left join, so a reading of a car listed k times in the fleet
table becomes k enriched rows, and a reading of an unknown car one row with
NULL attributes. Counts over enriched rows therefore equal counts per car id
multiplied by that car's fleet rows, and maxima are unchanged. Reports that
group by car, driver, brand or colour aggregate readings per car id first
(map-side, so a hot sender collapses before any shuffle) and join one row per
car id to the fleet instead of every reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.enrich import car_attributes
from roadpulse.operators.sizing import FLEET_BROADCAST_ROWS, broadcast_if
from roadpulse.sources.tables import Dimensions


def fleet_rows(dims: Dimensions, broadcast_rows: int = FLEET_BROADCAST_ROWS) -> DataFrame:
    """Per car id: ``__fleet_rows``, the number of fleet rows that list it."""
    counts = dims.cars.groupBy(F.col("car_id").alias("__car_key")).agg(F.count(F.lit(1)).alias("__fleet_rows"))
    return broadcast_if(counts, dims.within("cars", broadcast_rows))


def weigh_by_fleet(per_car: DataFrame, dims: Dimensions, counts: list[str],
                   broadcast_rows: int = FLEET_BROADCAST_ROWS) -> DataFrame:
    """Multiply per-car-id ``counts`` by the car's fleet rows (1 for unknown or NULL car ids)."""
    joined = per_car.join(fleet_rows(dims, broadcast_rows), F.col("car_id") == F.col("__car_key"), "left")
    weight = F.coalesce(F.col("__fleet_rows"), F.lit(1))
    return joined.withColumns({c: F.col(c) * weight for c in counts}).drop("__car_key", "__fleet_rows")


def with_fleet_attributes(per_car: DataFrame, dims: Dimensions, broadcast_rows: int = FLEET_BROADCAST_ROWS) -> DataFrame:
    """Per-car-id rows paired with each fleet row of that car (NULL attributes when unknown)."""
    attrs = car_attributes(dims).select(F.col("car_id").alias("__car_key"), "driver_id", "brand_name", "model_name",
                                        "color_name")
    attrs = broadcast_if(attrs, dims.within("cars", broadcast_rows))
    joined = per_car.join(attrs, F.col("car_id") == F.col("__car_key"), "left")
    return joined.drop("__car_key")
