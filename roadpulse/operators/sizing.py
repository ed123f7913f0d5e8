"""Broadcast only what is proven small.

A broadcast side is copied to every executor, so it must have a size bound
that does not grow with the data. Lookup tables are small by nature but are
still counted; the fleet table grows with the data and is broadcast only
while its count stays under the bound. Beyond it, joins shuffle on their keys
and adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bounds for broadcasting. Lookup rows are a few short strings; a fleet
# row with its names is about 100 bytes, so 500,000 rows stay near 50 MB.
LOOKUP_BROADCAST_ROWS = 100_000
FLEET_BROADCAST_ROWS = 500_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """TRUE when ``df`` has at most ``max_rows`` rows.

    A plain count aggregates one partial count per partition, and on a bare
    Parquet table it reads only row-group metadata, so the check stays cheap
    however large the table is. Pass the raw table, not a derived frame.
    """
    return df.count() <= max_rows


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """``df`` with a broadcast hint when ``small`` (a checked bound); streaming frames unchanged."""
    return F.broadcast(df) if small and not df.isStreaming else df


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when its own row count is within ``max_rows``."""
    if max_rows <= 0 or df.isStreaming:
        return df
    return broadcast_if(df, row_count_at_most(df, max_rows))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """``df`` spread round-robin over ``min_partitions`` partitions when at most half as many hold rows.

    A landed topic written as a single row group has all its rows in one split
    of the file, however many splits there are, which would leave every per-row
    step (JSON parsing above all) on one core. A scan that keeps most cores busy
    passes through unchanged. Reading no column, the check needs metadata only.
    """
    if df.isStreaming:
        return df
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        busy = df.select(F.spark_partition_id().alias("split")).distinct().count()
    except (AttributeError, NotImplementedError):
        # Sessions without a local SparkContext (Spark Connect) cannot see scan partitions; leave the plan as is.
        return df
    return df.repartition(target) if 2 * busy <= target else df
