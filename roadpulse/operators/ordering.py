"""Row order without a single-task sort.

Spark rows have no position, and a window function without a partition key
sorts everything in one task. :func:`with_previous` finds each row's
predecessor in a global order with partitioned windows only: rows are grouped
by a coarse key that never decreases along the order (for a changelog, the
micro-batch id), ordered within each group, and the first row of a group is
linked to the last row of the previous group. The per-group last rows are
handled the same way one level up, so only a tiny top level is ever ordered
globally. The per-group links hold one row per group; adaptive execution
sees their size at runtime and broadcasts them back when they are small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Groups per second-level bucket when linking groups to their predecessors.
GROUP_FANOUT = 4096

KeyFn = Callable[[Column], Column]


def _by_bucket(fanout: int) -> KeyFn:
    return lambda c: F.floor(c / F.lit(fanout))


def with_previous(df: DataFrame, order: Sequence[str], values: Sequence[str], out: str = "previous",
                  group: str | None = None, levels: Sequence[KeyFn] | None = None, _depth: int = 0) -> DataFrame:
    """Add struct column ``out`` holding ``values`` of the row just before in ``order``.

    ``out`` is NULL for the first row. ``group`` names a column (a number or
    a struct of numbers) that never decreases along ``order`` (default: the
    first order column); each entry of ``levels`` maps a group key to a
    coarser one for the level above.
    """
    group = group or order[0]
    levels = list(levels) if levels is not None else [_by_bucket(GROUP_FANOUT)]
    tag = f"__l{_depth}"
    row = F.struct(*[F.col(v) for v in values])
    ordering = [F.col(c) for c in order]

    inside = Window.partitionBy(group).orderBy(*ordering)
    ranked = (df.withColumn(f"{tag}_prev", F.lag(row).over(inside))
              .withColumn(f"{tag}_first", F.row_number().over(inside) == 1))
    last = df.groupBy(F.col(group).alias(f"{tag}_g")).agg(
        F.max_by(row, F.struct(*ordering)).alias(f"{tag}_last"))
    if levels:
        linked = with_previous(last.withColumn(f"{tag}_gg", levels[0](F.col(f"{tag}_g"))), [f"{tag}_g"],
                               [f"{tag}_last"], out=f"{tag}_before", group=f"{tag}_gg", levels=levels[1:],
                               _depth=_depth + 1)
    else:
        top = Window.orderBy(f"{tag}_g")
        linked = last.withColumn(f"{tag}_before", F.lag(F.struct(f"{tag}_last")).over(top))
    links = linked.select(f"{tag}_g", F.col(f"{tag}_before.{tag}_last").alias(f"{tag}_prev_group"))
    joined = ranked.join(links, F.col(group) == F.col(f"{tag}_g"), "left")
    previous = F.when(F.col(f"{tag}_first"), F.col(f"{tag}_prev_group")).otherwise(F.col(f"{tag}_prev"))
    return (joined.withColumn(out, previous)
            .drop(f"{tag}_prev", f"{tag}_first", f"{tag}_g", f"{tag}_prev_group"))
