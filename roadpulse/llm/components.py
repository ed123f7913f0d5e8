"""Connected components of a graph whose edges are a distributed table.

Alternating star contraction: each node's neighbours are tied to the smallest
node around them until every component is a star around its smallest node. The
number of turns grows with the logarithm of the longest path. No node list is
ever gathered in one place: the smallest neighbour is a partial aggregate, and a
hub's edges meet it in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import written


def with_group_least(rows: DataFrame, key: str, value: str, by: str, name: str) -> DataFrame:
    """``rows`` with the least ``value`` among all rows of the same ``key`` as column ``name``.

    A group is dealt by ``by``, a column that differs within it, over up to 64
    parts; its figure goes to those parts only that it has, so neither a large
    group nor many small ones gather in a task. Rows without a key are left out.
    """
    dealt = rows.withColumn("__part", F.pmod(F.xxhash64(by), F.lit(64)).cast("int"))
    least = dealt.groupBy(key).agg(F.min(value).alias(name), F.expr("bit_or(shiftleft(1L, __part))").alias("__parts"),
                                   F.min("__part").alias("__first"), F.max("__part").alias("__last"))
    # Nearly all groups have one or two parts, which need no search.
    parts = (F.when(F.bit_count("__parts") == 1, F.array("__first")).when(F.bit_count("__parts") == 2, F.array("__first", "__last"))
             .otherwise(F.expr("filter(sequence(0, 63), p -> getbit(__parts, p) = 1)")))
    return dealt.join(least.select(key, name, F.explode(parts).alias("__part")), [key, "__part"]).drop("__part")


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest of u and all its v."""
    return with_group_least(edges, "u", "v", "v", "m").withColumn("m", F.least("u", "m"))


def _contracted(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    larger = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    tied = _with_smallest(larger)
    return (tied.select(F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                                          F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u != v").distinct())


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that an edge joins to another one; component is its smallest node.

    Edges are undirected and may repeat; edges with a null end and loops are
    ignored. Nodes of any orderable type that :func:`xxhash64` accepts.
    """
    stars = written(edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u != v"), "edges")
    state = None
    while True:
        stars = written(_contracted(stars), "stars")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if now == state or now[0] == 0:
            break
        state = now
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
