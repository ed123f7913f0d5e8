import random

from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components, with_group_least


def searched(edges):
    """Smallest reachable node of each node, by a plain search."""
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for first in sorted(near):
        todo = [first]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = first
                todo.extend(near[node])
    return found


def test_hubs_paths_and_odd_edges(spark):
    rng = random.Random(3)
    edges = [(5000, n) for n in range(2000, 3500)] + [(n, n + 1) for n in range(100, 160)]
    edges += [(rng.randrange(4000, 4900), rng.randrange(4000, 4900)) for _ in range(500)] + [(7, 7), (None, 1), (2, None), (5000, 2000)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert sorted((r.node, r.component) for r in rows) == sorted(searched(edges).items())
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_a_large_group_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("k"), (F.col("id") + 5).alias("v"))
    names = ["spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions"]
    before = [spark.conf.get(n) for n in names]
    try:
        for name, value in zip(names, ["false", "-1", "16"], strict=True):
            spark.conf.set(name, value)
        found = with_group_least(rows, "k", "v", "v", "least").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in zip(names, before, strict=True):
            spark.conf.set(name, value)
    assert len(found) == 20_000 and all(r.least == (5 if r.k == -1 else r.v) for r in found)
    sizes = {}
    for r in found:
        sizes[r.task] = sizes.get(r.task, 0) + 1
    assert max(sizes.values()) < 3 * 20_000 / 16
