"""Near-duplicate embeddings by Euclidean p-stable hashing, confirmed by exact cosines.

Vectors are brought to unit length, where a cosine fixes a Euclidean distance.
Each of several tables projects them on random Gaussian directions and cuts the
line into steps of ``WIDTH``; vectors with the same steps share a bucket. The
number of projections grows with the logarithm of the table, to keep buckets
small, and the number of tables follows from the recall wanted at the threshold.

Buckets are compared in blocks of bounded size, so that a bucket with a third of
all vectors becomes many tasks, and each block reports sums and a spanning
forest instead of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.tables import read_table, written
from roadpulse.llm.words import mixed

WIDTH = 2.0
# Unrelated vectors that may share a bucket with one, on average.
CHANCE_MATES = 64
BLOCK_ROWS = 1500


def collision_chance(distance: float, width: float = WIDTH) -> float:
    """Chance that a random projection puts two points at this distance on the same step."""
    if distance <= 0:
        return 1.0
    r = width / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_sizes(vectors: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """(projections a table, tables) that find a pair at ``min_cosine`` with a chance of ``recall``."""
    near, far = collision_chance(math.sqrt(2 - 2 * min_cosine)), collision_chance(math.sqrt(2))
    projections = max(2, math.ceil(math.log(max(1, vectors / CHANCE_MATES)) / -math.log(far)))
    return projections, math.ceil(math.log(1 - recall) / math.log(1 - near ** projections))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix of unit vectors in double precision."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)
    return values / np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]


def _buckets(projections: int, tables: int, seed: int):
    """Adds each vector's bucket in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            lengths = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(lengths):
                part = batch.filter(pa.array(lengths == size))
                if size not in planes:
                    random = np.random.default_rng([seed, int(size)])
                    planes[size] = random.normal(size=(size, projections * tables)), random.uniform(0, WIDTH, projections * tables)
                directions, shifts = planes[size]
                steps = np.floor((_matrix(part.column("embedding")) @ directions + shifts) / WIDTH).astype(np.int64)
                steps = steps.view(np.uint64).reshape(len(part), tables, projections)
                buckets = np.full((len(part), tables), np.uint64(size)) + np.arange(tables, dtype=np.uint64)
                for k in range(projections):
                    buckets = mixed(buckets * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, k])
                flat = pa.array(buckets.view(np.int64).ravel())
                offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * tables)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, flat)],
                                                 names=[*part.schema.names, "buckets"])
    return run


def _forest(near: np.ndarray) -> list[tuple[int, int]]:
    """Edges (row, column) that connect what the links of a row-by-column matrix connect."""
    edges, fresh, unseen = [], np.ones(near.shape[1], bool), np.ones(near.shape[0], bool)
    for root in np.flatnonzero(near.any(axis=1)):
        rows = [root] if unseen[root] else []
        unseen[root] = False
        while rows:
            row = rows.pop()
            columns = np.flatnonzero(near[row] & fresh)
            fresh[columns] = False
            edges += [(row, c) for c in columns]
            for c in columns:
                others = np.flatnonzero(near[:, c] & unseen)
                unseen[others] = False
                edges += [(r, c) for r in others]
                rows += others.tolist()
    return edges


def _compare(min_cosine: float):
    """Links of one block: for each vector the rows it links with, and edges that span its groups.

    Pairs that an earlier table has brought together are counted there.
    """
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        keys = block["key"].to_numpy()
        rows = block["rows"].to_numpy()
        chunk = block["chunk"].to_numpy()
        table = block["place"][0].as_py()
        vectors = _matrix(block["embedding"].combine_chunks())
        buckets = np.array(block["buckets"].combine_chunks().flatten()).reshape(len(keys), -1)[:, :table]
        first, second = (np.flatnonzero(chunk == c) for c in (chunk.min(), chunk.max()))
        inside = chunk.min() == chunk.max()
        if inside and block["one"][0].as_py() != block["two"][0].as_py():
            second = second[:0]
        near = vectors[first] @ vectors[second].T >= min_cosine
        if inside:
            np.fill_diagonal(near, False)
        counts = np.zeros(len(keys), np.int64)
        for at in range(0, len(first), 128):
            i, j = np.nonzero(near[at:at + 128])
            i, j = first[at + i], second[j]
            new = np.ones(len(i), bool)
            for t in range(table):
                new &= buckets[i, t] != buckets[j, t]
            np.add.at(counts, i[new], rows[j[new]])
            if not inside:
                np.add.at(counts, j[new], rows[i[new]])
        edges = _forest(near)
        linked = np.flatnonzero(counts)
        return pa.table({
            "key": np.concatenate([keys[linked], keys[first[[i for i, _ in edges]]]]) if edges else keys[linked],
            "other": pa.array([None] * len(linked) + [int(keys[second[j]]) for _, j in edges], pa.int64()),
            "links": np.concatenate([counts[linked], np.zeros(len(edges), np.int64)])})
    return run


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, recall: float = 0.99, seed: int = 7) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding, label) that share a label and a cosine of ``min_cosine`` or more.

    Returns (vec_id, n_links, component_id, kept), one row per input row:
    n_links counts the other rows linked directly, component_id is the smallest
    vec_id that links reach, and kept marks the row that stands for its group.
    Rows whose label is null, or whose vector is null, empty, all zero or holds
    a null or non-finite number, link with nothing; neither do vectors of
    different lengths. Equal vectors are compared as one row. Pairs at the
    threshold itself are found with a chance of ``recall``, closer ones more
    surely; no pair below it is linked.
    """
    usable = ("label is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) "
              "and abs(x) < double('Infinity')) and exists(embedding, x -> x != 0)")
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    rows = rows.withColumn("key", F.when(F.coalesce(F.expr(usable), F.lit(False)), F.xxhash64("label", "embedding")))
    kinds = rows.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("rows"), F.any_value("label").alias("label"),
        F.any_value("embedding").alias("embedding"))
    kinds = written(kinds, "vectors")
    projections, tables = table_sizes(kinds.count(), min_cosine, recall)
    coded = written(kinds.select("key", "rows", "label", "embedding").mapInArrow(
        _buckets(projections, tables, seed),
        f"key long, rows long, label {kinds.schema['label'].dataType.simpleString()}, embedding array<double>, "
        "buckets array<long>"), "buckets")

    places = coded.select("key", "label", F.posexplode("buckets").alias("place", "bucket"))
    where = ["place", "bucket", "label"]
    chunks = (places.groupBy(*where).agg(F.count("*").alias("n")).where("n > 1")
              .withColumn("chunks", F.ceil(F.col("n") / BLOCK_ROWS)))
    dealt = (places.join(chunks, where).withColumn("chunk", F.expr("pmod(xxhash64(key, place), chunks)"))
             .withColumn("with", F.explode(F.expr("sequence(0, chunks - 1)")))
             .select("key", "place", "bucket", "chunk", F.least("chunk", "with").alias("one"),
                     F.greatest("chunk", "with").alias("two")))
    blocks = dealt.join(coded, "key").groupBy("place", "bucket", "label", "one", "two")
    found = written(blocks.applyInArrow(_compare(min_cosine), "key long, other long, links long"), "near-vectors")

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    grouped = connected_components(found.where("other is not null"), "key", "other").withColumnRenamed("node", "key")
    members = kinds.select("key", "first", "rows").join(links, "key", "left").join(grouped, "key", "left")
    smallest = members.where("component is not null").groupBy("component").agg(F.min("first").alias("smallest"))
    groups = members.join(smallest, "component", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("rows") - 1).alias("n_links"),
        F.coalesce("smallest", "first").alias("component_id"))
    joined = rows.select("vec_id", "key").join(groups, "key", "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"),
                         F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate vectors among all embeddings: equal labels, cosine 0.93 or more."""
    return near_vectors(read_table(spark, root, "embeddings"), 0.93)
