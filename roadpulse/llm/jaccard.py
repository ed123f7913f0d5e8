"""Near copies among texts: an exact set-similarity join on word n-grams.

Two texts link when the Jaccard similarity of their sets of word n-grams
reaches a threshold. The join looks at few n-grams of few texts:

1. Equal sets are taken together, so copies cost one row each.
2. A set with more n-grams of its own than the threshold allows to differ links
   with nothing. A fixed quarter of all n-grams (by hash) proves that for most.
3. The others order their n-grams from rare to frequent. A rare n-gram in the
   prefix is a signature by itself. Where rare ones can't settle it, the prefix
   is extended and runs of ``combine`` neighbouring frequent n-grams are the
   signatures, so that a much-repeated line alone brings no texts together.
   Any two linking sets share a signature (see :func:`signatures_of`).
4. Sets that share a signature are compared in full, first with the most typical
   set of each signature, then across whatever these links left apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.components import connected_components
from roadpulse.llm.tables import read_table, sparing, written
from roadpulse.llm.words import hashed_texts, mixed, ngrams
from roadpulse.operators.sizing import broadcast_if_small

# N-grams with a hash below this (a quarter of all) are looked up across the whole corpus.
PROBE_BELOW = np.uint64(1 << 62)
# An n-gram in more sets than this is frequent.
FREQUENT = 1000
# Ids of this many sets or fewer are broadcast to fetch their texts; 16 bytes each.
BROADCAST_IDS = 1_000_000


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of n-gram hashes."""
    with np.errstate(over="ignore"):
        total = np.add.reduce(mixed(shingles + np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)
        return int(mixed(np.array([total + np.uint64(len(shingles))]))[0].view(np.int64))


def _summaries(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, probes = [], [], []
            for words in hashed_texts(batch.column("text")):
                shingles = np.unique(ngrams(words, n))
                sizes.append(len(shingles))
                keys.append(_set_key(shingles))
                probes.append(shingles[:np.searchsorted(shingles, PROBE_BELOW)].view(np.int64))
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in probes])]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int64), *probes])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                names=["doc_id", "n", "key", "probe"])
    return run


def _whole_sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sets = [], []
            for key, words in zip(batch.column("key").to_pylist(), hashed_texts(batch.column("text")), strict=True):
                shingles = np.unique(ngrams(words, n))
                if _set_key(shingles) == key:
                    keys.append(key)
                    sets.append(shingles.view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["key", "shingles"])
    return run


def signatures_of(shared: np.ndarray, counts: np.ndarray, size: int, percent: int, combine: int,
                  frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """Single and combined signatures of a set of ``size`` n-grams, of which ``shared`` (in ``counts`` sets each) occur in others too.

    ``shared`` is in the order common to all sets: by count, then by hash. A
    partner lacks at most ``spare`` of the n-grams, and both sides together
    hold at most ``apart`` that the other lacks. If one side has more rare ones
    than it can spare, the first ``spare + 1`` of them include a common one. If
    neither has, and no rare one is common, all the rare ones are among those
    that differ, and what is left of ``apart`` can't break up every run of
    ``combine`` common frequent ones within the extended prefix.
    """
    spare, apart = (100 - percent) * size // 100, (100 - percent) * size // percent
    alone = size - len(shared)
    rare = int(np.searchsorted(counts, frequent, side="right"))
    singles = shared[:min(rare, max(0, spare + 1 - alone))]
    left = apart - alone - rare
    if alone + rare > spare or left < 0:
        return singles, singles[:0]
    reach = (combine - 1) * (left + 1) + 1 + (spare - alone - rare)
    runs = shared[rare:rare + max(reach, combine)].view(np.uint64)
    return singles, ngrams(runs, combine).view(np.int64) if len(runs) >= combine else singles[:0]


def _signatures(percent: int, combine: int, frequent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("shared")
            held, offsets = column.flatten(), column.offsets.to_numpy() - column.offsets[0].as_py()
            counts, hashes = (held.field(name).to_numpy(zero_copy_only=False) for name in ("sets", "shingle"))
            sizes = batch.column("n").to_numpy(zero_copy_only=False)
            hashed, before, places, widths, lengths, rare = [], [], [], [], [], []
            for a, b, size in zip(offsets[:-1], offsets[1:], sizes.tolist(), strict=True):
                single, runs = signatures_of(hashes[a:b], counts[a:b], size, percent, combine, frequent)
                rare.append(size - int((counts[a:b] > frequent).sum()))
                hashed += [single, runs]
                before += [np.append(0, x[:-1])[:len(x)] for x in (single, runs)]
                places += [np.arange(len(single)) + size - (b - a), np.arange(len(runs)) + rare[-1]]
                widths += [np.zeros(len(single), np.int64), np.full(len(runs), combine - 1)]
                lengths.append(len(single) + len(runs))
            fields = [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (hashed, before, places, widths)]
            signatures = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32)),
                                                  pa.StructArray.from_arrays(fields, names=["signature", "before", "place", "width"]))
            company = [counts[a:b].sum() / n for a, b, n in zip(offsets[:-1], offsets[1:], sizes, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("n"), pa.array(np.diff(offsets), pa.int64()), pa.array(rare, pa.int64()),
                 pa.array(company, pa.float64()), signatures], names=["key", "n", "common", "rare", "company", "signatures"])
    return run


def _may_link(a: str, b: str, percent: int) -> str:
    """Condition on sizes that linking sets fulfil: n-grams of one set only can't be common."""
    common = f"least({a}.common, {b}.common)"
    return f"100 * {common} >= {percent} * ({a}.n + {b}.n - {common})"


def _meet(percent: int) -> str:
    """Condition on the places of the first signature that linking sets x and y share.

    What stands before it in one set is not in the other, and linking sets of
    these sizes have at least ``need`` n-grams in common. A combined signature
    may come later, by what can break up the runs before it. Sets that also share
    the signature before have met there.
    """
    need = f"ceil({percent} * (x.n + y.n) / {100 + percent})"
    breaks = f"x.width * (x.n + y.n - 2 * {need} - x.rare - y.rare)"
    return (f"x.place <= x.n - {need} + {breaks} and y.place <= y.n - {need} + {breaks} "
            "and (x.before != y.before or x.before = 0)")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the threshold."""
    left = sets.select(F.col("key").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("key").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, combine: int = 2,
                frequent: int = FREQUENT) -> DataFrame:
    """Group the texts of ``docs`` (doc_id, text) by links of similarity ``percent`` / 100 or more.

    Returns (doc_id, n_shingles, component_id), one row per input row:
    component_id is the smallest doc_id that links reach, the row's own
    included. A text of fewer than ``words`` words is one n-gram. Null, empty
    and blank texts have no n-grams and link with nothing. Repeated rows stay,
    in one group. A row without doc_id gets the group of its text, null if no
    row of the group has one. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    found = written(texts.mapInArrow(sparing(_summaries(words)), "doc_id long, n long, key long, probe array<long>"), "shingles")
    spare = F.floor((100 - percent) * F.col("n") / 100)

    own = (found.select("key", F.explode("probe").alias("shingle"))
           .groupBy("shingle").agg(F.min("key").alias("key"), F.max("key").alias("last")).where("key = last")
           .groupBy("key").agg(F.count("*").alias("own")))
    kinds = found.where("n > 0").groupBy("key", "n").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    open_sets = written(kinds.join(own, "key", "left").where(F.coalesce("own", F.lit(0)) <= spare), "open-sets")

    wanted = broadcast_if_small(open_sets.select("key", "first"), BROADCAST_IDS)
    sets = written(texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("first"))).select("key", "text")
                   .mapInArrow(sparing(_whole_sets(words)), "key long, shingles array<long>"), "sets")
    places = sets.select("key", F.explode("shingles").alias("shingle"))
    shared = places.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = (places.join(shared, "shingle").groupBy("key")
               .agg(F.array_sort(F.collect_set(F.struct("sets", "shingle"))).alias("shared"))
               .join(open_sets.select("key", "n"), "key"))
    signed = written(ordered.select("key", "n", "shared")
                     .mapInArrow(sparing(_signatures(percent, combine, frequent)),
                                 "key long, n long, common long, rare long, company double, "
                                 "signatures array<struct<signature:long,before:long,place:long,width:long>>")
                     .select("key", "n", "common", "rare", "company", F.inline("signatures")), "signatures")

    typical = (signed.groupBy("signature")
               .agg(F.min(F.struct((-F.col("company")).alias("order"), "key", "n", "common")).alias("t"),
                    F.count("*").alias("rows")).where("rows > 1")
               .select("signature", F.col("t.key").alias("key"), F.col("t.n").alias("n"), F.col("t.common").alias("common")))
    stars = (signed.alias("y").join(typical.alias("x"), "signature")
             .where("x.key != y.key").where(_may_link("x", "y", percent))
             .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())
    first_links = written(_links(stars, sets, percent), "links")
    grouped = connected_components(first_links, "a", "b")

    placed = (signed.join(grouped.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    centres = (typical.select("signature", "key").join(grouped.withColumnRenamed("node", "key"), "key", "left")
               .select("signature", F.coalesce("component", "key").alias("centre")))
    placed = written(placed.join(centres, "signature"), "placed")
    outside = placed.where("component != centre")
    apart = (outside.alias("x").join(placed.alias("y"), "signature")
             .where("x.component != y.component and (y.component = y.centre or x.key < y.key)")
             .where(_may_link("x", "y", percent)).where(_meet(percent))
             .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())
    links = first_links.union(_links(apart, sets, percent))
    return _by_document(found, kinds, connected_components(links, "a", "b"))


def _by_document(found: DataFrame, kinds: DataFrame, grouped: DataFrame) -> DataFrame:
    """Give each row the smallest doc_id of its group."""
    members = kinds.join(grouped.withColumnRenamed("node", "key"), "key", "left")
    smallest = members.where("component is not null").groupBy("component").agg(F.min("first").alias("smallest"))
    joined = (members.where("component is not null or rows > 1").join(smallest, "component", "left")
              .select("key", F.coalesce("smallest", "first").alias("component_id")))
    return (found.select("doc_id", "n", F.when(F.col("n") > 0, F.col("key")).alias("key")).join(joined, "key", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near copies among all documents: 4-word n-grams, similarity 0.85 or more."""
    return near_copies(read_table(spark, root, "documents"), words=4, percent=85)
