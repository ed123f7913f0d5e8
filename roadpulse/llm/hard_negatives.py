"""Hard negatives: rows of other labels that come almost as near to an anchor as its own kind does.

A threshold join over inner products. Thresholds start high and are lowered,
for the anchors that still lack rows, until every anchor's windows are full or
nothing is left below. Anchors are taken in blocks of bounded size, each against
all rows where these lie, so no vector is shuffled; a task returns no more than
the best rows of each window.

Within a task, rows are indexed by dimension, strongest dimensions first. The end
of a row is left out of the index when its norm shows that it can't reach a
threshold by itself. Scores are summed over the index, and only rows that could
still reach a threshold with what was left out are summed to the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.tables import written

# Bytes of anchor vectors that a block holds, and scores that a task holds at a time.
ANCHOR_BYTES, SCORES = 8 << 20, 1 << 20
# Dimensions that the index takes together.
STEP = 16
# Thresholds for rows of the same label, as parts of an anchor's product with itself; the last one takes all.
NEARBY = (0.5, 0.25, 0.125, -np.inf)
# A first threshold for the rows of other labels, as a part of the score to stay below.
ALMOST = 0.95


class Anchors(NamedTuple):
    """A block of anchors with one or more windows of wanted scores each, from ``low`` to ``high``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    partners: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, chosen: np.ndarray) -> "Anchors":
        return Anchors(*[values[chosen] for values in self])


def _steps(column: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in steps of 1/256, one a row, and which of them hold finite numbers only; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().fill_null(0).to_numpy()
    width = max(1, sizes.max(initial=0)) if width is None else width
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    usable = column.is_valid().to_numpy(zero_copy_only=False)
    usable[row[~np.isfinite(flat)]] = False
    matrix = np.zeros((len(sizes), width))
    inside = (at < width) & usable[row]
    matrix[row[inside], at[inside]] = np.floor(256 * flat[inside])
    return matrix, usable


def _rest(vectors: np.ndarray) -> np.ndarray:
    """Norm of what is left of each vector from each step of the index on; the last one is 0."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], STEP), axis=1)
    return np.sqrt(np.append(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1], np.zeros((len(vectors), 1)), axis=1))


def scores_above(anchors: np.ndarray, floors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of anchors and rows where they reach the anchor's floor; a row that reaches none has minus infinity."""
    of_anchors, of_rows = _rest(anchors), _rest(rows)
    with np.errstate(divide="ignore", invalid="ignore"):
        needed = np.min(floors[:, None] / of_anchors, axis=0) * (1 - 1e-9) if len(floors) and floors.min() > 0 else np.full(of_rows.shape[1], -np.inf)
    # How many steps of each row the index holds: from there on, the rest can't reach any floor alone.
    held = np.argmin(np.column_stack([of_rows >= needed, np.zeros(len(rows), bool)]), axis=1)
    last = of_rows.shape[1] - 1
    held = np.minimum(held, last)
    order = np.argsort(-held, kind="stable")
    rows, held, of_rows = rows[order], held[order], of_rows[order]
    total = np.zeros((len(anchors), len(rows)))
    for step in range(last):
        dims, listed = slice(step * STEP, (step + 1) * STEP), np.searchsorted(-held, -step)
        total[:, :listed] += anchors[:, dims] @ rows[:listed, dims].T
    for step in range(last):
        part = slice(np.searchsorted(-held, -step), np.searchsorted(-held, -step, side="right"))
        reach = total[:, part] + of_anchors[:, step, None] * of_rows[part, step] * (1 + 1e-9)
        open_rows = (reach >= floors[:, None]).any(axis=0)
        chosen = np.flatnonzero(open_rows) + part.start
        total[:, part][:, ~open_rows] = -np.inf
        total[:, chosen] += anchors[:, step * STEP:] @ rows[chosen, step * STEP:].T
    back = np.empty_like(total)
    back[:, order] = total
    return back


def _best(windows: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` first rows of each window: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, windows))
    begins = np.flatnonzero(np.append(True, np.diff(windows[order]) != 0)) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[rank < most]


def _search(anchors: Anchors, alike: bool, most: int):
    """The best rows of each window, among the rows of one task."""
    strongest = np.argsort(-(anchors.vectors ** 2).sum(axis=0), kind="stable")
    vectors, wide = anchors.vectors[:, strongest], anchors.low.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = anchors.low.copy()
        windows, scores, ids = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
        for batch in batches:
            rows, usable = _steps(batch.column("embedding"), vectors.shape[1])
            rows = rows[usable][:, strongest]
            names, labels = (batch.column(c).to_numpy(zero_copy_only=False)[usable] for c in ("vec_id", "label"))
            for first in range(0, len(vectors), 512):
                few = slice(first, first + 512)
                for at in range(0, len(rows), SCORES // 512):
                    part = slice(at, at + SCORES // 512)
                    floors = low[few].min(axis=1)
                    total = scores_above(vectors[few], floors, rows[part])
                    a, r = np.nonzero(total >= np.maximum(floors, -1e300)[:, None])
                    found, a, r = total[a, r], a + first, r + at
                    fit = ((labels[r] == anchors.labels[a]) == alike) & (names[r] != anchors.ids[a])
                    found, a, r = found[fit], a[fit], r[fit]
                    for w in range(wide):
                        inside = (found >= low[a, w]) & (found <= anchors.high[a, w])
                        windows = np.append(windows, a[inside] * wide + w)
                        scores, ids = np.append(scores, found[inside]), np.append(ids, names[r[inside]])
                    kept = _best(windows, scores, ids, most)
                    windows, scores, ids = windows[kept], scores[kept], ids[kept]
                    # A full window only takes rows that are as good as its last one.
                    ends = np.flatnonzero(np.bincount(windows, minlength=low.size) == most)
                    low.ravel()[ends] = scores[np.searchsorted(windows, ends, side="right") - 1]
        a, w = windows // wide, windows % wide
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchors.ids[a], w, anchors.partners[a, w], np.nan_to_num(anchors.high[a, w], posinf=0).astype(np.int64), ids, scores.astype(np.int64))],
            names=["anchor_id", "place", "positive_id", "positive_score", "vec_id", "score"])
    return run


def _searched(rows: DataFrame, anchors: Anchors, alike: bool, most: int) -> DataFrame:
    found = rows.mapInArrow(_search(anchors, alike, most),
                            "anchor_id long, place long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _nearest_alike(rows: DataFrame, anchors: Anchors, most: int) -> Anchors:
    """The anchors with a window below each of their ``most`` nearest rows of the same label."""
    norms = (anchors.vectors ** 2).sum(axis=1)
    partners, high = np.full((len(norms), most), -1), np.full((len(norms), most), -np.inf)
    missing = np.arange(len(norms))
    for part in NEARBY:
        if not len(missing):
            break
        low = np.where(norms > 0, norms * part, -np.inf)[missing, None] if np.isfinite(part) else np.full((len(missing), 1), part)
        found = _searched(rows, anchors.where(missing)._replace(low=low), True, most).toArrow()
        names, rank, ids, scores = (found[c].to_numpy() for c in ("anchor_id", "rank", "vec_id", "score"))
        order = np.argsort(anchors.ids)
        a = order[np.searchsorted(anchors.ids, names, sorter=order)]
        partners[a, rank - 1], high[a, rank - 1] = ids, scores
        missing = missing[~np.isfinite(high[missing, most - 1])]
    return anchors._replace(partners=partners, high=high)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that score no higher.

    ``vectors`` holds vec_id, embedding and label; ``is_anchor`` chooses the
    anchors among them. Components count in whole steps of 1/256, rounded
    down, and a score is the inner product of two vectors, exact up to 2^53.
    Higher scores come first, then smaller ids. A negative must reach ``percent``
    / 100 of the positive's score, so positives below 0 have none.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score), rank from 1; anchors and positives without negatives have no
    row. Rows with a null id, label or vector, or with a null or non-finite
    component, take no part. A shorter vector counts as ended by zeros. Rows
    that repeat an id are ranked each by itself, but never for that id; of
    anchors that repeat an id, the least label and vector count. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.xxhash64("label").alias("label"), F.col("embedding").cast("array<double>"),
                          is_anchor.alias("chosen"), F.col("label").isNotNull().alias("labelled")).where("labelled and vec_id is not null")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    anchors = written(rows.where(F.col("chosen") & usable).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
                      .select("vec_id", "v.*"), "anchors")
    size = anchors.agg(F.sum(8 * F.greatest(F.size("embedding"), F.lit(1)))).first()[0] or 0
    blocks, found = -(-2 * size // ANCHOR_BYTES), []
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if not len(table):
            continue
        ids, empty = table["vec_id"].to_numpy(), np.zeros((len(table), 1), np.int64)
        block_anchors = Anchors(ids, table["label"].to_numpy(), _steps(table["embedding"])[0], empty, empty, np.full(empty.shape, np.inf))
        wanted = _nearest_alike(rows, block_anchors, positives)
        whole = np.maximum(wanted.high, 0).astype(np.int64)
        least = np.where(wanted.high >= 0, -(-whole * percent // 100), np.inf)
        first = written(_searched(rows, wanted._replace(low=np.maximum(least, np.ceil(wanted.high * ALMOST))), False, negatives), "negatives")
        full = first.where(F.col("rank") == negatives).select("anchor_id", "place").toArrow()
        order = np.argsort(ids)
        least[order[np.searchsorted(ids, full["anchor_id"].to_numpy(), sorter=order)], full["place"].to_numpy()] = np.inf
        open_anchors = np.isfinite(least).any(axis=1)
        done = first.join(F.broadcast(first.where(F.col("rank") == negatives).select("anchor_id", "place")), ["anchor_id", "place"], "left_semi")
        found.append(done)
        if open_anchors.any():
            found.append(written(_searched(rows, wanted._replace(low=least).where(open_anchors), False, negatives), "negatives"))
    if not found:
        return anchors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    together = found[0]
    for more in found[1:]:
        together = together.unionByName(more)
    return together.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                           F.col("score").alias("negative_score"))
