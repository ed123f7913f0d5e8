"""Keep or reject documents by two classifiers that teach each other.

One classifier sees only what a text is made of, the other only what is known
about its page: source, language, length and layout. In each round both
are fitted to the labelled documents and to those unlabelled ones of which the
other view was sure in the round before, so each learns from cases that its own
view finds hard. At last both are calibrated on labelled documents that neither
has learned from, and their evidence is added.

Fits are Newton steps: tasks sum small matrices over all documents, and only
these sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table, sparing, written
from roadpulse.llm.words import PIECE_BYTES, PUNCTUATION, WHITE_SPACE, hashed_blocks

ROUNDS, STEPS = 4, 4
# One labelled document in so many is kept for the calibration.
KEPT_APART = 5
# A view is sure of a document from this chance on; its opinion counts a part of a label.
SURE, OPINION = 0.98, 0.2
# Buckets for the values of source and language.
PAGE_BUCKETS = 32

_LOWER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_ODD = PUNCTUATION & ~WHITE_SPACE & ~np.isin(np.arange(256), list(b".,;:'\"!?()-"))
_BREAK = np.arange(256) == 10
TEXT_FEATURES = 13


def _sums(table: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text the table marks."""
    total = np.zeros(len(offsets) - 1, np.int64)
    for at in range(0, len(data), PIECE_BYTES):
        total += np.diff(np.searchsorted(np.flatnonzero(table[data[at:at + PIECE_BYTES]]), offsets - at))
    return total


def line_counts(texts: pa.Array) -> np.ndarray:
    """How many lines each text has; an empty or null one has one."""
    column = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return _sums(_BREAK, np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]) + 1


def text_features(texts: pa.Array) -> np.ndarray:
    """What each text is made of: shares of kinds of characters, repeated words, and the squares of some."""
    found = []
    column = texts.cast(pa.large_string()).fill_null("")
    for at, hashes, starts in hashed_blocks(column):
        part = column.slice(at, len(starts) - 1)
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        size = np.maximum(1, np.diff(offsets))
        words = np.diff(starts)
        doc = np.repeat(np.arange(len(words)), words)
        again = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
        repeats = np.bincount(doc[1:][again], minlength=len(words)) / np.maximum(1, words)
        variety = np.array([len(np.unique(hashes[a:b])) for a, b in zip(starts[:-1], starts[1:], strict=True)]) / np.maximum(1, words) ** 0.8
        letters = np.maximum(1, _sums(_LOWER | _UPPER, data, offsets))
        upper, odd = _sums(_UPPER, data, offsets) / letters, _sums(_ODD, data, offsets) / np.maximum(1, words)
        marks = _sums(PUNCTUATION & ~WHITE_SPACE, data, offsets) / np.maximum(1, words)
        found.append(np.column_stack([
            upper, odd, np.minimum(marks, 5), repeats, np.minimum(variety, 3), _sums(_DIGIT, data, offsets) / size, np.minimum(size / np.maximum(1, words), 30) / 10,
            words == 0, np.minimum(odd, 1) ** 0.5, upper ** 0.5, repeats ** 0.5, odd > 0.1, repeats > 0.2]))
    return np.concatenate([np.zeros((0, TEXT_FEATURES)), *found])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = np.column_stack([np.ones(len(batch)), text_features(batch.column("text"))]).astype(np.float32)
        chars = np.log1p(batch.column("chars").to_numpy(zero_copy_only=False))
        lines = np.log1p(line_counts(batch.column("text")))
        page = np.zeros((len(batch), 5 + PAGE_BUCKETS), np.float32)
        page[:, :5] = np.column_stack([np.ones(len(batch)), chars / 10, lines / 5, (chars - lines) / 10, (chars - lines) ** 2 / 100])
        for name in ("source", "lang"):
            page[np.arange(len(batch)), 5 + batch.column(name).to_numpy(zero_copy_only=False)] = 1
        lists = [pa.array(list(x), pa.list_(pa.float32())) for x in (own, page)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *lists], names=[*batch.schema.names[:3], "of_text", "of_page"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 1))


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _newton(weights: dict[str, np.ndarray], teachers: dict[str, np.ndarray] | None):
    """Sums of a Newton step for each view; ``teachers`` are the views' weights of the round before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {k: np.zeros((len(w), len(w) + 1)) for k, w in weights.items()}
        for batch in batches:
            label = batch.column("quality").cast(pa.float64()).fill_null(-1).to_numpy(zero_copy_only=False)
            views = {k: _matrix(batch.column(k)) for k in weights}
            for name, other in (("of_text", "of_page"), ("of_page", "of_text")):
                x, count, y = views[name], (label >= 0).astype(float), np.maximum(label, 0)
                if teachers is not None and len(batch):
                    told = _chance(views[other] @ teachers[other])
                    sure = (label < 0) & (np.abs(told - 0.5) >= SURE - 0.5)
                    count, y = np.where(sure, OPINION, count), np.where(sure, told > 0.5, y)
                if len(batch):
                    p = _chance(x @ weights[name])
                    total[name][:, :-1] += (x * (count * p * (1 - p))[:, None]).T @ x
                    total[name][:, -1] += x.T @ (count * (y - p))
        yield pa.RecordBatch.from_arrays([pa.array(list(total)), pa.array([t.ravel() for t in total.values()], pa.list_(pa.float64()))],
                                         names=["view", "sums"])
    return run


def _fitted(features: DataFrame, weights: dict[str, np.ndarray], teachers: dict | None) -> dict[str, np.ndarray]:
    for _ in range(STEPS):
        parts = features.mapInArrow(sparing(_newton(weights, teachers)), "view string, sums array<double>")
        sums = parts.select("view", F.posexplode("sums").alias("at", "sum")).groupBy("view", "at").agg(F.sum("sum").alias("sum")).toArrow().to_pylist()
        weights = dict(weights)
        for name, old in weights.items():
            total = np.zeros(len(old) * (len(old) + 1))
            for row in sums:
                if row["view"] == name:
                    total[row["at"]] = row["sum"]
            total = total.reshape(len(old), -1)
            step = np.linalg.solve(total[:, :-1] + np.eye(len(old)), total[:, -1] - old)
            weights[name] = old + step * min(1, 5 / max(1e-9, np.abs(step).max()))
    return weights


def _opinions(weights: dict[str, np.ndarray]):
    """Each view's evidence for a document, as log-odds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = [np.clip(_matrix(batch.column(k)) @ w, -12, 12) if len(batch) else np.zeros(0) for k, w in weights.items()]
            both = np.column_stack([np.ones(len(batch)), *odds]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(list(both), pa.list_(pa.float32())), pa.array(list(both[:, :1]), pa.list_(pa.float32()))],
                                             names=[*batch.schema.names[:3], "of_text", "of_page"])
    return run


_VIEWS = "row long, doc_id long, quality int, of_text array<float>, of_page array<float>"


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source) by what ``labels`` (doc_id, quality 0 or 1) teach.

    Returns (row, doc_id, score, keep), one row per input row: score is the
    chance that the quality is 1, keep whether it is at least a half; row is
    the hash of all four columns, by which a caller finds its rows again. Null texts,
    languages and sources are values like others; labels without value or
    document are ignored, and of several for a document the highest holds.
    Without any label to calibrate by, all chances are a half, and all documents stay.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("quality").cast("int").alias("quality"))
    bucket = lambda name, first, size: (F.pmod(F.xxhash64(F.lit(name), name), F.lit(size)) + first).alias(name)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(row_hash().alias("row"), F.col("doc_id").cast("long"), F.lit(None).cast("int").alias("quality"), text.alias("text"),
                       F.length(text).alias("chars"),
                       bucket("source", 0, 24), bucket("lang", 24, 8))
    features = rows.mapInArrow(sparing(_features), _VIEWS).drop("quality").join(known, "doc_id", "left")
    features = written(features.select("row", "doc_id", "quality", "of_text", "of_page"), "quality-features")

    apart = F.pmod(F.xxhash64("doc_id"), F.lit(KEPT_APART)) == 0
    taught = features.withColumn("quality", F.when(~apart, F.col("quality")))
    weights, teachers = {"of_text": np.zeros(1 + TEXT_FEATURES), "of_page": np.zeros(5 + PAGE_BUCKETS)}, None
    for _ in range(ROUNDS):
        teachers = weights = _fitted(taught, weights, teachers)
    # Written, so that they aren't formed anew in each step; two functions in a row would also take two Python workers a core.
    opinions = written(features.mapInArrow(sparing(_opinions(weights)), _VIEWS), "quality-opinions")
    together = _fitted(opinions.where(apart), {"of_text": np.zeros(3), "of_page": np.zeros(1)}, None)["of_text"]
    odds = sum((F.get("of_text", F.lit(i)) * float(w) for i, w in enumerate(together)), F.lit(0.0))
    return opinions.select("row", "doc_id", (1 / (1 + F.exp(-odds))).alias("score")).withColumn("keep", F.col("score") >= 0.5)


def row_hash():
    """The hash by which :func:`judged_documents` names a row."""
    return F.xxhash64("doc_id", "text", "lang", "source")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones."""
    return judged_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels")).drop("row")
