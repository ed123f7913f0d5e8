"""Log-likelihood of whole documents under a language model learned from the corpus.

Word counts come from every training document. The most frequent words have
numbers in a gated recurrent network (see :mod:`roadpulse.llm.recurrent`);
others share its last class in proportion to their counts. The network learns
by truncated back-propagation from every word of the training documents: each
task trains a copy on the documents it reads, and the copies are averaged, round
by round. Learning and scoring carry the state across windows.

Only the counts of frequent words travel to every task; those of the long tail
are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.recurrent import Network
from roadpulse.llm.tables import read_table, written
from roadpulse.llm.words import hashed_blocks

# Words with a number in the network; a text's end is one more.
NUMBERED_WORDS = 8191
# Words whose counts every task holds, at 12 bytes each.
COUNTED_WORDS = 500_000
# Rounds of averaging, and documents for each copy of the network: more documents train more copies.
ROUNDS, DOCUMENTS_A_COPY = 2, 5000
# Words that a copy holds at once, about, and pieces in which copies are averaged.
WORDS_HELD, PIECES = 1_000_000, 64
END = 0


@dataclass
class Vocabulary:
    """Counts of the frequent words, sorted by hash, and their numbers in the network; ``others`` is that of all other words."""

    words: np.ndarray
    counts: np.ndarray
    numbers: np.ndarray
    texts: int
    tokens: int
    kinds: int
    others: int

    def numbered_counts(self) -> np.ndarray:
        """Counts by number: the end of a text, then the words."""
        counts = np.zeros(self.others + 1, np.int64)
        np.maximum.at(counts, self.numbers, self.counts)
        counts[END] = self.texts
        return counts[:-1]

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the table, and whether it is there."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes

    def read(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the words of a block of texts."""
        at, known = self.places(hashes)
        return np.where(known, self.numbers[at], self.others) if len(self.words) else np.full(len(hashes), self.others)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *(h for _, h, _ in hashed_blocks(batch.column("text")))]),
                                  return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts.astype(np.int64))], names=["word", "n"])


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` (word, n) with the highest n, about ``most`` of them, or all if there are fewer.

    The least n is read off a small histogram, so no task sorts the words. Where
    only some words of about the same n have room, their hashes choose.
    """
    level, left = F.floor(16 * F.log2("n")), most
    for lowest, words in sorted(map(tuple, counts.groupBy(level).count().collect()), reverse=True):
        if words > left:
            cut = int(left / words * 2**64) - 2**63
            return counts.where((level > lowest) | (level == lowest) & (F.col("word") < cut))
        left -= words
    return counts


def _sequences(vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """All texts as word numbers, some at a time, with ``END`` before, between and after them."""
    held, words = [np.array([END], np.int32)], 0
    for batch in batches:
        for _, hashes, offsets in hashed_blocks(batch.column("text")):
            held.append(np.insert(vocabulary.read(hashes).astype(np.int32), offsets[1:], END))
            words += len(held[-1])
            if words >= WORDS_HELD:
                yield np.concatenate(held)
                held, words = held[:1], 0
    if words:
        yield np.concatenate(held)


def _trained(vocabulary: Vocabulary, network: Network):
    """Trains a copy of the network on a partition; returns its parameters in pieces and how many words it read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = network.train(_sequences(vocabulary, batches), END)
        if words:
            pieces = np.array_split(np.concatenate([v.ravel() for v in network.values.values()]).astype(np.float32), PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([words] * PIECES, pa.int64()),
                                              pa.array([p.tobytes() for p in pieces], pa.binary())], names=["piece", "words", "value"])
    return run


def _mean(copies: pa.Table) -> pa.Table:
    """The mean of one piece over all copies, weighted by the words they read."""
    values = np.stack([np.frombuffer(v, np.float32) for v in copies["value"].to_pylist()])
    mean = np.average(values, axis=0, weights=copies["words"].to_numpy()).astype(np.float32)
    return pa.table({"piece": copies["piece"][:1], "value": pa.array([mean.tobytes()], pa.binary())})


def _scored(vocabulary: Vocabulary, network: Network):
    """Scores of whole texts, but for what the counts of rare words add."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.log10(vocabulary.counts + 1.0)
        spread = vocabulary.tokens + vocabulary.kinds + 1
        outside = spread - int((vocabulary.numbered_counts() + 1).sum())
        for batch in batches:
            texts, rows = [], []
            for _, hashes, offsets in hashed_blocks(batch.column("text")):
                at, known = vocabulary.places(hashes)
                numbers = np.where(known, vocabulary.numbers[at], vocabulary.others) if len(vocabulary.words) else np.full(len(hashes), vocabulary.others)
                own = np.where(known, counts[at], 0.0) if len(counts) else np.zeros(len(hashes))
                other = numbers == vocabulary.others
                for i in range(len(offsets) - 1):
                    part = slice(offsets[i], offsets[i + 1])
                    texts.append(np.append(numbers[part].astype(np.int32), np.int32(END)))
                    rare = hashes[part][~known[part]]
                    rows.append((int(offsets[i + 1] - offsets[i]) + 1, len(rare), float(own[part].sum()), float(own[part][other[part]].sum()),
                                 int(other[part].sum()), rare.view(np.int64)))
            read = network.score(texts, END) / math.log(10)
            tokens, unseen, own, others, n_others, rare = zip(*rows, strict=True) if rows else ([],) * 6
            tokens = np.array(tokens, np.int64)
            base = np.array(own) + math.log10(vocabulary.texts + 1) - tokens * math.log10(spread)
            score = read + np.array(others) - np.array(n_others) * math.log10(max(1, outside))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(tokens), pa.array(tokens - np.array(unseen, np.int64)), pa.array(base, pa.float64()),
                 pa.array(score, pa.float64()), pa.array(rare, pa.list_(pa.int64()))],
                names=[*batch.schema.names[1:], "n_tokens", "n_known", "base_score", "score", "rare"])
    return run


def _learned(network: Network, vocabulary: Vocabulary, rows: DataFrame) -> Network:
    """``network`` after learning from all ``rows`` (row, text), a part of them in each round."""
    copies = max(rows.sparkSession.sparkContext.defaultParallelism, vocabulary.texts // DOCUMENTS_A_COPY)
    for turn in range(ROUNDS):
        pieces = (rows.where(F.pmod("row", F.lit(ROUNDS)) == turn).select("text").coalesce(copies)
                  .mapInArrow(_trained(vocabulary, network), "piece int, words long, value binary")
                  .groupBy("piece").applyInArrow(_mean, "piece int, value binary").toArrow().sort_by("piece"))
        if len(pieces):
            values, at = np.frombuffer(b"".join(pieces["value"].to_pylist()), np.float32), 0
            for name, old in network.values.items():
                network.values[name] = values[at:at + old.size].reshape(old.shape).copy()
                at += old.size
    return network


def log_likelihoods(docs: DataFrame, held_out: Column, numbered_words: int = NUMBERED_WORDS,
                    counted_words: int = COUNTED_WORDS) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from those for which ``held_out`` is not true.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score), one row per input row. Tokens are the words and the text's end;
    n_known of them occur in the training texts, which have train_tokens. score
    is the model's log10 probability of the whole text, base_score that of a
    unigram model with one count added to each word and to the unseen.
    Null and empty texts are their end alone. Repeated rows stay and are learned
    from as often. Other columns are ignored.
    """
    rows = docs.select("text", F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.xxhash64("doc_id", "text").alias("row"))
    learned = rows.where("not held_out").select("row", "text")
    counts = written(learned.select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, kinds = counts.agg(F.sum("n"), F.count("*")).first()
    texts = learned.count()
    frequent = frequent_words(counts, counted_words).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, own = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    others = min(numbered_words, len(words)) + 1
    numbers = np.minimum(np.arange(1, len(words) + 1), others)
    order = np.argsort(words)
    vocabulary = Vocabulary(words[order], own[order], numbers[order], texts, int(tokens or 0) + texts, int(kinds) + (texts > 0), others)

    numbered = vocabulary.numbered_counts()
    outside = vocabulary.tokens + vocabulary.kinds + 1 - int((numbered + 1).sum())
    network = _learned(Network(numbered + 1, outside), vocabulary, learned)

    scored = written(rows.mapInArrow(
        _scored(vocabulary, network),
        "doc_id long, held_out boolean, row long, n_tokens long, n_known long, base_score double, score double, rare array<long>"), "scores")
    rare = (scored.where(F.size("rare") > 0).select("row", "rare").dropDuplicates(["row"]).select("row", F.explode("rare").alias("word"))
            .join(counts, "word").groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("more")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of all documents, learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return log_likelihoods(read_table(spark, root, "documents"), held_out)
