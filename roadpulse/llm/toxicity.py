"""Toxic passages by maximum-scoring segments, and the chance that a document is toxic.

Each word scores its log-odds between toxic and other labelled documents, drawn
towards its frequency in the whole corpus by a Dirichlet prior. Words without
clear evidence cost a little. A linear scan then finds every maximal segment of
a text: a passage whose total no extension or cut could raise. Long texts reach
high totals by chance more often, which extreme-value statistics correct: a
segment counts by how many such would be expected in as many ordinary words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table
from roadpulse.llm.words import PUNCTUATION, hashed_blocks, hashed_texts, mixed, ngrams

# Labelled documents to learn from, at most: a bound on what one learner holds.
LABELLED_ROWS = 200_000
# Weight of the corpus frequencies, in words, and standard errors that make a word's evidence clear.
PRIOR_WORDS = 1000.0
CLEAR = 3.5
# Cost of any other word.
COST = 0.2


@dataclass
class Lexicon:
    """Words with evidence of toxicity, and how totals translate into a probability."""

    words: np.ndarray
    scores: np.ndarray
    decay: float = 1.0  # of the number of chance segments with the total wanted
    rate: float = 1.0  # of chance segments per word
    slope: float = 1.0
    offset: float = 0.0

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of lexicon words in ``hashes``, and their scores."""
        if not len(self.words):
            return np.zeros(0, np.int64), np.zeros(0)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        places = np.flatnonzero(self.words[at] == hashes)
        return places, self.scores[at[places]]

    def evidence(self, totals: list[float], words: int) -> float:
        """Minus the logarithm of how likely chance gives a text of so many words its best segments."""
        if not totals:
            return 0.0
        expected = [self.rate * max(words, 1) * math.exp(-self.decay * t) for t in totals]
        return sum(max(0.0, -math.log(max(e, 1e-300))) for e in expected)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-min(60.0, max(-60.0, self.slope * evidence + self.offset))))


def maximal_segments(places: np.ndarray, scores: np.ndarray, cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, total) of a text whose words outside ``places`` cost ``cost`` each.

    Each candidate keeps the totals before it and up to its end. A new one joins
    the nearest earlier candidate that began lower, unless that one ended at
    least as high.
    """
    kept: list[tuple[int, int, float, float]] = []
    total, last = 0.0, 0
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        before = total - cost * (place - last)
        total, last = before + score, place + 1
        if score <= 0:
            continue
        start, low = place, before
        at = len(kept) - 1
        while True:
            while at >= 0 and kept[at][2] >= low:
                at -= 1
            if at < 0 or kept[at][3] >= total:
                break
            start, low = kept[at][0], kept[at][2]
            del kept[at:]
            at -= 1
        kept.append((start, last, low, total))
    return [(start, end, high - low) for start, end, low, high in kept]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two min-hashes of each text's word trigrams; near copies mostly agree in both, texts that only share a passage hardly ever."""
    for batch in batches:
        pairs = [(g.min(), mixed(g).min()) if len(g) else (0, 0)
                 for g in (ngrams(h, 3) for h in hashed_texts(batch.column("text"), PUNCTUATION))]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), *(pa.array(np.array([p[k] for p in pairs], np.uint64).view(np.int64)) for k in (0, 1))],
                                         names=["doc_id", "toxic", "one", "two"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and how many other documents hold each word, counted a batch at a time."""
    for batch in batches:
        hashes = [np.zeros(0, np.uint64), *(np.unique(h) for h in hashed_texts(batch.column("text"), PUNCTUATION))]
        toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False) == 1, [len(h) for h in hashes[1:]])
        words, at = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = [np.bincount(at[chosen], minlength=len(words)) for chosen in (toxic, ~toxic)]
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, counts)], names=["word", "toxic", "other"])


def _corpus_counts(words: np.ndarray):
    """How often the given words occur in a partition, and how many words it has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, counts, total = Lexicon(words, np.arange(len(words))), np.zeros(len(words), np.int64), 0
        for batch in batches:
            for _, hashes, _ in hashed_blocks(batch.column("text"), PUNCTUATION):
                counts += np.bincount(lexicon.known(hashes)[1].astype(np.int64), minlength=len(words))
                total += len(hashes)
        yield pa.RecordBatch.from_arrays([pa.array([*range(len(words)), -1]), pa.array([*counts.tolist(), total])], names=["word", "n"])
    return run


def _scored(lexicon: Lexicon):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, best, evidence, passages = [], [], [], []
            for at, hashes, offsets in hashed_blocks(batch.column("text"), PUNCTUATION):
                places, scores = lexicon.known(hashes)
                cuts = np.searchsorted(places, offsets)
                for i in range(len(offsets) - 1):
                    own = slice(cuts[i], cuts[i + 1])
                    found = maximal_segments(places[own] - offsets[i], scores[own]) if cuts[i] < cuts[i + 1] else []
                    totals = [t for _, _, t in found]
                    words.append(int(offsets[i + 1] - offsets[i]))
                    best.append(max(totals, default=0.0))
                    evidence.append(lexicon.evidence(totals, words[-1]))
                    passages.append([{"start": s, "end": e, "score": t} for s, e, t in found])
            chances = [lexicon.probability(e) for e in evidence]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(words, pa.int64()), pa.array(best, pa.float64()), pa.array(evidence, pa.float64()),
                 pa.array(chances, pa.float64()),
                 pa.array(passages, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))],
                names=[*batch.schema.names[1:], "words", "best", "evidence", "score", "passages"])
    return run


_SCORED = "words long, best double, evidence double, score double, passages array<struct<start:long,end:long,score:double>>"


def _log_odds(counts: pa.Table, corpus: np.ndarray, corpus_words: int, toxic_words: int, other_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each word and its standard errors, with the corpus as a Dirichlet prior."""
    prior = PRIOR_WORDS * corpus / max(1, corpus_words) + 0.5
    toxic, other = counts["toxic"].to_numpy() + prior, counts["other"].to_numpy() + prior
    odds = np.log(toxic / (toxic_words + PRIOR_WORDS - toxic)) - np.log(other / (other_words + PRIOR_WORDS - other))
    return odds, odds / np.sqrt(1 / toxic + 1 / other)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly damped logistic fit."""
    design, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -60, 60)))
        slope = design.T @ (y - p) - 0.01 * weights
        weights += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.01 * np.eye(2), slope)
        if np.abs(slope).max() < 1e-6:
            break
    return float(weights[0]), float(weights[1])


def learn(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> Lexicon:
    """Learn a lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Word evidence comes from at most about ``labelled_rows`` labelled documents,
    chosen by their ids' hashes, and from one of several near copies with the
    same label; the corpus frequencies come from all documents.
    Without a toxic word nothing is toxic beyond the share of toxic labels.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, labelled_rows / max(1, known.count()))
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000))
    learned = docs.join(chosen, "doc_id").select(F.col("doc_id").cast("long"), "text", F.col("toxic").cast("int").alias("toxic"))
    # A text that was copied many times, with small edits, is evidence only once: the copy with the smallest id.
    apart = (learned.mapInArrow(_sketches, "doc_id long, toxic int, one long, two long")
             .groupBy("toxic", "one", "two").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    counted = learned.join(F.broadcast(apart), "doc_id", "left_semi").select("text", "toxic").mapInArrow(_word_counts, "word long, toxic long, other long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).persist()
    totals = counted.agg(F.sum("toxic"), F.sum("other")).first()
    toxic_words, other_words = (int(t or 0) for t in totals)
    # At least three times the share of other documents: few words, and any clear one is among them.
    counts = counted.where((F.col("toxic") >= 3) & (F.col("toxic") * other_words > 3 * F.col("other") * toxic_words)).orderBy("word").toArrow()
    counted.unpersist()
    words = counts["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    counts, words = counts.take(pa.array(order)), words[order]
    corpus = docs.select("text").mapInArrow(_corpus_counts(words), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    found = dict(zip(corpus["word"].to_pylist(), corpus["n"].to_pylist(), strict=True))
    odds, errors = _log_odds(counts, np.array([found.get(i, 0) for i in range(len(words))]), found.get(-1, 0), toxic_words, other_words)
    clear = errors >= CLEAR
    lexicon = Lexicon(words[clear], odds[clear])

    seen = learned.select("text", "toxic").mapInArrow(_scored(lexicon), f"toxic int, {_SCORED}").select("toxic", "words", "best", F.col("passages.score").alias("totals")).toArrow()
    toxic, length, best = (seen[c].to_numpy() for c in ("toxic", "words", "best"))
    if len(seen) and len(lexicon.words):
        # Gumbel: the best total of ordinary texts grows with the logarithm of their length. Its moments give both constants.
        ordinary = (toxic == 0) & (length > 0)
        if ordinary.any():
            surplus = best[ordinary] - np.log(length[ordinary])
            lexicon.decay = float(np.clip(math.pi / math.sqrt(6 * max(surplus.var(), 1e-9)), 0.2, 1.0))
            held = max(1, int((best[ordinary] > 0).sum()))
            lexicon.rate = held / float(length[ordinary].sum())
    evidence = np.array([lexicon.evidence(t, n) for t, n in zip(seen["totals"].to_pylist(), length, strict=True)])
    if len(seen):
        lexicon.slope, lexicon.offset = _logistic(evidence, (toxic == 1).astype(float))
    return lexicon


def toxic_passages(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score each text of ``docs`` (doc_id, text).

    Returns (doc_id, words, best, evidence, score, passages), one row per input
    row: score is the chance that the document is toxic, passages its maximal
    segments as (start, end, score) in words. Null and empty texts have no
    passages and the score of a text without evidence. Other columns are ignored.
    """
    return docs.selectExpr("text", "cast(doc_id as long) as doc_id").mapInArrow(_scored(lexicon), f"doc_id long, {_SCORED}")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels of four fifths of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = learn(docs, read_table(spark, root, "labels").where(~held_out))
    return toxic_passages(docs, lexicon).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages")
