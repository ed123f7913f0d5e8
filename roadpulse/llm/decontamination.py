"""Find passages of benchmark items in training documents, edited copies included.

Word trigrams of the items are seeds. A rare one, in at most one document of a
thousand, leads to its item by itself; a common one only where the text around it
shares other words in a row with the item, since an edited copy may have kept
nothing but common phrases. The text around a seed is aligned with the item by
Smith-Waterman over words, which scores a copy by what is left of the item after
changes, insertions and losses.

Items are taken in blocks of bounded size, which every task holds; documents are
read twice for each block, to count seeds and to search, and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm.tables import read_table, sparing
from roadpulse.llm.words import PUNCTUATION, hashed_texts, ngrams

SEED_WORDS = 3
# Seeds in a larger share of all documents are common.
RARE_SHARE = 0.001
# Edited copies of shorter items can't be told from ordinary phrases; only whole ones count.
LEAST_WORDS = 8
# Items of fewer words may keep a trigram and no other two words in a row, so all their seeds count as rare.
PAIRED_WORDS = 10
# Items searched for together, at most, and about how many characters they have.
ITEMS_TOGETHER, CHARACTERS_TOGETHER = 20_000, 20_000_000
# Scripts that leave out spaces; each character is a word.
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
# Points for an equal word, another word and a missing word.
EQUAL, OTHER, MISSING = 2, -1, -1


def _words_of(texts: pa.Array) -> Iterator[np.ndarray]:
    """Word hashes of each text, scripts without spaces cut into characters."""
    return hashed_texts(pc.replace_substring_regex(texts.cast(pa.large_string()), UNSPACED, r" \1 "), PUNCTUATION)


class Seeds:
    """Looks up which seeds of some items occur where in a sequence of words."""

    def __init__(self, items: list[np.ndarray]):
        grams = [ngrams(words, SEED_WORDS) for words in items]
        of = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], of[order]
        self.rare = np.ones(len(order), bool)
        self.marks = np.zeros(1 << 20, bool)
        self.marks[self._mark(self.hashes)] = True

    @staticmethod
    def _mark(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << 20) - 1)).astype(np.int64)

    def found(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``grams``, index of the seed in the sorted list) of every occurrence."""
        at = np.flatnonzero(self.marks[self._mark(grams)])
        first = np.searchsorted(self.hashes, grams[at], side="left")
        count = np.searchsorted(self.hashes, grams[at], side="right") - first
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), np.repeat(first, count) + within


def align(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of ``item`` against any part of ``words``, and where that part ends."""
    steps = np.arange(len(words) + 1) * -MISSING
    row, best, end = np.zeros(len(words) + 1, np.int64), 0, 0
    for word in item:
        open_row = np.maximum(row + MISSING, 0)
        np.maximum(open_row[1:], row[:-1] + np.where(words == word, EQUAL, OTHER), out=open_row[1:])
        row = np.maximum.accumulate(open_row + steps) - steps  # a word of the text that the item lacks
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


def _needed(item: np.ndarray, least: float) -> float:
    """The share of an item's own score that a copy must reach."""
    return least if len(item) >= LEAST_WORDS else 1.0


def _within_reach(found: np.ndarray, items: list[np.ndarray], words: np.ndarray, least: float) -> np.ndarray:
    """Which of the items ``found`` have so many words in ``words`` that an alignment can reach ``least``."""
    kinds, back = np.unique(found, return_inverse=True)
    lengths = np.array([len(items[i]) for i in kinds])
    shared = np.add.reduceat(np.isin(np.concatenate([items[i] for i in kinds]), words), np.cumsum(lengths) - lengths, dtype=np.int64)
    return (shared >= least * lengths)[back]


def _best(item: np.ndarray, part: np.ndarray, least: float) -> tuple[int, int, float] | None:
    """(start, end, score) of the best copy of ``item`` in ``part``, if it is good enough."""
    if np.isin(item, part).sum() < least * len(item):
        return None
    score, end = align(item, part)
    if score < least * EQUAL * len(item):
        return None
    _, length = align(item[::-1], part[:end][::-1])
    return end - length, end, score / (EQUAL * len(item))


def _copies(item: np.ndarray, words: np.ndarray, places: np.ndarray, rare: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
    """(start, end, score) of the copies of ``item`` around its seeds at ``places``, which are in order; copies don't overlap.

    A copy is at most twice as long as the item. Each alignment covers a few such
    lengths, so the time grows with the length of the text.
    """
    reach, done, k = 2 * len(item) + SEED_WORDS, 0, 0
    pairs = ngrams(item, 2)
    while k < len(places):
        at = int(places[k])
        low, high, go_on = max(done, at - reach), at + 2 * reach, at + reach
        found = None
        # A seed has two pairs of words; a copy without a rare one has more.
        if rare[k:np.searchsorted(places, high)].any() or np.isin(pairs, ngrams(words[low:high], 2)).sum() > 2:
            while (found := _best(item, words[low:high], least)) and low + found[0] > at:
                high = go_on = low + found[0]  # a better copy further on, which has its turn later
        if found:
            done = go_on = low + found[1]
            yield low + found[0], done, found[2]
        k = max(k, int(np.searchsorted(places, go_on)))


def _passages(words: np.ndarray, items: list[np.ndarray], seeds: Seeds, least: float) -> Iterator[tuple]:
    """(item, start, end, score) of each part of a text that holds enough of an item."""
    at, seed = seeds.found(ngrams(words, SEED_WORDS))
    if not len(at):
        return
    possible = _within_reach(seeds.items[seed], items, words, least)
    at, seed = at[possible], seed[possible]
    if not len(at):
        return
    of = seeds.items[seed]
    order = np.lexsort((at, of))
    at, of, rare = at[order], of[order], seeds.rare[seed[order]]
    firsts = np.flatnonzero(np.diff(of, prepend=-1))
    for first, last in zip(firsts, [*firsts[1:], len(of)], strict=True):
        item = items[of[first]]
        for start, end, score in _copies(item, words, at[first:last], rare[first:last], _needed(item, least)):
            yield int(of[first]), start, end, score


def _seed_counts(seeds: Seeds):
    """In how many documents of a partition each seed occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(seeds.hashes), np.int64)
        for batch in batches:
            for words in _words_of(batch.column("text")):
                counts[np.unique(seeds.found(ngrams(words, SEED_WORDS))[1])] += 1
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met])], names=["seed", "n"])
    return run


def _search(ids: list, items: list[np.ndarray], seeds: Seeds, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, ids[item], start, end, score)
                    for doc, words in zip(batch.column("doc_id"), _words_of(batch.column("text")), strict=True)
                    for item, start, end, score in _passages(words, items, seeds, least)]
            docs, found, starts, ends, scores = zip(*rows, strict=True) if rows else ([],) * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array([d.as_py() for d in docs], pa.int64()), pa.array(found, pa.int64()), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64()), pa.array(scores, pa.float64())],
                names=["doc_id", "item_id", "start_word", "end_word", "score"])
    return run


def leaked_passages(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Every passage of ``docs`` (doc_id, text) that repeats an item of ``benchmark`` (item_id, text).

    Returns (doc_id, item_id, start_word, end_word, score), a row per passage;
    words are separated by ASCII punctuation and white space, and each character
    of a script without spaces is one. score is the alignment's share of the
    item's own and at least ``least``: 1 for a whole copy, about 0.55 if three
    words in ten are others. A copy is found if it keeps three words in a row,
    and two others if those three are common. Items below eight words are found
    only whole, those below three only as a whole document. Null and empty texts
    hold no passage. Repeated documents and items give a row each. Other columns
    are ignored.
    """
    texts = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    wanted = benchmark.selectExpr("cast(item_id as long) as item_id", "text").where("text is not null")
    rows, characters = wanted.agg(F.count("*"), F.sum(F.length("text"))).first()
    blocks = max(-(-rows // ITEMS_TOGETHER), -(-(characters or 0) // CHARACTERS_TOGETHER))
    n_docs = texts.count() if blocks else 0
    found = []
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block).toArrow()
        words = [w.copy() for w in _words_of(rows["text"].combine_chunks())]
        worded = [i for i, w in enumerate(words) if len(w)]
        ids, items = [rows["item_id"][i].as_py() for i in worded], [words[i] for i in worded]
        if not items:
            continue
        seeds = Seeds(items)
        counts = texts.select("text").mapInArrow(sparing(_seed_counts(seeds)), "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
        common = counts.where(F.col("n") > RARE_SHARE * n_docs).toArrow()["seed"].to_numpy()
        seeds.rare[common] = np.array([len(items[i]) < PAIRED_WORDS for i in seeds.items[common]], bool)
        found.append(texts.mapInArrow(sparing(_search(ids, items, seeds, least)), "doc_id long, item_id long, start_word long, end_word long, score double"))
    none = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, start_word long, end_word long, score double")
    return reduce(DataFrame.union, found) if found else none


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """All passages of the benchmark in all documents."""
    return leaked_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
