"""Pack tokenised documents into training sequences of a fixed length.

A document longer than a sequence is cut; its full-length pieces are sequences
by themselves. The rest are dealt over windows by Karmarkar-Karp multiway
differencing: partial partitions with opposing imbalances are merged, the
largest window of one with the smallest of the other, until one near-equal
partition is left. If its largest window exceeds the capacity, the window
count rises and the pieces are dealt anew.

Each task packs the documents it reads, some thousands of pieces at a time, so
nothing is shuffled and a lost task repeats only its own share.
"""

from __future__ import annotations

import heapq
import os
import string
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from roadpulse.llm.tables import read_table, sparing

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 2048
END_OF_DOCUMENT = 1
# Pieces dealt together, and the longest of them: several must fit a window for near-equal sums.
PIECES_TOGETHER = 4000
LONGEST_PIECE = 512
# Characters of text whose new words are looked up together.
TEXT_TOGETHER = 250_000
# New words looked up by one call, which takes about a kilobyte for each.
WORDS_TOGETHER = 10_000

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "ids binary")


_MARKS = string.punctuation.encode()


class WordIds(dict):
    """Token ids, as bytes, of each word met, for tokenizers that ignore case and treat words and punctuation apart.

    Beyond ``limit`` words, only those of the texts at hand are kept, which include the frequent ones.
    """

    def __init__(self, file: str, limit: int = 250_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(file), limit
        some = ["ab", "c", ",!", "d", "", "xq\u00e9zw", "\u4e2d\U0001f600", "7\t7"]
        self.apart = (self._ids("Ab  c,!\nd") == b"".join(map(self._ids, some[:4]))
                      and self._ids_of_each(some) == [self._ids(word) for word in some])

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _ids_of_each(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, by one call for all: most of a call's time doesn't depend on the text's length."""
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        begins = np.cumsum([0, *[len(word) + 1 for word in words]])
        cuts = (4 * np.searchsorted(np.array([begin for begin, _ in found.offsets], np.int64), begins)).tolist()
        ids = array("I", found.ids).tobytes()
        return [ids[begin:end] for begin, end in zip(cuts[:-1], cuts[1:], strict=True)]

    @staticmethod
    def _stem(word: bytes) -> bytes:
        """``word`` without the marks that follow its last letter."""
        stem = word.rstrip(_MARKS)
        return stem if stem != word and stem.decode()[-1:].isalpha() else word

    def __missing__(self, word: bytes) -> bytes:
        stem = self._stem(word)
        self[word] = ids = self[stem] + self[word[len(stem):]] if stem != word else self._ids(word.decode())
        return ids

    def of(self, texts: list[str]) -> Iterator[bytes]:
        """Unsigned little-endian 32-bit token ids of each of ``texts``, whose new words are looked up together."""
        # Special tokens are found before case is ignored.
        split = [text.encode().lower().replace(b"\n", b" ").split(b" ") if self.apart and "<|" not in text else None for text in texts]
        met = set().union(*filter(None, split))
        if len(self) >= self.limit:
            kept = {word: self[word] for word in met if word in self}
            self.clear()
            self.update(kept)
        new = {self._stem(word) for word in met if word not in self}
        new = [word for word in new if word not in self]
        for i in range(0, len(new), WORDS_TOGETHER):
            some = new[i:i + WORDS_TOGETHER]
            self.update(zip(some, self._ids_of_each([word.decode() for word in some]), strict=True))
        for text, words in zip(texts, split, strict=True):
            yield self._ids(text) if words is None else b"".join(map(self.__getitem__, words))


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a batch's documents, in groups of about ``TEXT_TOGETHER`` characters."""
    ids, texts, held = [], [], 0
    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
        ids.append(doc_id)
        texts.append(text.as_py() or "")
        held += len(texts[-1])
        if held >= TEXT_TOGETHER:
            yield ids, texts
            ids, texts, held = [], [], 0
    yield ids, texts


def _merged(left: tuple[list, list], right: tuple[list, list], windows: int, parts: list, pieces: int) -> tuple[list, list]:
    """Two partial partitions as one: the smallest windows of one meet the largest of the other if there are too many.

    Sums are negative, so that the largest come first. New nodes are noted in
    ``parts``. Among equal sums, those of ``left`` stay before those of ``right``.
    """
    both = len(left[0]) + len(right[0]) - windows
    if min(len(left[0]), len(right[0])) == 1:  # nearly always: one window finds its place among the others
        one, (sums, nodes) = (left, right) if len(left[0]) == 1 else (right, left)
        total, node = one[0][0], one[1][0]
        if both > 0:
            total += sums.pop()
            parts.append((node, nodes.pop()) if one is left else (nodes.pop(), node))
            node = pieces + len(parts) - 1
        at = bisect_left(sums, total) if one is left and both <= 0 else bisect_right(sums, total)
        sums.insert(at, total)
        nodes.insert(at, node)
        return sums, nodes
    (sums, nodes), (others, other_nodes) = left, right
    if both > 0:
        head, tail = len(sums) - both, len(others) - both
        made = range(pieces + len(parts), pieces + len(parts) + both)
        parts += zip(nodes[head:], other_nodes[tail:][::-1], strict=True)
        sums = sums[:head] + others[:tail] + [a + b for a, b in zip(sums[head:], others[tail:][::-1], strict=True)]
        nodes = nodes[:head] + other_nodes[:tail] + list(made)
    else:
        sums, nodes = sums + others, nodes + other_nodes
    order = sorted(range(len(sums)), key=sums.__getitem__)
    return [sums[i] for i in order], [nodes[i] for i in order]


def differencing(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Deal ``sizes`` over ``windows`` with near-equal sums; returns the indexes in each window.

    A partial partition holds the sums of its non-empty windows, largest first,
    and for each the node that tells what lies in it.
    """
    parts: list[tuple[int, int]] = []  # what each merged node was made of
    heap = [(-size, i, ([-size], [i])) for i, size in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, first = heapq.heappop(heap)
        sums, nodes = _merged(first, heap[0][2], windows, parts, len(sizes))
        turn += 1
        heapq.heapreplace(heap, (sums[0] - (sums[-1] if len(sums) == windows else 0), turn, (sums, nodes)))
    dealt = []
    for node in heap[0][2][1] if heap else []:
        todo, items = [node], []
        while todo:
            node = todo.pop()
            if node < len(sizes):
                items.append(node)
            else:
                todo += parts[node - len(sizes)]
        dealt.append(items)
    return dealt


def windows_of(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Deal ``sizes``, none above ``capacity``, over as few windows as differencing fills without exceeding it."""
    count = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        dealt = differencing(sizes, count)
        over = max((int(sizes[items].sum()) for items in dealt), default=0) - capacity
        if over <= 0:
            return dealt
        count += max(1, count * over // (4 * capacity))


def _pieces(doc_id: int | None, ids: bytes, capacity: int, longest: int) -> Iterator[tuple]:
    """Cut a document into full sequences and, from what is left, even pieces of at most ``longest``."""
    total = len(ids) // 4
    full = total // capacity * capacity
    cuts = list(range(0, full, capacity))
    parts = -(-(total - full) // longest)
    cuts += [full + (total - full) * i // parts for i in range(parts)] + [total]
    for start, end in zip(cuts[:-1], cuts[1:], strict=True):
        yield doc_id, start, end - start, ids[4 * start:4 * end], total


def _pack(file: str, capacity: int, together: int, longest: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(file)
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []

        def rows(windows: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in range(8)]
            for window in windows:
                offset = 0
                for doc_id, start, length, ids, total in window:
                    for column, value in zip(columns, (doc_id, start, length, zlib.crc32(ids), total, sequence, offset,
                                                       ids if with_ids else None), strict=True):
                        column.append(value)
                    offset += length
                sequence += 1
            arrays = [pa.array(c, pa.int64()) for c in columns[:7]] + [pa.array(columns[7], pa.binary())]
            return pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in SCHEMA.split(", ")])

        def dealt(pieces: list[tuple]) -> pa.RecordBatch:
            sizes = np.array([p[2] for p in pieces])
            return rows([[pieces[i] for i in items] for items in windows_of(sizes, capacity)])

        end = array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            full = []
            for doc_id, ids in chain.from_iterable(zip(doc_ids, words.of(texts), strict=True) for doc_ids, texts in _groups(batch)):
                for piece in _pieces(doc_id, ids + end, capacity, longest):
                    (full if piece[2] == capacity else waiting).append(piece)
                if len(full) >= 1000:
                    yield rows([[piece] for piece in full])
                    full = []
                if len(waiting) >= 2 * together:
                    yield dealt(waiting[:together])
                    waiting = waiting[together:]
            yield rows([[piece] for piece in full])
        if waiting:
            yield dealt(waiting)
    return run


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, pieces_together: int = PIECES_TOGETHER,
                     longest_piece: int = LONGEST_PIECE, with_ids: bool = True) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file. Each document ends with the
    token 1. Returns a row per piece: doc_id, start (its place in the
    document's tokens), length, ids_crc32 (of its ids as unsigned little-endian
    32-bit numbers), doc_tokens, sequence_id, offset (its place in the
    sequence; pieces leave no gaps) and ids (those numbers; null unless
    ``with_ids``). Null and empty texts are their end token alone. Each row is
    packed on its own, also when rows repeat or lack a doc_id. Other columns
    are ignored. No rows give no sequences.
    """
    texts = docs.selectExpr("cast(doc_id as long) as doc_id", "text")
    return texts.mapInArrow(sparing(_pack(tokenizer, capacity, pieces_together, min(longest_piece, capacity), with_ids)), SCHEMA)


def default_tokenizer() -> str:
    """Path of the packing tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens; where each piece lies, without its ids."""
    return packed_sequences(read_table(spark, root, "documents"), default_tokenizer(), with_ids=False).drop("ids")
