"""Packed sequences must give every document back, and waste little."""

import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from roadpulse.llm import packing
from roadpulse.llm.packing import WordIds, _merged, default_tokenizer, differencing, packed_sequences, windows_of


def test_round_trip(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["Ab", "cd,", "émeute", "x9", "don't", "\n"], k=rng.choice([1, 30, 400, 5000])))
             for _ in range(60)] + [None, "", " ", "a\x85b\x1cc d", "<|endoftext|> x", "<|ENDOFTEXT|> x", "ΑΣ, ΣΑΣ", "É,! e\u0301.. A\u0301; x_. don't' (WORD***) “q”. 12., ’."]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = packed_sequences(spark.createDataFrame(rows, "doc_id long, text string, ids string"), default_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text, _ in rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces[i], key=lambda r: r.start)
        assert b"".join(r.ids for r in own) == array("I", expected).tobytes()
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(expected)}
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert sum(r.length for r in own) <= 2048


def test_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sorted(r.length for r in packed_sequences(rows, default_tokenizer()).collect()) == [2, 3, 3]
    assert packed_sequences(rows.limit(0), default_tokenizer()).count() == 0


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(1).integers(1, 512, 3000)
    dealt = differencing(sizes, 300)
    sums = [int(sizes[w].sum()) for w in dealt]
    assert sorted(i for w in dealt for i in w) == list(range(3000))
    assert max(sums) - min(sums) < 0.02 * sizes.sum() / 300
    assert len(windows_of(sizes, 2048)) * 2048 < 1.02 * sizes.sum()
    assert differencing(np.array([5, 5]), 1) == [[0, 1]] or differencing(np.array([5, 5]), 1) == [[1, 0]]


def test_a_piece_joins_a_partition_in_place():
    sums, nodes, parts = [-9, -5, -5, -1], [0, 1, 2, 3], []
    # With room for a fifth window, the piece gets its own, after others of its size.
    assert _merged((sums, nodes), ([-5], [4]), 5, parts, 10) == ([-9, -5, -5, -5, -1], [0, 1, 2, 4, 3])
    # Else it goes to the smallest. Neither copies or sorts the other windows.
    found = _merged(([-5], [5]), (sums, nodes), 5, parts, 10)
    assert found == ([-9, -6, -5, -5, -5], [0, 10, 1, 2, 4]) and parts == [(5, 3)]
    assert found[0] is sums and found[1] is nodes


def test_new_words_are_looked_up_together():
    words = WordIds(default_tokenizer())
    tokenizer, calls = words.tokenizer, []

    class Counted:
        def encode(self, text, **options):
            calls.append(text)
            return tokenizer.encode(text, **options)

    words.tokenizer = Counted()
    texts = [f"wörd{i} other{i}, x" for i in range(100)]
    found = list(words.of(texts))
    assert found == [array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert len(calls) <= 2


def test_word_lookups_stay_small(monkeypatch):
    words = WordIds(default_tokenizer(), limit=150)
    tokenizer, look_up, asked = words.tokenizer, words._ids_of_each, []
    monkeypatch.setattr(packing, "WORDS_TOGETHER", 40)
    monkeypatch.setattr(words, "_ids_of_each", lambda some: asked.append(some) or look_up(some))
    for part in range(3):
        texts = [f"common w{part}x{i}" for i in range(100)]
        assert list(words.of(texts)) == [array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert max(map(len, asked)) <= 40
    # A full store of words keeps those that are still in use.
    assert sum("common" in some for some in asked) == 1 and len(words) <= 250
