"""Word hashes of texts of any length, within a bound on memory."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from roadpulse.llm import words


@pytest.mark.parametrize("piece", [1, 2, 5, 64])
def test_cut_texts_give_the_same_words(monkeypatch, piece):
    texts = pa.array(["one two  three", None, "", "ONE", "éé one\ntwo", " ", "three" * 30, "x"])
    whole = list(words.hashed_texts(texts))
    assert [len(w) for w in whole] == [3, 0, 0, 1, 3, 0, 1, 1]
    assert whole[0][0] == whole[3][0] == whole[4][1] and whole[0][1] == whole[4][2]
    monkeypatch.setattr(words, "PIECE_BYTES", piece)
    for a, b in zip(whole, words.hashed_texts(texts), strict=True):
        assert np.array_equal(a, b)


def test_memory_of_a_long_text():
    text = pa.array(["lorem ipsum dolor " * 1_800_000])  # 32 MB
    tracemalloc.start()
    hashes = next(words.hashed_texts(text))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(hashes) == 5_400_000 and peak < 45 * len(hashes)
