"""Words and word n-grams of Arrow text columns as 64-bit hashes, computed a block of texts at a time.

Words are runs of anything but ASCII white space (space and U+0009 to U+000D),
or of anything but ASCII punctuation and white space, with A-Z lower-cased and
no other letter changed. A null text has no words.
Memory beside the texts is about 30 bytes a word of the longest text.
Two different words or n-grams share a hash with a chance of about one in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.Generator(np.random.PCG64(20260302))
# A random odd value for each place in an n-gram, and a random value for each byte; white space counts as nothing.
_PLACES = _RANDOM.integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)

# What may separate words, as a table of all bytes: white space, or any ASCII character but letters and digits.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Texts are taken together up to so many bytes, and read so many at a time; work on a piece takes about 40 times its size.
BLOCK_BYTES, PIECE_BYTES = 1 << 20, 1 << 18


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that ordering or cutting by them is fair."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _powers(longest: int, known: list[np.ndarray] = [np.ones(1, np.uint64)]) -> np.ndarray:
    """Powers of the base for each place in a word; the table grows to the longest word met."""
    if len(known[0]) < longest:
        table = np.full(max(longest, 256), _BASE, np.uint64)
        table[0] = 1
        known[0] = np.multiply.accumulate(table)
    return known[0]


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins, without a Python string for any of them."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def _hash_block(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts of one block, and how many words come before each text; texts begin at ``offsets``.

    A word's hash comes from a sum over its bytes, so a text of any length is
    read in small pieces that may cut words.
    """
    sums, places = [], [np.zeros(0, np.int64)]
    carried = 0  # bytes so far of a word that the last piece has cut
    for at in range(0, len(data), PIECE_BYTES):
        inside = ~between[data[at:at + PIECE_BYTES]]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, at + len(inside))] - at
        first[begins] = inside[begins]
        goes_on = carried > 0 and inside[0] and not (len(begins) and begins[0] == 0)
        first[0] &= not goes_on
        starts = np.flatnonzero(first)
        parts = np.append(0, starts) if goes_on else starts
        if len(parts):
            lengths = np.diff(np.append(parts, len(inside)))
            values = _BYTE[data[at + parts[0]:at + len(inside)]] * inside[parts[0]:]
            values *= _powers(int(lengths.max()))[np.arange(parts[0], len(inside)) - np.repeat(parts, lengths)]
            found = np.add.reduceat(values, parts - parts[0])
            if goes_on:
                sums[-1][-1:] += found[:1] * np.uint64(pow(int(_BASE), int(carried), 1 << 64))
            if len(starts):
                sums.append(found[-len(starts):])
                places.append(starts + at)
        carried = 0 if not inside[-1] else len(inside) - starts[-1] if len(starts) else carried + len(inside)
    return mixed(np.concatenate([np.zeros(0, np.uint64), *sums])), np.searchsorted(np.concatenate(places), offsets)


def hashed_blocks(texts: pa.Array, between: np.ndarray = WHITE_SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of the block's first text, word hashes, offsets): text i of a block has hashes[offsets[i]:offsets[i + 1]]."""
    if not len(texts):
        return
    data, offsets = _bytes_of(texts)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield (at, *_hash_block(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at], between))
        at = end


def hashed_texts(texts: pa.Array, between: np.ndarray = WHITE_SPACE) -> Iterator[np.ndarray]:
    """The word hashes of each text of a column, in order."""
    for _, hashes, offsets in hashed_blocks(texts, between):
        for i in range(len(offsets) - 1):
            yield hashes[offsets[i]:offsets[i + 1]]


def hash_words(words: list[str]) -> np.ndarray:
    """The hash of each given word; each must be one word."""
    return np.concatenate([np.zeros(0, np.uint64), *hashed_texts(pa.array(words, pa.string()))])


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` words from each position on; a shorter text gives its whole sequence as one."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = words[:len(words) - n + 1] * _PLACES[0] + np.uint64(n)
    for place in range(1, n):
        total += words[place:len(words) - n + 1 + place] * _PLACES[place]
    return mixed(total)
