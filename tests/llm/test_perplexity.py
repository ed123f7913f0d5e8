"""The network's slopes and normalisation, the unigram scores by hand, and the gain on held-out texts."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadpulse.llm.perplexity import END, Vocabulary, _sequences, _trained, frequent_words, log_likelihoods
from roadpulse.llm.recurrent import Network
from roadpulse.llm.words import hashed_texts


def small_network(rng):
    network = Network(rng.integers(1, 9, 11), 3.0, size=5, per_class=4)
    for name, value in network.values.items():
        network.values[name] = value.astype(float) + (0 if name == "word_bias" else rng.normal(size=value.shape) * 0.3)
    return network


@pytest.mark.parametrize("start", [None, 3])
def test_slopes_equal_finite_differences(start):
    rng = np.random.default_rng(0)
    network = small_network(rng)
    read, targets, state = rng.integers(0, 12, (6, 3)), rng.integers(0, 12, (6, 3)), rng.normal(size=(3, 5)) * 0.1
    targets[4:, 0] = -1
    none = lambda: {k: np.zeros_like(v) for k, v in network.values.items()}
    slopes = none()
    network.learn_window(read, targets, state, slopes, start)
    for name, value in network.values.items():
        at = tuple(rng.integers(0, s) for s in value.shape)
        totals = []
        for change in (1e-5, -2e-5):
            value[at] += change
            totals.append(network.learn_window(read, targets, state, none(), start)[1])
        value[at] += 1e-5
        assert slopes[name][at] == pytest.approx((totals[0] - totals[1]) / 2e-5, abs=1e-5)


def test_whole_texts_score_alike_in_any_window_and_company():
    rng = np.random.default_rng(1)
    network = small_network(rng)
    texts = [rng.integers(0, 12, n) for n in (1, 7, 30, 7, 13)]
    alone = [network.score([t], 0, window=100)[0] for t in texts]
    assert np.allclose(network.score(texts, 0, window=4), alone)
    each = np.exp([network.score([np.array([w])], 0)[0] for w in range(12)])
    assert each.sum() == pytest.approx(1)


@pytest.mark.parametrize("scale", [1, 300])
def test_probabilities_of_any_weights(scale):
    rng = np.random.default_rng(2)
    network = small_network(rng)
    for name in ("class", "word", "class_bias"):
        network.values[name] *= scale
    v, states, targets = network.values, rng.uniform(-1, 1, (5000, 5)), rng.integers(0, 12, 5000)

    def chosen(logits, place):
        return logits[place] - np.logaddexp.reduce(logits)

    def expected(state, word):
        k = 3 if word == 11 else word // 4
        own = chosen(state @ v["word"][k] + v["word_bias"][k], word % 4) if k < 3 else 0
        return chosen(state @ v["class"] + v["class_bias"], k) + own

    assert np.allclose(network.log_probabilities(states, targets)[0], list(map(expected, states, targets)))


def test_memory_for_scores_hardly_grows_with_the_words_at_hand():
    network, rows = Network(np.ones(8191), 1.0), 100_000
    states, targets = np.zeros((rows, 16), np.float32), np.arange(rows) % 8192
    tracemalloc.start()
    try:
        network.log_probabilities(states, targets)
        assert tracemalloc.get_traced_memory()[1] < 250 * rows
    finally:
        tracemalloc.stop()


def test_every_word_of_every_text_is_learned_from_once(monkeypatch):
    texts = pa.array([" ".join(f"w{i}x{k}" for k in range(n)) for i, n in enumerate((3000, 0, 1, 700, 5))])
    words = np.sort(np.concatenate(list(hashed_texts(texts))))
    vocabulary = Vocabulary(words, np.ones(len(words), np.int64), np.arange(1, len(words) + 1), 5, len(words) + 5, len(words), len(words) + 1)
    network, seen = Network(vocabulary.numbered_counts() + 1, 1.0, size=4), []
    learn = network.learn_window
    monkeypatch.setattr(network, "learn_window", lambda read, targets, *rest: seen.extend(targets[targets >= 0].tolist()) or learn(read, targets, *rest))
    batches = [pa.RecordBatch.from_arrays([part], names=["text"]) for part in (texts[:2], texts[2:])]
    assert network.train(_sequences(vocabulary, iter(batches)), END) == len(words) + 5
    assert sorted(seen) == [END] * 5 + list(range(1, len(words) + 1))


def test_documents_that_begin_alike_train_in_several_copies(spark):
    docs = spark.range(0, 400, numPartitions=4).selectExpr("id as row", "'one two three four five six seven eight nine' as text")
    vocabulary = Vocabulary(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), 400, 4000, 10, 1)
    copies = docs.select("text").mapInArrow(_trained(vocabulary, Network(np.ones(1), 1.0)), "piece int, words long, value binary")
    assert [r.words for r in copies.where("piece = 0").collect()] == [1000] * 4


def made_up_texts():
    """Two languages of their own words, and odd texts."""
    rng = random.Random(3)
    texts = [" ".join(rng.choices([f"{'ab'[i % 2]}{k}" for k in range(60)], k=rng.randint(5, 60))) for i in range(700)]
    return texts + [None, "", "Rare1 rare2\x0bA1", "RARE1", " \n"] + ["a1 unseen"]


def test_counts_by_hand_and_gain(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + ["<end>"] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = Counter(w for own, out in zip(words, held, strict=True) if not out for w in own)
    total, found = sum(counts.values()), log_likelihoods(docs, F.expr("crc32(cast(doc_id as string)) % 7 = 2"), 90, 100).collect()
    assert len(found) == len(texts)
    for r in found:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
    gain = sum(r.score - r.base_score for r in found if r.held_out) / sum(r.n_tokens for r in found if r.held_out)
    assert gain > 0.05


def test_frequent_words_leave_out_only_rarer_ones(spark):
    counts = spark.range(1, 5001).selectExpr("xxhash64(id) as word", "cast(10000 / id as long) as n")
    everything = sorted((r.n for r in counts.collect()), reverse=True)
    for most in (0, 1, 10, 700, 5000, 9000):
        found = sorted((r.n for r in frequent_words(counts, most).collect()), reverse=True)
        assert abs(len(found) - min(most, 5000)) <= 3 * most ** 0.5
        # Counts within a twentieth of each other may stand in for one another.
        assert all(n >= 0.95 * full for n, full in zip(found, everything, strict=False))
    alike = counts.selectExpr("word", "1L as n")
    assert abs(frequent_words(alike, 1000).count() - 1000) < 150


def test_no_rows(spark):
    assert log_likelihoods(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).count() == 0
