"""Near copies against a comparison of every pair."""

import random

import pytest

from roadpulse.llm.jaccard import near_copies


def shingles(text, n):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\r\x0b\x0c":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1)))


def brute_force(rows, n, percent):
    sets = [shingles(text, n) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {(d, len(sets[i]), min(rows[k][0] for k in range(len(rows)) if group[k] == group[i]))
            for i, (d, _) in enumerate(rows)}


def made_up_corpus(seed):
    """Random word sequences, edited copies of some, shared passages and odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 120))) for _ in range(30)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    for _ in range(90):
        words = rng.choice(texts[:12]).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [f"{passage} {' '.join(rng.choices(vocabulary, k=rng.randint(0, 12)))}" for _ in range(40)]
    texts += [None, "", " \n\t", "one", "ONE", "one two", "É a b c d e", "é a b c d e", "one two\x0bthree  four"]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed,frequent,combine", [(1, 32, 2), (2, 3, 2), (3, 1, 2), (4, 2, 3)])
def test_groups_equal_those_of_all_pairs(spark, seed, frequent, combine):
    rows = made_up_corpus(seed)
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85, combine, frequent)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, 4, 85)


def test_odd_rows(spark):
    rows = [(7, "a b c d e f", 1), (7, "a b c d e f", 1), (None, "a b c d e f", 2), (3, "A B c d e f", 3), (None, "x y", 4),
            (9, None, 5)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string, key int"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(7, 2, 3), (7, 2, 3), (None, 2, 3), (3, 2, 3), (None, 1, None), (9, 0, 9)], key=str)


def test_no_rows(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
