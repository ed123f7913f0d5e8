import random

import numpy as np

from roadpulse.llm.decontamination import align, leaked_passages


def plain_alignment(a, b):
    best, table = 0, [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if x == y else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
            best = max(best, table[i][j])
    return best


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(4)
    for _ in range(60):
        a, b = rng.integers(0, 4, rng.integers(1, 20)), rng.integers(0, 4, rng.integers(0, 40))
        score, end = align(a, b)
        assert score == plain_alignment(a, b) == align(a, b[:end])[0]


def test_copies_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 60
    text = lambda n: rng.choices(words, k=n)
    items = [text(rng.randint(15, 50)) for _ in range(30)]
    docs, expected = [], set()
    for i in range(200):
        body = text(rng.randint(0, 300))
        if i % 4 == 0:
            item = rng.randrange(30)
            copy = list(items[item])
            for _ in range(len(copy) // 7 if i % 8 else 0):
                copy[rng.randrange(len(copy))] = "changed"
            at = rng.randint(0, len(body))
            body[at:at] = copy
            expected.add((i, item))
        docs.append((i, (", " if i % 3 else " ").join(body).upper(), "clash"))
    docs += [(900, None, ""), (901, "", ""), (902, " ".join(items[3]), ""), (902, " ".join(items[3]), "")]
    bench = [(i, " ".join(w), 0) for i, w in enumerate(items)] + [(77, None, 0), (78, "w1 w2", 0)]
    found = leaked_passages(spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
                            spark.createDataFrame(bench, "item_id long, text string, doc_id int")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(902, 3)}
    assert sum(r.doc_id == 902 for r in found) == 2
    whole = next(r for r in found if r.doc_id == 902)
    assert (whole.start_word, whole.end_word, whole.score) == (0, len(items[3]), 1.0)


def test_copies_with_up_to_three_words_in_ten_replaced(spark):
    rng = random.Random(5)
    items = [[f"i{i}w{k}" for k in range(rng.randint(20, 50))] for i in range(60)]
    docs, expected = [], set()
    for i in range(600):
        copy = list(items[i % 60])
        for at in rng.sample(range(len(copy)), int(len(copy) * (0.2, 0.25, 0.3)[i % 3])):
            copy[at] = f"other{i}n{at}"
        docs.append((i, " ".join(["before", *copy, "after"])))
        if plain_alignment(items[i % 60], copy) >= len(copy):
            expected.add((i, i % 60))
    # With whole copies elsewhere, the trigrams that a changed copy has lost are still in the corpus.
    docs += [(1000 + i, " ".join(item)) for i, item in enumerate(items)]
    found = leaked_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()
    assert len(expected) > 550
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id < 1000} == expected


def found_in(spark, docs, items):
    rows = leaked_passages(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                           spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    return sorted((r.doc_id, r.item_id, r.start_word, r.end_word) for r in rows)


def test_short_items_count_only_whole(spark):
    items = ["What is a quokka?", "Why not", "one two three four five six seven"]
    docs = ["He asked: what is a Quokka!", "what is a wombat", "why not", "and why not", "one two three four five six eight",
            "zero one two three four five six seven"]
    assert found_in(spark, docs, items) == [(0, 0, 2, 6), (2, 1, 0, 2), (5, 2, 1, 8)]


def test_copies_side_by_side_are_passages_of_their_own(spark):
    item = [f"w{i}" for i in range(12)]
    docs = [" ".join(item * 3), " ".join([*item, *item[:5], *item]), " ".join(item * 20_000)]
    found = found_in(spark, docs, [" ".join(item)])
    assert found[:5] == [(0, 0, 0, 12), (0, 0, 12, 24), (0, 0, 24, 36), (1, 0, 0, 12), (1, 0, 17, 29)]
    assert found[5:] == [(2, 0, 12 * i, 12 * i + 12) for i in range(20_000)]


def test_scripts_without_spaces(spark):
    item = "澳大利亚的首都是哪一座城市"
    assert found_in(spark, [f"问题:{item}?堪培拉。", "澳大利亚有许多城市"], [item]) == [(0, 0, 2, 15)]


def test_common_phrases_equal_an_alignment_of_all_pairs(spark):
    """Texts of few different words, so that nearly every trigram is common."""
    rng = random.Random(12)
    items = [rng.choices([f"w{k}" for k in range(40)], k=rng.randint(10, 30)) for _ in range(15)]
    docs = []
    for i in range(300):
        copy = list(items[i % 15])
        for at in rng.sample(range(len(copy)), len(copy) * (i % 5) // 12):
            copy[at] = "other"
        docs.append(rng.choices(["x", "y", "w1", "w2"], k=5) + copy)
    expected = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items) if plain_alignment(item, doc) >= len(item)}
    trigrams = lambda words: {tuple(words[k:k + 3]) for k in range(len(words) - 2)}
    expected = {(d, i) for d, i in expected if trigrams(docs[d]) & trigrams(items[i])}
    assert len(expected) >= 250
    assert {f[:2] for f in found_in(spark, [" ".join(d) for d in docs], [" ".join(i) for i in items])} == expected


def test_no_rows(spark):
    docs, bench = (spark.createDataFrame([], f"{n} long, text string") for n in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a b c d e f g h i")], "item_id long, text string")
    assert leaked_passages(docs, bench).count() == leaked_passages(docs, one).count() == 0
