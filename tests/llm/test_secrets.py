"""Credential spans against regular expressions in Python. All credentials here are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from roadpulse.llm import secrets

RULES = [("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
         ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32)]


def base(text):
    found = [(m.start(), k, m.end()) for k, (_, p, keep) in enumerate(RULES) for m in re.finditer(p, text or "") if keep(m)]
    return ",".join(f"{RULES[k][0]}:{s}:{e}" for s, k, e in sorted(found))


def test_strong_spans(spark, tmp_path):
    rng = random.Random(2)
    bits = ["password", "PassWD", "token=", "api_key", "apikey: ", '"', "'", " = ", ":", "=", "abcdefgh", "secret", "AKIA", "AKIAABCDEFGHIJKL",
            "0123456789abcdef" * 2, "deadbeef", "é", "𝒳", " ", "\n", "Zz9/+_.=-", "\x00"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 40))) for _ in range(400)] + [None, "", "token=secret: abcdefghijk"]
    texts += ["é ".join([f"token={'ab' * 5}"] * n) for n in (255, 256, 257, 1000)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = secrets.document_secrets(spark, str(tmp_path)).collect()
    assert len(found) == len(texts)
    for r in found:
        expected = base(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert set(filter(None, expected.split(","))) <= set(r.spans.split(","))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(expected.count(f"{k}:") for k, _, _ in RULES)


def test_weak_parts_need_their_complement(spark):
    word, user, server = "k3XbQ9vT2mLp8RzWc5Yd", "user = carla", "postgres://db.example/main"
    texts = {1: word, 2: user, 3: f"{user} {word}", 4: f"{user} {'x ' * 300}{word}", 5: f"{server} {user}", 6: f"{server}\n{user}\n{word}",
             7: f"see {server}", 8: f"AKIAABCDEFGHIJKL {word}", 9: None}
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()] + [(3, texts[3], 0)], "doc_id long, text string, row int")
    found = secrets.credential_spans(rows).select("doc_id", F.expr("transform(linked, s -> s.kind)").alias("kinds")).collect()
    names = [(r.doc_id, sorted(secrets.KINDS[k] for k in r.kinds)) for r in found]
    both = ["identifier", "secret"]
    assert sorted(names) == [(1, []), (2, []), (3, both), (3, both), (4, []), (5, []), (6, ["endpoint", *both]), (7, []), (8, ["secret"]), (9, [])]


def test_redaction(spark):
    rows = [(1, 'é token = "0123456789abcdef0123456789abcdef" end', 5), (2, "clean", 5), (3, None, 5), (3, None, 5), (4, "AKIAABCDEFGHIJKL k3XbQ9vT2mLp8RzWc5Yd", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int")
    assert sorted(map(tuple, secrets.redacted(docs).collect()), key=str) == sorted(
        [(1, 'é [secret]" end', 5), (2, "clean", 5), (3, None, 5), (3, None, 5), (4, "[secret] [secret]", 5)], key=str)


def test_no_rows(spark):
    assert secrets.credential_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
