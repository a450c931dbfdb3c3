"""The quality model against a plain Kneser-Ney model, and its verdicts, on texts made up for the tests."""

import math
import random
from collections import Counter, defaultdict

import pytest

from crawlsift.llm import language_model
from crawlsift.llm.language_model import ORDER

COLUMNS = "doc_id long, text string, lang string"


def plain_model(texts):
    """Interpolated modified Kneser-Ney over bytes: a function of an n-gram."""
    padded = [bytes(ORDER - 1) + t.encode() for t in texts]
    counts = {ORDER: Counter(t[i - ORDER + 1:i + 1] for t in padded for i in range(ORDER - 1, len(t)))}
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    discounts, totals, followers = {}, {}, {}
    for order, grams in counts.items():
        n = Counter(grams.values())
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        discounts[order] = [0] + [max(0, min(k, k - (k + 1) * y * n[k + 1] / n[k])) if n[k] else k / 2 for k in (1, 2, 3)]
        totals[order], followers[order] = Counter(), defaultdict(float)
        for gram, c in grams.items():
            totals[order][gram[:-1]] += c
            followers[order][gram[:-1]] += discounts[order][min(c, 3)]

    def chance(gram):
        if not gram:
            return 1 / 256
        order, context, lower = len(gram), gram[:-1], chance(gram[1:])
        total = totals[order][context]
        if not total:
            return lower
        c = counts[order][gram]
        return (c - discounts[order][min(c, 3)] + followers[order][context] * lower) / total

    return chance


def sentences(rng, vocabulary, n):
    return " ".join(" ".join(rng.choices(vocabulary, k=rng.randint(4, 9))).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(8)
    return ["".join(rng.choices(["ta", "re", "on", "él", "mi", "s"], k=rng.randint(1, 4))) for _ in range(200)]


def test_perplexities_equal_a_plain_model(spark, vocabulary):
    rng = random.Random(1)
    training = [sentences(rng, vocabulary, 5) for _ in range(12)] + ["", "a", "\0\0b"]
    others = [sentences(rng, vocabulary, 3), "ZZZ 123 漢字", "t", "", None]
    rows = [(i, t, None) for i, t in enumerate(training + others)]
    docs = spark.createDataFrame(rows, COLUMNS)
    model = language_model.train(docs.selectExpr("text", f"doc_id < {len(training)} as trains"))
    got = {r["doc_id"]: r["perplexity"] for r in language_model.perplexities(docs, model).collect()}
    chance = plain_model(training)
    for i, text, _ in rows:
        data = bytes(ORDER - 1) + (text or "").encode()
        logs = [math.log(chance(data[k - ORDER + 1:k + 1])) for k in range(ORDER - 1, len(data))]
        want = math.exp(-sum(logs) / len(logs)) if logs else None
        assert got[i] == (want and pytest.approx(want, rel=1e-4)), text


def test_chunks_do_not_change_what_is_read(monkeypatch):
    import numpy as np
    import pyarrow as pa

    texts = pa.array(["abcdefgh", None, "", "xy", "é" * 9])
    whole = [np.concatenate(p) for p in zip(*language_model.grams(texts))]
    monkeypatch.setattr(language_model, "CHUNK", 3)
    assert all((a == np.concatenate(b)).all() for a, b in zip(whole, zip(*language_model.grams(texts))))


def test_texts_with_shuffled_words_are_rejected(spark, vocabulary):
    rng = random.Random(2)
    texts = [sentences(rng, vocabulary, rng.randint(10, 30)) for _ in range(700)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts[600:]]
    docs = spark.createDataFrame([(i, t, "xx") for i, t in enumerate(texts + shuffled)], COLUMNS)
    verdicts = language_model.classify_quality(docs, docs.where("doc_id < 600").select("doc_id")).collect()
    kept = {r["doc_id"] for r in verdicts if r["kept"]}
    assert len(verdicts) == 800
    assert len(kept & set(range(600))) >= 590
    assert len(kept & set(range(600, 700))) >= 95
    assert len(kept & set(range(700, 800))) <= 5


def test_odd_rows_get_verdicts(spark):
    rows = [(1, "some text", "en", 5), (1, "some text", "en", 5), (None, "no id", None, 6), (2, None, "en", 7), (3, "", None, 8)]
    docs = spark.createDataFrame(rows, COLUMNS + ", gram long")
    none = docs.select("doc_id").limit(0)
    got = sorted((r["doc_id"] or 0, r["kept"]) for r in language_model.classify_quality(docs, none).collect())
    assert got == [(0, True), (1, True), (1, True), (2, False), (3, False)]
    assert language_model.classify_quality(docs.limit(0), none).count() == 0
