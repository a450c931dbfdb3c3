"""Collocations against a plain version, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from crawlsift.llm import phrases

SCHEMA = "doc_id long, text string, lang string, n int"


def plain_collocations(rows, least, top):
    found, words = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            for size in (1, 2, 3):
                found[lang].update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    out = []
    for lang, f in found.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + 2]: 0 for p in often if len(p) == 3 for i in (0, 1)}
        for p, a in often.items():
            if len(p) == 3:
                for i in (0, 1):
                    inside[p[i:i + 2]] = max(inside[p[i:i + 2]], a)
        scored = []
        for p, a in often.items():
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if 100 * inside.get(p, 0) < 50 * a:
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["The", "the", "new", "york", "times", "é", "a-b", "\x1c", " ", "x", "y", "z", "rare%d"]
    rows = []
    for i in range(400):
        words = [rng.choice(vocabulary[:rng.randint(3, 13)]).replace("%d", str(i)) for _ in range(rng.randint(0, 60))]
        rows.append((i, "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for w in words), rng.choice(["en", "de", None]), 1))
    return [*rows, (400, None, "en", 1), (401, "", None, 1), (402, "new york times " * 3000, "fr", 1), rows[0]]


@pytest.mark.parametrize("ranked_words, ranked_pairs", [(1000, 1000), (1000, 5), (6, 1000), (6, 3), (0, 0)])
def test_collocations_equal_a_plain_count(spark, rows, ranked_words, ranked_pairs):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = phrases.collocations(docs, 10, 30, ranked_words, ranked_pairs).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 10, 30)


def test_no_documents_give_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_runs_hold_every_phrase_once(monkeypatch, rows):
    import pyarrow as pa

    monkeypatch.setattr(phrases, "SLICE", 7)
    batch = pa.RecordBatch.from_pylist([{"lang": "en", "text": "a b c. d e f g h i\nj k l m " * 5}])
    cut = Counter(tuple(w[i:i + 3]) for _, w in phrases.word_runs(batch, 3) for i in range(len(w) - 2))
    monkeypatch.setattr(phrases, "SLICE", 1 << 20)
    assert cut == Counter(tuple(w[i:i + 3]) for _, w in phrases.word_runs(batch, 3) for i in range(len(w) - 2))


def test_dense_and_sparse_tiles_count_alike():
    rng = np.random.default_rng(2)
    left, right = (np.append(rng.integers(0, 900, 400_000), rng.integers(0, 9000, 50_000)) for _ in range(2))
    address, n = phrases.count_addresses(left << 32 | right)
    want = Counter(zip(left.tolist(), right.tolist()))
    assert dict(zip(address.tolist(), n.tolist())) == {(a << 32) + b: c for (a, b), c in want.items()}
