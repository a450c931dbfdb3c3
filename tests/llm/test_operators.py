"""Each corpus operator against a plain version of the same rule, on small texts made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlsift.llm import chat, mixing, near_duplicates, packing, repeats, rules, search, tokens, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 200))) for _ in range(30)]
    edited = made[0].split()
    edited[10] = "changed"
    return [*made, made[0], " ".join(edited), made[1] + "\n" + made[2], made[3] * 3, None, "", " \n ", "one two", "ONE two",
            "\n".join(["same line here"] * 5), "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # a column that clashes with names used inside the operators
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long")


def test_token_counts_equal_the_tokenizer(docs, texts):
    from tokenizers import Tokenizer

    path = tokens.tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    got = {r["doc_id"]: r["n_tokens"] for r in tokens.count_tokens(docs, path).collect()}
    assert got == {i: len(plain.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_packing_places_every_token_once(docs, texts):
    rows = packing.pack_documents(docs, tokens.tokenizer_file("byte_bpe_50k.json"), 256).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts)))
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 256


def test_repeats_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            window = data[k:k + 100]
            if window in seen:
                gone[k:k + 100] = [True] * 100
            seen.add(window)
        want[i] = bytes(b for b, g in zip(data, gone) if not g)
    assert {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(docs).collect()} == want


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, t in enumerate(texts):
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates.link_near_duplicates(docs).collect()} == group


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    points = rng.integers(-3, 4, (400, 6))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    found = search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 50 == 0)
    want = {(q, rank, i, s) for q in range(0, 400, 50) for rank, (s, i) in enumerate(
        [(-s, i) for s, i in sorted((-int(points[q] @ points[i]), i) for i in range(400) if i != q)][:5], 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_search_among_copies_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 500)
    rng = np.random.default_rng(2)
    points = np.where(np.arange(3000)[:, None] % 3 > 0, [2, -1, 3, 1], rng.integers(-3, 4, (3000, 4)))
    ids = np.arange(3000)
    ids[1:9] = 1  # one id on several rows
    rows = list(zip(ids.tolist(), points.tolist()))
    found = search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 2 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    scores = points @ points.T
    for q in range(3000):
        if ids[q] % 2 == 0:
            best = [i for i in np.lexsort((ids, -scores[q])) if ids[i] != ids[q]][:5]
            assert got.pop(ids[q]) == [(ids[i], scores[q, i]) for i in best]
    assert not got


def test_mix_reaches_targets_and_repeats_at_most_twice(docs):
    rows = mixing.mix_sources(docs)[0].collect()
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sum(r["taken"] for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.02)


def test_mix_gives_small_sources_of_a_large_corpus_their_share(spark):
    rows = [(i, "big", 20_000) for i in range(10_000)] + [(10_000 + i, f"small{i:02}", 20 * i + 1) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int").select(
        "doc_id", "source", F.expr("repeat('a ', n)").alias("text"))
    small = mixing.mix_sources(docs)[0].where("doc_id >= 10000").collect()
    assert len(small) == 60
    assert all(r["taken"] == pytest.approx(r["target"], rel=0.01, abs=1) for r in small)


def test_chat_examples_read_back(spark):
    # made-up turns that hold the template's own control strings
    rows = [(1, 0, "user", "<|end|> \\ <||"), (1, 1, "assistant", "<|turn|>"), (1, 2, "assistant", None), (2, 0, None, "x")]
    examples = chat.reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert examples.count() == 3
    got = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in chat.conversation_digests(examples).collect()}
    assert got == {1: (3, 8), 2: (1, 0)}


def test_rules_fail_short_and_repetitive_texts(docs, texts):
    got = {r["doc_id"]: r for r in rules.judge_quality(docs).collect()}
    assert all(got[i]["n_words"] == len(WORD.findall(t or "")) for i, t in enumerate(texts))
    assert got[len(texts) - 1]["base_failed"] and not got[texts.index(None)]["kept"]


def test_hidden_spellings_are_restored(spark):
    # made-up text that teaches the letters of the words below
    docs = spark.createDataFrame([(0, "the moron is a loser " * 50)], "doc_id long, text string")
    decoder = toxicity.Decoder(toxicity.letter_trigrams(docs))
    assert [decoder.restore(w) for w in ("m0r0n", "l.o.s.e.r", "mooooron", "1o5er")] == ["moron", "loser", "moron", "loser"]


def test_disguised_words_count_like_plain_ones(spark):
    # made-up texts: some hold an insult, and the hidden ones hold it in disguise
    insults = ["idiot", "clown", "ass", "stupid"]
    plain = [f"you are {w}" for w in insults] * 20 + ["you pass the class", "you are good to a dog", "are you a"] * 40
    hidden = ["!diot", "a (lown", "a$$ you are", "stuupid", "y o u i d i o t", "you c l 0 w n!"]
    clean = ["p a s s", "c l a s s", "(are you good)", "$455 to pass!"]
    rows = [(i, t) for i, t in enumerate(plain + hidden + clean)]
    labels = [(i, int(t.split()[-1] in insults)) for i, t in enumerate(plain)]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"),
                                     spark.createDataFrame(labels, "doc_id long, toxic int"), F.lit(False))
    got = {r["doc_id"]: r["predicted"] for r in scored.collect()}
    n = len(plain)
    assert {t: got[n + i] for i, t in enumerate(hidden + clean)} == {t: int(t in hidden) for t in hidden + clean}


def test_toxicity_is_learned_from_every_label(spark):
    # made-up texts: 30,000 labelled ones, of which every tenth holds an insult
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "you moron").otherwise("you there").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    scored = toxicity.score_toxicity(docs, labels, F.lit(False))
    [(score, n)] = scored.where("predicted = 1").groupBy("score").count().collect()
    assert n == 3_000 and score == pytest.approx((3_000 + 2 * 3_001 / 30_002) / 3_002, abs=1e-9)


def test_each_label_reaches_its_text(spark):
    # ids far apart, below zero and missing; 70 has two equal labels
    docs = spark.createDataFrame([(i, str(i)) for i in (-1, 0, 63, 64, 70, 1 << 40, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(-1, 1), (63, 0), (70, 1), (70, 1), (1 << 40, 0), (5, 1), (None, 1)], "doc_id long, toxic int")
    got = sorted((r["text"], r["toxic"]) for r in toxicity.with_labels(docs, labels).collect())
    assert got == [("-1", 1), (str(1 << 40), 0), ("63", 0), ("70", 1), ("70", 1)]
