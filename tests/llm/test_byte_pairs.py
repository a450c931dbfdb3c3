"""Streaming encoding and decoding against the tokenizers library, on texts made up for the tests."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crawlsift.llm import packing
from crawlsift.llm.byte_pairs import BytePairs, decode_ids, encode_texts, sufficient_lookahead
from crawlsift.llm.tokens import tokenizer_file

PARTS = [" ", "  ", "\n", "a", "the", "ing", "!", "'", "'s", "1", "23", "é", "漢", "　", "<|endoftext|>", "\x1c", "=", "😀"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))


def test_lookahead_follows_chains_of_merges():
    assert sufficient_lookahead([("a", "b")]) == 1
    # text after "c" can take its "b", which decides on "ab", which decides on "xab"
    assert sufficient_lookahead([("b", "c"), ("a", "b"), ("x", "ab")]) == 3


def test_small_windows_give_the_ids_of_the_library(library):
    coder, rng = BytePairs(tokenizer_file("byte_bpe_50k.json"), 1), random.Random(2)
    for _ in range(400):
        text = "".join(rng.choices(rng.sample(PARTS, rng.randint(1, 4)), k=rng.randint(0, 4000)))
        ids = np.concatenate([np.array([], np.uint32), *coder.encode(text)])
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(coder.decode(ids)) == text


def test_cut_characters_decode_like_the_library(library):
    coder = BytePairs(tokenizer_file("byte_bpe_50k.json"))
    ids = np.array(library.encode("漢字😀", add_special_tokens=False).ids, np.uint32)
    for cut in range(len(ids)):
        assert "".join(coder.decode(ids[:cut])) == library.decode(ids[:cut].tolist(), skip_special_tokens=False)


def test_texts_round_trip_and_pack(spark, library):
    texts = ["one two", None, "", " " * 2_000_000 + "x", "one two", "a\tb " * 3000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    path = tokenizer_file("byte_bpe_50k.json")
    rows = {r["doc_id"]: r for r in decode_ids(encode_texts(docs, path), path).collect()}
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(rows[i]["ids"], "<u4").tolist() for i in range(len(texts))] == want
    assert [rows[i]["text"] for i in range(len(texts))] == [t or "" for t in texts]
    packed = packing.document_pieces(docs, path, 2048).groupBy("doc_id").sum("length").collect()
    assert {r[0]: r[1] for r in packed} == {i: len(w) + 1 for i, w in enumerate(want)}
    assert encode_texts(docs.limit(0), path).count() == 0
