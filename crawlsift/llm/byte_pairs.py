"""Byte-pair encoding and decoding of whole texts as streams, in working memory of constant size.

A token can be given out once no later text can change it. A word is settled when the next one has
begun. Within a word, merges made further right can only matter up to a certain distance, which
follows from the merge list; so a word of any length is encoded window by window.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.llm.tokens import SPLIT, byte_bpe, tokenizer_file

# Characters encoded, and ids decoded, at once.
WINDOW = 1 << 16


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """How many bytes must follow a token's end before later text can't change it any more.

    Text beyond a window's end changes the window only by a merge across that end, which takes the
    window's last token. That may undo or allow a later merge of the list across the token's left edge,
    and so on. Each step needs a merge whose right part starts like the token taken before, so the
    longest such chain bounds the distance. ``merges`` are pairs of strings with one character a byte.
    """
    reach: dict[str, int] = {}
    for left, right in merges:
        before = max((reach.get(right[:k], 0) for k in range(1, len(right) + 1)))
        reach[left] = max(reach.get(left, 0), len(left) + before)
    return max(reach.values(), default=0)


class BytePairs:
    """Streaming encoder and decoder for a byte-level BPE vocabulary file.

    Gives what the tokenizers library gives for the file without added special tokens; their strings
    inside a text become those tokens.
    """

    def __init__(self, path: str, window: int = WINDOW):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.lookahead = sufficient_lookahead(merges)
        self.window = max(window, 2 * self.lookahead + 4 * max(len(a + b) for a, b in merges))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(SPLIT)
        self.word_start = regex.compile(r"(?r)(?<=\S) ")
        self.encode_words = byte_bpe(path)
        # the same merges without a split into words, over strings of one character a byte
        self.one_word = Tokenizer.from_str(json.dumps(spec | {"pre_tokenizer": None, "post_processor": None, "added_tokens": []}))
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.letter = dict(zip(plain, map(chr, plain))) | {
            b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        byte = {c: b for b, c in self.letter.items()}
        vocabulary = spec["model"]["vocab"]
        self.pieces = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in vocabulary.items():
            self.pieces[i] = bytes(map(byte.get, token)) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.sizes = np.array(list(map(len, self.pieces)))

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The ids of a text in order, in arrays of bounded size."""
        for part in self.at_special.split(text) if self.at_special else [text]:
            if part in self.special:
                yield np.array([self.special[part]], np.uint32)
            else:
                yield from self._plain(part)

    def _plain(self, text: str) -> Iterator[np.ndarray]:
        at = 0
        while len(text) - at > self.window:
            # a space after anything but white space starts a word
            start = self.word_start.search(text, at + 1, at + self.window)
            end = start.start() if start else self.words.match(text, at).end()
            if end - at > self.window:
                yield from self._long_word(text, at, end)
            else:
                after = end
                while not start and (after := self.words.match(text, after).end()) - at <= self.window:
                    # white space is split by what follows it, so it can't end a part
                    end = end if text[after - 1].isspace() else after
                yield self.encode_words(text[at:end])
            at = end
        if at < len(text):
            yield self.encode_words(text[at:])

    def _long_word(self, text: str, at: int, end: int) -> Iterator[np.ndarray]:
        held = b""
        while at < end:
            held += text[at:min(at + self.window, end)].encode()
            at += self.window
            ids = np.array(self.one_word.encode(held.decode("latin-1").translate(self.letter)).ids, np.uint32)
            if at < end:
                ends = np.cumsum(self.sizes[ids])
                stable = np.searchsorted(ends, len(held) - self.lookahead, "right")
                ids, held = ids[:stable], held[ends[stable - 1]:]
            yield ids

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of ids, in parts; a character is given out once its last byte is there.

        Bytes that make no character become U+FFFD, unknown ids nothing.
        """
        to_text = codecs.getincrementaldecoder("utf-8")("replace")
        known = ids[ids < len(self.pieces)]
        for i in range(0, len(known), self.window):
            yield to_text.decode(b"".join(map(self.pieces.__getitem__, known[i:i + self.window].tolist())))
        yield to_text.decode(b"", final=True)


@lru_cache(1)
def byte_pairs(path: str) -> BytePairs:
    """One coder per worker."""
    return BytePairs(path)


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text: doc_id, n_tokens and ids (binary, 4 bytes an id, little-endian).

    A null text counts as empty and has no ids. Repeated ids of documents give repeated rows, an empty
    table gives none, columns other than doc_id and text are left out. Texts of any length need no more
    than the text, its ids and one window.
    """

    def encode(batches):
        coder = byte_pairs(tokenizer)
        for batch in batches:
            ids = [b"".join(a.astype("<u4", copy=False).tobytes() for a in coder.encode(t or "")) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "n_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds to rows of ``encode_texts`` the text that their ids stand for; null ids stand for an empty one."""
    schema = encoded.select("doc_id", "n_tokens", "ids").schema.add("text", "string")

    def decode(batches):
        coder = byte_pairs(tokenizer)
        for batch in batches:
            texts = ["".join(coder.decode(np.frombuffer(i or b"", "<u4"))) for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, schema)


def encoded_and_decoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text read back from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    rows = decode_ids(encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path), path)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
