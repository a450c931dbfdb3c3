"""Token ids and token counts of whole texts, encoded in Arrow batches inside Spark tasks.

Counting cuts texts where the tokenizer would cut them anyway and remembers each word's
length, so that a word is encoded once per worker instead of once per use.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Words whose lengths a worker remembers, at about 150 bytes each.
REMEMBERED = 600_000
# Bytes of text handed to the tokenizer at once.
BATCH_BYTES = 1 << 20

# The pre-tokenizer of byte-level BPE vocabularies.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str) -> str:
    """``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(1)
def byte_bpe(path: str):
    """Encoder for a byte-level BPE vocabulary file; maps a text to an array of unsigned 32-bit ids.

    Gives the ids that the tokenizers library gives for the file, several times faster. Strings
    of special tokens inside a text become those tokens.
    """
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    # such vocabularies write each byte as a printable character
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    ranks = {bytes(map(byte.get, token)): i for token, i in vocabulary.items() if token not in special}
    encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


def byte_batches(texts: Iterable[str], size: int = BATCH_BYTES) -> Iterator[list[str]]:
    """The texts in lists of about ``size`` bytes each."""
    batch, held = [], 0
    for t in texts:
        batch.append(t)
        held += len(t.encode())
        if held >= size:
            yield batch
            batch, held = [], 0
    if batch:
        yield batch


@lru_cache(1)
def word_lengths(path: str) -> tuple:
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path), {}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Token count of every whole text, for a tokenizer that drops white space.

    Texts are split at spaces and line breaks, where such a tokenizer always cuts; the new
    words of an Arrow batch go to the tokenizer in batches of equal bytes, which returns
    lengths only. A null text counts as empty: 0 bytes, 0 tokens. Repeated ids give repeated
    rows, other columns are left out. Returns doc_id, n_bytes, n_tokens and over_limit
    (more than ``limit`` tokens).
    """

    def lengths(batches):
        encoder, known = word_lengths(tokenizer)
        for batch in batches:
            texts = [(t or "").replace("\n", " ").split(" ") for t in batch["text"].to_pylist()]
            if len(known) >= REMEMBERED:
                known.clear()
            new = {w for words in texts for w in words if w not in known}
            for some in byte_batches(new):
                known.update(zip(some, map(len, encoder.encode_batch_fast(some, add_special_tokens=False))))
            counts = [sum(map(known.__getitem__, words)) for words in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = rows.mapInArrow(lengths, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the lower-casing word vocabulary."""
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
