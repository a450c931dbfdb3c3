"""From raw documents to packed training sequences, in five stages.

    python corpus_pipeline.py TABLES_DIR OUTPUT_DIR

TABLES_DIR holds documents.parquet and labels.parquet. Every stage reads what the one before it kept.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.llm.language_model import classify_quality, trusted_documents
from crawlsift.llm.mixing import mix_sources
from crawlsift.llm.near_duplicates import link_near_duplicates
from crawlsift.llm.packing import pack_documents
from crawlsift.llm.repeats import remove_repeats
from crawlsift.llm.tokens import tokenizer_file
from crawlsift.session import build_session, checkpoint_root


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not read like trusted text of their language."""
    verdicts = classify_quality(docs, trusted_documents(spark, sf_dir))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(link_near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat earlier ones; a document of which nothing is left goes.

    Where a cut splits a character, its remaining bytes go too.
    """
    cut = remove_repeats(docs).where("n_bytes > n_removed or n_bytes = 0")
    kept = F.try_validate_utf8(F.col("kept").cast("string"))
    text = F.coalesce(kept, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", ""))
    return docs.drop("text", "n_chars").join(cut.select("doc_id", text.alias("text")), "doc_id").withColumn(
        "n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop whole documents, as often as the mix takes them (rounded), so that sources get their shares."""
    mixed, _ = mix_sources(docs)
    copies = mixed.select("doc_id", F.round(F.try_divide("taken", "size")).cast("int").alias("copies")).where("copies > 0")
    return docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each is written to the shared folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
