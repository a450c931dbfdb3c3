"""Quality by language model: perplexity under n-grams of trusted text, against each language's own range."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.llm.hashing import text_bytes
from crawlsift.llm.storage import stored
from crawlsift.plans.util import broadcast_if_small

# An n-gram is the number that its bytes make, the last byte lowest; before a text stand zeros.
ORDER = 5
# Texts are read in chunks of so many bytes; a place in one takes PLACE bits.
PLACE = 20
CHUNK = 1 << PLACE
# Documents are scored in blocks of about so many bytes, each with the part of the model that it needs.
BLOCK = 16 << 20
# One in so many trusted documents is kept out of the model, to see how trusted text that is new to it scores.
HELD_OUT = 5
# Limits are set apart for texts of up to so many bytes, as short texts vary more.
LENGTHS = [64, 256, 1024, 4096]
QUANTILE = 0.995


def grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-gram that ends at each byte of the texts, and the place of its text, a chunk at a time."""
    data, starts = text_bytes(texts)
    for a in range(0, len(data), CHUNK):
        b = min(a + CHUNK, len(data))
        first, last = np.clip(starts[:-1], a, b), np.clip(starts[1:], a, b)
        text = np.repeat(np.arange(len(texts)), last - first)
        gram = data[a:b].astype(np.int64)
        for k in range(1, ORDER):
            skip = max(k - a, 0)
            gram[skip:] |= data[a + skip - k:max(b - k, 0)].astype(np.int64) << (8 * k)
        # the first bytes of a text must not see the text before it
        for k in range(1, ORDER):
            at = starts[:-1] + k - 1
            gram[at[(at >= a) & (at < last)] - a] &= (1 << 8 * k) - 1
        yield gram, text


def distinct(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in order, and how often each occurs. (Without counts, numpy takes a slower way.)"""
    return np.unique(gram, return_counts=True)


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of all parts and the sums of their counts."""
    gram, place = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return gram, np.bincount(place, np.concatenate([n for _, n in parts]), len(gram)).astype(np.int64)


def count_grams(docs: DataFrame) -> DataFrame:
    """gram and n for every n-gram of the column text; n counts only rows where the column trains is true."""

    def count(batches):
        parts = []
        for batch in batches:
            trains = batch["trains"].to_numpy(zero_copy_only=False).astype(bool)
            for gram, text in grams(batch["text"]):
                used = trains[text]
                parts.append(distinct(gram[used]))
                other, n = distinct(gram[~used])
                parts.append((other, n * 0))
            if sum(len(g) for g, _ in parts) > 4 * CHUNK:
                parts = [add_up(parts)]
                if len(parts[0][0]) > 2 * CHUNK:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, parts.pop())], ["gram", "n"])
        if parts:
            yield pa.RecordBatch.from_arrays([*map(pa.array, add_up(parts))], ["gram", "n"])

    return docs.select("text", "trains").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def train(docs: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney model: gram and the log probability of its last byte after the others.

    It has every n-gram of the documents, those that no training text holds included. Each order takes
    the totals of its contexts, sharded by context, and joins the next lower order, sharded by what the
    two share. Lower orders count the different bytes seen before an n-gram.
    """
    orders = [stored(count_grams(docs))]
    for order in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << 8 * order) - 1)
        orders.append(stored(orders[-1].groupBy(suffix.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n"))))

    context = Window.partitionBy(F.shiftright("gram", 8))
    lower = None
    for order, counts in enumerate(reversed(orders), 1):
        n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        discounts = [max(0.0, min(k, k - (k + 1) * y * more / n)) if n else k * 0.5
                     for k, n, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
        n = F.col("n")
        discount = F.when(n == 0, 0.0).when(n == 1, discounts[0]).when(n == 2, discounts[1]).otherwise(discounts[2])
        parts = counts.withColumn("discount", discount).withColumn("total", F.sum("n").over(context)).select(
            "gram", F.col("gram").bitwiseAND((1 << 8 * (order - 1)) - 1).alias("suffix"),
            F.coalesce(F.try_divide(n - F.col("discount"), "total"), F.lit(0.0)).alias("share"),
            F.coalesce(F.try_divide(F.sum("discount").over(context), "total"), F.lit(1.0)).alias("rest"))
        parts = parts.withColumn("chance", F.lit(1 / 256)) if lower is None else parts.join(lower, "suffix")
        lower = parts.select(F.col("gram").alias("suffix"), (F.col("share") + F.col("rest") * F.col("chance")).alias("chance"))
    return stored(lower.select(F.col("suffix").alias("gram"), F.log(F.greatest("chance", F.lit(1e-12))).cast("float").alias("log_chance")))


def perplexities(docs: DataFrame, model: DataFrame) -> DataFrame:
    """doc_id, lang, n_bytes and the perplexity per byte of each whole text; null for empty texts.

    Documents are dealt into blocks. The distinct n-grams of a block are joined with the model, and what
    they find meets the block's texts again, so that no task holds more of the model than its block uses.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = ceil(n_bytes / BLOCK) or 1
    dealt = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"),
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").repartition(blocks, "block")

    def needed(rows: pa.Table) -> pa.Table:
        parts = [distinct(gram)[0] for batch in rows.to_batches() for gram, _ in grams(batch["text"])]
        gram = distinct(np.concatenate([np.zeros(0, np.int64), *parts]))[0]
        return pa.table({"block": pa.array(np.full(len(gram), rows["block"][0].as_py(), np.int32)), "gram": gram})

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("gram")
        gram_of, chance_of = known["gram"].to_numpy(), known["log_chance"].to_numpy()
        out = []
        for batch in rows.to_batches():
            total, n = np.zeros(len(batch)), np.diff(text_bytes(batch["text"])[1])
            for gram, text in grams(batch["text"]):
                # sorted together with their places, n-grams are looked up once each
                placed = np.sort(gram << PLACE | np.arange(len(gram)))
                gram, n_times = distinct(placed >> PLACE)
                chance = np.repeat(chance_of[np.searchsorted(gram_of, gram)], n_times)
                total += np.bincount(text[placed & (CHUNK - 1)], chance, len(batch))
            out.append(pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], pa.array(n), pa.array(np.exp(-total / np.maximum(n, 1)), mask=n == 0)],
                ["doc_id", "lang", "n_bytes", "perplexity"]))
        return pa.Table.from_batches(out, pa.schema([
            ("doc_id", pa.int64()), ("lang", pa.string()), ("n_bytes", pa.int64()), ("perplexity", pa.float64())]))

    found = dealt.groupBy("block").applyInArrow(needed, "block int, gram long").join(model, "gram").select("block", "gram", "log_chance")
    return dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        score, "doc_id long, lang string, n_bytes long, perplexity double")


def classify_quality(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Keep documents that read like trusted text of their language.

    ``trusted`` has the doc_id of trusted documents. Four fifths of them train the model. The others set
    the limits, for each language and class of length: the perplexity that 99.5% of them stay below, and
    more room the fewer they are. Where a class has none, the language's limit for all lengths holds, then
    that of all documents; without any, every text is kept. Empty and null texts are rejected. Equal rows
    get equal verdicts, a null doc_id is never trusted, columns besides doc_id, lang and text are not
    read, and an empty table gives an empty one. Returns doc_id, lang, n_bytes, perplexity, highest and kept.
    """
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    ids = trusted.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct()
    docs = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    marked = docs.join(broadcast_if_small(ids.where(~held_out).withColumn("trains", F.lit(True))), "doc_id", "left")
    model = train(marked.withColumn("trains", F.coalesce("trains", F.lit(False))))

    length = sum((F.when(F.col("n_bytes") > n, 1).otherwise(0) for n in LENGTHS), F.lit(0))
    scored = stored(perplexities(docs, model).withColumn("length", length).withColumn("language", F.coalesce("lang", F.lit(""))))
    known = scored.where("perplexity is not null").join(ids.where(held_out), "doc_id", "left_semi")
    limits = known.cube("language", "length").agg(
        (F.percentile_approx("perplexity", QUANTILE, 10_000) * (1 + 1 / F.sqrt(F.count("*")))).alias("limit"),
        F.grouping_id().alias("level"))
    limits = stored(limits)
    by_length = limits.where("level = 0").select("language", "length", F.col("limit").alias("closest"))
    by_language = limits.where("level = 1").select("language", F.col("limit").alias("wider"))
    overall = limits.where("level = 3").agg(F.max("limit")).first()[0]
    highest = F.coalesce("closest", "wider", F.lit(overall), F.lit(float("inf")))
    return scored.join(by_length, ["language", "length"], "left").join(by_language, "language", "left").select(
        "doc_id", "lang", "n_bytes", "perplexity", highest.alias("highest"),
        F.coalesce(F.col("perplexity") <= highest, F.lit(False)).alias("kept"))


def trusted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that people labelled as good."""
    return spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id")


def classified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language model's verdict on every document."""
    return classify_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"), trusted_documents(spark, sf_dir))
