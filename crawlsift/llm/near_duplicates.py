"""Near-duplicate documents: MinHash bands, sequential Bayesian pruning, exact verification."""

from __future__ import annotations

from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.llm.graph import components
from crawlsift.llm.hashing import U, shingles, tables
from crawlsift.plans.util import cut_lineage

BANDS, ROWS = 40, 5
# Signature values compared at a time, and the chance at which a pair counts as hopeless.
BATCH, MISS = 40, 1e-7
# Shingles in at most so many documents are looked up directly.
RARE = 64


def sketch(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, set_id (a digest of the set of shingles) and the MinHash signature."""

    def sketches(batches):
        factors = tables()[2][10:10 + BANDS * ROWS]
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = batch.slice(part, 256)
                runs, starts = shingles(rows["text"])
                some = np.flatnonzero(np.diff(starts))
                signature = np.zeros((len(rows), BANDS * ROWS), np.uint16)
                for k, factor in enumerate(factors if len(some) else ()):
                    least = np.minimum.reduceat(runs * factor, starts[some])
                    signature[some, k] = (least * U(0x9E3779B97F4A7C15)) >> U(48)
                sets = [np.unique(runs[a:b]) for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array([s.tobytes() for s in signature], pa.binary())],
                    ["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketches, "doc_id long, n_shingles long, set_id binary, signature binary")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id and the sorted hashes of its distinct shingles."""

    def sets(batches):
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = batch.slice(part, 256)
                runs, starts = shingles(rows["text"])
                distinct = [np.unique(runs[a:b]).tobytes() for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(distinct, pa.binary())], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles binary")


def fewest_matches(similarity: float, miss: float = MISS) -> list[int]:
    """The least number of equal signature values, after each batch, that leaves a pair hopeful.

    With m of n values equal and no prior knowledge, the similarity reaches ``similarity`` with the
    chance that at most m of n + 1 draws succeed at that rate.
    """
    least = []
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        least.append(m)
    return least


def hopeful(similarity: float):
    """Column function over two signatures: false once a batch leaves too little chance."""
    least = fewest_matches(similarity)

    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, BANDS * ROWS) for x in (a, b))
        alive, equal = np.arange(len(left)), np.zeros(len(left), np.int64)
        for k, needed in enumerate(least):
            columns = slice(k * BATCH, (k + 1) * BATCH)
            equal[alive] += (left[alive, columns] == right[alive, columns]).sum(1)
            alive = alive[equal[alive] >= needed]
        out = np.zeros(len(left), bool)
        out[alive] = True
        return pd.Series(out)

    return check


def similar(percent: int):
    """Column function over two sets: whether 100 * intersection >= percent * union."""

    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for left, right in zip(a, b):
            left, right = np.frombuffer(left, U), np.frombuffer(right, U)
            both = len(left) + len(right) - len(np.union1d(left, right))
            out.append(100 * both >= percent * (len(left) + len(right) - both))
        return pd.Series(out, dtype=bool)

    return check


def rare_shingles(sets: DataFrame) -> DataFrame:
    """doc_id, shingle and ``n`` for shingles that at most RARE documents here have, ``n`` being how many.

    A shingle that one batch holds more often is common for certain and leaves it as a single row.
    """

    def rows(batches):
        for batch in batches:
            runs = [np.frombuffer(s.as_buffer(), U) for s in batch["shingles"]]
            if not runs:
                continue
            shingle, which, count = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
            doc_id = np.repeat(batch["doc_id"].to_numpy(), [len(r) for r in runs])
            few, many = count[which] <= RARE, shingle[count > RARE]
            yield pa.RecordBatch.from_arrays(
                [pa.concat_arrays([pa.array(doc_id[few]), pa.nulls(len(many), pa.int64())]),
                 pa.array(np.append(shingle[which[few]], many).view(np.int64)),
                 pa.array(np.append(np.ones(few.sum(), np.int64), np.full(len(many), RARE + 1)))],
                ["doc_id", "shingle", "n"])

    found = sets.select("doc_id", "shingles").mapInArrow(rows, "doc_id long, shingle long, n long")
    rare = found.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") <= RARE)
    return found.where("doc_id is not null").drop("n").join(rare, "shingle")


def open_pairs(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of one bucket but different groups whose sets may still overlap enough.

    Two documents that share a rare shingle meet through it, at most RARE at a time. Any others can share
    only common shingles, so both need enough of these to be compared in their buckets. This spares
    a large group the comparison with everything that merely resembles it.
    """
    component = F.coalesce("component", "doc_id").alias("component")
    groups = groups.withColumnRenamed("node", "doc_id")
    grouped = members.select("bucket", "doc_id").join(groups, "doc_id", "left").select("bucket", "doc_id", component)

    def still_open(rows: DataFrame) -> DataFrame:
        ends = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return rows.join(ends.where("low < high").drop("high"), "bucket")

    grouped = cut_lineage(still_open(grouped).drop("low"))
    opened = sets.join(grouped.select("doc_id", "component").distinct(), "doc_id")
    rare = cut_lineage(rare_shingles(opened))
    counts = rare.groupBy("doc_id").agg(F.count("*").alias("rare"), F.count_if(F.col("n") == 1).alias("own"))
    size = (F.length("shingles") / 8).cast("long")
    sizes = cut_lineage(opened.join(counts, "doc_id", "left").select(
        "doc_id", "component", size.alias("size"), (size - F.coalesce("own", F.lit(0))).alias("shared"),
        (size - F.coalesce("rare", F.lit(0))).alias("common")))

    def side(rows: DataFrame, key: str, most: str, suffix: str) -> DataFrame:
        return rows.select(key, *[F.col(c).alias(f"{n}_{suffix}") for c, n in (
            ("doc_id", "doc"), ("component", "component"), ("size", "size"), (most, "most"))])

    # what both can share at most must be enough for their sizes
    enough = (F.col("component_a") != F.col("component_b")) & (
        (100 + percent) * F.least("most_a", "most_b") >= percent * (F.col("size_a") + F.col("size_b")))
    keyed = rare.where("n > 1").select("shingle", "doc_id").join(sizes.where(100 * F.col("shared") >= percent * F.col("size")), "doc_id")
    by_shingle = side(keyed, "shingle", "shared", "a").join(side(keyed, "shingle", "shared", "b"), "shingle") \
        .where(enough & (F.col("doc_a") < F.col("doc_b")))

    rich = sizes.where(100 * F.col("common") >= percent * F.col("size"))
    bucketed = cut_lineage(still_open(grouped.drop("component").join(rich, "doc_id")))
    # one of two different groups isn't the bucket's lowest, so that one's members needn't meet each other
    others = side(bucketed.where("component > low"), "bucket", "common", "a")
    by_bucket = others.join(side(bucketed, "bucket", "common", "b"), "bucket").where(
        enough & ((F.col("component_b") < F.col("component_a"))))
    pairs = by_shingle.select("doc_a", "doc_b").unionByName(by_bucket.select("doc_a", "doc_b"))
    return pairs.select(F.least("doc_a", "doc_b").alias("a"), F.greatest("doc_a", "doc_b").alias("b")).distinct()


def link_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Group documents whose sets of five-word shingles overlap by ``percent`` of their union.

    Documents with equal sets are one from the start. The others meet in the buckets of 40 MinHash
    bands (a pair at 75% misses all of them once in 50,000 times). First each document is compared with
    the smallest of every bucket it is in, which joins most groups; then those of one bucket that are
    still in different groups are compared with each other, unless their shingles rule that out. Signatures rule out pairs batch by batch as
    soon as the chance of enough similarity is below one in ten million; whole sets decide the rest.

    Returns doc_id, n_shingles, component_id (the smallest id that links reach) and kept (whether that is
    the document itself). Null and blank texts have no shingles and are linked with nothing.
    """
    sketches = cut_lineage(sketch(docs))
    some = sketches.where("n_shingles > 0")
    firsts = some.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    single = some.join(firsts, "set_id").where("doc_id = first").select("doc_id", "signature").dropDuplicates(["doc_id"])
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        i, F.col("signature").substr(i * (2 * ROWS) + 1, F.lit(2 * ROWS))))
    banded = single.select("doc_id", F.explode(band).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    members = cut_lineage(banded.join(shared, "bucket"))

    check, verify = hopeful(percent / 100), similar(percent)
    concerned = members.select("doc_id").distinct()
    sets = cut_lineage(shingle_sets(docs.select(F.col("doc_id").cast("long"), "text").join(concerned, "doc_id"))
                       .join(single, "doc_id").dropDuplicates(["doc_id"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("doc_id").alias("a"), F.col("signature").alias("sa"), F.col("shingles").alias("ha"))
        right = sets.select(F.col("doc_id").alias("b"), F.col("signature").alias("sb"), F.col("shingles").alias("hb"))
        likely = pairs.join(left.drop("ha"), "a").join(right.drop("hb"), "b").where(check("sa", "sb")).select("a", "b")
        return likely.join(left.drop("sa"), "a").join(right.drop("sb"), "b").where(verify("ha", "hb")).select("a", "b")

    stars = members.where("doc_id > first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = cut_lineage(confirmed(stars))
    groups = components(links)
    links = links.unionByName(confirmed(open_pairs(members, groups, sets, percent)))

    copies = some.join(firsts, "set_id").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).where("a < b")
    groups = components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    component = F.coalesce("component", "doc_id")
    return sketches.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return link_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
