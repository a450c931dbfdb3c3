"""Mixing the sources of a corpus to target weights along a low-discrepancy schedule."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.llm.words import count_words
from crawlsift.plans.util import cut_lineage

GOLDEN = (5 ** 0.5 - 1) / 2
LARGEST_BLOCK = 2048
# Sources of fewer blocks than FEW are cut finer, into some FINE blocks of their own.
FEW, FINE = 100, 1000


def source_targets(sizes: list[int], weights: list[float], share: float, repeats: int) -> list[float]:
    """Words to take from each source: ``share`` of all words split by weight, at most ``repeats`` times its size.

    What exceeds a source's limit is shared among the others by weight until none is above its own.
    """
    limits = [repeats * n for n in sizes]
    open_, left = set(range(len(sizes))), share * sum(sizes)
    targets = [float(x) for x in limits]
    while open_:
        scale = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if limits[i] <= scale * weights[i]}
        if not full:
            return [scale * weights[i] if i in open_ else t for i, t in enumerate(targets)]
        open_ -= full
        left -= sum(limits[i] for i in full)
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                repeats: int = 2) -> tuple[DataFrame, DataFrame]:
    """Schedule the words of all documents so that sources reach their target weights.

    Sources are taken by code point, null last, and weigh ``weights`` in turn. Slot i of the schedule
    belongs to the source on whose stretch of the cumulative targets the point i * golden ratio (mod 1)
    falls. The k-th slot of a source plays the k-th block of its documents, which lie end to end in
    hashed order and are cut into blocks of equal word counts; after the last block the first follows.
    Sources of under 100 blocks would get too few slots or none. They have smaller blocks, as many as their
    target needs, which are spread evenly over the schedule and share its slots.

    Returns two frames. ``mixed`` has a row per document: doc_id, size (words), source_size, target and
    taken, the words that the schedule plays, repeats counted. ``schedule`` has a row per part of a
    document in a slot: slot, doc_id, first (its first word there) and n_words. Texts that are null or
    blank have size 0 and are never taken; equal rows are mixed each on their own; the same documents
    always give the same schedule.
    """
    sized = cut_lineage(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), count_words(F.col("text")).alias("size"),
        F.monotonically_increasing_id().alias("row")))
    sources = sized.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("size")) \
        .orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["size"] for r in sources]
    targets = source_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], share, repeats)
    total, n_docs = sum(sizes), sum(r["n"] for r in sources)
    # small corpora get smaller blocks, so that a few slots more or less do not matter
    block = min(LARGEST_BLOCK, total // 100_000 + 1)
    own_block = [block if n >= FEW * block else min(block, n // FINE + 1) for n in sizes]

    def of_source(values: list, kind: str):
        return F.element_at(F.lit(values or [0]).cast(f"array<{kind}>"), F.col("s") + 1)

    names = [r["source"] for r in sources if r["source"] is not None]
    index = F.array_position(F.lit(names).cast("array<string>"), F.col("source")) - 1
    numbered = sized.withColumn("s", F.coalesce(index, F.lit(len(names))).cast("int"))

    # Words before each document in its source: whole slices first, then documents within the slice.
    slices = int(n_docs ** 0.5) + 1
    numbered = numbered.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)))
    by_slice = numbered.groupBy("s", "slice").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("s").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    by_slice = by_slice.select("s", "slice", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("s", "slice").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "size", "row") \
        .rowsBetween(Window.unboundedPreceding, -1)
    placed = numbered.join(by_slice, ["s", "slice"]).withColumn(
        "at", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    words = of_source(own_block, "long")
    parts = placed.where("size > 0").select(
        "s", "row", "doc_id", "at", "size",
        F.explode(F.sequence(F.floor(F.col("at") / words), F.floor((F.col("at") + F.col("size") - 1) / words))).alias("block"))
    start = F.greatest("at", F.col("block") * words)
    parts = parts.select("s", "block", "row", "doc_id", (start - F.col("at")).alias("first"),
                         (F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * words) - start).alias("n_words"))

    few = [n < FEW * block for n in sizes]
    slots = ranked_slots(docs.sparkSession, [0.0 if small else t for t, small in zip(targets, few)], block)
    counts = [(s, round(targets[s] / own_block[s])) for s, small in enumerate(few) if small and targets[s]]
    if counts:
        slots = slots.unionByName(spread_slots(docs.sparkSession, counts, round(sum(targets) / block)))
    blocks = [-(-n // b) for n, b in zip(sizes, own_block)]
    slots = slots.withColumn("blocks", of_source(blocks, "long")).where(F.col("rank") < repeats * F.col("blocks"))
    slots = slots.select("s", "slot", (F.col("rank") % F.col("blocks")).alias("block"))
    schedule = parts.join(slots, ["s", "block"])

    taken = schedule.groupBy("row").agg(F.sum("n_words").alias("taken"))
    mixed = numbered.join(taken, "row", "left").select(
        "doc_id", "size", of_source(sizes, "long").alias("source_size"), of_source(targets, "double").alias("target"),
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    return mixed, schedule.select("slot", "doc_id", "first", "n_words")


def ranked_slots(spark: SparkSession, targets: list[float], block: int) -> DataFrame:
    """Slots of ``block`` words with their source ``s`` and their ``rank`` among the slots of that source."""
    ends = list(accumulate(targets)) or [0.0]
    total = ends[-1]
    ends = [end / total if total else 1.0 for end in ends[:-1]]
    point = F.col("slot") * GOLDEN % 1
    slots = spark.range(round(total / block)).select(
        F.col("id").alias("slot"), F.floor(F.col("id") / 4096).alias("run"))
    slots = slots.withColumn("s", F.size(F.filter(F.lit(ends).cast("array<double>"), lambda end: end <= point)))
    runs = slots.groupBy("s", "run").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("s").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("s", "run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("s", "run").orderBy("slot"))
    return slots.join(runs, ["s", "run"]).select("s", "slot", (F.col("before") + within - 1).alias("rank"))


def spread_slots(spark: SparkSession, counts: list[tuple[int, int]], n_slots: int) -> DataFrame:
    """For each source ``s`` with its number of blocks to play, that many slots at even distances."""
    played = spark.createDataFrame(counts, "s int, n long").where("n > 0").select(
        "s", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("rank"))
    return played.select("s", F.floor((F.col("rank") + 0.5) / F.col("n") * n_slots).alias("slot"), "rank")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document a mix of 150% of the corpus takes."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))[0]
