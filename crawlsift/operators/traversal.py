"""Pagination traversal over a successor graph, by pointer doubling.

Every page has at most one next page, so the pages form a functional graph.
Starting from labelled seeds, round k extends every reached page by 2^k
steps through the table ``J_k`` (each page's 2^k-th successor) and then
squares the table (``J_{k+1} = J_k . J_k``). After k rounds all pages up to
depth 2^k - 1 are reached, so a chain of length n needs about log2(n)
rounds, each one join over page keys only. Cycles end the walk because a
round that reaches no new page stops it. When chains meet, a page keeps the
lowest (depth, label); pages beyond the meeting point then follow the
winner, so dominated labels are dropped at once and never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.plans.util import through_files


def _best(df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    best = F.min(F.struct("depth", "label", "url", "marked"))
    return df.groupBy(*by, "key").agg(best.alias("b")).select(*by, "key", "b.depth", "b.label", "b.url", "b.marked")


def follow_chains(seeds: DataFrame, edges: DataFrame, max_rounds: int = 64, by: tuple[str, ...] = ()) -> DataFrame:
    """Reach every page of every chain.

    seeds: key, url, label (depth 0). edges: key, next_key, next_url, one row
    per page that has a next page. Both may have ``marked``, for the page that
    a row leads to. Returns key, url, label, depth (bigint) and marked for every
    reached key, pages without a next page included; marked is true if the page
    or one before it on its chain is. Walks whose seeds differ in the columns ``by``
    share the edges, but don't meet each other.
    """
    seeds, edges = (df if "marked" in df.columns else df.withColumn("marked", F.lit(False)) for df in (seeds, edges))
    reached = _best(seeds.select(*by, "key", "url", "label", F.lit(0).cast("bigint").alias("depth"), "marked"), by)
    reached = through_files(reached)
    jump = through_files(edges.select("key", "next_key", "next_url", "marked").dropDuplicates(["key"]))
    n = reached.count()
    step = 1
    for _ in range(max_rounds):
        moved = reached.join(jump.withColumnRenamed("marked", "m"), "key").select(
            *by, F.col("next_key").alias("key"), F.col("next_url").alias("url"), "label",
            (F.col("depth") + F.lit(step)).alias("depth"), (F.col("marked") | F.col("m")).alias("marked"))
        # a page already reached keeps its label: moved rows are deeper than every reached row
        grown = through_files(_best(reached.unionByName(moved), by))
        m = grown.count()
        reached = grown
        if m == n:
            break
        n = m
        a, b = jump.alias("a"), jump.alias("b")
        jump = through_files(a.join(b, F.col("a.next_key") == F.col("b.key")).select(
            F.col("a.key").alias("key"), F.col("b.next_key").alias("next_key"),
            F.col("b.next_url").alias("next_url"), (F.col("a.marked") | F.col("b.marked")).alias("marked")))
        step *= 2
    return reached
