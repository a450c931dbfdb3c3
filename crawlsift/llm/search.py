"""Exact top-k search by inner product with cover trees over queries and data together."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.plans.util import cut_lineage

# Nodes of the top level, the rows from which their centres are chosen, and rows per block.
NODES, SAMPLE, BLOCK = 64, 2048, 8192
CHILDREN, LEAF = 16, 256


@dataclass
class Node:
    """Rows that lie within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def spread_centres(points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres picked farthest first, until all points are within half the first one's reach or there
    are ``most``; and the nearest centre of each point."""
    chosen = [0]
    near, of = np.linalg.norm(points - points[0], axis=1), np.zeros(len(points), np.int64)
    reach = near.max() / 2
    while len(chosen) < most and near.max() > reach:
        chosen.append(int(near.argmax()))
        distance = np.linalg.norm(points - points[chosen[-1]], axis=1)
        of[distance < near] = len(chosen) - 1
        near = np.minimum(near, distance)
    return np.array(chosen), of


def cover_tree(points: np.ndarray, alike: int | None = None, rows: np.ndarray | None = None) -> Node:
    """Nodes of at most ``LEAF`` rows at the bottom. Of equal points only the first ``alike`` are kept, if given."""
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    node = Node(rows, own[0], float(np.linalg.norm(own - own[0], axis=1).max()))
    if node.radius == 0:
        node.rows = np.sort(rows)[:alike]
        if len(node.rows) > LEAF:
            node.children = [Node(part, own[0], 0.0) for part in np.split(node.rows, range(LEAF, len(node.rows), LEAF))]
    elif len(rows) > LEAF:
        chosen, of = spread_centres(own, CHILDREN)
        # the centre goes first, as it stands for its node
        parts = [np.append(rows[c], rows[(of == i) & (np.arange(len(rows)) != c)]) for i, c in enumerate(chosen)]
        node.children = [cover_tree(points, alike, part) for part in parts]
    return node


def highest(a_centre, a_radius, b_centre, b_radius):
    """No point of one ball has a higher inner product with a point of the other."""
    a, b = np.linalg.norm(a_centre, axis=-1), np.linalg.norm(b_centre, axis=-1)
    top = (a_centre * b_centre).sum(-1) + a_radius * b + b_radius * a + a_radius * b_radius
    return top + 1e-9 * (a + a_radius) * (b + b_radius)


class Search:
    """The k best data rows of each query; ``floor`` holds scores that k rows are known to reach.

    Data rows come in the order of their ids, so of equal ones only the first can be answers: k, and as many
    more as may share the query's own id.
    """

    def __init__(self, queries, query_ids, points, ids, floor, k):
        self.queries, self.query_ids, self.points, self.ids, self.floor, self.k = queries, query_ids, points, ids, floor, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.visit(cover_tree(queries), cover_tree(points, k + int(np.unique(ids, return_counts=True)[1].max())))

    def visit(self, q: Node, t: Node) -> None:
        worst = np.maximum(self.scores[q.rows, -1], self.floor[q.rows]).min()
        if highest(q.centre, q.radius, t.centre, t.radius) < worst:
            return
        if t.children:
            # likely nodes first, so that the worst score rises early
            for child in sorted(t.children, key=lambda c: -(q.centre @ c.centre)):
                self.visit(q, child)
        elif q.children:
            for child in q.children:
                self.visit(child, t)
        else:
            scores = self.queries[q.rows] @ self.points[t.rows].T
            ids = np.broadcast_to(self.ids[t.rows], scores.shape)
            scores = np.where(ids == self.query_ids[q.rows, None], -np.inf, scores)
            scores, ids = np.hstack([self.scores[q.rows], scores]), np.hstack([self.found[q.rows], ids])
            best = np.lexsort((ids, -scores))[:, :self.k]
            self.scores[q.rows], self.found[q.rows] = np.take_along_axis(scores, best, 1), np.take_along_axis(ids, best, 1)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of every query with the other rows, ties to the smaller id.

    ``vectors`` has vec_id and vector, an array of whole numbers, equally long and small enough for their
    inner products to stay below 2**53. The centres of up to 64 top nodes come from a sample of 2048 rows;
    every row joins its nearest node. The sample also gives each query a score that its k-th answer must
    reach, so query nodes skip data nodes whose balls can't reach the worst of these. Data nodes are
    searched in blocks of some 8192 rows, each with a cover tree of its own against one of some 8192 of the
    queries that visit it, however many rows or queries are equal. Rows with a query's own id are no answers.

    Returns query_id, rank (from 1), vec_id and score; fewer than k rows where there are fewer others.
    """
    vectors = cut_lineage(vectors.withColumn("query", is_query))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "vector").toArrow()
    schema = "query_id long, rank int, vec_id long, score long"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], schema)
    sample_ids, points = sample["vec_id"].to_numpy(), matrix(sample["vector"])
    centres = points[spread_centres(points, NODES)[0]]

    def assign(batches):
        for batch in batches:
            if not len(batch):
                continue
            own, query = matrix(batch["vector"]), batch["query"].to_numpy(zero_copy_only=False).astype(bool)
            distance = np.stack([np.linalg.norm(own - c, axis=1) for c in centres], 1)
            floor = np.full(len(own), -np.inf)
            if query.any() and len(points) > k:
                scores = own[query] @ points.T
                scores[batch["vec_id"].to_numpy()[query][:, None] == sample_ids] = -np.inf
                floor[query] = np.partition(scores, -k, 1)[:, -k]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(distance.argmin(1), pa.int32()), pa.array(distance.min(1)), pa.array(floor)],
                [*batch.schema.names, "node", "distance", "floor"])

    assigned = cut_lineage(vectors.select("vec_id", "vector", "query").mapInArrow(
        assign, "vec_id long, vector array<long>, query boolean, node int, distance double, floor double"))
    balls = assigned.groupBy("node").agg(
        F.max("distance").alias("radius"), F.count("*").alias("n"), F.count_if("query").alias("n_queries"),
        F.max(F.when(F.col("query"), F.col("distance"))).alias("query_radius"),
        F.min(F.when(F.col("query"), F.col("floor"))).alias("worst")).collect()
    blocks = {b["node"]: -(-b["n"] // BLOCK) for b in balls}
    near = [[] for _ in centres]
    for q in balls:
        if q["query_radius"] is not None:
            near[q["node"]] = [t["node"] for t in balls if highest(
                centres[q["node"]], q["query_radius"], centres[t["node"]], t["radius"]) >= q["worst"]]

    visitors = {t["node"]: sum(q["n_queries"] for q in balls if t["node"] in near[q["node"]]) for t in balls}
    groups = {node: -(-n // BLOCK) for node, n in visitors.items()}

    def of_node(numbers: dict[int, int]) -> Column:
        return F.element_at(F.lit([numbers.get(i, 0) for i in range(len(centres))]).cast("array<int>"), F.col("node") + 1)

    data = assigned.where(of_node(groups) > 0).select(
        "vec_id", "vector", "node", F.pmod(F.xxhash64("vec_id"), of_node(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), of_node(groups) - 1)).alias("group"))
    visits = F.array(*[F.lit(x).cast("array<int>") for x in near])
    queries = assigned.where("query").select(
        F.col("vec_id").alias("query_id"), "vector", "floor", F.explode(F.element_at(visits, F.col("node") + 1)).alias("node"))
    queries = queries.withColumn("group", F.pmod(F.xxhash64("query_id"), of_node(groups)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0), of_node(blocks) - 1)))

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        if not len(asked) or not len(given):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        ids, given = asked["query_id"].to_numpy(), given.sort_by("vec_id")
        s = Search(matrix(asked["vector"]), ids, matrix(given["vector"]), given["vec_id"].to_numpy(), asked["floor"].to_numpy(), k)
        some = np.isfinite(s.scores)
        return pa.table({"query_id": np.repeat(ids, some.sum(1)), "vec_id": s.found[some], "score": s.scores[some].astype(np.int64)})

    task = ["node", "block", "group"]
    found = queries.groupBy(task).cogroup(data.groupBy(task)).applyInArrow(
        search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding, in steps of 1/256.

    Embeddings that are null, or hold a null, infinite or undefined component, take no part.
    """
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").where(sound & (F.size(x) > 0)).select(
        F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
