"""The trie of conversation prefixes: what conversations share, and what sharing it once would save.

Two conversations meet in a node if they begin with the same turns. A node is found by the digest of
its turns. Totals over subtrees are made in shards: each holds the paths of some conversations, gives
every node on them a slot in flat arrays, and adds children to parents from the deepest level up.
Shards' totals of one node then add up, so no branch has to fit one task.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.plans.util import cut_lineage

NODE = ["depth", "a", "b"]
# Path rows a shard holds on average.
SHARD_ROWS = 1 << 19
# Turns of one conversation that lie in one shard.
STRETCH = 4096
# Parents with more children are looked up by broadcast: at most one node in so many is one.
MANY_CHILDREN = 100_000


class SlotTable:
    """A minimal perfect hash table of distinct digests: n keys take the slots 0 to n-1.

    Keys that share a place with none get a slot there, the rest go on to a smaller table. Each slot
    keeps its digest, so a key that isn't in the table is told from the one whose slot it hits.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.a, self.b = np.empty_like(a), np.empty_like(b)
        self.levels = []
        first = 0
        while len(a):
            size = 2 * len(a)
            at = self._place(a, b, size, len(self.levels))
            alone = np.bincount(at, minlength=size) == 1
            slots = np.where(alone, first + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append((size, slots))
            mine = slots[at]
            placed = mine >= 0
            self.a[mine[placed]], self.b[mine[placed]] = a[placed], b[placed]
            first += int(placed.sum())
            a, b = a[~placed], b[~placed]

    def _place(self, a, b, size, level):
        with np.errstate(over="ignore"):
            mixed = (a + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15) ^ b
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)

    def slots(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that aren't in the table."""
        found = np.full(len(a), -1, np.int64)
        for level, (size, slots) in enumerate(self.levels):
            slot = slots[self._place(a, b, size, level)]
            hit = (found < 0) & (slot >= 0) & (self.a[slot] == a) & (self.b[slot] == b)
            found[hit] = slot[hit]
        return found


def subtree_totals(paths: pa.Table, stretch: int) -> pa.Table:
    """Sums of ``saved`` and ``leaves`` over each node's subtree, within one shard of paths."""
    depth, saved, leaves = (paths[c].to_numpy() for c in ("depth", "saved", "leaves"))
    a, b, above_a, above_b = (paths[c].to_numpy().view(np.uint64) for c in ("a", "b", "above_a", "above_b"))
    order = np.lexsort((b, a))
    new = np.append(True, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1]))
    nodes = order[new]
    table = SlotTable(a[nodes], b[nodes])
    slot = table.slots(a, b)
    total = np.zeros((len(nodes), 2), np.int64)
    np.add.at(total, slot, np.stack([saved, leaves], 1))
    level, parent = np.empty(len(nodes), np.int64), np.empty(len(nodes), np.int64)
    level[slot[nodes]] = depth[nodes]
    # a stretch of turns hands its sums to the one above through the rows, not through the table
    parent[slot[nodes]] = np.where(depth[nodes] % stretch == 0, -1, table.slots(above_a[nodes], above_b[nodes]))
    by_depth = np.argsort(-level, kind="stable")
    for some in np.split(by_depth, np.flatnonzero(np.diff(level[by_depth])) + 1):
        some = some[parent[some] >= 0]
        np.add.at(total, parent[some], total[some])
    return pa.table({"depth": level, "a": table.a.view(np.int64), "b": table.b.view(np.int64),
                     "saved": total[:, 0], "leaves": total[:, 1]})


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation, the empty one included: conv_id, depth, its digest (a, b),
    that of the prefix one turn shorter (above_a, above_b) and chars, the length of its last text."""
    empty = F.lit("")
    role, text = F.coalesce("role", empty), F.coalesce("text", empty)
    turns = turns.where("conv_id is not null")
    slim = turns.select(F.col("conv_id").cast("long"), "turn", F.xxhash64(F.lit(1), role, text).alias("x"),
                        F.xxhash64(F.lit(2), role, text).alias("y"), F.length(text).cast("long").alias("chars"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = slim.withColumn("depth", F.row_number().over(order).cast("long"))
    placed = placed.withColumn("x", F.xxhash64("depth", "x")).withColumn("y", F.xxhash64("depth", "y"))
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.select("conv_id", "depth", F.bit_xor("x").over(so_far).alias("a"), F.bit_xor("y").over(so_far).alias("b"),
                           "x", "y", "chars")
    nothing = F.lit(0).cast("long")
    everyone = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long")).distinct()
    roots = everyone.where("conv_id is not null").select(
        "conv_id", *[nothing.alias(c) for c in ("depth", "a", "b", "above_a", "above_b", "chars")])
    return roots.unionByName(placed.select(
        "conv_id", *NODE, F.col("a").bitwiseXOR(F.col("x")).alias("above_a"), F.col("b").bitwiseXOR(F.col("y")).alias("above_b"), "chars"))


def listed_ids_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conv_ids in ascending order, joined by commas.

    Lists are joined in parallel for ranges of 4,096 ids; one task then feeds a node's ranges to the
    digest one by one, so the list of a conversation with very many copies never lies in memory.
    """
    ranges = ends.groupBy(*NODE, F.shiftright("conv_id", 12).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches):
        node, running = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if key == node:
                    running.update(b"," + ids.encode())
                    continue
                if running:
                    done.append((*node, running.hexdigest()))
                node, running = key, hashlib.sha256(ids.encode())
            yield rows(done)
        if running:
            yield rows([(*node, running.hexdigest())])

    def rows(done):
        columns = zip(*done) if done else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], [*NODE, "ends_sha256"])

    return ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInArrow(
        digest, "depth long, a long, b long, ends_sha256 string")


def paths_with_numbers(prefixes: DataFrame, nodes: DataFrame, length: int) -> DataFrame:
    """The paths of conversations that are some node's smallest member, with what those nodes add.

    Such a conversation is the smallest member of all nodes on its path from some depth on, so every
    node's own numbers lie on one path. Paths are cut into stretches of ``length`` turns; the last turn
    of a stretch also gets the sums of all deeper ones.
    """
    numbers = ["saved", "leaves"]
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                       (F.col("n_children") == 0).cast("long").alias("leaves"))
    paths = prefixes.join(own.select("conv_id").distinct(), "conv_id", "left_semi").join(own, ["conv_id", "depth"], "left")
    stretch = F.floor(F.col("depth") / length).alias("stretch")
    sums = own.where(F.col("depth") >= length).groupBy("conv_id", stretch).agg(*[F.sum(c).alias(c) for c in numbers])
    starts = prefixes.where((F.col("depth") > 0) & (F.col("depth") % length == 0)).select("conv_id", stretch)
    deeper = Window.partitionBy("conv_id").orderBy(F.desc("stretch"))
    handed = starts.join(sums, ["conv_id", "stretch"], "left").select(
        "conv_id", (F.col("stretch") * length - 1).alias("depth"), *[F.sum(c).over(deeper).alias(c) for c in numbers])
    ends = prefixes.where(F.col("depth") % length == length - 1).join(handed.where("leaves is not null"), ["conv_id", "depth"])
    return paths.unionByName(ends).fillna(0, numbers).withColumn("stretch", stretch)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, stretch: int = STRETCH) -> DataFrame:
    """One row per distinct conversation prefix, from the empty one (depth 0) down.

    ``turns`` has conv_id, turn, role and text, in any order; turns of a conversation are ordered by
    turn, null first, and turns of one number in a fixed order of no meaning. Null roles and texts count
    as empty, repeated rows as turns of their own, rows without conv_id and other columns are left out.
    ``conversations`` may name all conv_ids, so that those without turns count at the root. No
    conversations give no rows.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children, n_leaves
    (childless nodes in the subtree), saved_chars (summed over the subtree: characters of a node's last
    text, for each member but one) and ends_sha256 (digest of the conv_ids that end here).
    """
    prefixes = cut_lineage(conversation_prefixes(turns, conversations))
    key = [F.col(c) for c in NODE]
    nodes = prefixes.groupBy(*NODE).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"),
        *[F.max(c).alias(c) for c in ("above_a", "above_b", "chars")])
    above = [(F.col("depth") - 1).alias("depth"), F.col("above_a").alias("a"), F.col("above_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(nodes.join(children, NODE, "left").fillna(0, ["n_children"]))

    paths = paths_with_numbers(prefixes, nodes, stretch)
    shards = int(prefixes.count() / SHARD_ROWS) + 1
    shard = F.pmod(F.xxhash64("conv_id", "stretch"), F.lit(shards)).alias("shard")
    columns = [*NODE, "above_a", "above_b", "saved", "leaves"]
    totals = paths.select(shard, *columns).groupBy("shard").applyInArrow(
        lambda paths: subtree_totals(paths, stretch), "depth long, a long, b long, saved long, leaves long")
    totals = totals.groupBy(*NODE).agg(F.sum("saved").alias("saved_chars"), F.sum("leaves").alias("n_leaves"))

    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    parents = nodes.where("n_children > 0").select(
        *[c.alias(f"above_{n}") for c, n in zip(key, ("depth", "a", "b"))], F.col("conv_id").alias("parent_conv_id"), "n_children")
    link = ["above_depth", "above_a", "above_b"]
    linked = nodes.withColumn("above_depth", F.col("depth") - 1)
    many, few = (parents.where(c).drop("n_children") for c in (f"n_children > {MANY_CHILDREN}", f"n_children <= {MANY_CHILDREN}"))
    linked = linked.join(F.broadcast(many.withColumnRenamed("parent_conv_id", "of_many")), link, "left")
    rare = linked.where("of_many is null").join(few, link, "left")
    linked = rare.unionByName(linked.where("of_many is not null").withColumn("parent_conv_id", F.col("of_many")))
    return linked.join(totals, NODE).join(listed_ids_digest(last), NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
