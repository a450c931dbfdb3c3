"""Best-fit packing of documents into sequences of a fixed number of tokens."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.llm.byte_pairs import byte_pairs
from crawlsift.llm.tokens import tokenizer_file
from crawlsift.plans.util import cut_lineage

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token pieces of each document: its ids and ``end_id``, cut only if longer than ``capacity``.

    All pieces of a cut document but the first hold ``capacity`` tokens. A null text is empty and
    gives a piece that holds ``end_id`` alone. ids_crc32 covers the ids as little-endian 32-bit words.
    """

    def cut(batches):
        coder = byte_pairs(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.concatenate([*coder.encode(text or ""), [end_id]]).astype("<u4")
                n, start, piece = len(ids), 0, 0
                while start < n:
                    stop = start + ((n - start - 1) % capacity + 1)
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start, piece = stop, piece + 1
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill sequences, given how many pieces have each length.

    At most two pieces above a third of the capacity fit one sequence, so those are matched
    greedily: the largest left with the largest that still fits beside it. Shorter pieces then
    go, longest first, to the smallest gap that holds them. Works on whole length classes, so its
    cost depends on the capacity and not on the number of pieces. Returns (sequences, contents)
    pairs; contents lists (length, how many).
    """
    left = {length: n for length, n in counts.items() if n}
    gaps: list[int] = []
    bins: dict[int, list] = defaultdict(list)

    def put(gap, n, contents):
        if n:
            if not bins[gap]:
                insort(gaps, gap)
            bins[gap].append((n, contents))

    large = sorted((length for length in left if 3 * length > capacity), reverse=True)
    for a in large:
        for b in large:
            if b > min(a, capacity - a) or not left[b]:
                continue
            pairs = left[a] // 2 if a == b else min(left[a], left[b])
            put(capacity - a - b, pairs, [(a, 2)] if a == b else [(a, 1), (b, 1)])
            left[a] -= pairs
            left[b] -= pairs
            if not left[a]:
                break
        put(capacity - a, left[a], [(a, 1)])
        left[a] = 0

    for length in sorted((x for x in left if left[x]), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(gaps, length)
            gap = gaps[at] if at < len(gaps) else capacity
            held, contents = bins[gap].pop() if at < len(gaps) else (n, [])
            fit = min(gap // length, n)
            used = min(held, n // fit)
            if at < len(gaps):
                if held > used:
                    bins[gap].append((held - used, contents))
                elif not bins[gap]:
                    gaps.pop(at)
            put(gap - fit * length, used, [*contents, (length, fit)])
            n -= used * fit
    return [x for gap in gaps for x in bins[gap]]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces that have a ``length`` of 1 to ``capacity`` tokens.

    Only the histogram of lengths (``capacity`` numbers at most) reaches the driver. Pieces of one
    length are numbered in hashed slices, about as many as the root of their number, so a length
    that most pieces share is spread over many tasks; the number then picks the place in the plan.
    """
    pieces = cut_lineage(pieces)
    slices = int(pieces.count() ** 0.5) + 1
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)))
    sizes = cut_lineage(sliced.groupBy("slice", "length").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    places, first = [], 0
    taken: dict[int, int] = defaultdict(int)
    for n, contents in plan_sequences(counts, capacity):
        offset = 0
        for length, times in contents:
            places.append((length, taken[length], times, first, offset))
            taken[length] += n * times
            offset += length * times
        first += n
    length_, rank_, times_, first_, offset_ = np.array(sorted(places), np.int64).reshape(-1, 5).T
    starts = (length_ << 44) + rank_

    def place(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            at = np.searchsorted(starts, (length << 44) + rank, "right") - 1
            k = rank - rank_[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(first_[at] + k // times_[at]), pa.array(offset_[at] + k % times_[at] * length)],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    before = F.sum("n").over(Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    within = F.row_number().over(Window.partitionBy("slice", "length").orderBy("doc_id", "piece", "start", "ids_crc32"))
    ranked = sliced.join(sizes.select("slice", "length", F.coalesce(before, F.lit(0)).alias("before")), ["slice", "length"])
    ranked = ranked.select(*pieces.columns, (F.col("before") + within - 1).cast("long").alias("rank"))
    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset, the
    piece's place in its sequence, gapless from 0. Null and empty texts take one token, equal rows
    are packed each on their own, other columns are left out, no documents give no rows.
    """
    return pack_pieces(document_pieces(docs, tokenizer, capacity), capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
