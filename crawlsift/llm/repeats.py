"""Removing passages that repeat earlier ones, anywhere in the corpus, byte for byte.

Comparing every suffix of a corpus with its neighbours means moving many times its size. Here only
cells move. Each window of LENGTH bytes names an anchor, the gram of smallest hash inside it, so equal
windows name equal anchors wherever they are. Neighbouring windows with one anchor form a cell, some
20 windows long. Cells whose anchor is found nowhere else hold no repeat. Of equal cells, all but the
earliest are repeats as a whole. Only where different cells share an anchor, at the ends of repeated
passages, are single windows compared, and of equal cells the earliest alone takes part.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.llm.hashing import BASE, U, mix, powers, tables, text_bytes
from crawlsift.llm.storage import stored

LENGTH, GRAM = 100, 56
# Bytes hashed at once, so that the arrays stay in the processor's caches.
CHUNK = 1 << 18
CELL = ["doc_id", "at", "n", "anchor", "cell", "salt", "weight"]
WINDOW = ["anchor", "window", "doc_id", "at", "repeat"]


class Runs:
    """Hashes of any runs of bytes of one stretch of data."""

    def __init__(self, data: np.ndarray):
        self.total = np.zeros(len(data) + 1, U)
        np.cumsum(tables()[2][data] * powers(BASE, len(data)), out=self.total[1:])
        self.inverse = powers(pow(BASE, -1, 2**64), len(data))

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.inverse[start])


def find_cells(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor hash and content hash of each cell; ``ends`` has each byte's text end."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, U),) * 2
    runs, last = Runs(data), len(data) - LENGTH
    at = np.arange(len(data) - GRAM + 1)
    grams = runs.hash(at, at + GRAM)
    least, width, grams_inside = (grams & ~U(CHUNK * 4 - 1)) | at.astype(U), 1, LENGTH - GRAM + 1
    while width < grams_inside:
        step = min(width, grams_inside - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & U(CHUNK * 4 - 1)).astype(np.int64)
    valid = at[:last + 1] + LENGTH <= ends[:last + 1]
    anchor[~valid] = -1
    # a text's end always lies between two anchors, as windows across it are not valid
    start = np.flatnonzero(np.diff(anchor, prepend=-2))
    n = np.diff(start, append=last + 1)
    start, n = start[anchor[start] >= 0], n[anchor[start] >= 0]
    return start, n, grams[anchor[start]], runs.hash(start, start + n + LENGTH - 1)


def stretches(starts: np.ndarray):
    """Cut texts that lie end to end into stretches of about CHUNK bytes; long texts overlap by a window."""
    a, total = 0, int(starts[-1])
    while a < total:
        # whole texts if they fit, else a part of the one that begins here
        fit = int(starts[np.searchsorted(starts, a + CHUNK, "right") - 1])
        if fit > a:
            yield a, fit
            a = fit
        else:
            end = int(starts[np.searchsorted(starts, a, "right")])
            yield a, min(a + CHUNK + LENGTH - 1, end)
            a = a + CHUNK if a + CHUNK + LENGTH - 1 < end else end


def text_ends(starts: np.ndarray, a: int, b: int) -> np.ndarray:
    """For each byte from ``a`` to ``b``, where its text ends, counted from ``a``."""
    first, last = np.searchsorted(starts, a, "right") - 1, np.searchsorted(starts, b, "left")
    inside = np.clip(starts[first:last + 1], a, b)
    return np.repeat(inside[1:], np.diff(inside)) - a


def cells_of(docs: DataFrame) -> DataFrame:
    """The cells of all texts. An anchor found twice in one batch is settled there and then.

    Such rows get a ``salt`` of their own and weight 2; one row without a document tells the others of
    the anchor. So an anchor that a third of all documents share reaches its task once per batch.
    """

    def cells(batches):
        for batch in batches:
            data, starts = text_bytes(batch["text"])
            found = [(a, find_cells(data[a:b], text_ends(starts, a, b))) for a, b in stretches(starts)]
            if not found:
                continue
            at = np.concatenate([a + c[0] for a, c in found])
            n, anchor, cell = (np.concatenate([c[k] for _, c in found]) for k in (1, 2, 3))
            text = np.searchsorted(starts, at, "right") - 1
            known, which, count = np.unique(anchor, return_inverse=True, return_counts=True)
            twice = count > 1
            doc_id = batch["doc_id"].take(pa.array(text))
            notes, sure = int(twice.sum()), twice[which]
            none = np.zeros(notes, np.int64)
            columns = [
                pa.concat_arrays([doc_id, pa.nulls(notes, pa.int64())]), np.append(at - starts[text], none), np.append(n, none),
                np.append(anchor, known[twice]).view(np.int64), np.append(cell, none.view(U)).view(np.int64),
                np.append(np.where(sure, np.arange(len(at)) + 1, 0), none), np.append(np.where(sure, 2, 1), none + 2)]
            types = [pa.int64()] * 2 + [pa.int32()] + [pa.int64()] * 2 + [pa.int32()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) if isinstance(c, np.ndarray) else c for c, t in zip(columns, types)], CELL)

    return docs.mapInArrow(cells, "doc_id long, at long, n int, anchor long, cell long, salt int, weight int")


def windows_of(texts: DataFrame) -> DataFrame:
    """The windows of chosen cells: anchor, the window's hash, doc_id, place and whether it is a repeat.

    Of equal windows in one batch all but the earliest are repeats for certain. Only the earliest must
    still be compared with other batches, so a window that many documents share is soon reduced.
    """

    def windows(batches):
        for batch in batches:
            parts = []
            for doc_id, text, cells in zip(batch["doc_id"].to_pylist(), batch["text"], batch["cells"].to_pylist()):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                for c in cells:
                    start = np.arange(c["n"])
                    window = Runs(data[c["at"]:c["at"] + c["n"] + LENGTH - 1]).hash(start, start + LENGTH)
                    parts.append((np.full(c["n"], c["anchor"]), window.view(np.int64), np.full(c["n"], doc_id), c["at"] + start))
            if not parts:
                continue
            anchor, window, doc_id, at = map(np.concatenate, zip(*parts))
            order = np.lexsort((at, doc_id, window, anchor))
            anchor, window, doc_id, at = (x[order] for x in (anchor, window, doc_id, at))
            repeat = np.append(False, (anchor[1:] == anchor[:-1]) & (window[1:] == window[:-1]))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (anchor, window, doc_id, at, repeat))], WINDOW)

    return texts.mapInArrow(windows, "anchor long, window long, doc_id long, at long, repeat boolean")


def later_cells(cells: DataFrame) -> DataFrame:
    """Cells with equal content in an earlier document, or earlier in the same one."""
    firsts = cells.groupBy("anchor", "cell").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("copies"))
    return cells.join(firsts.where("copies > 1"), ["anchor", "cell"]).where(F.struct("doc_id", "at") > F.col("first"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Windows of LENGTH bytes that also start earlier: doc_id, the first start ``at`` and how many follow on, ``n``."""
    shared = stored(cells_of(docs).withColumn("seen", F.sum("weight").over(Window.partitionBy("anchor", "salt")))
                    .where("seen > 1 and doc_id is not null").select(*CELL[:5]))
    firsts = shared.groupBy("anchor", "cell").agg(F.min(F.struct("doc_id", "at", "n")).alias("first"))
    mixed = firsts.groupBy("anchor").agg(F.count("*").alias("cells")).where("cells > 1").select("anchor")
    edges = firsts.join(mixed, "anchor").select("anchor", "first.*")
    per_doc = stored(edges.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "anchor")).alias("cells")))
    windows = stored(windows_of(docs.join(per_doc, "doc_id").select("doc_id", "text", "cells")))
    # repeats are certain: spread them by place instead of gathering them by content
    salt = F.when(F.col("repeat"), F.xxhash64("doc_id", "at")).otherwise(0)
    first = F.min(F.struct("doc_id", "at")).over(Window.partitionBy("anchor", "window", "salt"))
    repeats = windows.withColumn("salt", salt).withColumn("first", first).where(
        F.col("repeat") | (F.struct("doc_id", "at") > F.col("first")))
    return later_cells(shared).select("doc_id", "at", "n").unionByName(repeats.select("doc_id", "at", F.lit(1).alias("n")))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a run of 100 bytes that also starts earlier in the corpus.

    Earlier means in a document of smaller id, or before it in the same document; runs may overlap,
    never cross documents, and are judged on the texts as given. Returns doc_id, n_bytes, n_removed,
    n_spans (stretches cut) and kept, the bytes left, end to end; they need not be valid UTF-8 where a
    cut splits a character. Null texts are empty. Ids are expected to be unique.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = stored(repeated_windows(docs).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("cuts")))

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, text, cuts in zip(batch["doc_id"].to_pylist(), batch["text"], batch["cuts"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if cuts.is_valid and len(cuts):
                    at, n = (cuts.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(depth, at, 1)
                    np.add.at(depth, at + n + LENGTH - 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                rows.append((doc_id, len(data), int(gone.sum()), int((np.diff(gone.view(np.int8), prepend=0) == 1).sum()),
                             data[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, [pa.int64()] * 4 + [pa.binary()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(cuts, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as a digest."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
