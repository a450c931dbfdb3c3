"""Collocations: phrases of two or three words that occur together more often than their words suggest.

Words are ranked by frequency, and a phrase's address is its left part's rank and its last word's. Inside
a task, the square of all addresses is cut into tiles: those with many occurrences are counted in a flat
array with a cell for each address, the rest by sorting. Frequent pairs are then ranked in turn and serve
as the left parts of phrases of three words. Only a bounded number of words and pairs has ranks; phrases
with others are counted by their text.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.plans.util import cut_lineage

# Words and pairs that get ranks, over all languages.
RANKED_WORDS = 1 << 19
RANKED_PAIRS = 1 << 21
# Ranks along a side of a tile.
TILE = 1024
# Bytes of text split into words at once, phrases counted at once, and texts of phrases held by a task.
SLICE, BLOCK, HELD = 1 << 20, 1 << 22, 300_000

# Lower case for A-Z; what ends a piece becomes a line feed, a tab becomes a space.
CLEAN = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)
# Stands between pieces; no UTF-8 text holds this byte.
BREAK = b"\xff"
# In place of a rank: counted by text, or part of no frequent phrase.
UNRANKED, NONE = -1, -2

COUNTS = "address long, phrase string, lang string, n long"


class Ranks(dict):
    """Ranks of one language's words; others get ``other``."""

    other = UNRANKED

    def __missing__(self, word):
        return self.other


class Ranked(NamedTuple):
    """The ranked words by language, the ranked pairs' addresses in order, and their ranks.

    ``all_pairs`` tells that no frequent pair is left without a rank.
    """

    words: dict[str, Ranks]
    all_words: bool
    pairs: np.ndarray | None = None
    pair_ranks: np.ndarray | None = None
    all_pairs: bool = False


def word_runs(batch: pa.RecordBatch, size: int) -> Iterator[tuple[str, list[bytes]]]:
    """(lang, words) in runs of bounded length, with BREAK between pieces.

    Each run begins with the last ``size`` - 1 words of the one before, so every phrase of ``size``
    words lies in exactly one run.
    """
    texts = defaultdict(list)
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
        texts[lang].append(text)
    for lang, some in texts.items():
        data = "\n".join([*some, ""]).encode().translate(CLEAN).replace(b"\n", b" \xff ")
        at, kept = 0, []
        while at < len(data):
            end = data.find(b" ", at + SLICE)
            end = len(data) if end < 0 else end
            words = kept + data[at:end].split()
            yield lang, words
            kept = words[1 - size:] if size > 1 else []
            at = end


def count_addresses(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct addresses (left rank << 32 | right rank) and how often each occurs."""
    left, right = addresses >> 32, addresses & 0xFFFFFFFF
    across = int(right.max(initial=0)) // TILE + 1
    tile = left // TILE * across + right // TILE
    sizes = np.bincount(tile)
    found = []
    sparse = np.ones(len(addresses), bool)
    for t in np.flatnonzero(sizes > TILE * TILE // 8):
        here = tile == t
        cells = np.bincount(left[here] % TILE * TILE + right[here] % TILE)
        used = np.flatnonzero(cells)
        found.append(((t // across * TILE + used // TILE << 32) + t % across * TILE + used % TILE, cells[used]))
        sparse &= ~here
    found.append(np.unique(addresses[sparse], return_counts=True))
    return tuple(map(np.concatenate, zip(*found)))


def phrase_addresses(words: list[bytes], ranks: Ranks, ranked: Ranked, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The addresses of a run's phrases, and where those start that are counted by their text."""
    ids = np.fromiter(map(ranks.__getitem__, words), np.int64, len(words))
    left, right = ids[:-1], ids[1:]
    if size == 3:
        pair = np.where((left == NONE) | (right == NONE), NONE, NONE if ranked.all_pairs else UNRANKED)
        both = np.flatnonzero((left >= 0) & (right >= 0))
        address = left[both] << 32 | right[both]
        at = np.minimum(np.searchsorted(ranked.pairs, address), max(len(ranked.pairs) - 1, 0))
        hit = ranked.pairs[at] == address if len(ranked.pairs) else np.zeros(len(both), bool)
        pair[both[hit]] = ranked.pair_ranks[at[hit]]
        # all words of a frequent phrase form frequent pairs
        left, right = np.where(pair[1:] == NONE, NONE, pair[:-1]), ids[2:]
    possible = (left != NONE) & (right != NONE)
    full = possible & (left >= 0) & (right >= 0)
    return left[full] << 32 | right[full], np.flatnonzero(possible & ~full)


def _by_text(counts: dict[str, Counter]) -> pa.RecordBatch:
    rows = [(phrase, lang, n) for lang, c in counts.items() for phrase, n in c.items() if phrase != BREAK]
    phrase, lang, n = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(rows), pa.int64()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(lang, pa.string()),
         pa.array(n, pa.int64())], ["address", "phrase", "lang", "n"])


def _by_address(addresses: list[np.ndarray]) -> pa.RecordBatch:
    address, n = count_addresses(np.concatenate(addresses))
    return pa.RecordBatch.from_arrays(
        [pa.array(address), pa.nulls(len(n), pa.string()), pa.nulls(len(n), pa.string()), pa.array(n.astype(np.int64))],
        ["address", "phrase", "lang", "n"])


def count_phrases(docs: DataFrame, size: int, ranked: Ranked | None = None) -> DataFrame:
    """Occurrences of phrases of ``size`` words, by address or else by text and language.

    Without ``ranked``, all are counted by text. Every task adds up what it can hold before rows are shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranked)

    def count(batches):
        ranked = shared.value
        texts, addresses, held = defaultdict(Counter), [], 0
        for batch in batches:
            for lang, words in word_runs(batch, size):
                if ranked is None:
                    texts[lang].update(words)
                else:
                    some, starts = phrase_addresses(words, ranked.words.get(lang) or _unknown(ranked), ranked, size)
                    addresses.append(some)
                    held += len(some)
                    texts[lang].update(b" ".join(words[i:i + size]) for i in starts.tolist())
                if held >= BLOCK:
                    yield _by_address(addresses)
                    addresses, held = [], 0
                if sum(map(len, texts.values())) > HELD:
                    yield _by_text(texts)
                    texts.clear()
        if addresses:
            yield _by_address(addresses)
        yield _by_text(texts)

    return docs.mapInArrow(count, COUNTS).groupBy("address", "phrase", "lang").agg(F.sum("n").alias("n"))


def _unknown(ranked: Ranked) -> Ranks:
    ranks = Ranks({BREAK: NONE})
    ranks.other = NONE if ranked.all_words else UNRANKED
    return ranks


def rank_words(words: DataFrame, limit: int) -> tuple[Ranked, list[tuple[str, str]]]:
    """Ranks for the ``limit`` most frequent words, and (lang, word) by rank."""
    top = words.orderBy(F.desc("n"), "lang", "phrase").select("lang", "phrase").limit(limit + 1).toArrow()
    names = list(zip(top["lang"].to_pylist(), top["phrase"].to_pylist()))
    ranked = Ranked({}, len(names) <= limit)
    for rank, (lang, word) in enumerate(names[:limit]):
        if lang not in ranked.words:
            ranked.words[lang] = _unknown(ranked)
        ranked.words[lang][word.encode()] = rank
    return ranked, names[:limit]


def rank_pairs(ranked: Ranked, pairs: DataFrame, limit: int) -> tuple[Ranked, np.ndarray]:
    """Adds ranks for the ``limit`` most frequent pairs that have addresses; also returns those by rank."""
    top = pairs.where("address is not null").orderBy(F.desc("n"), "address").select("address").limit(limit).toArrow()
    by_rank = top["address"].to_numpy().astype(np.int64)
    order = np.argsort(by_rank)
    return ranked._replace(pairs=by_rank[order], pair_ranks=order, all_pairs=pairs.count() == len(by_rank)), by_rank


def spell(counts: DataFrame, names: list[tuple[str, str]], pairs: np.ndarray | None = None) -> DataFrame:
    """lang, phrase and n of counted phrases, with addresses turned back into words.

    ``pairs`` holds the addresses of ranked pairs where those are the left parts.
    """
    shared = counts.sparkSession.sparkContext.broadcast((names, pairs))

    def write(batches):
        names, pairs = shared.value
        for batch in batches:
            langs, phrases = batch["lang"].to_pylist(), batch["phrase"].to_pylist()
            for i, address in enumerate(batch["address"].to_pylist()):
                if address is not None:
                    left, right = divmod(address, 1 << 32)
                    parts = [left, right] if pairs is None else [*divmod(int(pairs[left]), 1 << 32), right]
                    langs[i], phrases[i] = names[right][0], " ".join(names[p][1] for p in parts)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.string()), batch["n"]], ["lang", "phrase", "n"])

    return counts.mapInArrow(write, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, least: int = 10, ranked_words: int = RANKED_WORDS,
                     ranked_pairs: int = RANKED_PAIRS) -> tuple[DataFrame, DataFrame]:
    """(totals, phrases): words per lang, and every phrase of one to three words found ``least`` times or more.

    phrases has lang, phrase, words (how many) and n.
    """
    und = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    all_words = cut_lineage(count_phrases(und, 1).select("lang", "phrase", "n"))
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    enough = F.col("n") >= least
    words = all_words.where(enough)
    ranked, names = rank_words(words, ranked_words)
    pairs = cut_lineage(count_phrases(und, 2, ranked).where(enough))
    ranked, by_rank = rank_pairs(ranked, pairs, ranked_pairs)
    triples = count_phrases(und, 3, ranked).where(enough)
    parts = [words, spell(pairs, names), spell(triples, names, by_rank)]
    one, two, three = (p.withColumn("words", F.lit(i)) for i, p in enumerate(parts, 1))
    return totals, cut_lineage(one.unionByName(two).unionByName(three))


def score_cuts(phrases: DataFrame, total: int) -> DataFrame:
    """Phrases of two and three words with l, r and score of their lowest-scoring cut.

    Parts found in more than one of 100,000 places are looked up by broadcast; there can be no more than
    100,000 such words and as many pairs. Others are joined by their text.
    """
    w = F.split("phrase", " ")

    def cut(k, left, right):
        return F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))

    def pair(i):
        return F.concat_ws(" ", w[i], w[i + 1])

    cuts = F.when(F.col("words") == 2, F.array(cut(1, w[0], w[1]))).otherwise(
        F.array(cut(1, w[0], pair(1)), cut(2, pair(0), w[2])))
    rows = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.inline(cuts))
    parts = phrases.where("words < 3").select("lang", F.col("phrase").alias("part"), F.col("n").alias("found"))
    often = F.col("found") * 100_000 > total
    for side, out in (("left", "l"), ("right", "r")):
        rows = rows.withColumn("part", F.col(side)).join(
            F.broadcast(parts.where(often).withColumnRenamed("found", "many")), ["lang", "part"], "left")
        # rows that are done get a part that no text has, which spreads them over the tasks
        rows = rows.withColumn("part", F.when(F.col("many").isNull(), F.col("part")).otherwise(F.concat(F.lit("\t"), "phrase")))
        rows = rows.join(parts.where(~often), ["lang", "part"], "left").withColumn(out, F.coalesce("many", "found")).drop("part", "many", "found")
    a, l, r = (F.col(c).cast("decimal(13,0)") for c in "alr")
    rows = rows.withColumn("over", F.lit(1_000_000).cast("decimal(7,0)") * a * a).withColumn("under", l * r)
    rows = rows.withColumn("score", F.expr("over div under"))
    return rows.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, ranked_words: int = RANKED_WORDS,
                 ranked_pairs: int = RANKED_PAIRS) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how much their words belong together.

    Case of A-Z is ignored; words end at spaces and tabs, and phrases don't cross ``.,;:!?`` or line ends.
    A phrase must occur ``least`` times. Its score is a million times its count squared, over the counts of
    its two parts, for the cut that gives the least. A phrase is left out if a longer one that contains it
    is at least half as frequent.

    ``docs`` has text and lang; a null text is empty, a null lang is ``und``. Repeated rows count each time,
    other columns are left out, no documents give no rows. Returns lang, rank (from 1), phrase, a (its
    count), l and r (its parts'), n (all words of the language) and score. Ties go to the more frequent
    phrase, then by text.
    """
    totals, phrases = frequent_phrases(docs, least, ranked_words, ranked_pairs)
    totals = cut_lineage(totals)
    scored = score_cuts(phrases, totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    w = F.split("phrase", " ")
    inner = phrases.where("words = 3").select("lang", F.explode(F.array(
        F.concat_ws(" ", w[0], w[1]), F.concat_ws(" ", w[1], w[2]))).alias("phrase"), F.col("n").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # a language's phrases are cut down in 64 parts before they meet
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
