"""Toxicity of whole texts, after undoing the spellings that hide words from a word list."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.llm.hashing import text_bytes
from crawlsift.plans.util import broadcast_if_small, cut_lineage

# Letters that a character is written for.
WRITTEN_FOR = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
# Characters put between letters to break a word up.
SPACERS = ".-_*~'"
# Log chances of the channel: a letter written otherwise, a letter repeated, a spacer put in.
OTHERWISE, REPEATED, SPACED = -1.0, -1.0, -0.5

# A doubled character, or one that is no letter; prices, dates and other numbers, which stand for themselves.
DOUBTFUL = re.compile(r"(.)\1|[\W\d_]")
NUMBER = re.compile(r"[^\w$€£]*[$€£]?\d[\d.,:/-]*[%$€£]?[^\w$€£]*")
SPACED_OUT = re.compile(r"(?<!\S)\S(?:[^\S\n]+\S){2,}(?=[.,;:!?]*(?:\s|$))")
EDGE = ".,;:!?\"'()[]{}*#%&-_/\\|<>~ "
# Signs at the edge of a word that never stand for a letter.
PUNCTUATION = "".join(c for c in EDGE if c not in WRITTEN_FOR)
# A word is read as another one only if that is so many times as common.
COMMONER = 10
# The number of average texts that a feature's record is mixed with.
PRIOR = 2
# Size of the word list: the words that most labelled texts hold.
COMMON_WORDS = 100_000
# Words that a task remembers the features of, and texts that it reads at a time.
REMEMBERED, TEXTS_AT_ONCE = 200_000, 256
# Rows of 64 labels each that are broadcast at most.
LABEL_ROWS = 1_000_000


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


def letter_trigrams(docs: DataFrame) -> np.ndarray:
    """Log chance of each letter (1 to 26; 0: no letter) after two others, from all text."""

    def count(batches):
        code = np.zeros(256, np.int64)
        code[97:123] = code[65:91] = np.arange(1, 27)
        total = np.zeros(27 ** 3, np.int64)
        for batch in slices(batches):
            c = code[text_bytes(batch["text"])[0]]
            total += np.bincount(c[:-2] * 729 + c[1:-1] * 27 + c[2:], minlength=27 ** 3)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(total[some])], ["gram", "n"])

    rows = docs.select("text").mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    counts = np.full(27 ** 3, 0.1)
    for r in rows:
        counts[r["gram"]] += r["n"]
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(2, keepdims=True))


def common_words(texts: DataFrame) -> dict[str, int]:
    """The ``COMMON_WORDS`` words of letters alone that most texts hold, from two on, and the number of those texts."""
    tokens = F.array_distinct(F.split(F.lower("text"), r"\s+"))
    words = F.array_distinct(F.transform(tokens, lambda t: F.regexp_extract(t, r"^[\p{P}&&[^!(]]*(\p{L}+)[\p{P}&&[^!(]]*$", 1)))
    counts = texts.select(F.explode(words).alias("word")).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"))
    return {r["word"]: r["n"] for r in counts.where("n > 1").orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()}


class Decoder:
    """Restores words by paths through their lattice of readings: all that spell one of the ``common``
    words, and the most likely one under letter trigrams (Viterbi)."""

    def __init__(self, trigrams: np.ndarray, common: dict[str, int] | None = None):
        self.chance, self.common = trigrams.tolist(), common or {}
        self.beginnings = {word[:n] for word in self.common for n in range(len(word) + 1)}
        self.texts = sum(self.common.values()) + 1

    def readings(self, char: str, times: int) -> list[tuple[str, float]]:
        """What a run of one character may stand for, with its log chance."""
        if char in SPACERS:
            return [("", SPACED * times)]
        out = [(char * min(times, 2), REPEATED * max(0, times - 2)), (char, REPEATED * (times - 1))]
        for letter in WRITTEN_FOR.get(char, ""):
            out += [(letter * n, OTHERWISE + REPEATED * (times - n)) for n in range(1, min(times, 2) + 1)]
        return out if char.isalpha() or char not in WRITTEN_FOR else out[2:]

    def restore(self, word: str) -> str:
        # the best path for each pair of last letters
        paths = {(0, 0): (0.0, "")}
        for char, run in groupby(word):
            ahead: dict[tuple[int, int], tuple[float, str]] = {}
            choices = self.readings(char, len(list(run)))
            for (a, b), (chance, text) in paths.items():
                for reading, cost in choices:
                    x, y, total = a, b, chance + cost
                    for letter in reading:
                        z = ord(letter) - 96 if "a" <= letter <= "z" else 0
                        total += self.chance[x][y][z]
                        x, y = y, z
                    if total > ahead.get((x, y), (-1e300,))[0]:
                        ahead[x, y] = (total, text + reading)
            paths = ahead
        return max((chance + self.chance[a][b][0], text) for (a, b), (chance, text) in paths.items())[1]

    def spelled(self, word: str, beginnings: set[str], wanted: Collection[str], last: int = 0) -> set[str]:
        """Those ``wanted`` that readings of the word spell up to its character ``last`` or a later one;
        they may begin at any of the signs before its first letter."""
        first, at, paths, found = len(word) - len(word.lstrip(EDGE)), 0, set(), set()
        for char, run in groupby(word):
            if at <= first:
                paths.add("")
            elif not paths:
                break
            times = len(list(run))
            readings = {reading for reading, _ in self.readings(char, times)}
            paths = {path + reading for path in paths for reading in readings} & beginnings
            at += times
            if at >= last:
                found.update(path for path in paths if path in wanted)
        return found

    def common_readings(self, word: str) -> set[str]:
        """Common words that a word may be written for; signs at its edges may be letters or punctuation."""
        found = self.spelled(word, self.beginnings, self.common, len(word.rstrip(EDGE)))
        least = COMMONER * self.common.get(word.strip(EDGE), 0)
        return {w for w in found if self.common[w] > least}

    def split(self, letters: str) -> set[str]:
        """The most likely words in letters written one by one, the breaks between them unknown.

        If they hold a word that is not common, all letters together count as one too, with or without
        the first and the last.
        """
        letters = letters.lower()
        unknown = -log(self.texts) - 3
        # the best path for each beginning of a common word; None: within another word, which began at ``since``
        paths, ended = {}, (0.0, None)
        for i, char in enumerate(letters):
            ahead: dict[str | None, tuple] = {}
            readings = self.readings(char, 1) + ([("", REPEATED)] if i and char == letters[i - 1] else [])
            for path, (chance, before, since) in [*paths.items(), ("", (*ended, i)), (None, (ended[0] + unknown, ended[1], i))]:
                for reading, cost in readings if path is not None else [("", -3.0)]:
                    longer = None if path is None else path + reading
                    if (longer is None or longer in self.beginnings) and chance + cost > ahead.get(longer, (-1e300,))[0]:
                        ahead[longer] = (chance + cost, before, since)
            paths = ahead
            ended = max(((chance + (log(self.common[path] / self.texts) if path else 0), (before, path or letters[since:i + 1], not path))
                         for path, (chance, before, since) in paths.items() if path is None or path in self.common), key=lambda e: e[0])
        found, step = set(), ended[1]
        while step:
            step, word, other = step
            found |= {word, letters, letters[1:], letters[:-1], letters[1:-1]} if other else {word}
        return found


def beginnings(form: str) -> set[str]:
    return {form, *(f"{form[:n]}-" for n in (4, 5, 6) if len(form) > n)}


def is_doubtful(word: str) -> bool:
    return bool(DOUBTFUL.search(word.strip(PUNCTUATION))) and not NUMBER.fullmatch(word)


def features(word: str, decoder: Decoder) -> set[str]:
    """A word as written and as restored, and the beginnings of both, which inflected forms share."""
    word = word.lower()
    plain = word.strip(EDGE) or word
    forms = {plain}
    if is_doubtful(word):
        forms |= decoder.common_readings(word)
        if plain not in decoder.common:
            # signs at either edge may be letters or not
            left, right = word.strip(PUNCTUATION).rstrip(EDGE), word.strip(PUNCTUATION).lstrip(EDGE)
            forms |= {decoder.restore(w) for w in {plain, left, right, word.strip(PUNCTUATION)} if w}
    return set().union(*map(beginnings, forms))


def text_words(text: str, decoder: Decoder) -> set[str]:
    """The different words of a text, those written letter by letter included."""
    found = {*text.split()}
    for run in SPACED_OUT.finditer(text):
        found |= decoder.split("".join(run[0].split()))
    return found


class Found(dict):
    """Those of the ``wanted`` features that a word has, worked out when first asked for."""

    def __init__(self, wanted: Collection[str], decoder: Decoder):
        super().__init__()
        self.wanted, self.decoder = wanted, decoder
        self.stems = {f.rstrip("-") for f in wanted}
        self.beginnings = {f[:n] for f in self.stems for n in range(len(f) + 1)}

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        low = word.lower()
        if is_doubtful(low) and self.decoder.spelled(low, self.beginnings, self.stems):
            forms = features(word, self.decoder)
        else:
            # no reading is wanted, so only the word as written counts
            forms = beginnings(low.strip(EDGE) or low)
        self[word] = found = tuple(f for f in forms if f in self.wanted)
        return found

    def of_text(self, text: str | None) -> set[str]:
        return set(chain.from_iterable(map(self.__getitem__, text_words(text or "", self.decoder))))


def evidence(toxic: np.ndarray, clean: np.ndarray, all_toxic: int, all_clean: int) -> np.ndarray:
    """How much likelier a feature's record is by its own share of toxic texts than by that of all texts, as a log;
    0 if its share is not higher."""
    n, share = np.maximum(toxic + clean, 1), (all_toxic + 1) / (all_toxic + all_clean + 2)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = np.nan_to_num(toxic * np.log(toxic / n / share)) + np.nan_to_num(clean * np.log(clean / n / (1 - share)))
    return np.where(toxic / n > share, found, 0)


def telling_features(labelled: DataFrame, decoder: Decoder) -> list[str]:
    """Features that may speak for toxicity: their record would hardly come about by chance (one time in
    twenty among all features of toxic texts), even if no clean text held them in disguise."""

    def of_toxic(batches):
        known, found = lru_cache(50_000)(lambda word: features(word, decoder)), Counter()
        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                found.update(set().union(*map(known, text_words(text or "", decoder))))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["feature", "toxic"])

    all_toxic, all_clean = labelled.agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)).first()
    if not all_toxic:
        return []
    toxic = cut_lineage(labelled.where("toxic > 0").select("text").mapInArrow(of_toxic, "feature string, toxic long")
                        .groupBy("feature").agg(F.sum("toxic").alias("toxic")))
    needed = log(20 * max(toxic.count(), 1))
    share = (all_toxic + 1) / (all_toxic + all_clean + 2)
    some = toxic.where(F.col("toxic") * -log(share) > needed).toArrow()
    number = {f: i for i, f in enumerate(some["feature"].to_pylist())}

    def of_clean(batches):
        total = np.zeros(len(number), np.int64)
        for batch in slices(batches):
            for text in batch["text"].to_pylist():
                plain = {w.strip(EDGE) or w for w in (text or "").lower().split()}
                total[[number[f] for f in set().union(*map(beginnings, plain)) if f in number]] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["feature", "clean"])

    clean = np.zeros(len(number), np.int64)
    held = (labelled.where("toxic <= 0").select("text").mapInArrow(of_clean, "feature int, clean long")
            .groupBy("feature").agg(F.sum("clean").alias("clean")).toArrow())
    clean[held["feature"].to_numpy()] = held["clean"].to_numpy()
    telling = evidence(some["toxic"].to_numpy(), clean, all_toxic, all_clean) > needed
    return sorted(f for f, i in number.items() if telling[i])


def learn_rates(labelled: DataFrame, decoder: Decoder) -> dict[str, float]:
    """The share of toxic texts among those that hold a feature, for features that speak for toxicity.

    Of the telling features the most telling is taken first, and each other one is judged on the texts
    that none before it explains; so words that merely stand beside toxic ones drop out.
    """
    names = telling_features(labelled, decoder)
    if not names:
        return {}
    number = {f: i for i, f in enumerate(names)}

    def find(batches):
        wanted = Found(number, decoder)
        for batch in slices(batches):
            # the last number stands for every text
            found = [[*(number[f] for f in wanted.of_text(t)), len(number)] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"].cast(pa.int32()), pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])

    # texts with the same features are counted together
    left = labelled.select("text", "toxic").mapInArrow(find, "toxic int, found array<int>").groupBy(F.array_sort("found").alias("found")).agg(
        F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("toxic") <= 0).alias("clean"))
    left = cut_lineage(left)
    rates, first = {}, None
    while True:
        counts = left.select(F.explode("found").alias("f"), "toxic", "clean").groupBy("f").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow()
        toxic, clean = np.zeros((2, len(names) + 1), np.int64)
        toxic[counts["f"].to_numpy()], clean[counts["f"].to_numpy()] = counts["toxic"].to_numpy(), counts["clean"].to_numpy()
        if first is None:
            share = (toxic[-1] + 1) / (toxic[-1] + clean[-1] + 2)
            first = (toxic + PRIOR * share) / (toxic + clean + PRIOR)
        found = evidence(toxic[:-1], clean[:-1], toxic[-1], clean[-1])
        best = int(found.argmax())
        if found[best] <= log(20 * len(names)):
            return rates
        rates[names[best]] = float(first[best])
        left = left.where(~F.array_contains("found", best))


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and toxic (0 or 1) of the labelled documents, one row for each label.

    Labels travel as bits, those of 64 neighbouring ids in one row, so that they reach the texts and no text is shuffled.
    """
    counted = labels.groupBy("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")).agg(F.count("*").alias("n"))
    # a repeated label has a row of its own
    each = counted.select("doc_id", "toxic", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("copy"))
    rows = each.groupBy(F.shiftright("doc_id", 6).alias("block"), "toxic", "copy").agg(
        F.bit_or(F.expr("shiftleft(1L, cast(doc_id & 63 as int))")).alias("ids"))
    rows = broadcast_if_small(cut_lineage(rows), LABEL_ROWS)
    own = F.getbit("ids", F.col("doc_id").bitwiseAND(63).cast("int")) == 1
    return docs.join(rows, F.shiftright("doc_id", 6) == F.col("block")).where(own).select("text", "toxic")


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3) -> DataFrame:
    """Score every whole text from 0 to 1; higher means more likely to be labelled toxic.

    Words with digits or signs for letters, drawn-out letters, or spacers inside are read as the common
    words of the labelled texts that they may stand for, and as the most likely word under letter trigrams
    of the whole corpus. Letters standing alone in a row are split into words. The score is the highest share of toxic texts
    among those that hold a word (or its beginning), learned from all labelled rows that are
    not ``held_out``, a condition on doc_id. Null and empty texts score 0. Equal rows get equal rows.
    Returns doc_id, held_out, score and predicted (1 from ``threshold`` on).
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    labelled = with_labels(docs, labels.select(F.col("doc_id").cast("long"), "toxic").where(~held_out & F.col("toxic").isNotNull()))
    decoder = Decoder(letter_trigrams(docs), common_words(labelled))
    rates = learn_rates(labelled, decoder)

    def score(batches):
        wanted = Found(rates, decoder)
        for batch in slices(batches):
            scores = [max(map(rates.__getitem__, wanted.of_text(t)), default=0.0) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels, chosen by id, is kept for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"), held_out)
