"""Quality rules that vote, weighed by weak supervision instead of all having to pass."""

from __future__ import annotations

from math import log, prod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.llm.words import SPACES, let, words
from crawlsift.plans.util import cut_lineage

WINDOW = 5
SYMBOLS = "#*$%&|<>"

# Each rule: a measure, the range in which it votes for a text and the range in which it votes
# against it (both ends included). In between, or without a measure, it abstains.
RULES = {
    "symbols": ("try_divide(n_symbols, word_chars)", (0, 0.01), (0.05, 1e9)),
    "repeats": ("try_divide(n_repeat_words, n_words)", (0, 0.1), (0.2, 1)),
    "variety": ("try_divide(n_distinct_words, sqrt(n_words))", (3, 1e9), (0, 2)),
    "capitals": ("try_divide(n_capitals, word_chars)", (0, 0.15), (0.4, 1)),
    "stops": ("try_divide(n_stops, n_words)", (0.005, 0.35), (0.6, 1e9)),
    "word_length": ("try_divide(word_chars, n_words)", (2.5, 10), (15, 1e9)),
    "short_words": ("try_divide(n_short_words, n_words)", (0.1, 1), (0, 0.03)),
    "lines": ("try_divide(n_dup_lines, n_lines)", (0, 0.1), (0.3, 1)),
}


def repeated_words(ws: Column) -> Column:
    """How many words lie in runs of five words that the text holds twice or more, the first run included."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(ws) - WINDOW + 1), lambda i: F.xxhash64(F.slice(ws, i, WINDOW)))

    def covered(h: Column) -> Column:
        keyed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        # a start is repeated if its neighbour in hash order has the same hash
        starts = let(keyed, lambda k: F.flatten(F.zip_with(
            F.slice(k, F.lit(1), F.size(k) - 1), F.slice(k, F.lit(2), F.size(k)),
            lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)).otherwise(F.array().cast("array<int>")))))
        seen = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(F.array_sort(F.array_distinct(starts)), seen, lambda s, i: F.struct(
            (s.n + F.least(F.lit(WINDOW), i - s.last)).alias("n"), i.alias("last")), lambda s: s.n)

    count = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(ws) <= WINDOW, 0).otherwise(count)


def measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text; a null text has no words."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    per_text = let(words(F.col("text")), lambda ws: F.struct(
        F.size(ws).cast("long").alias("n_words"), F.size(F.array_distinct(ws)).alias("n_distinct_words"),
        repeated_words(ws).cast("long").alias("n_repeat_words")))
    per_lines = let(lines, lambda ls: F.struct(
        F.size(ls).alias("n_lines"), (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines")))
    return docs.select(
        "doc_id", per_text.alias("w"), per_lines.alias("l"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.length(text) - F.length(F.translate(text, ".!?。！？।", ""))).alias("n_stops"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.regexp_count(text, F.lit(r"(?<![^\s])\p{L}{1,3}(?=[\s.,])")).alias("n_short_words"),
    ).select("*", "w.*", "l.*").drop("w", "l")


def vote(name: str) -> Column:
    """1 for the text, 0 against it, -1 if the rule abstains."""
    measure, for_, against = RULES[name]
    measure = F.expr(measure)
    return F.when(measure.between(*for_), 1).when(measure.between(*against), 0).otherwise(-1)


def estimate(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[dict[int, tuple[float, float]]]]:
    """Expectation-maximisation over how many texts show each pattern of votes.

    Returns the share of good texts and, for each rule and vote, the chance of that vote on bad
    and on good texts. The first guess is that a text is good if no rule votes against it.
    """
    good = {p: 0.1 if 0 in p else 0.9 for p in patterns}
    share, chances = 0.5, []
    for _ in range(rounds):
        n_good = sum(n * good[p] for p, n in patterns.items())
        total = sum(patterns.values())
        share = min(max((n_good + 1) / (total + 2), 1e-6), 1 - 1e-6)
        chances = []
        for j in range(len(RULES)):
            count = {v: [1.0, 1.0] for v in (-1, 0, 1)}
            for p, n in patterns.items():
                count[p[j]][0] += n * (1 - good[p])
                count[p[j]][1] += n * good[p]
            chances.append({v: (c[0] / (total - n_good + 3), c[1] / (n_good + 3)) for v, c in count.items()})
        for p in patterns:
            bad, fine = ((1 - share) * prod(chances[j][v][0] for j, v in enumerate(p)),
                         share * prod(chances[j][v][1] for j, v in enumerate(p)))
            good[p] = fine / (fine + bad)
    return share, chances


def judge_quality(docs: DataFrame, keep_above: float = 0.5) -> DataFrame:
    """Measure all documents, let the rules vote and keep those that are probably good.

    How far each rule can be trusted is estimated from the votes alone, without labels; only the counts
    of vote patterns (three votes to the power of the number of rules at most) reach the driver. Texts
    of under ten words, or with over a fifth of their words in repeated runs, fail whatever the votes
    say; null and empty texts are among them. Equal rows get equal rows, other columns are left out.
    Returns doc_id, the measures, base_failed, quality (posterior probability) and kept.
    """
    measured = cut_lineage(measures(docs))
    votes = F.array(*map(vote, RULES))
    rows = measured.where("n_words >= 10").groupBy(votes.alias("votes")).count().collect()
    share, chances = estimate({tuple(r["votes"]): r["count"] for r in rows})
    odds = F.lit(log(share / (1 - share)))
    for name, chance in zip(RULES, chances):
        weight = {v: log(fine / bad) for v, (bad, fine) in chance.items()}
        odds += F.when(vote(name) == 1, weight[1]).when(vote(name) == 0, weight[0]).otherwise(weight[-1])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    quality = 1 / (1 + F.exp(-odds))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (quality >= keep_above)).alias("kept"), quality.alias("quality"))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet"))
