"""Reports over a crawl job's games and reviews datasets.

Every report is a grouped aggregation with map-side partial aggregation,
so one very popular game or a very active reviewer adds rows to a partial
aggregate instead of to a single task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsift.operators.text import first_number, price_cents, rating_numbers, release_year, strip_space
from crawlsift.operators.text import TextSpec, html_texts
from crawlsift.plans.util import cut_lineage

# Tag sets in a block that is compared at once; of these, the rows and the tags that are held as matrices.
SETS_AT_ONCE, ROWS_AT_ONCE, TAGS_AT_ONCE = 16_000, 256, 1024


def _jobs():
    from crawlsift import jobs

    return jobs


def tag_rows(games: DataFrame) -> DataFrame:
    """Distinct (app_id, tag) with tags stripped of surrounding white space, empty ones dropped."""
    tags = games.select("app_id", F.explode("tags").alias("tag")).select("app_id", strip_space("tag").alias("tag"))
    return tags.where(F.col("tag") != "").distinct()


def clean_tags(tags) -> F.Column:
    return F.array_distinct(F.filter(F.transform(tags, lambda t: strip_space(t)), lambda t: t != ""))


def games_per_tag_from(games: DataFrame) -> DataFrame:
    return tag_rows(games).groupBy("tag").agg(F.count("*").cast("bigint").alias("games"))


def review_counts_from(reviews: DataFrame) -> DataFrame:
    rec = (F.col("title") == "Recommended").cast("bigint")
    nrec = (F.col("title") == "Not Recommended").cast("bigint")
    agg = reviews.groupBy("app_id").agg(
        F.count("*").cast("bigint").alias("reviews"),
        F.coalesce(F.sum(rec), F.lit(0)).cast("bigint").alias("recommended"),
        F.coalesce(F.sum(nrec), F.lit(0)).cast("bigint").alias("not_recommended"))
    share = F.when((F.col("recommended") + F.col("not_recommended")) > 0,
                   F.col("recommended") / (F.col("recommended") + F.col("not_recommended")))
    return agg.withColumn("share", share.cast("double"))


def reviewer_rows(reviews: DataFrame) -> DataFrame:
    """Reviews with a reviewer: miniprofile trimmed, null or empty ones left out."""
    r = reviews.withColumn("miniprofile", strip_space("miniprofile"))
    return r.where(F.col("miniprofile").isNotNull() & (F.col("miniprofile") != ""))


def games_per_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct games carrying each store tag."""
    return games_per_tag_from(_jobs().crawled_games(spark, tables_dir))


def review_counts_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per game and the share that recommend it."""
    return review_counts_from(_jobs().crawled_reviews(spark, tables_dir))


def games_with_review_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per game with its title, tag count and review reception."""
    games = _jobs().crawled_games(spark, tables_dir)
    pick = F.min_by(F.struct("title", "tags"), F.struct(F.col("title").isNull(), F.col("title")))
    per_app = games.groupBy("app_id").agg(pick.alias("g")).select(
        "app_id", F.col("g.title").alias("title"), F.size(clean_tags(F.col("g.tags"))).alias("tag_count"))
    counts = review_counts_from(_jobs().crawled_reviews(spark, tables_dir))
    j = per_app.join(counts, "app_id", "left")
    return j.select("app_id", "title", F.col("tag_count").cast("int"),
                    F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                    F.coalesce("recommended", F.lit(0)).cast("bigint").alias("recommended"), "share")


def rating_tooltip_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _jobs().crawled_games(spark, tables_dir)
    pct, total = rating_numbers("rating")
    return games.select("app_id", "rating", pct.alias("percent_positive"), total.alias("review_total"))


def exact_median(values: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values when n is even).

    Works on the histogram of distinct values per key, built with map-side
    counting, so a key with very many rows costs as much as its number of
    distinct values, never all of its rows in one task.
    """
    hist = values.groupBy(key, value).agg(F.count("*").alias("c"))
    w = Window.partitionBy(key).orderBy(value)
    cum = (hist.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("n", F.sum("c").over(Window.partitionBy(key))))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    mids = cum.groupBy(key).agg(F.min(F.when(F.col("cum") >= lo, F.col(value))).alias("lo"),
                                F.min(F.when(F.col("cum") >= hi, F.col(value))).alias("hi"))
    return mids.select(key, ((F.col("lo") + F.col("hi")) / 2).cast("double").alias("median"))


def hours_played_stats_from(reviews: DataFrame) -> DataFrame:
    h = reviews.withColumn("h", first_number("hours")).where(F.col("h").isNotNull()).select("app_id", "h")
    stats = h.groupBy("app_id").agg(
        F.count("*").cast("bigint").alias("n"), F.min("h").alias("min_hours"),
        F.max("h").alias("max_hours"), F.avg("h").alias("avg_hours"))
    med = exact_median(h, "app_id", "h").withColumnRenamed("median", "median_hours")
    return stats.join(med, "app_id")


def hours_played_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours_played_stats_from(_jobs().crawled_reviews(spark, tables_dir))


def reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = reviewer_rows(_jobs().crawled_reviews(spark, tables_dir))
    return r.groupBy("miniprofile").agg(
        F.count("*").cast("bigint").alias("reviews"),
        F.count_distinct("app_id").cast("bigint").alias("games"),
        F.coalesce(F.sum((F.col("title") == "Recommended").cast("bigint")), F.lit(0)).cast("bigint")
        .alias("recommended"),
        F.min("user_href").alias("profile"))


def top_reviewed_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = review_counts_from(_jobs().crawled_reviews(spark, tables_dir))
    top = counts.orderBy(F.desc("reviews"), F.asc("app_id")).limit(10)
    w = Window.orderBy(F.desc("reviews"), F.asc("app_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "app_id", "reviews")


def release_year_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _jobs().crawled_games(spark, tables_dir)
    return games.select(release_year("date_release").alias("year"), "app_id").groupBy("year").agg(
        F.count_distinct("app_id").cast("bigint").alias("games"))


def game_price_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    games = _jobs().crawled_games(spark, tables_dir)
    texts = html_texts(games, {"text": TextSpec("products")}, keep=["app_id"])
    return texts.select("app_id", price_cents("text").alias("price_cents"))


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games sharing each pair of tags (tag_a < tag_b).

    Pairs are formed within one game's distinct tag set, which a store page
    bounds (a few dozen tags), so a game adds at most a fixed number of pairs.
    """
    return tag_pairs_from(_jobs().crawled_games(spark, tables_dir))


def tag_pairs_from(games: DataFrame) -> DataFrame:
    """tag_a < tag_b and the number of distinct games carrying both."""
    tags = tag_rows(games)
    a, b = tags.alias("a"), tags.alias("b")
    pairs = a.join(b, (F.col("a.app_id") == F.col("b.app_id")) & (F.col("a.tag") < F.col("b.tag")))
    return pairs.groupBy(F.col("a.tag").alias("tag_a"), F.col("b.tag").alias("tag_b")).agg(
        F.count("*").cast("bigint").alias("games"))


def reviewer_votes_from(reviews: DataFrame) -> DataFrame:
    r = reviewer_rows(reviews).withColumn("h", first_number("hours"))
    return r.groupBy("miniprofile", "app_id").agg(
        F.count("*").cast("bigint").alias("cards"),
        F.coalesce(F.sum((F.col("title") == "Recommended").cast("bigint")), F.lit(0)).cast("bigint").alias("positive"),
        F.coalesce(F.sum((F.col("title") == "Not Recommended").cast("bigint")), F.lit(0)).cast("bigint")
        .alias("negative"),
        F.max("h").alias("max_hours"))


def reviewer_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_votes_from(_jobs().crawled_reviews(spark, tables_dir))


def distinct_reviewers_from(reviews: DataFrame) -> DataFrame:
    """Distinct reviewers per game from mergeable HLL sketches (about 1.6% standard error).

    Sketches are built per task and merged, so a game with very many reviews
    never gathers its reviewers in one place; small counts stay exact.
    """
    r = reviewer_rows(reviews)
    return r.groupBy("app_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("miniprofile", 12)).cast("bigint").alias("reviewers"))


def approx_distinct_reviewers_per_game(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_reviewers_from(_jobs().crawled_reviews(spark, tables_dir))


def hours_quantiles_from(reviews: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact count and sketch-based median and 90th percentile of hours per game.

    The quantile sketch is merged from partial sketches, so its rank error is
    at most n / accuracy whatever the size of a game's group.
    """
    r = reviews.withColumn("h", first_number("hours"))
    q = F.percentile_approx("h", [0.5, 0.9], accuracy)
    agg = r.where(F.col("h").isNotNull()).groupBy("app_id").agg(
        F.count("*").cast("bigint").alias("n"), q.alias("q"))
    return agg.select("app_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours_quantiles_from(_jobs().crawled_reviews(spark, tables_dir))


def approx_distinct_urls_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crawlsift.functions import urls as U
    from crawlsift.operators.matching import capture_meta
    from crawlsift.sources.tables import Tables

    meta = capture_meta(Tables(spark, tables_dir).captures).withColumn("host", U.url_host(F.col("url")))
    return meta.groupBy("host").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url_key", 12)).cast("bigint").alias("urls"),
        F.count_distinct("capture_id").cast("bigint").alias("fetches"))


def most_similar_sets(sets: DataFrame, k: int, blocks: int | None = None) -> DataFrame:
    """For each tag set the ``k`` most similar ones, itself included; of equally similar ones those with the smallest ids.

    ``sets`` has id and tags (not empty, each tag once). The sets are dealt into blocks, and each pair of blocks
    is compared as matrices, so that no pair of sets is ever written. Returns id, other_id and similarity.
    """
    if blocks is None:
        n = sets.count()
        blocks = 1 + max(n // SETS_AT_ONCE, min(n // 1000, 7))

    def compare(both: pa.Table) -> pa.Table:
        def side(is_row: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            part = both.filter(pc.equal(both["is_row"], is_row)).sort_by("id")
            tags = part["tags"].combine_chunks()
            sizes = tags.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            codes = pc.index_in(tags.flatten(), names).to_numpy(zero_copy_only=False)
            return part["id"].to_numpy(), sizes, np.repeat(np.arange(len(sizes)), sizes), codes

        names = pc.unique(pc.list_flatten(both["tags"]))
        ids, sizes, at, tag = side(True)
        other_ids, other_sizes, other_at, other_tag = side(False)
        found = []
        for start in range(0, len(ids) if len(other_ids) else 0, ROWS_AT_ONCE):
            n = sizes[start:start + ROWS_AT_ONCE]
            inside = (at >= start) & (at < start + len(n))
            shared = np.zeros((len(n), len(other_ids)), np.float32)
            for first in range(0, len(names), TAGS_AT_ONCE):
                left, right = (np.zeros((rows, TAGS_AT_ONCE), np.float32) for rows in shared.shape)
                here = inside & (tag >= first) & (tag < first + TAGS_AT_ONCE)
                there = (other_tag >= first) & (other_tag < first + TAGS_AT_ONCE)
                left[at[here] - start, tag[here] - first] = 1
                right[other_at[there], other_tag[there] - first] = 1
                shared += left @ right.T
            shared = shared.astype(np.float64)
            similarity = shared / (n[:, None] + other_sizes - shared)
            rows = np.arange(len(n))
            for _ in range(min(k, len(other_ids))):
                # the first of equal values, so the smallest id
                best = similarity.argmax(1)
                value = similarity[rows, best]
                some = value > 0
                found.append((ids[start + rows[some]], other_ids[best[some]], value[some]))
                similarity[rows, best] = 0
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))],
                        ["id", "other_id", "similarity"])

    block, every = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    rows = sets.select(F.lit(True).alias("is_row"), "id", "tags", block.alias("a"), every.alias("b"))
    others = sets.select(F.lit(False).alias("is_row"), "id", "tags", every.alias("a"), block.alias("b"))
    near = rows.unionByName(others).groupBy("a", "b").applyInArrow(compare, "id string, other_id string, similarity double")
    order = Window.partitionBy("id").orderBy(F.desc("similarity"), "other_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")


def similar_games_from(games: DataFrame, k: int = 5, blocks: int | None = None) -> DataFrame:
    """For each game the ``k`` games with the highest Jaccard similarity of tag sets.

    Games with equal tags are one kind, known by its smallest app id. Each kind offers its first ``k + 1``
    games, which is enough for any game to skip itself. So the pairs don't grow with the number of games
    that carry the same tags.
    """
    tagged = cut_lineage(tag_rows(games).groupBy("app_id").agg(F.array_sort(F.collect_set("tag")).alias("tags")))
    nth = F.row_number().over(Window.partitionBy("tags").orderBy("app_id"))
    offered = tagged.withColumn("nth", nth).where(F.col("nth") <= k + 1)
    kinds = cut_lineage(offered.where("nth = 1").select("tags", F.col("app_id").alias("kind")))
    names = offered.join(kinds, "tags").select(F.col("kind").alias("other_kind"), F.col("app_id").alias("other_app_id"))

    def best(rows: DataFrame, key: str, most: int) -> DataFrame:
        order = Window.partitionBy(key).orderBy(F.desc("similarity"), "other_app_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    similar = most_similar_sets(kinds.select(F.col("kind").alias("id"), "tags"), k + 1, blocks)
    near = best(similar.select(F.col("id").alias("kind"), F.col("other_id").alias("other_kind"), "similarity")
                .join(names, "other_kind"), "kind", k + 1)
    pairs = tagged.join(kinds, "tags").drop("tags").join(near.drop("rank"), "kind").where("app_id != other_app_id")
    return best(pairs, "app_id", k).select("app_id", F.col("rank").cast("int"), "other_app_id", "similarity")


def similar_games_by_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_games_from(_jobs().crawled_games(spark, tables_dir))


def price_runs(prices: DataFrame) -> DataFrame:
    """Unbroken runs of equal prices in each game's history.

    ``prices`` has app_id, price_cents and seen_at, in any order. Null prices are left out, of several at one
    time the lowest counts. Returns app_id, price_cents, first_seen, last_seen and observations (distinct times).
    """
    per_time = prices.where("price_cents is not null").groupBy("app_id", "seen_at").agg(F.min("price_cents").alias("price_cents"))
    w = Window.partitionBy("app_id").orderBy("seen_at")
    starts = per_time.withColumn("starts", (~F.col("price_cents").eqNullSafe(F.lag("price_cents").over(w))).cast("int"))
    runs = starts.withColumn("run", F.sum("starts").over(w))
    return runs.groupBy("app_id", "run", "price_cents").agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"), F.count("*").alias("observations")).drop("run")


def store_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each game's listed price over time, from earlier exports and fresh store pages."""
    from crawlsift.operators.pages import parse_store_pages
    from crawlsift.sources.tables import Tables

    t = Tables(spark, tables_dir)
    fresh = parse_store_pages(t.captures, fields=["products"], dedupe=False).where("passed")
    blocks = fresh.select("app_id", "products", F.col("fetched_at").alias("seen_at"))
    for export in (t.games_feed, t.games_exports):
        blocks = blocks.unionByName(export.select("app_id", "products", F.col("exported_at").alias("seen_at")))
    texts = html_texts(blocks.where("products is not null"), {"text": TextSpec("products")}, keep=["app_id", "seen_at"])
    return price_runs(texts.select("app_id", price_cents("text").alias("price_cents"), "seen_at"))


def language_shares(requested: DataFrame, fetched: DataFrame, host: str, parameter: str = "filterLanguage") -> DataFrame:
    """Distinct pages of ``host`` requested and fetched per value of a query parameter.

    Both frames have ``url``. A page is a canonical URL. Of a repeated parameter the smallest value that isn't
    empty counts; pages without one count under null. share is that of the fetched pages.
    """
    from crawlsift.functions import urls as U

    def pages(urls: DataFrame, requested: bool) -> DataFrame:
        on_host = urls.where(U.url_host(F.col("url")) == host)
        return on_host.select(U.url_key(F.col("url")).alias("url_key"), F.lit(requested).alias("requested"), F.lit(not requested).alias("fetched"))

    both = pages(requested, True).unionByName(pages(fetched, False)).groupBy("url_key").agg(
        F.max("requested").alias("requested"), F.max("fetched").alias("fetched"))
    query = F.regexp_extract("url_key", r"\?(.*)$", 1)
    values = F.transform(F.filter(U.query_pairs(query), lambda p: (p.key == parameter) & (p.value != "")), lambda p: p.value)
    counts = both.groupBy(F.array_min(values).alias("language")).agg(
        F.count_if("requested").alias("requested"), F.count_if("fetched").alias("fetched"))
    return counts.withColumn("share", F.try_divide("fetched", counts.agg(F.sum("fetched")).scalar()))


def review_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of review pages per filter language, to see whether it reaches the community host."""
    from crawlsift.operators.pages import ok_pages
    from crawlsift.site import DEFAULT_SITE
    from crawlsift.sources.tables import Tables

    t = Tables(spark, tables_dir)
    return language_shares(t.request_log.where("kind = 'reviews'"), ok_pages(t.captures, "reviews"), DEFAULT_SITE.community_host)
