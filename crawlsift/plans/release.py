"""The open recommendation dataset: linked tables of games, users and recommendations, released together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.operators.text import (TextSpec, collapse_space, first_number, html_texts, price_cents, rating_numbers,
                                      release_year, strip_space)
from crawlsift.plans.analytics import clean_tags
from crawlsift.plans.util import broadcast_if_small, cut_lineage


def people_who_found(text: Column, what: str) -> Column:
    """The number before 'people found this review ``what``', 0 if there is none."""
    n = F.regexp_extract(text, rf"([\d,]*\d)\s+(?:people|person) found this review {what}", 1)
    return F.coalesce(F.nullif(F.replace(n, F.lit(",")), F.lit("")).cast("bigint"), F.lit(0).cast("bigint"))


def judged_reviews(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Every review with typed columns and ``reason``, null if it can be released.

    The first that applies counts: no_user, no_vote (the title is neither of the two votes), unknown_game.
    """
    texts = html_texts(reviews, {"found": TextSpec("found_helpful", br=" ")},
                       keep=["app_id", "title", "hours", "miniprofile", "user_href", "products_in_account"])
    known = broadcast_if_small(games.select("app_id").distinct().withColumn("known", F.lit(True)))
    user = strip_space("miniprofile")
    reason = (F.when(F.coalesce(user, F.lit("")) == "", "no_user")
              .when(~F.coalesce(F.col("title").isin("Recommended", "Not Recommended"), F.lit(False)), "no_vote")
              .when(F.col("known").isNull(), "unknown_game"))
    return texts.join(known, "app_id", "left").select(
        "app_id", user.alias("user_id"), (F.col("title") == "Recommended").alias("is_recommended"),
        first_number("hours").alias("hours"), people_who_found(F.col("found"), "helpful").alias("helpful"),
        people_who_found(F.col("found"), "funny").alias("funny"), "user_href",
        first_number("products_in_account").cast("bigint").alias("products"), reason.alias("reason"))


def game_table(games: DataFrame) -> DataFrame:
    """One typed row per app id; of several pages of a game, the one with the smallest title counts."""
    one = games.groupBy("app_id").agg(F.min(F.struct(
        F.col("title").isNull().alias("untitled"), "title", "date_release", "rating", "products", "developer", "publisher", "tags"))
        .alias("g")).select("app_id", "g.*")
    texts = html_texts(one, {"price": TextSpec("products"), "developer": TextSpec("developer"), "publisher": TextSpec("publisher")},
                       keep=["app_id", "title", "date_release", "rating", "tags"])
    positive, total = rating_numbers("rating")
    return texts.select("app_id", "title", release_year("date_release").alias("release_year"), price_cents("price").alias("price_cents"),
                        positive.alias("percent_positive"), total.alias("review_total"), collapse_space("developer").alias("developer"),
                        collapse_space("publisher").alias("publisher"), clean_tags(F.col("tags")).alias("tags"))


def release_tables(reviews: DataFrame, games: DataFrame) -> dict[str, DataFrame]:
    """games, users, recommendations and rejected_reviews.

    Every app_id and user_id of the recommendations is found in its table; recommendations and rejected
    reviews together are all reviews.
    """
    judged = cut_lineage(judged_reviews(reviews, games))
    kept = judged.where("reason is null")
    users = kept.groupBy("user_id").agg(F.count("*").alias("reviews"), F.max("products").alias("products"), F.min("user_href").alias("profile"))
    columns = ["app_id", "user_id", "is_recommended", "hours", "helpful", "funny"]
    return {"games": game_table(games), "users": users, "recommendations": kept.select(columns),
            "rejected_reviews": judged.where("reason is not null").select(*columns, "reason")}


def recommendation_release(spark: SparkSession, tables_dir: str, job_id: int | None = None) -> DataFrame:
    """Release the dataset of one crawl job, in place of its earlier release; returns the recommendations.

    The four tables become visible together, in the feeds ``release_games``, ``release_users``,
    ``release_recommendations`` and ``release_rejected_reviews``.
    """
    from crawlsift import jobs

    job_id = jobs.DEFAULT_JOB if job_id is None else job_id
    tables = release_tables(jobs.crawled_reviews(spark, tables_dir, job_id), jobs.crawled_games(spark, tables_dir, job_id))
    written = jobs.lasting_feeds(spark).commit({f"release_{name}": df for name, df in tables.items()}, key=f"job {job_id}")
    return written["release_recommendations"]
