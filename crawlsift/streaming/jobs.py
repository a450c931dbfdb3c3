"""Structured Streaming jobs over arriving captures and request logs.

Each job reads its table as a file stream under the declared schema, keeps
its state in a checkpoint folder and writes to a sink in ``out_dir``.
Calling a job again with the same ``out_dir`` restarts it from its
checkpoint: rows already handled are neither lost nor written twice. The
``*_job`` functions run a stream until its input is used up and return the
final result read from the sink.

Records carry no trustworthy arrival order (some rows come days late), so
duplicates are removed with exact keyed state rather than a watermark,
which would drop late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions import urls as U
from crawlsift.functions.html import Records
from crawlsift.operators.extract import extract
from crawlsift.operators import pages as P
from crawlsift.session import run_folder
from crawlsift.site import DEFAULT_SITE, StoreSite
from crawlsift.sources import feed as FD
from crawlsift.sources.tables import (
    CAPTURES_SCHEMA, REQUEST_LOG_SCHEMA, read_table, table_path,
)


def _status_class(status) -> F.Column:
    c = F.floor(status / 100)
    return (F.when(c == 2, F.lit("2xx")).when(c == 3, F.lit("3xx")).when(c == 4, F.lit("4xx"))
            .when(c == 5, F.lit("5xx")).otherwise(F.lit("other")))


def _run_until_done(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")


def _epoch_appender(path: str):
    """foreachBatch sink: append each micro-batch's updated rows tagged with its epoch.

    A retried epoch writes identical rows again; readers keep the row of the
    greatest epoch per key, so repeats do not change the result.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch_id).cast("bigint")).write.mode("append").parquet(path)

    return write


def _latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    rows = spark.read.parquet(path)
    cols = [c for c in rows.columns if c != "_epoch"]
    latest = F.max_by(F.struct(*cols), F.col("_epoch"))
    return rows.groupBy(*keys).agg(latest.alias("r")).select("r.*")


# -- fetch monitoring ---------------------------------------------------------------
def fetch_status_counts(captures: DataFrame) -> DataFrame:
    """Fetches per UTC hour of fetch time, page kind and status class (repeats count once)."""
    once = captures.dropDuplicates(["capture_id"])
    return once.groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "kind",
                        _status_class(F.col("status")).alias("status_class")).agg(
        F.count("*").cast("bigint").alias("fetches"))


def stream_fetch_status_counts(spark: SparkSession, captures_path: str, out_dir: str) -> DataFrame:
    stream = read_table(spark, captures_path, CAPTURES_SCHEMA, streaming=True)
    counts = fetch_status_counts(stream)
    writer = counts.writeStream.outputMode("update").foreachBatch(_epoch_appender(f"{out_dir}/result"))
    _run_until_done(writer, f"{out_dir}/checkpoint")
    return _latest_rows(spark, f"{out_dir}/result", ["window_start", "kind", "status_class"])


# -- request de-duplication ---------------------------------------------------------
def dedupe_request_stream(requests: DataFrame) -> DataFrame:
    """First request of each (job, canonical URL); flagged requests all pass."""
    keyed = requests.where(F.col("url").isNotNull()).withColumn("url_key", U.url_key(F.col("url")))
    flagged = F.coalesce(F.col("dont_filter"), F.lit(False))
    firsts = keyed.where(~flagged).dropDuplicates(["job_id", "url_key"])
    return firsts.unionByName(keyed.where(flagged)).select(
        "job_id", "url_key", F.coalesce("dont_filter", F.lit(False)).alias("dont_filter"))


def stream_request_dedupe(spark: SparkSession, request_log_path: str, out_dir: str) -> DataFrame:
    stream = read_table(spark, request_log_path, REQUEST_LOG_SCHEMA, streaming=True)
    writer = FD.stream_feed(dedupe_request_stream(stream), f"{out_dir}/sink", f"{out_dir}/checkpoint")
    _run_until_done(writer, f"{out_dir}/checkpoint")
    return spark.read.schema("job_id bigint, url_key string, dont_filter boolean").json(f"{out_dir}/sink")


# -- games and reviews --------------------------------------------------------------
def new_games(captures: DataFrame, site: StoreSite = DEFAULT_SITE) -> DataFrame:
    """Per app id and canonical URL: the first fetch of a passing store page.

    Each update reads and writes the state of one URL, however many URLs a game has.
    """
    pages = P.parse_store_pages(captures, site, fields=[], dedupe=False).where("passed")
    first = F.min(F.struct("fetched_at", "capture_id", "url"))
    return pages.withColumn("url_key", U.url_key(F.col("url"))).groupBy("app_id", "url_key").agg(first.alias("f"))


def stream_new_games(spark: SparkSession, captures_path: str, out_dir: str,
                     site: StoreSite = DEFAULT_SITE) -> DataFrame:
    stream = read_table(spark, captures_path, CAPTURES_SCHEMA, streaming=True)
    writer = new_games(stream, site).writeStream.outputMode("update").foreachBatch(
        _epoch_appender(f"{out_dir}/result"))
    _run_until_done(writer, f"{out_dir}/checkpoint")
    # a later update of a URL never has a later fetch, so the least of all updates is the last one
    first = spark.read.parquet(f"{out_dir}/result").groupBy("app_id", "url_key").agg(F.min("f").alias("f"))
    games = first.groupBy("app_id").agg(F.min("f").alias("f"), F.count("*").alias("pages"))
    return games.select("app_id", F.col("f.fetched_at").alias("first_fetched_at"), F.col("f.url").alias("first_url"), "pages")


def once_per_url(pages: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Keep the first arrival of each canonical URL (column ``url_key``).

    By default the keys seen are kept for good (exact, and late rows still
    count). With ``dedupe_within`` (for example ``"2 days"``) the state is
    bounded by a watermark on fetch time: repeats further apart than that may
    pass again, and rows later than the watermark are dropped.
    """
    if dedupe_within is None:
        return pages.dropDuplicates(["url_key"])
    return (pages.withWatermark("fetched_at", dedupe_within)
            .dropDuplicatesWithinWatermark(["url_key"]))


def game_record_stream(captures: DataFrame, site: StoreSite = DEFAULT_SITE,
                       dedupe_within: str | None = None) -> DataFrame:
    """Game records of arriving store pages, once per canonical URL."""
    pages = P.parse_store_pages(captures, site, dedupe=False).where("passed")
    once = once_per_url(pages.withColumn("url_key", U.url_key(F.col("url"))), dedupe_within)
    return once.select("url", "fetched_at", *site.game_fields.keys())


def stream_game_records(spark: SparkSession, captures_path: str, out_dir: str,
                        site: StoreSite = DEFAULT_SITE) -> DataFrame:
    stream = read_table(spark, captures_path, CAPTURES_SCHEMA, streaming=True)
    records = game_record_stream(stream, site)
    writer = FD.stream_feed(records, f"{out_dir}/sink", f"{out_dir}/checkpoint")
    _run_until_done(writer, f"{out_dir}/checkpoint")
    return FD.read_feed(spark, f"{out_dir}/sink", records.schema)


def review_record_stream(captures: DataFrame, site: StoreSite = DEFAULT_SITE,
                         dedupe_within: str | None = None) -> DataFrame:
    """Review rows of arriving review pages; each canonical URL is read from one capture only."""
    pages = P.ok_pages(captures, "reviews").withColumn("url_key", U.url_key(F.col("url")))
    once = once_per_url(pages, dedupe_within)
    parsed = extract(once, "body", records={"cards": Records(site.card_selector, site.card_fields)},
                     keep=["url", "app_id"])
    cards = parsed.select("url", "app_id", F.inline("cards")).withColumnRenamed("pos", "card_index")
    return cards.select("url", "card_index", "app_id", *site.card_fields.keys())


def stream_review_records(spark: SparkSession, captures_path: str, out_dir: str,
                          site: StoreSite = DEFAULT_SITE) -> DataFrame:
    stream = read_table(spark, captures_path, CAPTURES_SCHEMA, streaming=True)
    records = review_record_stream(stream, site)
    writer = FD.stream_feed(records, f"{out_dir}/sink", f"{out_dir}/checkpoint")
    _run_until_done(writer, f"{out_dir}/checkpoint")
    schema = "url string, card_index int, app_id string, " + ", ".join(
        f"{c} string" for c in site.card_fields)
    return FD.read_feed(spark, f"{out_dir}/sink", schema)


# -- runnable over a folder of tables -------------------------------------------------
def stream_fetch_status_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_fetch_status_counts(spark, table_path(tables_dir, "captures"),
                                      run_folder(spark, "stream_fetch_status_counts"))


def stream_request_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_request_dedupe(spark, table_path(tables_dir, "request_log"),
                                 run_folder(spark, "stream_request_dedupe"))


def stream_new_games_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_new_games(spark, table_path(tables_dir, "captures"), run_folder(spark, "stream_new_games"))


def stream_game_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_game_records(spark, table_path(tables_dir, "captures"),
                               run_folder(spark, "stream_game_records"))


def stream_review_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_review_records(spark, table_path(tables_dir, "captures"),
                                 run_folder(spark, "stream_review_records"))


# Reference SQL (DuckDB, tables as views) of the final hourly fetch counts.
FETCH_STATUS_COUNTS_SQL = """
SELECT date_trunc('hour', fetched_at) AS window_start, kind,
       CASE CAST(floor(status / 100) AS INTEGER) WHEN 2 THEN '2xx' WHEN 3 THEN '3xx' WHEN 4 THEN '4xx'
            WHEN 5 THEN '5xx' ELSE 'other' END AS status_class,
       count(DISTINCT capture_id) AS fetches
FROM captures
GROUP BY ALL
"""
