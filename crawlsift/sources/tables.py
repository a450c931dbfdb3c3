"""Declared schemas of the crawl tables and their readers.

Tables are always read under a declared schema (no inference), either as a
batch or as a stream over the same files, so both give the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CAPTURES_SCHEMA = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("app_id", T.StringType()),
])

CRAWL_JOBS_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("per_page", T.IntegerType()),
    T.StructField("filter_language", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

REQUEST_LOG_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("snr", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("dont_filter", T.BooleanType()),
    T.StructField("queued_at", T.TimestampType()),
])

GAME_COLUMNS = ["app_id", "img_href", "title", "about", "description", "date_release",
                "products", "rating", "developer", "publisher", "tags"]
GAMES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in GAME_COLUMNS[:-1]]
    + [T.StructField("tags", T.ArrayType(T.StringType()))]
)
GAMES_FEED_SCHEMA = T.StructType(GAMES_SCHEMA.fields + [T.StructField("exported_at", T.TimestampType())])

GAMES_EXPORTS_SCHEMA = T.StructType([
    T.StructField("app_id", T.StringType()),
    T.StructField("products", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

REVIEW_COLUMNS = ["app_id", "found_helpful", "title", "hours", "content", "user_href",
                  "products_in_account", "miniprofile"]
REVIEWS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REVIEW_COLUMNS])

SCHEMAS = {
    "captures": CAPTURES_SCHEMA,
    "crawl_jobs": CRAWL_JOBS_SCHEMA,
    "request_log": REQUEST_LOG_SCHEMA,
    "games_feed": GAMES_FEED_SCHEMA,
    "games_exports": GAMES_EXPORTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``{name}.parquet`` tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``path`` under ``schema``; ``streaming`` gives a stream over the same files."""
    if streaming:
        reader = spark.readStream.schema(schema).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if os.path.isfile(path):
            # a file source watches folders or globs; a single file becomes a glob
            return reader.load(path + "*")
        return reader.load(path)
    return spark.read.schema(schema).format(fmt).load(path)


def read_captures(spark: SparkSession, path: str, fmt: str = "parquet",
                  streaming: bool = False) -> DataFrame:
    """Stored fetches: one row per delivered fetch, repeats included."""
    return read_table(spark, path, CAPTURES_SCHEMA, fmt, streaming)


def read_crawl_jobs(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, CRAWL_JOBS_SCHEMA)


def read_request_log(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    return read_table(spark, path, REQUEST_LOG_SCHEMA, streaming=streaming)


def read_games_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, GAMES_FEED_SCHEMA)


class Tables:
    """The crawl tables of one folder, read under their declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    @property
    def captures(self) -> DataFrame:
        return read_captures(self.spark, self.path("captures"))

    @property
    def crawl_jobs(self) -> DataFrame:
        return read_crawl_jobs(self.spark, self.path("crawl_jobs"))

    @property
    def request_log(self) -> DataFrame:
        return read_request_log(self.spark, self.path("request_log"))

    @property
    def games_exports(self) -> DataFrame:
        return read_table(self.spark, self.path("games_exports"), GAMES_EXPORTS_SCHEMA)

    @property
    def games_feed(self) -> DataFrame:
        return read_games_feed(self.spark, self.path("games_feed"))


# Reference SQL (DuckDB, tables as views) of a batch capture scan: every row, unchanged.
CAPTURE_SCAN_SQL = """
SELECT capture_id, url, status, location, body, fetched_at, kind, app_id FROM captures
"""
