"""JSON Lines sink and the games feed table.

Records are written as one UTF-8 JSON object per line with every column
present (nulls are written as null, never omitted), appending to what a
folder already holds.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlsift.plans.util import small_broadcasts

# Times keep their microseconds.
TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_feed(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append ``df`` to the JSON Lines folder ``path``."""
    with small_broadcasts(df.sparkSession):
        (df.write.mode(mode).option("ignoreNullFields", "false").option("encoding", "UTF-8")
         .options(**TIME_FORMAT).json(path))


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON Lines folder back under ``schema``."""
    return spark.read.schema(schema).options(**TIME_FORMAT).json(path)


def stream_feed(df: DataFrame, path: str, checkpoint: str):
    """Start an append-only JSON Lines sink for a streaming frame; returns the query."""
    return (df.writeStream.format("json").option("ignoreNullFields", "false").options(**TIME_FORMAT)
            .option("path", path).option("checkpointLocation", checkpoint).outputMode("append"))


def latest_per_key(df: DataFrame, key: str = "app_id", order: str = "exported_at") -> DataFrame:
    """One row per ``key``: a row with the greatest ``order`` (identical repeats count once)."""
    cols = df.columns
    best = F.max_by(F.struct(*cols), F.col(order))
    return df.groupBy(key).agg(best.alias("r")).select("r.*")


def games_feed_upsert(feed: DataFrame, new_rows: DataFrame, key: str = "app_id",
                      order: str = "exported_at") -> DataFrame:
    """The merged feed: for each app id the row with the greatest export time of either input.

    Re-running with the same new rows gives the same feed.
    """
    merged = feed.unionByName(new_rows.select(*feed.columns))
    return latest_per_key(merged, key, order)


class Feeds:
    """Lasting JSON Lines feeds in one folder, written in commits.

    Each write gets a part folder of its own. One line in the folder's log then makes all parts of a
    commit visible together, so what a stopped run leaves behind is never read. A commit with a ``key``
    takes the place of that key's earlier one; others stay for good.
    """

    LOG = "feed string, part string, key string, at long"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.LOG).json(f"{self.root}/log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.LOG)

    def commit(self, frames: dict[str, DataFrame], key: str | None = None) -> dict[str, DataFrame]:
        """Write each frame to its feed; returns the rows just written, read back."""
        name = uuid.uuid4().hex
        parts = {feed: f"{feed}/{name}" for feed in frames}
        for feed, df in frames.items():
            write_feed(df, f"{self.root}/{parts[feed]}", "errorifexists")
        lines = [(feed, part, key or name, time.time_ns()) for feed, part in parts.items()]
        # one line file, which appears whole
        self.spark.createDataFrame(lines, self.LOG).coalesce(1).write.mode("append").json(f"{self.root}/log")
        return {feed: read_feed(self.spark, f"{self.root}/{parts[feed]}", df.schema) for feed, df in frames.items()}

    def read(self, feed: str, schema: T.StructType) -> DataFrame:
        """All rows of a feed as of now; none if nothing was committed."""
        current = self._log().where(F.col("feed") == feed).groupBy("key").agg(F.max_by("part", "at").alias("part"))
        parts = [f"{self.root}/{r.part}" for r in current.collect()]
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).options(**TIME_FORMAT).json(parts)


def feed_changes(feed: DataFrame) -> DataFrame:
    """Per app id of the two latest crawls: added, removed, changed or same, with changed columns.

    A crawl is the UTC calendar date of ``exported_at``; within a crawl each app
    is its latest exported row. Columns compare null-safely, arrays by order.
    """
    from pyspark.sql import Window

    # the crawl date is the UTC calendar date, whatever the session time zone
    day = F.floor(F.unix_micros("exported_at") / F.lit(86_400_000_000)).cast("int")
    dated = feed.withColumn("crawl", F.date_from_unix_date(day))
    top2 = dated.select("crawl").distinct().orderBy(F.desc("crawl")).limit(2)
    ranked = top2.withColumn("r", F.row_number().over(Window.orderBy(F.desc("crawl"))))
    picked = dated.join(F.broadcast(ranked), "crawl").drop("crawl")
    latest = latest_per_key(picked.withColumn("_k", F.concat_ws("|", F.col("r").cast("string"), "app_id")),
                            key="_k")
    cols = [c for c in feed.columns if c not in ("app_id", "exported_at")]
    new = latest.where("r = 1").select("app_id", *[F.col(c).alias("n_" + c) for c in cols])
    old = latest.where("r = 2").select("app_id", *[F.col(c).alias("o_" + c) for c in cols])
    j = new.withColumn("_in_new", F.lit(True)).join(old.withColumn("_in_old", F.lit(True)), "app_id", "full")
    diffs = F.array_sort(F.filter(F.array(*[
        F.when(~F.col("n_" + c).eqNullSafe(F.col("o_" + c)), F.lit(c)) for c in cols]), lambda x: x.isNotNull()))
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(F.size(diffs) > 0, F.lit("changed")).otherwise(F.lit("same")))
    return j.select("app_id", change.alias("change"),
                    F.when(change == "changed", diffs).otherwise(F.array().cast("array<string>"))
                    .alias("changed_columns"))
