"""Streams fed in two parts with a restart in between give the batch result once."""

import os
import tempfile

from pyspark.sql import functions as F

from crawlsift.functions.urls import url_key
from crawlsift.operators import pages as P
from crawlsift.sources.tables import Tables
from crawlsift.streaming import jobs as streams


def split_source(spark, table, folder):
    """Copy a table into a new source folder as two files, returning the folder and the second part."""
    src = tempfile.mkdtemp(prefix="stream-src-")
    df = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    first = df.where(F.xxhash64(*df.columns) % 3 != 0)
    second = df.where(F.xxhash64(*df.columns) % 3 == 0)
    first.coalesce(1).write.parquet(os.path.join(src, "part=1"))
    return src, second


def test_game_stream_restart_with_new_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    src, second = split_source(spark, "captures", folder)
    out = tempfile.mkdtemp(prefix="stream-out-")
    before = streams.stream_game_records(spark, src, out).count()
    second.coalesce(1).write.parquet(os.path.join(src, "part=2"))
    after = streams.stream_game_records(spark, src, out)
    gate = P.app_id_gate(Tables(spark, folder).captures).where("passed")
    expected = gate.select(url_key(F.col("url"))).distinct().count()
    assert before <= after.count() == expected
    assert after.select("url").count() == after.select(url_key(F.col("url"))).distinct().count()


def test_new_games_after_a_restart_equal_the_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    src, second = split_source(spark, "captures", folder)
    out = tempfile.mkdtemp(prefix="stream-out-")
    streams.stream_new_games(spark, src, out)
    second.coalesce(1).write.parquet(os.path.join(src, "part=2"))
    rows = {tuple(r) for r in streams.stream_new_games(spark, src, out).collect()}
    pages = P.parse_store_pages(Tables(spark, folder).captures, fields=[], dedupe=False).where("passed")
    first, urls = {}, {}
    for r in pages.select("app_id", "fetched_at", "capture_id", "url", url_key(F.col("url")).alias("k")).collect():
        found = (r.fetched_at, r.capture_id, r.url)
        first[r.app_id] = min(first.get(r.app_id, found), found)
        urls.setdefault(r.app_id, set()).add(r.k)
    assert rows == {(a, f[0], f[2], len(urls[a])) for a, f in first.items()}


def test_request_stream_restart_with_new_files(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    src, second = split_source(spark, "request_log", folder)
    out = tempfile.mkdtemp(prefix="stream-out-")
    streams.stream_request_dedupe(spark, src, out)
    second.coalesce(1).write.parquet(os.path.join(src, "part=2"))
    rows = streams.stream_request_dedupe(spark, src, out)
    plain = rows.where("not dont_filter")
    assert plain.count() == plain.select("job_id", "url_key").distinct().count()
    log = Tables(spark, folder).request_log.where("url is not null")
    keys = log.where("not dont_filter").select("job_id", url_key(F.col("url")).alias("k")).distinct().count()
    assert plain.count() == keys
    assert rows.where("dont_filter").count() == log.where("dont_filter").count()
