"""Whole-job invariants over the small and the deliberately odd table folders."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crawlsift import jobs
from crawlsift.operators import pages as P
from crawlsift.plans.crawl import CrawlRun
from crawlsift.sources.tables import Tables
from crawlsift.streaming import jobs as streams


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_every_request_gets_one_outcome(spark, folder):
    log = Tables(spark, folder).request_log
    out = jobs.request_outcomes(spark, folder)
    assert out.count() == log.count()
    assert out.select("request_id").distinct().count() == log.count()
    allowed = {"bad_url", "offsite", "robots", "duplicate", "not_captured", "redirect_limit",
               "http_status", "fetched"}
    assert {r.outcome for r in out.select("outcome").distinct().collect()} <= allowed


def test_games_are_reached_store_pages_passing_the_gate(spark, folder):
    t = Tables(spark, folder)
    run = CrawlRun(t.crawl_jobs, t.captures, 101, with_reviews=False)
    games = run.games
    gate = P.app_id_gate(t.captures)
    # every game row comes from a passing store page and never from a rejected request
    assert games.where(F.col("app_id").isNull() | (F.col("app_id") == "")).count() == 0
    assert games.join(gate.where("passed").select("app_id").distinct(), "app_id", "left_anti").count() == 0
    served = run.store.where(F.col("reason").isNull() & F.col("passed")).select("served_key").distinct()
    assert games.count() == served.count()


def test_both_datasets_match_single_runs(spark, folder):
    both = {r.dataset: r.rows for r in jobs.crawl_both_datasets(spark, folder).collect()}
    assert both["games"] == jobs.games_dataset(spark, folder).count()
    assert both["reviews"] == jobs.reviews_dataset(spark, folder).count()


def test_reached_review_pages_are_unique_and_labelled(spark, folder):
    pages = jobs.review_page_traversal(spark, folder)
    assert pages.count() == pages.select("url").distinct().count()
    assert pages.where("depth < 0 or app_id is null").count() == 0


def test_report_counts_match_rejects(spark, folder):
    rejects = jobs.crawl_rejects(spark, folder)
    report = jobs.crawl_report(spark, folder)
    by_reason = {(r.kind, r.reason): r["count"] for r in rejects.groupBy("kind", "reason").count().collect()}
    for r in report.where("outcome not in ('parsed', 'chain_end')").collect():
        assert by_reason[(r.kind, r.outcome)] == r.n


def test_feed_round_trip_appends(spark, folder):
    written = jobs.jsonl_feed_append(spark, folder)
    games = P.game_records(Tables(spark, folder).captures).drop("capture_id")
    assert written.count() == 2 * games.count()
    assert written.exceptAll(games.unionAll(games)).count() == 0


def test_stream_equals_batch_and_restart_adds_nothing(spark, folder):
    caps = os.path.join(folder, "captures.parquet")
    out = tempfile.mkdtemp(prefix="stream-test-")
    first = streams.stream_game_records(spark, caps, out).count()
    again = streams.stream_game_records(spark, caps, out).count()
    assert first == again
    from crawlsift.functions.urls import url_key

    gate = P.app_id_gate(Tables(spark, folder).captures).where("passed")
    assert first == gate.select(url_key(F.col("url"))).distinct().count()
    counts = streams.stream_fetch_status_counts(spark, caps, tempfile.mkdtemp(prefix="stream-test-"))
    batch = Tables(spark, folder).captures.select("capture_id").distinct().count()
    assert counts.agg(F.sum("fetches")).collect()[0][0] == batch


def test_stream_review_records_once_per_url(spark, folder):
    caps = os.path.join(folder, "captures.parquet")
    rows = streams.stream_review_records(spark, caps, tempfile.mkdtemp(prefix="stream-test-"))
    assert rows.count() == rows.select("url", "card_index").distinct().count()


def test_ingest_splits_every_row(spark, folder):
    bad = jobs.capture_ingest_validation(spark, folder)
    caps = Tables(spark, folder).captures
    distinct_rows = caps.distinct().count()
    dups = bad.where("reason = 'duplicate'").count()
    assert dups == caps.count() - distinct_rows
    assert bad.where("reason <> 'duplicate'").count() <= distinct_rows


def test_watermarked_dedupe_runs(spark, folder):
    from crawlsift.sources.tables import CAPTURES_SCHEMA, read_table

    stream = read_table(spark, os.path.join(folder, "captures.parquet"), CAPTURES_SCHEMA, streaming=True)
    records = streams.review_record_stream(stream, dedupe_within="30 days")
    out = tempfile.mkdtemp(prefix="stream-test-")
    q = (records.writeStream.format("memory").queryName(f"wm_{os.path.basename(folder).replace('.', '_')}")
         .option("checkpointLocation", out).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table(f"wm_{os.path.basename(folder).replace('.', '_')}")
    exact = streams.stream_review_records(spark, os.path.join(folder, "captures.parquet"),
                                          tempfile.mkdtemp(prefix="stream-test-"))
    assert got.select("url").distinct().count() == exact.select("url").distinct().count()
