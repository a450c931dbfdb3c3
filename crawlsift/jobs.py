"""Runnable jobs: each takes a session and a folder of crawl tables and returns a DataFrame.

These are the entry points a scheduler calls; they read the tables under
their declared schemas, wire the operators together and, where the job's
purpose is to write, add to lasting feeds and return what was added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsift.functions import urls as U
from crawlsift.functions.html import Field
from crawlsift.operators import matching as M
from crawlsift.operators import pages as P
from crawlsift.operators import requests as R
from crawlsift.operators.extract import extract_fields, extract_records
from crawlsift.operators.filters import apply_robots, domain_allowed, filter_allowed_domains, origin_rules, robots_rules
from crawlsift.operators.text import TextSpec, collapse_space, html_texts, strip_space
from crawlsift.plans.crawl import CrawlRun
from crawlsift.session import output_folder, run_folder
from crawlsift.site import DEFAULT_SITE
from crawlsift.sources import feed as FD
from crawlsift.sources.tables import GAMES_SCHEMA, Tables, read_table

DEFAULT_JOB = 101
SITE = DEFAULT_SITE


# Replays of a crawl job already computed in this application, shared by every report on the same files.
# Their tables are checkpointed in the shared checkpoint folder, so reuse reads files, not memory.
_RUNS: dict[tuple, CrawlRun] = {}


def _version(spark: SparkSession, path: str) -> tuple:
    """Changes whenever a file of the table is added, removed or rewritten; lists the files only."""
    files = spark.read.format("binaryFile").load(path)
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first())


def _run(spark: SparkSession, tables_dir: str, job_id: int | None = DEFAULT_JOB, with_reviews: bool = True,
         repair_redirects: bool = False) -> CrawlRun:
    t = Tables(spark, tables_dir)
    app = (spark.sparkContext.applicationId, _version(spark, t.path("crawl_jobs")), _version(spark, t.path("captures")))
    key = (app, tables_dir, job_id, with_reviews, repair_redirects)
    run = _RUNS.get(key)
    if run is None:
        run = _RUNS[key] = CrawlRun(t.crawl_jobs, t.captures, job_id, SITE, with_reviews=with_reviews,
                                    repair_redirects=repair_redirects)
        for other_key, other in _RUNS.items():
            if other is not run and other_key[:2] == key[:2]:
                run.share_pages(other)
        every = _RUNS.get((*key[:2], None, with_reviews, repair_redirects))
        if every and "store" in every.__dict__:
            run.take_job(every)
        other = _RUNS.get((*key[:2], job_id, not with_reviews, repair_redirects))
        if other and "store" in other.__dict__ and "store" not in run.__dict__:
            run.share_catalogue(other)
    return run


def crawled_games(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    """The job's games, for reports; nothing is written."""
    return _run(spark, tables_dir, job_id, with_reviews=False).games


def crawled_reviews(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    """The job's reviews, for reports; nothing is written."""
    return _run(spark, tables_dir, job_id).reviews


def lasting_feeds(spark: SparkSession) -> FD.Feeds:
    """The feeds that jobs add to; they keep their place from run to run."""
    return FD.Feeds(spark, output_folder(spark, "feeds"))


def forget_runs() -> None:
    """Drop the shared replays, so the next job recomputes its crawl from the tables."""
    _RUNS.clear()


# -- scans and page readers ----------------------------------------------------
def capture_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored capture under the declared schema, unchanged."""
    return Tables(spark, tables_dir).captures


def extract_page_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, first link and all links of every page of the pages table."""
    pages = read_table(spark, Tables(spark, tables_dir).path("pages"),
                       "page_id bigint, url string, html string")
    fields = {"title": Field("title", "text"), "first_href": Field("a[href]", "attr", "href"),
              "hrefs": Field("a", "attrs", "href")}
    return extract_fields(pages, "html", fields, keep=["page_id"])


def extract_page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per anchor of every page: page_id, pos, href, text."""
    pages = read_table(spark, Tables(spark, tables_dir).path("pages"),
                       "page_id bigint, url string, html string")
    fields = {"href": Field("*", "attr", "href"), "text": Field("*", "text")}
    return extract_records(pages, "html", "a", fields, keep=["page_id"])


def search_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.search_tokens(Tables(spark, tables_dir).captures, SITE)


def catalog_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.catalog_sizes(Tables(spark, tables_dir).captures)


def result_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.result_links(Tables(spark, tables_dir).captures)


def app_id_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.app_id_gate(Tables(spark, tables_dir).captures, SITE)


def game_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.game_records(Tables(spark, tables_dir).captures, SITE)


def review_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = P.parse_review_pages(Tables(spark, tables_dir).captures, SITE)
    return P.review_records(parsed).select(
        "capture_id", F.col("card_index").cast("int"), "app_id", *list(SITE.card_fields))


def pagination_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.pagination_forms(P.parse_review_pages(Tables(spark, tables_dir).captures, SITE, cards=False))


# -- URLs and requests -------------------------------------------------------
def crawl_job_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.crawl_job_parameters(Tables(spark, tables_dir).crawl_jobs, SITE)


def url_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.url_components(Tables(spark, tables_dir).request_log)


def catalog_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing, count and search requests of every crawl job."""
    t = Tables(spark, tables_dir)
    caps = t.captures
    sizes = P.catalog_sizes(caps).join(
        caps.select("capture_id", "fetched_at").dropDuplicates(["capture_id"]), "capture_id")
    sizes = (sizes.withColumn("url_key", U.url_key(F.col("url")))
             .groupBy("url_key")
             .agg(F.max_by("total_count", F.struct("fetched_at", "capture_id")).alias("total_count")))
    return R.catalog_requests(t.crawl_jobs, P.current_token(caps, SITE), sizes, SITE)


def store_request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    caps = Tables(spark, tables_dir).captures
    snr = P.current_token(caps, SITE).select("snr").scalar()
    return R.store_request_urls(P.result_links(caps), snr, SITE)


def first_review_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First review request of every game that each job's own search pages lead to."""
    return _run(spark, tables_dir, None).seeds.select("job_id", "app_id", "url")


def next_review_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    forms = P.pagination_forms(P.parse_review_pages(Tables(spark, tables_dir).captures, SITE, cards=False))
    return R.next_review_requests(forms)


def allowed_domain_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = Tables(spark, tables_dir).request_log
    kept = filter_allowed_domains(log, SITE.reviews_domains)
    return kept.select("request_id", "job_id", "kind", "url", "dont_filter")


def robots_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return robots_rules(Tables(spark, tables_dir).captures)


def robots_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    asked = t.request_log.select("request_id", "url").where(U.is_absolute_http(F.col("url")))
    return apply_robots(asked, origin_rules(t.captures, SITE.user_agent))


def match_requests_to_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return M.match_requests_to_captures(t.request_log, t.captures)


def request_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = M.request_dedupe(Tables(spark, tables_dir).request_log)
    return kept.select("request_id", "job_id", "url", "url_key")


def request_dedupe_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """request_dedupe with seen = every capture URL: only requests still to fetch."""
    t = Tables(spark, tables_dir)
    seen = t.captures.select(U.url_key(F.col("url")).alias("url_key"))
    return M.request_dedupe(t.request_log, seen).select("request_id", "job_id", "url", "url_key")


def latest_capture_per_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = M.latest_capture_per_url(Tables(spark, tables_dir).captures)
    return latest.select("url_key", "capture_id", "url", "status", "fetched_at", "fetches")


def redirect_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    red = M.redirect_resolution(Tables(spark, tables_dir).captures, SITE)
    return red.select("url_key", "final_url", "hops", "final_status", "outcome")


def moved_app_redirect_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.moved_app_redirect_repair(Tables(spark, tables_dir).captures, SITE)


def fetch_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetches, distinct URLs and refetched URLs per host, page kind and status."""
    meta = M.capture_meta(Tables(spark, tables_dir).captures).withColumn("host", U.url_host(F.col("url")))
    per_url = meta.groupBy("host", "kind", "status", "url_key").agg(
        F.count_distinct("capture_id").alias("n"))
    return per_url.groupBy("host", "kind", "status").agg(
        F.sum("n").cast("bigint").alias("fetches"), F.count("*").cast("bigint").alias("urls"),
        F.sum((F.col("n") > 1).cast("bigint")).alias("refetched_urls"))


def duplicate_game_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games whose passing store pages were fetched under more than one canonical URL."""
    gate = P.app_id_gate(Tables(spark, tables_dir).captures, SITE).where("passed")
    pairs = gate.select("app_id", U.url_key(F.col("url")).alias("url_key")).distinct()
    per_app = pairs.groupBy("app_id").agg(F.count("*").alias("url_keys"),
                                          F.array_sort(F.collect_list("url_key")).alias("urls"))
    return per_app.where(F.col("url_keys") > 1)


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one outcome per logged request: fetched or the first reason it was not."""
    t = Tables(spark, tables_dir)
    log, caps = t.request_log, t.captures
    ans = M.answers(caps)
    red = M.redirect_resolution(caps, SITE, answer_table=ans)
    kept = M.request_dedupe(log).select("request_id", F.lit(True).alias("kept"))
    r = (apply_robots(log, origin_rules(caps, SITE.user_agent)).withColumn("url_key", U.url_key(F.col("url")))
         .join(kept, "request_id", "left")
         .join(ans.select("url_key", F.col("status").alias("own_status")), "url_key", "left")
         .join(red.select("url_key", "final_key", "outcome"), "url_key", "left"))
    r = r.join(ans.select(F.col("url_key").alias("final_key"), F.col("status").alias("final_status")),
               "final_key", "left")
    bypass = F.coalesce(F.col("dont_filter"), F.lit(False))
    status = F.when(F.col("outcome").isNull(), F.col("own_status")).otherwise(F.col("final_status"))
    outcome = (
        F.when(~U.is_absolute_http(F.col("url")), F.lit("bad_url"))
        .when(~bypass & ~domain_allowed(F.col("url"), SITE.reviews_domains), F.lit("offsite"))
        .when(~F.coalesce(F.col("allowed"), F.lit(True)), F.lit("robots"))
        .when(~bypass & F.col("kept").isNull(), F.lit("duplicate"))
        .when(F.col("own_status").isNull(), F.lit("not_captured"))
        .when(F.col("outcome").isin("loop", "redirect_limit"), F.lit("redirect_limit"))
        .when(~F.coalesce(status.between(200, 299), F.lit(False)), F.lit("http_status"))
        .otherwise(F.lit("fetched"))
    )
    return r.select("request_id", "job_id", "kind", outcome.alias("outcome"))


# -- one crawl job -----------------------------------------------------------------
def review_page_traversal(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    """Every reached and served review page of the job: url, app_id (of the chain), depth."""
    chains = _run(spark, tables_dir, job_id).chains
    return chains.where(F.col("reason").isNull()).select("url", "app_id", "depth")


def orphan_review_pages(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    """Fetched review pages that no review chain of the job reaches."""
    run = _run(spark, tables_dir, job_id)
    reached = run.chains.where(F.col("reason").isNull())
    keys = reached.select(F.col("key").alias("url_key")).unionByName(
        reached.join(run.answers.select("capture_id", F.col("url_key").alias("k")), "capture_id")
        .select(F.col("k").alias("url_key"))).distinct()
    pages = P.ok_pages(run.captures, "reviews").select(
        "capture_id", "app_id", "fetched_at", U.url_key(F.col("url")).alias("url_key"))
    per_key = pages.groupBy("url_key").agg(
        F.max_by(F.struct("app_id"), F.struct("fetched_at", "capture_id"))["app_id"].alias("app_id"),
        F.count_distinct("capture_id").alias("captures"))
    return per_key.join(keys, "url_key", "left_anti")


def review_chain_summary(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    """Pages, deepest page, review cards and end reason of each seeded chain."""
    run = _run(spark, tables_dir, job_id)
    cards = P.review_records(run.review_pages).groupBy("capture_id").agg(F.count("*").alias("n"))
    per_app = (run.review_page_rows.join(cards, "capture_id", "left")
               .groupBy("app_id").agg(F.sum(F.coalesce("n", F.lit(0))).cast("bigint").alias("cards")))
    ends = run.chain_ends.join(per_app, "app_id", "left")
    return ends.select("app_id", "pages", "max_depth", F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
                       "end_reason")


def games_dataset(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    """Add the job's games (store host only) and rejects to the dataset's feeds; returns the games added."""
    run = _run(spark, tables_dir, job_id, with_reviews=False)
    run.log_report()
    return lasting_feeds(spark).commit({"games_dataset": run.games, "games_dataset_rejects": run.rejects})["games_dataset"]


def reviews_dataset(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB,
                    repair_redirects: bool = False) -> DataFrame:
    """Add the job's reviews and rejects to the dataset's feeds; returns the reviews added."""
    run = _run(spark, tables_dir, job_id, repair_redirects=repair_redirects)
    run.review_pages  # cards and forms in one pass
    run.log_report()
    return lasting_feeds(spark).commit({"reviews_dataset": run.reviews, "reviews_dataset_rejects": run.rejects})["reviews_dataset"]


def reviews_dataset_repaired(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    """The reviews dataset with redirects to moved games repaired, to compare with the default crawl.

    ``repaired`` marks the reviews whose chain of pages came through such a redirect.
    """
    run = _run(spark, tables_dir, job_id, repair_redirects=True)
    run.review_pages  # cards and forms in one pass
    run.log_report()
    feeds = {"reviews_dataset_repaired": run.marked_reviews, "reviews_dataset_repaired_rejects": run.rejects}
    return lasting_feeds(spark).commit(feeds)["reviews_dataset_repaired"]


def _crawl_to_feeds(spark: SparkSession, tables_dir: str, job_id: int) -> list[DataFrame]:
    """Add one job's games, reviews and rejects to the crawl's feeds in one commit.

    Returns job_id, dataset, rows and apps of what was added, one row for each dataset.
    """
    reviews = _run(spark, tables_dir, job_id)
    reviews.store, reviews.review_pages
    games = _run(spark, tables_dir, job_id, with_reviews=False)
    rejects = games.rejects.withColumn("dataset", F.lit("games")).unionByName(
        reviews.rejects.withColumn("dataset", F.lit("reviews")))
    added = lasting_feeds(spark).commit({"games": games.games, "reviews": reviews.reviews, "rejects": rejects})
    return [added[d].agg(F.count("*").alias("rows"), F.count_distinct("app_id").alias("apps")).select(
        F.lit(job_id).cast("long").alias("job_id"), F.lit(d).alias("dataset"), "rows", "apps") for d in ("games", "reviews")]


def crawl_both_datasets(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    """Discover the catalogue once and add games and reviews to the crawl's feeds; one row per dataset with its size."""
    games, reviews = _crawl_to_feeds(spark, tables_dir, job_id)
    return games.unionByName(reviews).select("dataset", "rows")


def crawl_jobs_to_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every crawl job, oldest first, into one lasting games feed and one lasting reviews feed.

    A job's rows appear in both feeds at once, or not at all if it is stopped. Jobs are a handful of
    operator requests. Returns what each added: job_id, dataset, rows_added and apps (distinct app ids).
    """
    order = Tables(spark, tables_dir).crawl_jobs.orderBy("created_at", "job_id").select("job_id").collect()
    # all jobs are walked at once
    reviews = _run(spark, tables_dir, None)
    reviews.review_pages, reviews.chains, reviews.envelopes
    games = _run(spark, tables_dir, None, with_reviews=False)
    games.store, games.envelopes
    added = [part for job in order for part in _crawl_to_feeds(spark, tables_dir, job.job_id)]
    if not added:
        return spark.createDataFrame([], "job_id long, dataset string, rows_added long, apps long")
    return reduce(DataFrame.unionByName, added).withColumnRenamed("rows", "rows_added")


def crawl_report(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    return _run(spark, tables_dir, job_id).report()


def crawl_rejects(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    return _run(spark, tables_dir, job_id).rejects


def crawl_frontier_round(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    """The job's requests still to fetch: derived from its pages, allowed, never captured."""
    run = _run(spark, tables_dir, job_id)
    cols = ["job_id", "kind", "url", "snr", "app_id"]
    reached = run.review_page_rows.select("capture_id", "app_id")
    nexts = (run.next_pages.join(reached.withColumnRenamed("capture_id", "from_capture"), "from_capture")
             .select(F.lit(job_id).cast("bigint").alias("job_id"), F.lit("reviews").alias("kind"),
                     F.col("next_url").alias("url"), F.lit(None).cast("string").alias("snr"), "app_id"))
    cands = (run.catalog.select(*cols).unionByName(run.store.select(*cols))
             .unionByName(run.seeds.select(*cols)).unionByName(nexts))
    cands = cands.where(F.col("url").isNotNull() & domain_allowed(F.col("url"), SITE.reviews_domains))
    cands = cands.withColumn("url_key", U.url_key(F.col("url")))
    cands = apply_robots(cands, run.robots).where("allowed").drop("allowed")
    seen = run.captures.select(U.url_key(F.col("url")).alias("url_key")).distinct()
    fresh = cands.join(seen, "url_key", "left_anti")
    first = F.min_by(F.struct(*cols), F.struct("kind", "url"))
    frontier = fresh.groupBy("url_key").agg(first.alias("r")).select("r.*")
    # a job has one frontier: running the round again replaces it
    return lasting_feeds(spark).commit({"frontier": frontier}, key=f"job {job_id}")["frontier"]


# -- ingest and feeds ---------------------------------------------------------------
def capture_ingest_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split captures into a clean table and a quarantine of bad rows with reasons.

    One copy of each group of identical rows is checked; the other copies are
    quarantined as duplicates. Copies are counted per input partition first,
    so a group holding a large share of all rows is reduced where it is read
    and its duplicate rows are written by the tasks that read them.
    """
    caps = Tables(spark, tables_dir).captures
    tagged = caps.withColumn("_h", F.xxhash64(*caps.columns)).withColumn("_p", F.spark_partition_id())
    one_copy = tagged.dropDuplicates(["capture_id", "_h"])
    kinds = ["landing", "count", "search", "store", "reviews", "robots"]
    reason = (
        F.when(~U.is_absolute_http(F.col("url")), F.lit("bad_url"))
        .when(~F.coalesce(F.col("status").between(100, 599), F.lit(False)), F.lit("bad_status"))
        .when(F.col("status").between(300, 399)
              & (F.col("location").isNull() | (F.col("location") == "")), F.lit("missing_location"))
        .when(F.col("status").between(200, 299) & F.col("body").isNull(), F.lit("missing_body"))
        .when(~F.coalesce(F.col("kind").isin(*kinds), F.lit(False)), F.lit("unknown_kind"))
    )
    out = run_folder(spark, "capture_ingest")
    checked = one_copy.withColumn("reason", reason)
    checked.write.partitionBy("reason").parquet(f"{out}/checked")
    stored = spark.read.parquet(f"{out}/checked")
    stored.where(F.col("reason").isNull()).drop("reason", "_h", "_p").write.parquet(f"{out}/clean")
    # every copy beyond the kept one is a duplicate, emitted from the partition it was read in
    per_part = tagged.groupBy("capture_id", "_h", "_p").agg(F.count("*").alias("c"), F.first("url").alias("url"))
    kept = stored.select("capture_id", "_h", F.col("_p").alias("_kept_p"))
    extra = per_part.join(kept, ["capture_id", "_h"]).select(
        "capture_id", "url", (F.col("c") - (F.col("_p") == F.col("_kept_p")).cast("long")).alias("extra"))
    dups = extra.where(F.col("extra") > 0).select(
        "capture_id", "url", F.explode(F.sequence(F.lit(1).cast("long"), F.col("extra"))).alias("_i"))
    bad = stored.where(F.col("reason").isNotNull()).select("capture_id", "url", "reason").unionByName(
        dups.select("capture_id", "url", F.lit("duplicate").alias("reason")))
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def jsonl_feed_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the game records twice into one JSON Lines folder and read it back."""
    games = P.game_records(Tables(spark, tables_dir).captures, SITE).drop("capture_id")
    out = run_folder(spark, "jsonl_feed_append")
    FD.write_feed(games, out)
    FD.write_feed(games, out)
    return FD.read_feed(spark, out, GAMES_SCHEMA)


def games_feed_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.latest_per_key(Tables(spark, tables_dir).games_feed)


def games_feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games added, removed, changed or the same between the two latest crawls of the feed."""
    return FD.feed_changes(Tables(spark, tables_dir).games_feed)


def games_feed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the game records of every 2xx store capture into the games feed."""
    t = Tables(spark, tables_dir)
    parsed = P.parse_store_pages(t.captures, SITE).where("passed")
    new_rows = parsed.select(*GAMES_SCHEMA.fieldNames(), F.col("fetched_at").alias("exported_at"))
    merged = FD.games_feed_upsert(t.games_feed, new_rows)
    return lasting_feeds(spark).commit({"games_feed": merged}, key="current")["games_feed"]


def review_text_clean(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    """Plain text and posted-date label of every review of the job."""
    reviews = crawled_reviews(spark, tables_dir, job_id)
    texts = html_texts(reviews, {
        "posted": TextSpec("content", select=".date_posted"),
        "text": TextSpec("content", skip=".date_posted", br=" "),
    }, keep=["app_id"])
    return texts.select("app_id", strip_space("posted").alias("posted"),
                        F.when(F.col("text").isNotNull(), F.coalesce(collapse_space("text"), F.lit("")))
                        .alias("text"))


def developer_publisher_names(spark: SparkSession, tables_dir: str, job_id: int = DEFAULT_JOB) -> DataFrame:
    games = crawled_games(spark, tables_dir, job_id)
    texts = html_texts(games, {"developer_name": TextSpec("developer"),
                               "publisher_name": TextSpec("publisher")}, keep=["app_id"])
    return texts.select("app_id", collapse_space("developer_name").alias("developer_name"),
                        collapse_space("publisher_name").alias("publisher_name"))
