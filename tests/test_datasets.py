"""Datasets and reports built on a crawl, against plain versions on small rows made up for the tests."""

import datetime as dt
import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from crawlsift.operators.pages import catalog_sizes, result_links
from crawlsift.operators.traversal import follow_chains
from crawlsift.plans.analytics import language_shares, price_runs
from crawlsift.plans.crawl import CrawlRun
from crawlsift.plans.release import release_tables
from crawlsift.site import DEFAULT_SITE as SITE
from crawlsift.sources.tables import CAPTURES_SCHEMA, GAMES_SCHEMA, REVIEWS_SCHEMA
from test_replay import COMMUNITY, build, review_page

T0 = dt.datetime(2026, 11, 2)


def test_marks_are_carried_along_chains(spark):
    rng = random.Random(6)
    n = 60
    successor = {i: rng.randrange(n) for i in range(n) if rng.random() < 0.9}
    marked = {i: rng.random() < 0.1 for i in range(n)}
    seeds = {start: f"app{start:02}" for start in rng.sample(range(n), 6)}
    want = {}
    for at, label in seeds.items():
        mark, depth, walked = marked[at], 0, set()
        while at is not None and at not in walked:
            walked.add(at)
            want[at] = min(want.get(at, (n, "", False)), (depth, label, mark))
            at, depth = successor.get(at), depth + 1
            mark = mark or marked.get(at, False)
    s = spark.createDataFrame([(str(k), "u", a, marked[k]) for k, a in seeds.items()], "key string, url string, label string, marked boolean")
    e = spark.createDataFrame([(str(k), str(v), "u", marked[v]) for k, v in successor.items()],
                              "key string, next_key string, next_url string, marked boolean")
    assert {int(r.key): (r.depth, r.label, r.marked) for r in follow_chains(s, e).collect()} == want


def test_repaired_redirects_mark_reviews_from_there_on(spark):
    jobs, captures = build(spark)
    page2, moved = f"{COMMUNITY}/app/10/homecontent/?p=2", f"{COMMUNITY}/app/510/reviews/?filterLanguage=all&l=english"
    page3 = f"{COMMUNITY}/app/510/homecontent/?p=3"
    later = T0 + dt.timedelta(days=1)
    extra = [(900, page2, 302, f"{COMMUNITY}/app/510/", None, later, "reviews", "10"),
             (901, moved, 200, None, review_page(["Not Recommended"], f"{COMMUNITY}/app/510/homecontent/", [("p", "3")]), T0, "reviews", "510"),
             (902, page3, 200, None, review_page(["Recommended"]), T0, "reviews", "510")]
    changed = captures.unionByName(spark.createDataFrame(extra, CAPTURES_SCHEMA))
    run = CrawlRun(jobs, changed, 101, repair_redirects=True)
    got = sorted((r.app_id, r.title, r.repaired) for r in run.marked_reviews.collect())
    assert got == [("10", "Not Recommended", False), ("10", "Not Recommended", True), ("10", "Recommended", False),
                   ("10", "Recommended", True), ("11", "Recommended", False)]
    # rules that keep crawlers off the repaired address end the chain there
    robots = [(903, f"{COMMUNITY}/robots.txt", 200, None, "User-agent: *\nDisallow: /app/510/reviews/", T0, "robots", None)]
    barred = CrawlRun(jobs, changed.unionByName(spark.createDataFrame(robots, CAPTURES_SCHEMA)), 101, repair_redirects=True)
    assert sorted(r.app_id for r in barred.marked_reviews.collect()) == ["10", "10", "11"]


def test_jobs_walked_together_equal_single_ones(spark):
    jobs, captures = build(spark)
    jobs = jobs.unionByName(jobs.select(F.lit(102).cast("long").alias("job_id"), F.lit(-1).cast("long").alias("total_count"), "per_page",
                                        "filter_language", "created_at"))
    jobs = jobs.unionByName(jobs.where("job_id = 101").withColumn("job_id", F.lit(103).cast("long")).withColumn("filter_language", F.lit("german")))
    every = CrawlRun(jobs, captures, None)
    assert sorted((r.job_id, r.app_id, r.url) for r in every.seeds.collect()) == [
        (job, app, SITE.review_url_format % (app, "1_2", language)) for job, language in ((101, "all"), (103, "german")) for app in ("10", "11")]
    taken = CrawlRun(jobs, captures, 101)
    taken.take_job(every)
    alone = CrawlRun(jobs, captures, 101)
    assert sorted(map(tuple, taken.reviews.collect()), key=str) == sorted(map(tuple, alone.reviews.collect()), key=str)
    assert sorted(map(tuple, taken.rejects.collect()), key=str) == sorted(map(tuple, alone.rejects.collect()), key=str)


def test_review_chains_of_all_jobs_are_walked_at_once(spark, monkeypatch):
    jobs, captures = build(spark)
    jobs = jobs.unionByName(jobs.where("job_id = 101").withColumn("job_id", F.lit(103).cast("long")))
    every = CrawlRun(jobs, captures, None)
    rows = every.chains.drop("job_id").collect()
    # no job walks its chains again
    monkeypatch.setattr("crawlsift.plans.crawl.follow_chains", None)
    for job in (101, 103):
        taken = CrawlRun(jobs, captures, job)
        taken.take_job(every)
        assert 0 < taken.chains.count() == len(rows) / 2
        assert sorted(map(tuple, taken.chains.drop("job_id").collect()), key=str) == sorted(map(tuple, set(rows)), key=str)


def test_envelopes_may_repeat_keys(spark):
    bodies = ['{"total_count": 1, "total_count": 7, "results_html": "<a href=\\"/x\\">x</a>"}', '{"x": 1, "x": 2', '[1]', '{"total_count": 3}']
    rows = [(i, "https://s.test/", 200, None, b, T0, "search", None) for i, b in enumerate(bodies)]
    captures = spark.createDataFrame(rows, CAPTURES_SCHEMA)
    got = {r.capture_id: (r.bad_json, r.total_count) for r in catalog_sizes(captures).collect()}
    assert got == {0: (False, 7), 1: (True, None), 2: (True, None), 3: (False, 3)}
    assert [r.href for r in result_links(captures).collect()] == ["/x"]


def test_price_runs_equal_a_walk(spark):
    rng = random.Random(8)
    rows = [(str(rng.randrange(5)), rng.choice([0, 499, 999, None]), T0 + dt.timedelta(days=rng.randrange(30))) for _ in range(300)]
    lowest = defaultdict(dict)
    for app, price, at in rows:
        if price is not None:
            lowest[app][at] = min(price, lowest[app].get(at, price))
    want = []
    for app, prices in lowest.items():
        runs = []
        for at in sorted(prices):
            if runs and runs[-1][1] == prices[at]:
                runs[-1] = (*runs[-1][:3], at, runs[-1][4] + 1)
            else:
                runs.append((app, prices[at], at, at, 1))
        want += runs
    df = spark.createDataFrame(rows + rows[:50], "app_id string, price_cents long, seen_at timestamp")
    assert sorted(map(tuple, price_runs(df).collect())) == sorted(want)


def test_language_shares_count_pages_once(spark):
    host = "c.test"
    asked = ["https://C.test/a?filterLanguage=german&x=1", "https://c.test/a?x=1&filterLanguage=german#top", "https://other.test/a?filterLanguage=all"]
    got = ["https://c.test/a?x=1&filterLanguage=german", "https://c.test/b", "https://c.test/b?", "https://c.test/c?filterLanguage=&filterLanguage=all"]
    frames = (spark.createDataFrame([(u,) for u in urls], "url string") for urls in (asked, got))
    rows = {r.language: (r.requested, r.fetched, round(r.share, 3)) for r in language_shares(*frames, host).collect()}
    assert rows == {"german": (1, 1, 0.333), None: (0, 1, 0.333), "all": (0, 1, 0.333)}


def test_release_keeps_or_rejects_every_review(spark):
    games = spark.createDataFrame([("1", None, "A", None, None, "2020", "Free", None, None, None, ["x", " x"])] * 2, GAMES_SCHEMA)
    helpful = "<div>1,204 people found this review helpful<br>1 person found this review funny</div>"
    rows = [("1", helpful, "Recommended", "1,000.5 hrs", None, "u", "12 products in account", " 7 "),
            ("1", "No one", "Not Recommended", None, None, None, None, "8"), ("1", None, "Recommended", None, None, None, None, " "),
            ("1", None, "recommended", None, None, None, None, "8"), ("2", None, "Recommended", None, None, None, None, "9")]
    tables = release_tables(spark.createDataFrame(rows + rows[:1], REVIEWS_SCHEMA), games)
    kept = sorted(map(tuple, tables["recommendations"].collect()))
    assert kept == [("1", "7", True, 1000.5, 1204, 1)] * 2 + [("1", "8", False, None, 0, 0)]
    assert sorted(r.reason for r in tables["rejected_reviews"].collect()) == ["no_user", "no_vote", "unknown_game"]
    assert [(r.app_id, r.release_year, r.price_cents, r.tags) for r in tables["games"].collect()] == [("1", 2020, 0, ["x"])]
    assert sorted((r.user_id, r.reviews) for r in tables["users"].collect()) == [("7", 2), ("8", 1)]


def votes_of(spark):
    rng = random.Random(9)
    rows = {(f"r{u}", str(a)): (1, int(rng.random() < 0.8), int(rng.random() < 0.3), 5.0)
            for u in range(40) for a in rng.sample(range(25), rng.randint(1, 12))}
    return rows, spark.createDataFrame([(*k, *v) for k, v in rows.items()],
                                       "miniprofile string, app_id string, cards long, positive long, negative long, max_hours double")
