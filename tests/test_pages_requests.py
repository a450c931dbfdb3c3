"""Page readers and request planning on small built captures and jobs."""

import datetime as dt
import json

import pyarrow as pa

from crawlsift.functions.html import Field
from crawlsift.operators import pages as P
from crawlsift.operators import requests as R
from crawlsift.operators.extract import BATCH_BYTES, extract_fields
from crawlsift.operators.filters import robots_rules, robots_verdicts
from crawlsift.plans.crawl import CrawlRun
from crawlsift.site import DEFAULT_SITE
from crawlsift.sources.tables import CAPTURES_SCHEMA, CRAWL_JOBS_SCHEMA, read_captures

T0 = dt.datetime(2026, 11, 2)


def caps(spark, rows):
    """rows: (capture_id, url, status, body, kind, app_id); minutes after T0 follow capture_id."""
    full = [(cid, url, status, None, body, T0 + dt.timedelta(minutes=cid), kind, app)
            for cid, url, status, body, kind, app in rows]
    return spark.createDataFrame(full, CAPTURES_SCHEMA)


def test_search_token_latest_landing(spark):
    page = '<div id="hidden_searchform_elements"><input id="search_snr_value" value="1_{}"/></div>'
    c = caps(spark, [(1, "https://s/l", 200, page.format(1), "landing", None),
                     (2, "https://s/l", 200, page.format(2), "landing", None),
                     (2, "https://s/l", 200, page.format(2), "landing", None),
                     (3, "https://s/l", 200, "<p>none</p>", "store", None)])
    assert sorted(r.snr for r in P.search_tokens(c).collect()) == ["1_1", "1_2"]
    assert P.current_token(c).collect()[0].snr == "1_2"


def test_catalog_sizes_and_links(spark):
    env = json.dumps({"total_count": 250, "results_html":
                      '<a href="https://s.test/app/10/">Ring</a><a>none</a><a href="/app/11/">r</a>'})
    c = caps(spark, [(1, "https://s/c", 200, env, "search", None),
                     (2, "https://s/c2", 200, "{}", "count", None),
                     (3, "https://s/c3", 200, '{"total_count": 0}', "count", None),
                     (4, "https://s/c4", 200, "oops", "count", None),
                     (5, "https://s/c5", 200, '{"total_count": "250"}', "count", None)])
    sizes = {r.capture_id: (r.bad_json, r.total_count) for r in P.catalog_sizes(c).collect()}
    assert sizes == {1: (False, 250), 2: (False, None), 3: (False, None), 4: (True, None), 5: (False, None)}
    links = sorted((r.pos, r.href) for r in P.result_links(c).collect())
    assert links == [(0, "https://s.test/app/10/"), (1, None), (2, "/app/11/")]
    urls = R.store_request_urls(P.result_links(c), "1_2").collect()
    by_pos = {r.pos: r.url for r in urls}
    assert by_pos[0] == ("https://s.test/app/10/?cc=us&l=english&category1=998&ndl=1"
                         "&ignore_preferences=1&snr=1_2")
    assert by_pos[2] is None and 1 not in by_pos


def test_catalog_paging(spark):
    jobs = spark.createDataFrame([(1, 100, None, None, T0), (2, 101, 100, "", T0), (3, -5, 0, "x", T0),
                                  (4, None, 50, "english", T0), (5, 0, None, None, T0)], CRAWL_JOBS_SCHEMA)
    params = {r.job_id: r for r in R.crawl_job_parameters(jobs).collect()}
    assert [params[j].search_pages for j in (1, 2, 3)] == [1, 2, 0]
    assert params[4].needs_count and params[4].search_pages is None and params[5].needs_count
    assert params[1].language == "all" and params[2].language == "all" and params[3].language == "x"
    token = spark.createDataFrame([("1_2",)], "snr string")
    count_url = DEFAULT_SITE.search_url_format % (0, 1, "1_2")
    from crawlsift.functions.urls import url_key
    from pyspark.sql import functions as F

    sizes = spark.createDataFrame([(count_url, 120)], "u string, total_count long").select(
        url_key(F.col("u")).alias("url_key"), "total_count")
    reqs = R.catalog_requests(jobs, token, sizes).collect()
    searches = {}
    for r in reqs:
        if r.kind == "search":
            searches.setdefault(r.job_id, []).append(r.start)
    assert sorted(searches[2]) == [0, 100]
    assert sorted(searches[4]) == [0, 50, 100]
    assert 3 not in searches and sorted(searches[5]) == [0, 100]
    assert sum(1 for r in reqs if r.kind == "landing") == 5
    assert sorted(r.job_id for r in reqs if r.kind == "count") == [4, 5]


def test_first_review_requests(spark):
    jobs = spark.createDataFrame([(1, None, None, None, T0), (2, None, None, " English", T0)], CRAWL_JOBS_SCHEMA)
    apps = spark.createDataFrame([(1, "10"), (1, "10"), (1, "0"), (2, "0"), (2, "10"), (2, "20")], "job_id long, app_id string")
    token = spark.createDataFrame([("1_2",)], "snr string")
    got = sorted((r.job_id, r.app_id, r.url) for r in R.first_review_requests(apps, jobs, token).collect())
    root = "https://community.gamebazaar.test/app"
    assert got == [
        (1, "0", f"{root}/0/reviews/?snr=1_2&filterLanguage=all&l=english"),
        (1, "10", f"{root}/10/reviews/?snr=1_2&filterLanguage=all&l=english"),
        (2, "0", f"{root}/0/reviews/?snr=1_2&filterLanguage= English&l=english"),
        (2, "10", f"{root}/10/reviews/?snr=1_2&filterLanguage= English&l=english"),
        (2, "20", f"{root}/20/reviews/?snr=1_2&filterLanguage= English&l=english"),
    ]


ROBOTS = """# made up for the test
User-agent: *
Disallow: /app/*77/
Allow: /app/177/
Disallow: /search/results/?*snr=debug

User-agent: Other
User-agent: crawler-x
Disallow: /private
Allow: /private/ok$
"""


def test_robots_rules_and_verdicts(spark):
    c = caps(spark, [(1, "https://s.test/robots.txt", 200, ROBOTS, "robots", None)])
    rules = sorted((r.group_no, tuple(r.agents), r.line_no, r.directive, r.pattern)
                   for r in robots_rules(c).collect())
    assert rules[0] == (0, ("*",), 3, "disallow", "/app/*77/")
    assert rules[-1] == (1, ("other", "crawler-x"), 10, "allow", "/private/ok$")
    reqs = spark.createDataFrame([(1, "https://s.test/app/77/"), (2, "https://s.test/app/177/"),
                                  (3, "https://s.test/search/results/?a=1&snr=debug"),
                                  (4, "https://s.test/private/ok"), (5, "https://s.test/private/ok2"),
                                  (6, "https://other.test/app/77/")], "request_id long, url string")
    star = {r.request_id: r.allowed for r in robots_verdicts(reqs, c, "gamebazaar-crawler").collect()}
    assert star == {1: False, 2: True, 3: False, 4: True, 5: True, 6: True}
    named = {r.request_id: r.allowed for r in robots_verdicts(reqs, c, "Crawler-X").collect()}
    assert named == {1: True, 2: True, 3: True, 4: True, 5: False, 6: True}


def test_copies_in_files_go_before_parsing(spark, tmp_path, capsys):
    # made-up review pages; the second write delivers one of them again, twice
    page = "<form id='MoreContentForm1' action='/next'></form>"
    rows = caps(spark, [(i, "https://s/r", 200, page, "reviews", "1") for i in range(3)])
    copies = caps(spark, [(1, "https://s/r", 200, page, "reviews", "1")] * 2)
    rows.write.parquet(f"{tmp_path}/captures")
    copies.write.mode("append").parquet(f"{tmp_path}/captures")
    parsed = P.parse_review_pages(read_captures(spark, f"{tmp_path}/captures"), cards=False)
    assert sorted(r.capture_id for r in parsed.collect()) == [0, 1, 2]
    parsed.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    unplaced = P.parse_review_pages(rows.unionByName(copies), cards=False)
    assert sorted(r.capture_id for r in unplaced.collect()) == [0, 1, 2]


def test_next_pages_are_found_without_reading_cards(spark):
    # made-up review pages, the first leading to the second
    page = "<div class='apphub_Card'></div><form id='MoreContentForm1' action='https://s.test/2'><input name='p' value='2'></form>"
    c = caps(spark, [(1, "https://s.test/1", 200, page, "reviews", "1"), (2, "https://s.test/2?p=2", 200, "", "reviews", "1")])
    jobs = spark.createDataFrame([], CRAWL_JOBS_SCHEMA)
    light, full = (CrawlRun(jobs, c, None, domains=("s.test",)) for _ in range(2))
    found = light.next_pages.collect()
    assert "review_pages" not in light.__dict__
    assert [(r.from_capture, r.next_capture, r.reason) for r in found if r.next_url] == [(1, 2, None)]
    assert full.review_pages.count() == 2
    assert sorted(full.next_pages.collect()) == sorted(found)


def test_long_pages_reach_tasks_in_small_batches(spark):
    key, records = "spark.sql.execution.arrow.maxBytesPerBatch", "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key), spark.conf.get(records)
    spark.conf.set(records, "10000")
    try:
        pages = spark.range(0, 40, 1, 1).selectExpr("id", "repeat('x', 1000000) as html")
        assert extract_fields(pages, "html", {"title": Field("title")}, keep=["id"]).count() == 40

        def sizes(batches):
            for b in batches:
                yield pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"])

        assert max(r.n for r in pages.mapInArrow(sizes, "n long").collect()) < BATCH_BYTES + 2_000_000
    finally:
        spark.conf.set(key, before[0])
        spark.conf.set(records, before[1])
