"""Search pages are planned only from a count page that was served."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crawlsift.operators.requests import search_url
from crawlsift.plans.crawl import CrawlRun
from crawlsift.site import DEFAULT_SITE
from crawlsift.sources.tables import CAPTURES_SCHEMA

T0 = dt.datetime(2026, 11, 2)


@pytest.mark.parametrize("case, searches", [("served", 2), ("redirected", 2), ("forbidden", 0), ("failed", 0)])
def test_search_pages_need_a_served_count_page(spark, case, searches):
    site = DEFAULT_SITE
    count = spark.range(1).select(search_url(site, F.lit(0), F.lit(1), F.lit("t")).alias("u")).first().u
    host = "/".join(count.split("/")[:3])
    # made-up captures for the test
    size = '{"success": 1, "results_html": "", "total_count": 150, "start": 0}'
    rows = [(site.landing_url, 200, None, '<div id="hidden_searchform_elements"><input id="search_snr_value" value="t"></div>', "landing")]
    if case == "redirected":
        rows += [(count, 302, f"{host}/moved", None, "count"), (f"{host}/moved", 200, None, size, "count")]
    else:
        rows.append((count, 500 if case == "failed" else 200, None, size, "count"))
    if case == "forbidden":
        path = count[len(host):].split("?")[0]
        rows.append((f"{host}/robots.txt", 200, None, f"User-agent: *\nDisallow: {path}?*count=1&\nDisallow: {path}?*count=1$", "robots"))
    captures = spark.createDataFrame([(i, u, s, to, body, T0, kind, None) for i, (u, s, to, body, kind) in enumerate(rows)], CAPTURES_SCHEMA)
    job = spark.createDataFrame([(1, None, None, None, T0)], "job_id long, total_count long, per_page int, filter_language string, created_at timestamp")
    catalog = CrawlRun(job, captures, 1, site, with_reviews=False).catalog
    reasons = {"forbidden": "robots", "failed": "http_status"}
    found = catalog.select("kind", "reason").collect()
    assert [r.reason for r in found if r.kind == "count"] == [reasons.get(case)]
    assert sum(r.kind == "search" for r in found) == searches
