"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from crawlsift import jobs
from crawlsift.operators.filters import ALLOWED_DOMAIN_FILTER_SQL
from crawlsift.operators.pages import CATALOG_SIZE_SQL
from crawlsift.operators.requests import CRAWL_JOB_PARAMETERS_SQL
from crawlsift.sources.tables import CAPTURE_SCAN_SQL
from crawlsift.streaming import jobs as streams
from crawlsift.streaming.jobs import FETCH_STATUS_COUNTS_SQL

CASES = [
    ("capture_scan", jobs.capture_scan, CAPTURE_SCAN_SQL),
    ("crawl_job_parameters", jobs.crawl_job_parameters, CRAWL_JOB_PARAMETERS_SQL),
    ("catalog_size", jobs.catalog_size, CATALOG_SIZE_SQL),
    ("allowed_domain_filter", jobs.allowed_domain_filter, ALLOWED_DOMAIN_FILTER_SQL),
    ("stream_fetch_status_counts", streams.stream_fetch_status_counts_job, FETCH_STATUS_COUNTS_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("captures", "crawl_jobs", "request_log", "games_feed"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_equals_reference_sql(spark, data_dir, scale, name, job, sql):
    folder = os.path.join(data_dir, scale)
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, folder).collect()), key=repr)
    want = sorted((tuple(_norm(v) for v in r) for r in duck(folder, sql)), key=repr)
    assert got == want
