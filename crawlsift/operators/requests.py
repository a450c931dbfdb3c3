"""Derivation of the next requests: catalogue paging, store links and review pages.

All of it is Column arithmetic and string building; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.functions import urls as U
from crawlsift.plans.util import broadcast_if_small
from crawlsift.site import DEFAULT_SITE, StoreSite


def crawl_job_parameters(jobs: DataFrame, site: StoreSite = DEFAULT_SITE) -> DataFrame:
    """job_id, per_page, language, needs_count, search_pages of every crawl job.

    per_page 0 or null means the site default; an empty or null language means
    'all'. search_pages is ceil(total / per_page) for a positive total, 0 for a
    negative one and null while the count page still has to decide.
    """
    per_page = F.coalesce(F.nullif(F.col("per_page"), F.lit(0)), F.lit(site.default_per_page))
    language = F.coalesce(F.nullif(F.col("filter_language"), F.lit("")), F.lit(site.default_language))
    needs_count = F.coalesce(F.col("total_count") == 0, F.lit(True))
    return jobs.select(
        "job_id",
        per_page.cast("int").alias("per_page"),
        language.alias("language"),
        needs_count.alias("needs_count"),
        F.when(~needs_count, page_count(F.col("total_count"), per_page)).alias("search_pages"),
    )


def page_count(total, per_page):
    """ceil(total / per_page) for positive totals, else 0."""
    return F.when(total > 0, F.ceil(total / per_page)).otherwise(F.lit(0)).cast("bigint")


def search_url(site: StoreSite, start, count, snr):
    return F.format_string(site.search_url_format, start, count, F.coalesce(snr, F.lit("")))


def catalog_requests(jobs: DataFrame, token: DataFrame, count_sizes: DataFrame | None,
                     site: StoreSite = DEFAULT_SITE) -> DataFrame:
    """Landing, count and search requests of every job.

    ``token`` is a one-row frame with the current search token ``snr``;
    ``count_sizes`` maps a count URL's canonical key (``url_key``) to the
    catalogue size its latest 2xx capture reports (``total_count``).
    Columns: job_id, kind, url, snr, start (null except for search pages).
    """
    # the token is one value: a scalar subquery attaches it to every job row
    params = crawl_job_parameters(jobs, site).withColumn("snr", token.select("snr").scalar())
    landing = params.select("job_id", F.lit("landing").alias("kind"),
                            F.lit(site.landing_url).alias("url"),
                            F.lit(None).cast("string").alias("snr"),
                            F.lit(None).cast("bigint").alias("start"))
    count_url = search_url(site, F.lit(0), F.lit(1), F.col("snr"))
    counts = params.where("needs_count").select(
        "job_id", F.lit("count").alias("kind"), count_url.alias("url"), "snr",
        F.lit(None).cast("bigint").alias("start"))
    given = params.where(~F.col("needs_count")).select("job_id", "per_page", "snr", "search_pages")
    if count_sizes is not None:
        asked = (params.where("needs_count")
                 .withColumn("url_key", U.url_key(count_url))
                 .join(count_sizes.select("url_key", "total_count"), "url_key", "left")
                 .select("job_id", "per_page", "snr",
                         page_count(F.col("total_count"), F.col("per_page")).alias("search_pages")))
        given = given.unionByName(asked)
    pages = given.where(F.col("search_pages") > 0).select(
        "job_id", "per_page", "snr",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("search_pages") - 1)).alias("i"))
    start = (F.col("per_page") * F.col("i")).cast("bigint")
    searches = pages.select("job_id", F.lit("search").alias("kind"),
                            search_url(site, start, F.col("per_page"), F.col("snr")).alias("url"),
                            "snr", start.alias("start"))
    return landing.unionByName(counts).unionByName(searches)


def store_request_urls(links: DataFrame, snr, site: StoreSite = DEFAULT_SITE) -> DataFrame:
    """Store page request of every result link: capture_id, pos, href, url.

    The store parameters and ``snr`` (a Column or a literal) are merged into the
    link's query; links that are not absolute give a null url.
    """
    snr_col = snr if not isinstance(snr, str) else F.lit(snr)
    ov = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(v).alias("value"))
                   for k, v in site.store_params],
                 F.struct(F.lit("snr").alias("key"), F.coalesce(snr_col, F.lit("")).alias("value")))
    absolute = F.col("href").rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]")
    merged = U.merge_query(links.where(F.col("href").isNotNull()), "href", ov, "__merged")
    return merged.select("capture_id", "pos", "href", F.when(absolute, F.col("__merged")).alias("url"))


def first_review_requests(app_ids: DataFrame, jobs: DataFrame, token: DataFrame,
                          site: StoreSite = DEFAULT_SITE) -> DataFrame:
    """First review page of every distinct job_id and app_id of ``app_ids``: job_id, app_id, url.

    app id, token and language are inserted as they are, without encoding.
    """
    languages = crawl_job_parameters(jobs, site).select("job_id", "language")
    per_job = app_ids.select("job_id", "app_id").distinct().join(broadcast_if_small(languages), "job_id")
    per_job = per_job.withColumn("snr", token.select("snr").scalar())
    return per_job.select("job_id", "app_id",
                          F.format_string(site.review_url_format, F.col("app_id"), F.col("snr"),
                                          F.col("language")).alias("url"))


def form_query(inputs) -> F.Column:
    """Encoded query of a form: names in order of first appearance with their last value.

    A missing name or value is written as the text None; blanks stay.
    """
    named = F.transform(inputs, lambda i: F.struct(
        F.coalesce(i["name"], F.lit("None")).alias("key"),
        F.coalesce(i["value"], F.lit("None")).alias("value")))
    keys = F.array_distinct(F.transform(named, lambda i: i["key"]))
    pairs = F.transform(keys, lambda k: F.struct(
        k.alias("key"),
        F.element_at(F.filter(named, lambda i: i["key"] == k), -1)["value"].alias("value")))
    return U.encode_pairs(pairs)


def next_review_requests(forms: DataFrame) -> DataFrame:
    """Next page of each review page with a usable form: capture_id, app_id, next_url."""
    usable = forms.where(F.col("action").isNotNull() & (F.col("action") != ""))
    built = U.with_query(usable, "action", form_query(F.col("inputs")), "next_url")
    return built.select("capture_id", "app_id", "next_url")


def url_components(requests: DataFrame) -> DataFrame:
    """request_id, the six URL parts and the ordered decoded query pairs of every logged URL."""
    staged = U.with_parts(requests.where(F.col("url").isNotNull()), "url", "__p")
    return staged.select("request_id", "__p.*", U.query_pairs(F.col("__p.query")).alias("pairs"))


# Reference SQL (DuckDB, tables as views) of the resolved crawl job parameters.
CRAWL_JOB_PARAMETERS_SQL = """
SELECT job_id,
       CAST(COALESCE(NULLIF(per_page, 0), 100) AS INTEGER) AS per_page,
       COALESCE(NULLIF(filter_language, ''), 'all') AS language,
       COALESCE(total_count = 0, true) AS needs_count,
       CASE WHEN COALESCE(total_count = 0, true) THEN NULL
            WHEN total_count > 0 THEN CAST(ceil(total_count / COALESCE(NULLIF(per_page, 0), 100)) AS BIGINT)
            ELSE 0 END AS search_pages
FROM crawl_jobs
"""
