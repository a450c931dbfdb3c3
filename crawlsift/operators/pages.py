"""Readers of the store's page kinds: landing, count/search envelopes, store and review pages.

Each function takes captures, keeps the 2xx pages of its kind (the filter
reaches the Parquet scan), parses every page once and removes repeated deliveries
of one fetch before or after that, so page bodies are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsift.functions.html import Field, Records
from crawlsift.operators.extract import extract
from crawlsift.plans.util import BROADCAST_MAX_ROWS, cut_lineage
from crawlsift.site import DEFAULT_SITE, StoreSite


def ok_pages(captures: DataFrame, *kinds: str) -> DataFrame:
    """Captures of the given kinds with a 2xx status."""
    return captures.where(F.col("kind").isin(*kinds) & F.col("status").between(200, 299))


def search_tokens(captures: DataFrame, site: StoreSite = DEFAULT_SITE) -> DataFrame:
    """Search token of every fetched landing page: capture_id, url, fetched_at, snr ('' if none)."""
    pages = ok_pages(captures, "landing")
    parsed = extract(pages, "body", fields={"snr": site.token_field},
                     keep=["capture_id", "url", "fetched_at"])
    return (parsed.withColumn("snr", F.coalesce("snr", F.lit("")))
            .dropDuplicates(["capture_id"]))


def current_token(captures: DataFrame, site: StoreSite = DEFAULT_SITE) -> DataFrame:
    """One row, column ``snr``: the token of the latest landing page ('' when there is none)."""
    tokens = search_tokens(captures, site)
    return tokens.agg(F.coalesce(
        F.max_by("snr", F.struct("fetched_at", "capture_id")), F.lit("")).alias("snr"))


def envelope_fields(body: Column) -> tuple[Column, Column, Column]:
    """(bad_json, total_count, results_html) of a search envelope body.

    total_count is kept only when it is a JSON integer other than 0;
    results_html is '' when missing or null.
    """
    v = F.try_parse_json(body)
    # a variant can't hold an object with repeated keys; of those the last value counts
    repeated = v.isNull() & F.json_object_keys(body).isNotNull() & F.rlike(body, F.lit(r"\}\s*$"))
    last = F.from_json(body, "total_count bigint, results_html string")
    is_object = F.coalesce(repeated | F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    tc = F.try_variant_get(v, "$.total_count", "variant")
    total = F.when(repeated, last.total_count).when(
        is_object & (F.schema_of_variant(tc) == "BIGINT"), F.try_variant_get(v, "$.total_count", "bigint"))
    total = F.when(total != 0, total)
    html = F.when(repeated, last.results_html).otherwise(F.try_variant_get(v, "$.results_html", "string"))
    html = F.when(is_object, F.coalesce(html, F.lit("")))
    return ~is_object, total, html


def catalog_sizes(captures: DataFrame) -> DataFrame:
    """capture_id, url, bad_json, total_count of every fetched count or search envelope."""
    bad, total, _ = envelope_fields(F.col("body"))
    return (ok_pages(captures, "count", "search")
            .select("capture_id", "url", bad.alias("bad_json"), total.alias("total_count"))
            .dropDuplicates(["capture_id"]))


def result_links(captures: DataFrame) -> DataFrame:
    """One row per anchor of each search page's results_html: capture_id, pos, href.

    Anchors without href keep a row with a null href; bodies that are not
    JSON objects give no rows.
    """
    _, _, html = envelope_fields(F.col("body"))
    pages = ok_pages(captures, "search").select("capture_id", html.alias("results_html"))
    pages = pages.where(F.col("results_html").isNotNull())
    rows = extract(pages, "results_html",
                   records={"links": Records("a", {"href": Field("*", "attr", "href")})},
                   keep=["capture_id"])
    return (rows.select("capture_id", F.inline("links"))
            .dropDuplicates(["capture_id", "pos"]))


def once_each(pages: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``parse(pages)`` with one row per capture_id, whatever was delivered repeatedly.

    Copies are found by their file and row number and left out before parsing, so no page text is shuffled.
    Rows that don't come from files, or very many repeated captures, are reduced after parsing.
    """
    try:
        placed = pages.withColumn("place", F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return parse(pages).dropDuplicates(["capture_id"])
    repeated = cut_lineage(placed.groupBy(F.col("capture_id").alias("repeated_id")).agg(
        F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    if repeated.count() > BROADCAST_MAX_ROWS:
        return parse(pages).dropDuplicates(["capture_id"])
    marked = placed.join(F.broadcast(repeated), F.col("capture_id").eqNullSafe(F.col("repeated_id")), "left")
    return parse(marked.where("first is null or first = place").select(pages.columns))


def parse_store_pages(captures: DataFrame, site: StoreSite = DEFAULT_SITE,
                      fields: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    """capture_id, url, fetched_at, passed and the game fields of every 2xx store page.

    ``dedupe=False`` keeps repeated deliveries (for callers that collapse them anyway).
    """
    specs = site.game_fields if fields is None else {
        k: site.game_fields[k] for k in ["app_id", *fields] if k in site.game_fields}

    def parse(pages: DataFrame) -> DataFrame:
        return extract(pages, "body", fields=specs, keep=["capture_id", "url", "fetched_at"])

    pages = ok_pages(captures, "store")
    parsed = once_each(pages, parse) if dedupe else parse(pages)
    return parsed.withColumn("passed", F.coalesce(F.col("app_id") != "", F.lit(False)))


def app_id_gate(captures: DataFrame, site: StoreSite = DEFAULT_SITE) -> DataFrame:
    """capture_id, url, app_id (first data-appid on the page), passed (app_id not null or '')."""
    return parse_store_pages(captures, site, fields=[]).select("capture_id", "url", "app_id", "passed")


def game_records(captures: DataFrame, site: StoreSite = DEFAULT_SITE) -> DataFrame:
    """capture_id and the eleven game columns of every store page passing the app id gate."""
    parsed = parse_store_pages(captures, site)
    return parsed.where("passed").select("capture_id", *site.game_fields.keys())


def parse_review_pages(captures: DataFrame, site: StoreSite = DEFAULT_SITE, cards: bool = True) -> DataFrame:
    """One parse per 2xx review page giving both its cards (unless left out) and its next-page form.

    Columns: capture_id, url, fetched_at, app_id, action,
    inputs ``array<struct<pos, name, value>>``, cards ``array<struct<pos, ...>>``.
    """
    form = site.form_selector
    records = {"inputs": Records(f"{form} input", {"name": Field("*", "attr", "name"), "value": Field("*", "attr", "value")})}
    if cards:
        records["cards"] = Records(site.card_selector, site.card_fields)
    return once_each(ok_pages(captures, "reviews"), lambda pages: extract(
        pages, "body", fields={"action": Field(form, "attr", "action")}, records=records,
        keep=["capture_id", "url", "fetched_at", "app_id"]))


def review_records(parsed_reviews: DataFrame) -> DataFrame:
    """One row per review card: capture_id, card_index, app_id and the card fields."""
    cards = parsed_reviews.select("capture_id", "app_id", F.inline("cards"))
    return cards.withColumnRenamed("pos", "card_index")


def pagination_forms(parsed_reviews: DataFrame) -> DataFrame:
    """capture_id, app_id, action, inputs ``array<struct<name, value>>`` of each review page."""
    inputs = F.transform("inputs", lambda i: F.struct(i["name"].alias("name"),
                                                      i["value"].alias("value")))
    return parsed_reviews.select("capture_id", "app_id", "action", inputs.alias("inputs"))


# Reference SQL (DuckDB, tables as views) of the catalogue size of every fetched envelope.
CATALOG_SIZE_SQL = """
WITH pages AS (
  SELECT DISTINCT capture_id, url, body FROM captures
  WHERE kind IN ('count', 'search') AND status BETWEEN 200 AND 299
), typed AS (
  SELECT capture_id, url, body,
         coalesce(try(json_type(body)) = 'OBJECT', false) AS is_object
  FROM pages
)
SELECT capture_id, url, NOT is_object AS bad_json,
       CASE WHEN is_object AND json_type(body, '$.total_count') IN ('BIGINT', 'UBIGINT')
                 AND CAST(json_extract(body, '$.total_count') AS BIGINT) <> 0
            THEN CAST(json_extract(body, '$.total_count') AS BIGINT) END AS total_count
FROM typed
"""
