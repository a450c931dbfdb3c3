"""Request filters: the domain allow-list and robots rules (RFC 9309)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsift.functions import urls as U
from crawlsift.plans.util import broadcast_if_small, cut_lineage


def domain_allowed(url, domains: tuple[str, ...] | list[str]) -> Column:
    """True when the URL's host is one of ``domains`` or a subdomain of one."""
    import re

    names = "|".join(re.escape(d.lower()) for d in domains)
    return F.coalesce(U.url_host(url).rlike(rf"^(?:.*\.)?(?:{names})$"), F.lit(False))


def filter_allowed_domains(requests: DataFrame, domains, url_col: str = "url",
                           bypass_col: str | None = "dont_filter") -> DataFrame:
    """Keep rows whose URL host is allowed; rows flagged in ``bypass_col`` always pass."""
    ok = domain_allowed(F.col(url_col), domains)
    if bypass_col:
        ok = F.coalesce(F.col(bypass_col), F.lit(False)) | ok
    return requests.where(ok)


def robots_lines(captures: DataFrame) -> DataFrame:
    """Group-annotated user-agent and rule lines of each origin's latest robots.txt.

    Columns: origin, line_no, field ('user-agent', 'allow', 'disallow'), value,
    group_no (null before the first user-agent line) and agents of that group.
    """
    robots = captures.where(F.col("status").between(200, 299) & F.col("url").contains("/robots.txt")
                            & (F.regexp_extract("url", U.URL_PATTERN, 5) == "/robots.txt"))
    latest = (robots.withColumn("origin", U.url_origin(F.col("url")))
              .where(F.col("origin").isNotNull())
              .groupBy("origin")
              .agg(F.max_by("body", F.struct("fetched_at", "capture_id")).alias("body")))
    lines = latest.select("origin", F.posexplode(F.split(F.coalesce("body", F.lit("")), r"\r?\n")))
    text = F.regexp_replace(F.col("col"), "#.*$", "")
    parsed = lines.select(
        "origin", (F.col("pos") + 1).cast("int").alias("line_no"),
        F.lower(F.trim(F.regexp_extract(text, r"^\s*([^:]*):", 1))).alias("field"),
        F.trim(F.regexp_extract(text, r"^[^:]*:(.*)$", 1)).alias("value"),
    ).where(F.col("field").isin("user-agent", "allow", "disallow") & F.col("col").contains(":"))
    w = Window.partitionBy("origin").orderBy("line_no")
    is_agent = F.col("field") == "user-agent"
    prev_agent = F.lag(is_agent).over(w)
    starts = parsed.withColumn("start", (is_agent & F.coalesce(~prev_agent, F.lit(True))).cast("int"))
    grouped = starts.withColumn("g", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = grouped.withColumn("group_no", F.when(F.col("g") > 0, (F.col("g") - 1).cast("int")))
    agents = (grouped.where(is_agent & F.col("group_no").isNotNull())
              .groupBy("origin", "group_no")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("line_no", F.lower("value").alias("v")))),
                               lambda x: x["v"]).alias("agents")))
    return grouped.join(agents, ["origin", "group_no"], "left").select(
        "origin", "group_no", "agents", "line_no", "field", "value")


def robots_rules(captures: DataFrame) -> DataFrame:
    """One row per allow/disallow rule inside a group: origin, group_no, agents, line_no,
    directive, pattern."""
    lines = robots_lines(captures)
    return lines.where(F.col("field").isin("allow", "disallow") & F.col("group_no").isNotNull()).select(
        "origin", "group_no", "agents", "line_no", F.col("field").alias("directive"),
        F.col("value").alias("pattern"))


def _pattern_regex(pattern: Column) -> Column:
    """Java regex of a robots path pattern: '*' any text, a final '$' the end, else a prefix."""
    anchored = pattern.endswith("$")
    body = F.when(anchored, F.substring(pattern, F.lit(1), F.length(pattern) - 1)).otherwise(pattern)
    pieces = F.transform(F.split(body, r"\*", -1), lambda p: F.concat(F.lit(r"\Q"), p, F.lit(r"\E")))
    rx = F.concat(F.lit("^"), F.array_join(pieces, ".*"))
    return F.when(anchored, F.concat(rx, F.lit("$"))).otherwise(rx)


def agent_rules(captures: DataFrame, agent: str) -> DataFrame:
    """origin, pattern, allow, rx of the rules that apply to ``agent``.

    The agent's own groups are used when a file names it, else the '*'
    groups; empty patterns match nothing.
    """
    lines = robots_lines(captures)
    agent = agent.lower()
    groups = lines.where(F.col("group_no").isNotNull()).select("origin", "group_no", "agents").distinct()
    named = groups.where(F.array_contains("agents", agent)).select("origin", "group_no")
    star = groups.where(F.array_contains("agents", "*")).select("origin", "group_no")
    chosen = named.unionByName(star.join(named.select("origin").distinct(), "origin", "left_anti"))
    rules = (lines.where(F.col("field").isin("allow", "disallow") & (F.col("value") != ""))
             .join(chosen, ["origin", "group_no"])
             .select("origin", F.col("value").alias("pattern"),
                     (F.col("field") == "allow").alias("allow")))
    return rules.withColumn("rx", _pattern_regex(F.col("pattern")))


def origin_rules(captures: DataFrame, agent: str) -> DataFrame:
    """One row per origin with the rules that apply to ``agent``, as ``array<struct<length, allow, rx>>``.

    The longest pattern comes first and allow before disallow, so the first match decides (RFC 9309).
    Rules are a few lines per site: the table is broadcast once its size is proven small.
    """
    rule = F.struct(F.length("pattern").alias("length"), "allow", "rx")
    rules = agent_rules(captures, agent).groupBy("origin").agg(F.sort_array(F.collect_list(rule), asc=False).alias("rules"))
    return broadcast_if_small(cut_lineage(rules))


def apply_robots(requests: DataFrame, rules: DataFrame, url_col: str = "url", out: str = "allowed") -> DataFrame:
    """Add ``out``: whether ``origin_rules`` let the crawler fetch the URL; null unless it is absolute http(s).

    A URL that no rule matches, or whose site has no robots file, may be fetched.
    """
    # path (with parameters) plus '?query' when there is one
    path = F.regexp_extract(url_col, U.URL_PATTERN, 5)
    query = F.regexp_extract(url_col, U.URL_PATTERN, 6)
    target = F.concat(F.when(path == "", F.lit("/")).otherwise(path), F.when(query != "?", query).otherwise(F.lit("")))
    staged = requests.withColumn("__origin", U.url_origin(F.col(url_col))).withColumn("__target", target)
    joined = staged.join(rules.select(F.col("origin").alias("__origin"), F.col("rules").alias("__rules")), "__origin", "left")
    first = F.get(F.filter("__rules", lambda r: F.rlike(F.col("__target"), r.rx)), F.lit(0)).allow
    return joined.withColumn(out, F.when(U.is_absolute_http(F.col(url_col)), F.coalesce(first, F.lit(True)))).drop(
        "__origin", "__target", "__rules")


def robots_verdicts(requests: DataFrame, captures: DataFrame, agent: str,
                    url_col: str = "url", id_col: str = "request_id") -> DataFrame:
    """``id_col``, allowed for each request with an absolute http(s) URL."""
    asked = requests.where(U.is_absolute_http(F.col(url_col))).select(*{id_col: 0, url_col: 0})
    return apply_robots(asked, origin_rules(captures, agent), url_col).select(id_col, "allowed")


# Reference SQL (DuckDB, tables as views) of the allow-list over the request log
# with the store and community hosts.
ALLOWED_DOMAIN_FILTER_SQL = """
WITH hosts AS (
  SELECT *, lower(regexp_extract(regexp_extract(url, '^(([^:/?#]+):)?(//([^/?#]*))?', 4),
                                 '^(?:[^@]*@)?(\\[[^\\]]*\\]|[^:]*)', 1)) AS host
  FROM request_log
)
SELECT request_id, job_id, kind, url, dont_filter FROM hosts
WHERE dont_filter
   OR host IN ('store.gamebazaar.test', 'community.gamebazaar.test')
   OR ends_with(host, '.store.gamebazaar.test') OR ends_with(host, '.community.gamebazaar.test')
"""
