"""Pairing of requests with captures: canonical keys, latest answers, de-duplication and redirects.

No page body travels through these joins: every function works on the
capture metadata (id, URL, status, Location, time) only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.functions import urls as U
from crawlsift.plans.util import cut_lineage
from crawlsift.site import DEFAULT_SITE, StoreSite

_LATEST = ("fetched_at", "capture_id")


def capture_meta(captures: DataFrame) -> DataFrame:
    """Capture metadata with the canonical key: no body, one row per delivered fetch."""
    return captures.select("capture_id", "url", U.url_key(F.col("url")).alias("url_key"), "status",
                           "location", "fetched_at", "kind", "app_id")


def latest_capture_per_url(captures: DataFrame) -> DataFrame:
    """url_key, capture_id, url, status, fetched_at of the latest fetch of every canonical URL,
    with fetches = distinct capture ids of that URL."""
    meta = capture_meta(captures)
    latest = F.max_by(F.struct("capture_id", "url", "status", "fetched_at", "location", "kind",
                               "app_id"), F.struct(*_LATEST))
    agg = meta.groupBy("url_key").agg(latest.alias("a"),
                                      F.count_distinct("capture_id").alias("fetches"))
    return agg.select("url_key", "a.*", "fetches")


def answers(captures: DataFrame) -> DataFrame:
    """The answer of every canonical URL: its latest capture (without fetch counts)."""
    meta = capture_meta(captures)
    latest = F.max_by(F.struct("capture_id", "url", "status", "fetched_at", "location", "kind",
                               "app_id"), F.struct(*_LATEST))
    return meta.groupBy("url_key").agg(latest.alias("a")).select("url_key", "a.*")


def match_requests_to_captures(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """request_id, kind, app_id, capture_id, status, usable of every request with a URL.

    The capture is the latest one with the same canonical key; redirects are
    not followed here.
    """
    ans = answers(captures).select("url_key", "capture_id", "status")
    reqs = requests.where(F.col("url").isNotNull()).withColumn("url_key", U.url_key(F.col("url")))
    return reqs.join(ans, "url_key", "left").select(
        "request_id", "kind", "app_id", "capture_id", "status",
        F.coalesce(F.col("status").between(200, 299), F.lit(False)).alias("usable"))


def request_dedupe(requests: DataFrame, seen: DataFrame | None = None,
                   order_cols: tuple[str, ...] = ("queued_at", "request_id"),
                   group_cols: tuple[str, ...] = ("job_id",)) -> DataFrame:
    """Keep one request per job and canonical URL; ``dont_filter`` rows are all kept.

    The kept row is the first by ``order_cols``. With ``seen`` (a frame of
    ``url_key``), rows whose key was already fetched are dropped unless flagged.
    Returns every input column plus ``url_key``.
    """
    reqs = requests.where(F.col("url").isNotNull()).withColumn("url_key", U.url_key(F.col("url")))
    flagged = F.coalesce(F.col("dont_filter"), F.lit(False))
    bypass = reqs.where(flagged)
    rest = reqs.where(~flagged)
    cols = reqs.columns
    first = F.min_by(F.struct(*cols), F.struct(*order_cols))
    kept = rest.groupBy(*group_cols, "url_key").agg(first.alias("r")).select("r.*")
    if seen is not None:
        kept = kept.join(seen.select("url_key").distinct(), "url_key", "left_anti")
    return kept.select(*cols).unionByName(bypass.select(*cols))


def redirect_edges(answer_table: DataFrame, site: StoreSite = DEFAULT_SITE,
                   repair: DataFrame | None = None) -> DataFrame:
    """url_key, url, status, next_url, next_key, repaired, barred of every canonical URL answered by a redirect.

    ``repair`` (capture_id, repaired_url, allowed) overrides the target of chosen redirects; barred tells
    that the new target may not be fetched.
    """
    red = answer_table.where(F.col("status").isin(*site.redirect_statuses)
                             & F.col("location").isNotNull() & (F.col("location") != ""))
    red = U.resolve_url(red, "url", "location", "next_url")
    repaired, barred = F.lit(False), F.lit(False)
    if repair is not None:
        red = red.join(repair.select("capture_id", "repaired_url", "allowed"), "capture_id", "left")
        red = red.withColumn("next_url", F.coalesce(F.col("repaired_url"), F.col("next_url")))
        repaired, barred = F.col("repaired_url").isNotNull(), F.coalesce(~F.col("allowed"), F.lit(False))
    return red.select("url_key", "url", "status", "next_url", U.url_key(F.col("next_url")).alias("next_key"),
                      repaired.alias("repaired"), barred.alias("barred"))


def redirect_resolution(captures: DataFrame, site: StoreSite = DEFAULT_SITE,
                        repair: DataFrame | None = None,
                        answer_table: DataFrame | None = None) -> DataFrame:
    """url_key, final_url, final_key, hops, final_status, outcome, repaired, barred of every redirected URL.

    Hops follow the answers (latest captures) of their targets, for at most
    ``site.max_redirects`` hops. outcome is ok (a non-redirect answer),
    not_captured, loop (a URL repeats) or redirect_limit. repaired and barred
    tell whether any hop was. Only the redirect edges are iterated, one small
    join per hop.
    """
    ans = answer_table if answer_table is not None else answers(captures)
    # redirects are few, and read several times below
    edges = cut_lineage(redirect_edges(ans, site, repair))
    targets = edges.select(F.col("next_key").alias("k")).distinct()
    info = (targets.join(ans.select(F.col("url_key").alias("k"), F.col("status").alias("t_status")), "k", "left")
            .join(edges.select(F.col("url_key").alias("k"), F.col("next_url").alias("t_next_url"),
                               F.col("next_key").alias("t_next_key"), F.col("repaired").alias("t_repaired"),
                               F.col("barred").alias("t_barred")), "k", "left"))
    info = cut_lineage(info)
    to_itself = F.col("url_key") == F.col("next_key")
    own = edges.where(to_itself).join(info.select(F.col("k").alias("next_key"), "t_status"), "next_key")
    state = edges.where(~to_itself).select(F.col("url_key").alias("start"), F.col("next_url").alias("cur_url"),
                         F.col("next_key").alias("k"), F.lit(1).alias("hops"),
                         F.array("url_key", "next_key").alias("path"), "repaired", "barred")
    results = [own.select(
        F.col("url_key").alias("start"), F.col("next_url").alias("final_url"), F.col("next_key").alias("final_key"),
        F.lit(1).alias("hops"), F.col("t_status").alias("final_status"), F.lit("loop").alias("outcome"), "repaired", "barred")]
    for _ in range(site.max_redirects + 1):
        step = state.join(info, "k", "left")
        step = cut_lineage(step)
        redirected = F.col("t_next_key").isNotNull()
        finished = step.where(~redirected).select(
            "start", F.col("cur_url").alias("final_url"), F.col("k").alias("final_key"), "hops",
            F.col("t_status").alias("final_status"),
            F.when(F.col("t_status").isNull(), F.lit("not_captured")).otherwise(F.lit("ok")).alias("outcome"),
            "repaired", "barred")
        results.append(finished)
        cont = step.where(redirected)
        looped = F.array_contains("path", F.col("t_next_key"))
        results.append(cont.where(looped).select(
            "start", F.col("t_next_url").alias("final_url"), F.col("t_next_key").alias("final_key"),
            (F.col("hops") + 1).alias("hops"), F.col("t_status").alias("final_status"),
            F.lit("loop").alias("outcome"), "repaired", "barred"))
        results.append(cont.where(~looped & (F.col("hops") >= site.max_redirects)).select(
            "start", F.col("cur_url").alias("final_url"), F.col("k").alias("final_key"), "hops",
            F.col("t_status").alias("final_status"), F.lit("redirect_limit").alias("outcome"), "repaired", "barred"))
        state = cont.where(~looped & (F.col("hops") < site.max_redirects)).select(
            "start", F.col("t_next_url").alias("cur_url"), F.col("t_next_key").alias("k"),
            (F.col("hops") + 1).alias("hops"), F.concat("path", F.array("t_next_key")).alias("path"),
            (F.col("repaired") | F.col("t_repaired")).alias("repaired"), (F.col("barred") | F.col("t_barred")).alias("barred"))
        if state.isEmpty():
            break
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(F.col("start").alias("url_key"), "final_url", "final_key",
                      F.col("hops").cast("int").alias("hops"), "final_status", "outcome", "repaired", "barred")


def moved_app_redirect_repair(captures: DataFrame, site: StoreSite = DEFAULT_SITE) -> DataFrame:
    """Repair of a 302 from a game's reviews to a moved game's community page.

    capture_id, url, app_id, location, repaired_url (the location without its
    trailing '/' plus the reviews path and default language), dont_filter.
    Only 302 answers whose location names an allowed community host qualify.
    """
    from crawlsift.operators.filters import domain_allowed

    loc = F.col("location")
    ok = ((F.col("status") == 302) & loc.isNotNull() & loc.rlike(site.moved_app_pattern)
          & domain_allowed(loc, (site.community_host,)))
    return (captures.where(ok)
            .select("capture_id", "url", "app_id", "location",
                    F.concat(F.regexp_replace(loc, "/+$", ""), F.lit(site.review_repair_suffix))
                    .alias("repaired_url"),
                    F.lit(True).alias("dont_filter"))
            .dropDuplicates(["capture_id"]))
