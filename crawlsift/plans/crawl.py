"""One crawl job replayed over stored captures.

The job's requests are derived hop by hop (landing -> count -> search pages
-> store pages -> review chains); every request is checked by the domain
allow-list, robots rules, de-duplication within the job and redirect
resolution, and is served by the latest capture of its final URL when that
is 2xx. Pages are parsed once per kind for all jobs; the per-job work is
joins on canonical keys and capture ids, so page bodies never shuffle.
"""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsift.functions import urls as U
from crawlsift.operators import matching as M
from crawlsift.operators import pages as P
from crawlsift.operators import requests as R
from crawlsift.operators.filters import apply_robots, domain_allowed, origin_rules
from crawlsift.operators.traversal import follow_chains
from crawlsift.plans.util import cut_lineage
from crawlsift.site import DEFAULT_SITE, StoreSite

log = logging.getLogger(__name__)

def _requests(df: DataFrame, kind: str, snr=None, app_id=None) -> DataFrame:
    return df.select(
        "job_id", F.lit(kind).alias("kind"), "url",
        (snr if snr is not None else F.lit(None).cast("string")).alias("snr"),
        (app_id if app_id is not None else F.lit(None).cast("string")).alias("app_id"),
        F.lit(False).alias("dont_filter"), *[c for c in df.columns if c.startswith("_")])


class CrawlRun:
    """The replay of one crawl job over a captures table.

    Without a ``job_id``, the walk (catalog, links, store, seeds and review chains) is
    made for all jobs at once, and ``take_job`` hands a job its share.

    ``domains`` are the allowed hosts; ``repair_redirects`` rewrites 302s from
    a game's reviews to a moved game's community page into review requests.
    Results are exposed as frames: requests with their outcome, games,
    reached review pages, reviews and rejects.
    """

    # job-independent tables: answers, redirects, robots rules, token and parsed pages
    SHARED = ("answers", "redirects", "robots", "token", "store_pages", "review_pages")

    def __init__(self, jobs: DataFrame, captures: DataFrame, job_id: int | None,
                 site: StoreSite = DEFAULT_SITE, domains: tuple[str, ...] | None = None,
                 repair_redirects: bool = False, with_reviews: bool = True):
        self.jobs = jobs
        self.captures = captures
        self.job_id = job_id
        self.site = site
        self.domains = tuple(domains or (site.reviews_domains if with_reviews else site.games_domains))
        self.repair_redirects = repair_redirects
        self.with_reviews = with_reviews
        self.job = jobs if job_id is None else jobs.where(F.col("job_id") == job_id)

    def share_pages(self, other: "CrawlRun") -> None:
        """Reuse the job-independent tables another replay over the same captures computed."""
        for name in self.SHARED:
            if name == "redirects" and self.repair_redirects != other.repair_redirects:
                continue
            if name in other.__dict__ and name not in self.__dict__:
                self.__dict__[name] = other.__dict__[name]
        if self.domains == other.domains and self.repair_redirects == other.repair_redirects and "next_pages" in other.__dict__:
            self.__dict__.setdefault("next_pages", other.next_pages)

    def take_job(self, every: "CrawlRun") -> None:
        """Take this job's requests from a replay of all jobs with the same allowed hosts."""
        self.share_pages(every)
        for name in ("catalog", "envelopes", "links", "store", "seeds", "chains"):
            if name in every.__dict__:
                self.__dict__[name] = getattr(every, name).where(F.col("job_id") == self.job_id)

    def share_catalogue(self, other: "CrawlRun") -> None:
        """Reuse another replay's walk from the landing page to the store pages of the same job.

        Done only if both replays' allowed hosts agree on every URL of that walk, redirect targets included.
        """
        requests = other.catalog.select("url", "final_url").unionByName(other.store.select("url", "final_url"))
        apart = F.lit(False)
        for c in ("url", "final_url"):
            apart |= domain_allowed(F.col(c), self.domains) != domain_allowed(F.col(c), other.domains)
        if requests.where(apart).isEmpty():
            for name in ("catalog", "envelopes", "links", "store"):
                self.__dict__.setdefault(name, getattr(other, name))

    # -- shared, job-independent tables ------------------------------------
    @cached_property
    def answers(self) -> DataFrame:
        return cut_lineage(M.answers(self.captures))

    @cached_property
    def redirects(self) -> DataFrame:
        repair = None
        if self.repair_redirects:
            repair = apply_robots(M.moved_app_redirect_repair(self.captures, self.site), self.robots, "repaired_url")
        return cut_lineage(M.redirect_resolution(self.captures, self.site, repair,
                                                 answer_table=self.answers))

    @cached_property
    def robots(self) -> DataFrame:
        return origin_rules(self.captures, self.site.user_agent)

    @cached_property
    def token(self) -> DataFrame:
        return cut_lineage(P.current_token(self.captures, self.site))

    @cached_property
    def store_pages(self) -> DataFrame:
        return cut_lineage(P.parse_store_pages(self.captures, self.site))

    @cached_property
    def review_pages(self) -> DataFrame:
        return cut_lineage(P.parse_review_pages(self.captures, self.site))

    # -- request checks ------------------------------------------------------
    def check(self, reqs: DataFrame) -> DataFrame:
        """Add url_key, final_key, capture_id, status, reason (null when served) and repaired.

        reason is the first of offsite, robots, not_captured, redirect_limit,
        http_status that applies; the final URL of a redirect is checked for
        domain and robots as well.
        """
        red = self.redirects.select("url_key", "final_url", "final_key", F.col("outcome").alias("r_outcome"),
                                    "repaired", "barred")
        r = reqs.withColumn("url_key", U.url_key(F.col("url"))).join(red, "url_key", "left")
        r = apply_robots(apply_robots(r, self.robots, "url", "robots_ok"), self.robots, "final_url", "final_robots_ok")
        fin = F.coalesce(F.col("final_key"), F.col("url_key"))
        ans = self.answers.select(F.col("url_key").alias("fin"), "capture_id", "status")
        r = r.withColumn("fin", fin).join(ans, "fin", "left")
        bypass = F.coalesce(F.col("dont_filter"), F.lit(False))
        final_offsite = F.col("final_url").isNotNull() & ~domain_allowed(F.col("final_url"), self.domains)
        reason = (
            F.when(~bypass & ~domain_allowed(F.col("url"), self.domains), F.lit("offsite"))
            .when(~F.coalesce(F.col("robots_ok"), F.lit(True)) | F.coalesce("barred", F.lit(False)), F.lit("robots"))
            .when(F.col("r_outcome").isin("loop", "redirect_limit"), F.lit("redirect_limit"))
            .when(~bypass & final_offsite, F.lit("offsite"))
            .when(~F.coalesce(F.col("final_robots_ok"), F.lit(True)), F.lit("robots"))
            .when(F.col("capture_id").isNull(), F.lit("not_captured"))
            .when(~F.col("status").between(200, 299), F.lit("http_status"))
        )
        repaired = F.coalesce("repaired", F.lit(False))
        return r.withColumn("reason", reason).withColumn("repaired", repaired).withColumnRenamed("fin", "served_key").drop(
            "robots_ok", "final_robots_ok", "r_outcome", "barred")

    def dedupe(self, reqs: DataFrame) -> DataFrame:
        """One request per canonical URL within the job; flagged requests all pass."""
        keyed = reqs.withColumn("_key", U.url_key(F.col("url")))
        flagged = F.coalesce(F.col("dont_filter"), F.lit(False))
        order = [c for c in keyed.columns if c.startswith("_o")] or ["url"]
        first = F.min_by(F.struct(*keyed.columns), F.struct(*order))
        kept = keyed.where(~flagged).groupBy("job_id", "_key").agg(first.alias("r")).select("r.*")
        return kept.unionByName(keyed.where(flagged)).drop("_key")

    # -- the hops ------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        """Landing, count and search requests of the job, checked.

        Search pages are planned from the size on the page that answers the count request, which
        may be a redirect's target; without a served answer there are none.
        """

        def planned(sizes: DataFrame | None) -> DataFrame:
            reqs = R.catalog_requests(self.job, self.token, sizes, self.site)
            return self.dedupe(reqs.select(
                "job_id", "kind", "url", "snr", F.lit(None).cast("string").alias("app_id"),
                F.lit(False).alias("dont_filter"), F.col("start").alias("_o_start")))

        setup = cut_lineage(self.check(planned(None).where("kind <> 'search'")))
        counted = setup.where("kind = 'count' and reason is null").select("url_key", "capture_id").distinct()
        sizes = P.catalog_sizes(self.captures).drop("url").join(counted, "capture_id")
        searches = self.check(planned(sizes).where("kind = 'search'"))
        return cut_lineage(setup.unionByName(searches))

    @cached_property
    def envelopes(self) -> DataFrame:
        """Served count and search pages of the job: job_id, kind, url_key, capture_id, bad_json, total_count."""
        served = self.catalog.where(F.col("kind").isin("count", "search") & F.col("reason").isNull())
        sizes = P.catalog_sizes(self.captures).select("capture_id", "bad_json", "total_count")
        return cut_lineage(served.select("job_id", "kind", "url_key", "capture_id").join(sizes, "capture_id", "left"))

    @cached_property
    def links(self) -> DataFrame:
        """Anchors of the job's served search pages: job_id, capture_id, pos, href, url (null if unusable)."""
        served = self.catalog.where((F.col("kind") == "search") & F.col("reason").isNull()).select("job_id", "capture_id").distinct()
        # read twice below
        links = cut_lineage(P.result_links(self.captures).join(served.select("capture_id").distinct(), "capture_id"))
        snr = self.token.select("snr").scalar()
        urls = R.store_request_urls(links, snr, self.site).unionByName(
            links.where(F.col("href").isNull()).select("capture_id", "pos", "href",
                                                       F.lit(None).cast("string").alias("url")))
        return cut_lineage(urls.join(served, "capture_id"))

    @cached_property
    def store(self) -> DataFrame:
        """Store requests of the job, checked, with the app id gate of the served page."""
        snr = self.token.select("snr").scalar()
        reqs = self.links.where(F.col("url").isNotNull()).withColumn("_snr", snr)
        reqs = _requests(reqs.withColumn("_o_cap", F.col("capture_id")).withColumn("_o_pos", F.col("pos")),
                         "store", snr=F.col("_snr"))
        checked = self.check(self.dedupe(reqs))
        gate = self.store_pages.select("capture_id", "app_id", "passed")
        return cut_lineage(checked.drop("app_id").join(gate, "capture_id", "left"))

    @cached_property
    def games(self) -> DataFrame:
        """Game records of the job: one per reached store page passing the gate."""
        ok = self.store.where(F.col("reason").isNull() & F.coalesce("passed", F.lit(False)))
        # two requests redirected to one page read that page once
        ok = ok.groupBy("served_key").agg(F.min("capture_id").alias("capture_id"))
        return ok.join(self.store_pages, "capture_id").select(*self.site.game_fields.keys())

    @cached_property
    def seeds(self) -> DataFrame:
        """First review request of every app id on the job's passing store pages, checked."""
        ok = self.store.where(F.col("reason").isNull() & F.coalesce("passed", F.lit(False)))
        first = R.first_review_requests(ok, self.job, self.token, self.site)
        reqs = _requests(first, "reviews", app_id=F.col("app_id"))
        return cut_lineage(self.check(reqs))

    @cached_property
    def next_pages(self) -> DataFrame:
        """Next-page request of every served review page: capture_id, next_url, next_key, reason, repaired."""
        # without a use for the cards, only the forms are read
        parsed = "review_pages" in self.__dict__
        forms = P.pagination_forms(self.review_pages if parsed else P.parse_review_pages(self.captures, self.site, cards=False))
        nxt = R.next_review_requests(forms).select("capture_id", F.col("next_url").alias("url"))
        # the same for every job
        nxt = nxt.withColumn("job_id", F.lit(None).cast("bigint"))
        reqs = _requests(nxt.withColumn("_cap", F.col("capture_id")), "reviews")
        checked = self.check(reqs).select(
            F.col("_cap").alias("from_capture"), F.col("url").alias("next_url"),
            F.col("url_key").alias("next_key"), "served_key", F.col("capture_id").alias("next_capture"),
            "reason", "repaired")
        return cut_lineage(checked)

    @cached_property
    def chains(self) -> DataFrame:
        """Every review page a job reaches: job_id, key, url, app_id, depth, capture_id (null if unserved), reason.

        repaired tells whether its chain came through a repaired redirect, here or earlier.
        """
        seeds = self.seeds.where(F.col("reason").isNull() | ~F.col("reason").isin("offsite", "robots"))
        seed_rows = seeds.select("job_id", F.col("url_key").alias("key"), "url", F.col("app_id").alias("label"),
                                 F.col("repaired").alias("marked"))
        # a page's outgoing edge exists when it is served and its next request passes the filters
        served_from = self.next_pages.where(~F.coalesce(F.col("reason").isin("offsite", "robots"), F.lit(False)))
        nodes = self.seeds.select(F.col("url_key").alias("key"), "capture_id", "reason").unionByName(
            self.next_pages.select(F.col("next_key").alias("key"), F.col("next_capture").alias("capture_id"),
                                   "reason")).dropDuplicates(["key"])
        edges = (nodes.where(F.col("reason").isNull())
                 .join(served_from.select(F.col("from_capture").alias("capture_id"), "next_key", "next_url",
                                           F.col("repaired").alias("marked")),
                       "capture_id")
                 .select("key", "next_key", "next_url", "marked"))
        reached = follow_chains(seed_rows, edges, by=("job_id",))
        out = reached.join(nodes, "key", "left").select(
            "job_id", "key", "url", F.col("label").alias("app_id"), "depth", "capture_id", "reason",
            F.col("marked").alias("repaired"))
        return cut_lineage(out)

    @cached_property
    def review_page_rows(self) -> DataFrame:
        """Reached and served review pages: url, app_id, depth, repaired, capture_id (each page read once)."""
        served = self.chains.where(F.col("reason").isNull())
        first = F.min(F.struct("depth", "app_id", "url", "key", "repaired"))
        return (served.groupBy("capture_id").agg(first.alias("b"))
                .select("b.key", "b.url", "b.app_id", "b.depth", "b.repaired", "capture_id"))

    @property
    def reviews(self) -> DataFrame:
        """Review records of every reached page; app_id is the id that started the chain."""
        return self.marked_reviews.drop("repaired")

    @cached_property
    def marked_reviews(self) -> DataFrame:
        """The reviews, with whether their page's chain came through a repaired redirect."""
        cards = P.review_records(self.review_pages).drop("app_id")
        pages = self.review_page_rows.select("capture_id", "app_id", "repaired")
        return pages.join(cards, "capture_id").select(
            "app_id", "found_helpful", "title", "hours", "content", "user_href",
            "products_in_account", "miniprofile", "repaired")

    # -- outcomes --------------------------------------------------------------
    @cached_property
    def rejects(self) -> DataFrame:
        """job_id, kind, url, reason of everything of the job that could not be used."""
        job = F.lit(self.job_id).cast("bigint").alias("job_id")
        parts = [
            self.catalog.where(F.col("reason").isNotNull()).select(job, "kind", F.col("url_key").alias("url"), "reason"),
            self.envelopes.where(F.col("bad_json")).select(job, "kind", F.col("url_key").alias("url"),
                                                           F.lit("bad_json").alias("reason")),
            self.envelopes.where((F.col("kind") == "count") & ~F.col("bad_json") & F.col("total_count").isNull())
            .select(job, "kind", F.col("url_key").alias("url"), F.lit("no_total_count").alias("reason")),
            self.store.where(F.col("reason").isNotNull()).select(job, "kind", F.col("url_key").alias("url"), "reason"),
            self.store.where(F.col("reason").isNull() & ~F.coalesce("passed", F.lit(False)))
            .select(job, "kind", F.col("url_key").alias("url"), F.lit("missing_app_id").alias("reason")),
        ]
        if self.with_reviews:
            parts += self._review_rejects(job)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        # one row for every anchor, equal ones too
        bad_links = self.links.where(F.col("url").isNull()).select(
            job, F.lit("search").alias("kind"), F.col("href").alias("url"), F.lit("bad_link").alias("reason"))
        return cut_lineage(out.distinct().unionByName(bad_links))

    def _review_rejects(self, job) -> list[DataFrame]:
        return [
            self.seeds.where(F.col("reason").isin("offsite", "robots"))
            .select(job, "kind", F.col("url_key").alias("url"), "reason"),
            self.chains.where(F.col("reason").isNotNull())
            .select(job, F.lit("reviews").alias("kind"), F.col("key").alias("url"), "reason"),
            self.chain_ends.where(F.col("end_reason").isin("offsite", "robots"))
            .select(job, F.lit("reviews").alias("kind"), F.col("next_key").alias("url"),
                    F.col("end_reason").alias("reason")),
        ]

    @cached_property
    def chain_ends(self) -> DataFrame:
        """Why each seeded chain ended: app_id, pages, max_depth, end_reason, next_key."""
        ch = self.chains
        last = ch.groupBy("app_id").agg(F.max_by(F.struct("key", "capture_id", "reason", "depth"),
                                                 "depth").alias("l"))
        nxt = self.next_pages.select(F.col("from_capture").alias("capture_id"), "next_key",
                                     F.col("reason").alias("next_reason"))
        last = last.select("app_id", "l.*").join(nxt, "capture_id", "left")
        end = (F.when(F.col("reason").isNotNull(), F.col("reason"))
               .when(F.col("next_key").isNull(), F.lit("no_form"))
               .when(F.col("next_reason").isin("offsite", "robots"), F.col("next_reason"))
               .otherwise(F.lit("repeat")))
        stats = ch.where(F.col("reason").isNull()).groupBy("app_id").agg(
            F.count("*").alias("pages"), F.max("depth").alias("max_depth"))
        seeds = self.seeds.select("app_id", F.col("reason").alias("seed_reason"))
        out = (seeds.join(last.select("app_id", end.alias("end_reason"), "next_key"), "app_id", "left")
               .join(stats, "app_id", "left"))
        return out.select("app_id", F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                          "max_depth", F.coalesce("end_reason", "seed_reason").alias("end_reason"),
                          "next_key")

    def report(self) -> DataFrame:
        """job_id, kind, outcome, n: parsed pages, chain ends and rejects per reason."""
        job = F.lit(self.job_id).cast("bigint").alias("job_id")
        p = (self.catalog.where(F.col("reason").isNull()).select("kind", "served_key")
             .unionByName(self.store.where(F.col("reason").isNull()).select("kind", "served_key")))
        if self.with_reviews:
            p = p.unionByName(self.review_page_rows.select(F.lit("reviews").alias("kind"),
                                                           F.col("key").alias("served_key")))
        out = p.groupBy("kind").agg(F.count_distinct("served_key").alias("n")).select(
            job, "kind", F.lit("parsed").alias("outcome"), "n")
        if self.with_reviews:
            ends = self.chains.where((F.col("depth") == 0) & F.col("reason").isNull()).select(
                job, F.lit("reviews").alias("kind"), F.lit("chain_end").alias("outcome"))
            out = out.unionByName(ends.groupBy("job_id", "kind", "outcome").agg(F.count("*").alias("n")))
        rej = self.rejects.groupBy("job_id", "kind", F.col("reason").alias("outcome")).agg(
            F.count("*").alias("n"))
        out = out.unionByName(rej)
        return out.where(F.col("n") > 0).select("job_id", "kind", "outcome", F.col("n").cast("bigint"))

    def log_report(self) -> None:
        for row in self.report().orderBy("kind", "outcome").collect():
            log.info("job %s %s %s: %d", row.job_id, row.kind, row.outcome, row.n)
