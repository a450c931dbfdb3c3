"""A whole crawl replayed over hand-made captures (made-up store pages for the test)."""

import datetime as dt
import json
from urllib.parse import parse_qs, urlencode, urlparse, urlunparse

from pyspark.sql import functions as F

from crawlsift.plans.crawl import CrawlRun
from crawlsift.site import DEFAULT_SITE as SITE
from crawlsift.sources.tables import CAPTURES_SCHEMA, CRAWL_JOBS_SCHEMA

T0 = dt.datetime(2026, 11, 2)
STORE = "https://store.gamebazaar.test"
COMMUNITY = "https://community.gamebazaar.test"


def store_url(href, snr="1_2"):
    p = urlparse(href)
    q = parse_qs(p.query)
    q.update({k: [v] for k, v in list(SITE.store_params) + [("snr", snr)]})
    return urlunparse((p.scheme, p.netloc, p.path, p.params, urlencode(q, doseq=True), p.fragment))


def store_page(app_id, title):
    return (f'<div id="appHubAppName">{title}</div><div id="game_highlights" data-appid="{app_id}">'
            f'<div id="glanceCtnResponsiveRight"><a class="app_tag">Indie</a></div></div>')


def review_page(cards, action=None, inputs=()):
    body = "".join(f'<div class="apphub_Card"><div class="vote_header"><div class="title">{t}</div></div></div>'
                   for t in cards)
    if action:
        body += f'<form id="MoreContentForm1" action="{action}">' + "".join(
            f'<input name="{n}" value="{v}">' for n, v in inputs) + "</form>"
    return "<body>" + body + "</body>"


def build(spark):
    landing = '<div id="hidden_searchform_elements"><input id="search_snr_value" value="1_2"></div>'
    links = ('<a href="https://store.gamebazaar.test/app/10/a/">a</a><a href="https://store.gamebazaar.test/app/10/b/">b</a>'
             '<a href="https://store.gamebazaar.test/app/11/c/">c</a><a>no link</a>'
             '<a href="https://ads.example.test/promo">ad</a><a href="https://store.gamebazaar.test/app/10/a/">a</a>')
    def first(app):
        return SITE.review_url_format % (app, "1_2", "all")

    page2 = f"{COMMUNITY}/app/10/homecontent/?p=2"
    rows = [
        (SITE.landing_url, 200, None, landing, "landing", None),
        (SITE.search_url_format % (0, 1, "1_2"), 200, None, json.dumps({"total_count": 3}), "count", None),
        (SITE.search_url_format % (0, 100, "1_2"), 200, None, json.dumps({"results_html": links}), "search", None),
        (store_url(f"{STORE}/app/10/a/"), 200, None, store_page(10, "Ten &amp; A"), "store", None),
        (store_url(f"{STORE}/app/10/b/"), 200, None, store_page(10, "Ten B"), "store", None),
        (store_url(f"{STORE}/app/11/c/"), 503, None, None, "store", None),
        (store_url(f"{STORE}/app/11/c/"), 200, None, store_page(11, "Eleven"), "store", None),
        (first(10), 200, None, review_page(["Recommended", "Not Recommended"], f"{COMMUNITY}/app/10/homecontent/",
                                           [("p", "2")]), "reviews", "10"),
        (page2, 200, None, review_page(["Recommended"], f"{COMMUNITY}/app/10/reviews/",
                                       [("snr", "1_2"), ("filterLanguage", "all"), ("l", "english")]),
         "reviews", "10"),
        (first(11), 200, None, review_page(["Recommended"]), "reviews", "11"),
        (f"{COMMUNITY}/app/12/reviews/?x=1", 200, None, review_page(["Recommended"]), "reviews", "12"),
    ]
    caps = [(i, u, s, loc, b, T0 + dt.timedelta(minutes=i), k, a) for i, (u, s, loc, b, k, a) in enumerate(rows)]
    captures = spark.createDataFrame(caps, CAPTURES_SCHEMA)
    jobs = spark.createDataFrame([(101, None, None, None, T0)], CRAWL_JOBS_SCHEMA)
    return jobs, captures


def test_replay_end_to_end(spark):
    jobs, captures = build(spark)
    run = CrawlRun(jobs, captures, 101)
    games = sorted((r.app_id, r.title) for r in run.games.collect())
    assert games == [("10", "Ten & A"), ("10", "Ten B"), ("11", "Eleven")]
    pages = {r.url: (r.app_id, r.depth) for r in run.review_page_rows.collect()}
    assert pages == {SITE.review_url_format % (10, "1_2", "all"): ("10", 0),
                     f"{COMMUNITY}/app/10/homecontent/?p=2": ("10", 1),
                     SITE.review_url_format % (11, "1_2", "all"): ("11", 0)}
    reviews = sorted((r.app_id, r.title) for r in run.reviews.collect())
    assert reviews == [("10", "Not Recommended"), ("10", "Recommended"), ("10", "Recommended"),
                       ("11", "Recommended")]
    ends = {r.app_id: (r.pages, r.max_depth, r.end_reason) for r in run.chain_ends.collect()}
    assert ends == {"10": (2, 1, "repeat"), "11": (1, 0, "no_form")}
    rejects = sorted((r.kind, r.reason) for r in run.rejects.collect())
    assert rejects == [("search", "bad_link"), ("store", "offsite")]
    report = {(r.kind, r.outcome): r.n for r in run.report().collect()}
    assert report[("store", "parsed")] == 3 and report[("reviews", "chain_end")] == 2
    assert report[("search", "parsed")] == 1 and report[("count", "parsed")] == 1


def test_games_only_replay_allows_the_store_host(spark):
    jobs, captures = build(spark)
    run = CrawlRun(jobs, captures, 101, with_reviews=False)
    assert run.games.count() == 3
    assert {r.outcome for r in run.report().collect()} == {"parsed", "bad_link", "offsite"}
    assert run.rejects.where(F.col("kind") == "reviews").count() == 0


def test_moved_app_redirect_repair_in_replay(spark):
    jobs, captures = build(spark)
    moved_first = SITE.review_url_format % (11, "1_2", "all")
    extra = [
        (900, moved_first, 302, f"{COMMUNITY}/app/511/", None, T0 + dt.timedelta(days=1), "reviews", "11"),
        (901, f"{COMMUNITY}/app/511/reviews/?filterLanguage=all&l=english", 200, None,
         review_page(["Not Recommended"]), T0, "reviews", "511"),
    ]
    captures = captures.unionByName(spark.createDataFrame(extra, CAPTURES_SCHEMA))
    plain = CrawlRun(jobs, captures, 101)
    assert {r.app_id: r.end_reason for r in plain.chain_ends.collect()}["11"] == "not_captured"
    repaired = CrawlRun(jobs, captures, 101, repair_redirects=True)
    got = sorted((r.app_id, r.title) for r in repaired.reviews.where("app_id = '11'").collect())
    assert got == [("11", "Not Recommended")]
