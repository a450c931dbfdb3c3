"""Redirect resolution over hand-made captures."""

import datetime as dt

from crawlsift.operators.matching import moved_app_redirect_repair, redirect_resolution
from crawlsift.sources.tables import CAPTURES_SCHEMA

T0 = dt.datetime(2026, 11, 2)


def captures(spark, rows):
    full = [(i, url, status, loc, None if loc else "<p>x</p>", T0 + dt.timedelta(minutes=i), "store", None)
            for i, (url, status, loc) in enumerate(rows)]
    return spark.createDataFrame(full, CAPTURES_SCHEMA)


def test_hops_loops_and_limits(spark):
    rows = [
        ("https://s.test/a", 301, "/b"),
        ("https://s.test/b", 302, "https://s.test/c"),
        ("https://s.test/c", 200, None),
        ("https://s.test/l1", 301, "/l2"),
        ("https://s.test/l2", 301, "/l1"),
        ("https://s.test/gone", 302, "/never"),
        ("https://s.test/self", 302, "/self"),
    ]
    rows += [(f"https://s.test/r{i}", 301, f"/r{i + 1}") for i in range(25)]
    rows.append(("https://s.test/r25", 200, None))
    got = {r.url_key: r for r in redirect_resolution(captures(spark, rows)).collect()}
    a = got["https://s.test/a"]
    assert (a.final_url, a.hops, a.final_status, a.outcome) == ("https://s.test/c", 2, 200, "ok")
    assert got["https://s.test/l1"].outcome == "loop"
    itself = got["https://s.test/self"]
    assert (itself.final_url, itself.hops, itself.final_status, itself.outcome) == ("https://s.test/self", 1, 302, "loop")
    assert got["https://s.test/gone"].outcome == "not_captured"
    assert got["https://s.test/gone"].final_status is None
    assert got["https://s.test/r0"].outcome == "redirect_limit"
    assert got["https://s.test/r0"].hops == 20
    r5 = got["https://s.test/r5"]
    assert (r5.outcome, r5.hops, r5.final_url) == ("ok", 20, "https://s.test/r25")
    assert got["https://s.test/r4"].outcome == "redirect_limit"


def test_moved_app_repair(spark):
    rows = [
        ("https://community.test/app/1/reviews/", 302, "https://forum.example.test/app/11/"),
        ("https://community.test/app/2/reviews/", 301, "https://forum.example.test/app/12/"),
        ("https://community.test/app/3/reviews/", 302, "https://forum.example.test/app/13/?a=1"),
    ]
    from crawlsift.site import StoreSite

    site = StoreSite(community_host="forum.example.test")
    got = moved_app_redirect_repair(captures(spark, rows), site).collect()
    assert [r.repaired_url for r in got] == [
        "https://forum.example.test/app/11/reviews/?filterLanguage=all&l=english"]
    assert got[0].dont_filter is True
