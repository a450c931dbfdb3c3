"""Feeds keep what was committed, and only that."""

import pytest

from crawlsift.sources import feed as FD

SCHEMA = "app_id string, n long"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_runs_add_to_a_feed_and_keyed_commits_replace(spark, tmp_path):
    feeds = FD.Feeds(spark, str(tmp_path / "feeds"))
    assert rows(feeds.read("games", SCHEMA)) == []
    one, two = (spark.createDataFrame([(a, n)], SCHEMA) for a, n in (("1", 1), (None, 2)))
    assert rows(feeds.commit({"games": one, "reviews": two})["reviews"]) == [(None, 2)]
    feeds.commit({"games": one})
    assert rows(FD.Feeds(spark, str(tmp_path / "feeds")).read("games", SCHEMA)) == [("1", 1), ("1", 1)]
    for _ in range(2):
        feeds.commit({"frontier": one}, key="job 1")
    feeds.commit({"frontier": two}, key="job 2")
    assert rows(feeds.read("frontier", SCHEMA)) == [("1", 1), (None, 2)]


def test_a_commit_that_stops_half_way_leaves_no_rows(spark, tmp_path):
    feeds = FD.Feeds(spark, str(tmp_path / "feeds"))
    good = spark.createDataFrame([("1", 1)], SCHEMA)
    feeds.commit({"games": good, "reviews": good})
    with pytest.raises(Exception):
        feeds.commit({"games": good, "reviews": good.selectExpr("app_id", "n / 0 as n")})
    assert rows(feeds.read("games", SCHEMA)) == rows(feeds.read("reviews", SCHEMA)) == [("1", 1)]
