"""Games feed: latest rows, changes between crawls and the merge of new records."""

import datetime as dt

from crawlsift.sources.feed import feed_changes, games_feed_upsert, latest_per_key
from crawlsift.sources.tables import GAMES_FEED_SCHEMA

D1 = dt.datetime(2026, 10, 1, 8)
D2 = dt.datetime(2026, 10, 8, 8)


def row(app, title, tags, at, rating=None):
    return (app, None, title, None, None, None, None, rating, None, None, tags, at)


def test_feed_changes_between_two_latest_crawls(spark):
    rows = [
        row("1", "A", ["x"], D1), row("1", "A", ["x"], D2),                    # same
        row("2", "B", ["x", "y"], D1), row("2", "B", ["y", "x"], D2, "ok"),    # tags order and rating
        row("3", "C", [], D1),                                                  # removed
        row("4", "D", [], D2), row("4", "D", [], D2),                           # added, repeated
        row("5", "E", [], D1 - dt.timedelta(days=30)),                          # older crawl, ignored
        row("6", "old", [], D2 - dt.timedelta(hours=1)), row("6", "new", [], D2),  # latest of the day
        row("6", "F", [], D1),
    ]
    feed = spark.createDataFrame(rows, GAMES_FEED_SCHEMA)
    got = {r.app_id: (r.change, r.changed_columns) for r in feed_changes(feed).collect()}
    assert got == {"1": ("same", []), "2": ("changed", ["rating", "tags"]), "3": ("removed", []),
                   "4": ("added", []), "6": ("changed", ["title"])}


def test_upsert_keeps_latest_and_is_idempotent(spark):
    feed = spark.createDataFrame([row("1", "A", [], D1), row("2", "B", [], D2)], GAMES_FEED_SCHEMA)
    new = spark.createDataFrame([row("1", "A2", [], D2), row("2", "B0", [], D1), row("3", "C", [], D1)],
                                GAMES_FEED_SCHEMA)
    merged = games_feed_upsert(feed, new)
    assert sorted((r.app_id, r.title) for r in merged.collect()) == [("1", "A2"), ("2", "B"), ("3", "C")]
    again = games_feed_upsert(merged, new)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    assert latest_per_key(feed.unionByName(feed)).count() == 2
