"""Text helpers and reports on small built games and reviews, with brute-force checks."""

import itertools
import random

from crawlsift.operators.text import (TextSpec, collapse_space, first_number, html_texts, price_cents,
                                      rating_numbers, release_year)
from crawlsift.plans.analytics import (games_per_tag_from, review_counts_from, reviewer_votes_from,
                                       similar_games_from)
from crawlsift.sources.tables import GAMES_SCHEMA, REVIEWS_SCHEMA


def test_numbers_from_text(spark):
    rows = [("1,204.5 hrs on record", "7 Nov, 2022", "56% of the 1,021 user reviews are positive.",
             '<div>Buy <b>x</b> <span>$1,299.99</span></div>'),
            ("0.3 hrs", "Q3 2027", "no percent", "<div>Free to Play</div>"),
            (None, "Coming soon", "80% of the  reviews", "<div>$5 then $9.99</div>"),
            ("x", "12345 and 1969", None, "<div>&#36;7.50</div>")]
    df = spark.createDataFrame(rows, "hours string, date string, rating string, products string")
    texts = html_texts(df, {"ptext": TextSpec("products")}, keep=["hours", "date", "rating"])
    pct, total = rating_numbers("rating")
    got = texts.select(first_number("hours").alias("h"), release_year("date").alias("y"), pct.alias("p"),
                       total.alias("t"), price_cents("ptext").alias("c")).collect()
    assert [tuple(r) for r in got] == [
        (1204.5, 2022, 56, 1021, 129999), (0.3, 2027, None, None, 0),
        (None, None, 80, None, 500), (None, None, None, None, 750)]


def test_collapse_space(spark):
    df = spark.createDataFrame([(" a\t\n b  c ",), ("  ",), (None,)], "s string")
    assert [r.c for r in df.select(collapse_space("s").alias("c")).collect()] == ["a b c", None, None]


def games(spark, rows):
    full = [(app, None, title, None, None, None, None, None, None, None, tags) for app, title, tags in rows]
    return spark.createDataFrame(full, GAMES_SCHEMA)


def test_games_per_tag_counts_apps_once(spark):
    g = games(spark, [("1", "A", [" Indie ", "Puzzle", "Indie\t"]), ("1", "A", ["Indie"]),
                      ("2", "B", ["indie", "", "  "]), ("3", "C", [])])
    assert {(r.tag, r.games) for r in games_per_tag_from(g).collect()} == {("Indie", 1), ("Puzzle", 1),
                                                                           ("indie", 1)}


def test_review_counts_and_votes(spark):
    rows = [("1", None, "Recommended", "1.5 hrs", None, None, None, " 7 "),
            ("1", None, "Not Recommended", "3 hrs", None, None, None, "7"),
            ("1", None, None, None, None, None, None, None),
            ("2", None, "Other", "2,000 hrs", None, None, None, "8")]
    r = spark.createDataFrame(rows, REVIEWS_SCHEMA)
    counts = {x.app_id: (x.reviews, x.recommended, x.not_recommended, x.share)
              for x in review_counts_from(r).collect()}
    assert counts == {"1": (3, 1, 1, 0.5), "2": (1, 0, 0, None)}
    votes = {(x.miniprofile, x.app_id): (x.cards, x.positive, x.negative, x.max_hours)
             for x in reviewer_votes_from(r).collect()}
    assert votes == {("7", "1"): (2, 1, 1, 3.0), ("8", "2"): (1, 0, 0, 2000.0)}


def test_similar_games_match_brute_force(spark):
    rng = random.Random(5)
    vocab = [f"t{i}" for i in range(12)]
    rows = [(str(i), "g", rng.sample(vocab, rng.randint(0, 5))) for i in range(40)]
    rows += [(str(i), "g", ["t3", "t1"]) for i in range(40, 55)] + [("55", "g", ["t1", "t3", "t5"])]
    got = {(r.app_id, r.rank): (r.other_app_id, round(r.similarity, 9))
           for r in similar_games_from(games(spark, rows)).collect()}
    sets = {a: set(t) for a, _, t in rows}
    want = {}
    for a in sets:
        if not sets[a]:
            continue
        scored = []
        for b in sets:
            if b != a and sets[a] & sets[b]:
                scored.append((-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b))
        for rank, (neg, b) in enumerate(sorted(scored)[:5], 1):
            want[(a, rank)] = (b, round(-neg, 9))
    assert got == want


def test_similar_games_are_found_across_blocks(spark):
    rng = random.Random(6)
    vocab = [f"t{i}" for i in range(9)]
    rows = [(str(i), "g", rng.sample(vocab, rng.randint(0, 4))) for i in range(150)]
    found = [sorted(map(tuple, similar_games_from(games(spark, rows), blocks=n).collect())) for n in (1, 4)]
    assert found[0] == found[1]


def test_tag_pairs_match_brute_force(spark):
    from crawlsift.plans.analytics import tag_pairs_from

    rng = random.Random(9)
    vocab = ["A", "B", "C", "D", "E"]
    rows = [(str(i), "g", rng.sample(vocab, rng.randint(0, 4))) for i in range(30)]
    got = {(r.tag_a, r.tag_b): r.games for r in tag_pairs_from(games(spark, rows)).collect()}
    want = {}
    for _, _, t in rows:
        for x, y in itertools.combinations(sorted(set(t)), 2):
            want[(x, y)] = want.get((x, y), 0) + 1
    assert got == want


def test_sketch_counts_are_exact_when_small(spark):
    from crawlsift.plans.analytics import distinct_reviewers_from

    rows = [(str(g), None, "Recommended", None, None, None, None, f" {u} ")
            for g in range(30) for u in range(g * 3 + 1) for _ in range(2)]
    got = distinct_reviewers_from(spark.createDataFrame(rows, REVIEWS_SCHEMA))
    assert {x.app_id: x.reviewers for x in got.collect()} == {str(g): g * 3 + 1 for g in range(30)}


def test_hours_stats_match_brute_force(spark):
    import statistics

    from crawlsift.plans.analytics import hours_played_stats_from

    rng = random.Random(2)
    rows, by_app = [], {}
    for i in range(600):
        app = str(rng.choice([1, 1, 1, 2, 3, 4]))
        h = rng.choice([0.5, 1.0, 2.5, 10.0, 1204.5, 3.0])
        rows.append((app, None, "Recommended", f"{h:,} hrs on record", None, None, None, "x"))
        by_app.setdefault(app, []).append(h)
    rows.append(("5", None, None, "no hours", None, None, None, None))
    got = {r.app_id: r for r in hours_played_stats_from(spark.createDataFrame(rows, REVIEWS_SCHEMA)).collect()}
    assert set(got) == set(by_app)
    for app, hs in by_app.items():
        r = got[app]
        assert (r.n, r.min_hours, r.max_hours) == (len(hs), min(hs), max(hs))
        assert abs(r.avg_hours - statistics.mean(hs)) < 1e-9
        assert r.median_hours == statistics.median(hs)


def test_hours_quantiles_within_rank_error(spark):
    import math

    from crawlsift.plans.analytics import hours_quantiles_from

    rng = random.Random(4)
    rows, by_app = [], {}
    for i in range(3000):
        app = str(rng.choice([1, 1, 1, 1, 2, 3]))
        h = round(rng.uniform(0, 500), 1)
        rows.append((app, None, None, f"{h} hrs", None, None, None, None))
        by_app.setdefault(app, []).append(h)
    got = {r.app_id: r for r in hours_quantiles_from(spark.createDataFrame(rows, REVIEWS_SCHEMA)).collect()}
    for app, hs in by_app.items():
        hs.sort()
        n = len(hs)
        assert got[app].n == n
        for q, v in ((0.5, got[app].p50), (0.9, got[app].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(hs) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
