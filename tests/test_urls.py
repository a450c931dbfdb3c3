"""URL expressions against fixed cases and against Python's urllib.parse."""

import random
from urllib.parse import parse_qs, unquote_plus, urlencode, urljoin, urlparse, urlunparse

from pyspark.sql import functions as F

from crawlsift.functions import urls as U
from crawlsift.operators import requests as R

STORE = [("cc", "us"), ("l", "english"), ("category1", "998"), ("ndl", "1"),
         ("ignore_preferences", "1"), ("snr", "1_2")]


def merge_with_python(url: str) -> str:
    p = urlparse(url)
    q = parse_qs(p.query)
    q.update({k: [v] for k, v in STORE})
    return urlunparse((p.scheme, p.netloc, p.path, p.params, urlencode(q, doseq=True), p.fragment))


def test_store_query_merge_cases(spark):
    cases = {
        "https://s.test/app/1/": "cc=us&l=english&category1=998&ndl=1&ignore_preferences=1&snr=1_2",
        "https://s.test/app/1/?snr=old&x=&b=1&a=2&b=3":
            "snr=1_2&b=1&b=3&a=2&cc=us&l=english&category1=998&ndl=1&ignore_preferences=1",
        "https://s.test/app/1/?cc=&q=a%20b*~&p=100%":
            "q=a+b%2A~&p=100%25&cc=us&l=english&category1=998&ndl=1&ignore_preferences=1&snr=1_2",
    }
    df = spark.createDataFrame([(u,) for u in cases], "u string")
    out = {r.u: r.m for r in U.merge_query(df, "u", STORE, "m").collect()}
    for url, query in cases.items():
        assert out[url] == url.split("?")[0] + "?" + query


def random_url(rng: random.Random) -> str:
    alphabet = ["a", "b", "Z", "1", "%20", "+", "*", "~", "é", "%", "%zz", " ", "-", "_", "."]
    def word(n):
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, n)))
    pieces = []
    for _ in range(rng.randint(0, 5)):
        k = rng.choice(["a", "b", "snr", "cc", "x" + word(2)])
        pieces.append(rng.choice([f"{k}={word(4)}", k, f"{k}=", ""]))
    url = f"https://h{rng.randint(1, 3)}.test/p/{word(3)}"
    if rng.random() < 0.2:
        url += ";prm=" + word(2)
    if pieces or rng.random() < 0.3:
        url += "?" + "&".join(pieces)
    if rng.random() < 0.3:
        url += "#" + word(3)
    return url


def test_store_query_merge_matches_urllib(spark):
    rng = random.Random(7)
    urls = sorted({random_url(rng) for _ in range(400)})
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = {r.u: r.m for r in U.merge_query(df, "u", STORE, "m").collect()}
    for u in urls:
        assert got[u] == merge_with_python(u), u


def test_query_pairs_and_parts_match_urllib(spark):
    rng = random.Random(11)
    urls = sorted({random_url(rng) for _ in range(300)})
    df = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "request_id long, url string")
    rows = R.url_components(df).collect()
    for r in rows:
        u = urls[r.request_id]
        p = urlparse(u)
        assert (r.scheme, r.netloc, r.path, r.params, r.query, r.fragment) == tuple(p), u
        want = []
        for piece in p.query.split("&"):
            if not piece:
                continue
            k, eq, v = piece.partition("=")
            want.append((unquote_plus(k), unquote_plus(v) if eq else None))
        assert [(x.key, x.value) for x in r.pairs] == want, u


def test_next_review_request_from_form(spark):
    inputs = [("p", "1"), ("cursor", "A+/=="), ("p", "2"), ("flag", None), ("blank", "")]
    df = spark.createDataFrame(
        [(1, "10", "https://forum.example.test/app/10/homecontent/?old=1", inputs)],
        "capture_id long, app_id string, action string, inputs array<struct<name:string,value:string>>")
    row = R.next_review_requests(df).collect()[0]
    assert row.next_url == "https://forum.example.test/app/10/homecontent/?p=2&cursor=A%2B%2F%3D%3D&flag=None&blank="


def test_canonical_key(spark):
    df = spark.createDataFrame([("HTTPS://Store.Test/a/B?z=1&a=2#frag",), ("https://store.test/a/B?a=2&z=1",),
                                ("https://store.test/a/B?",), ("https://store.test/a/B",), ("/rel?b&a",)], "u string")
    keys = [r.k for r in df.select(U.url_key("u").alias("k")).collect()]
    assert keys[0] == keys[1] == "https://store.test/a/B?a=2&z=1"
    assert keys[2] == keys[3] == "https://store.test/a/B"
    assert keys[4] == "/rel?a&b"


def test_resolve_matches_urljoin(spark):
    base = "https://h.test/a/b/c?q=1#f"
    refs = ["/x/y", "../d", "?z", "//o.test/p", "https://z.test/", "./e/../f", "g", "#k", "", "g/../../h"]
    df = spark.createDataFrame([(base, r) for r in refs], "b string, r string")
    got = [x.o for x in U.resolve_url(df, "b", "r", "o").collect()]
    assert got == [urljoin(base, r) if r else "https://h.test/a/b/c?q=1" for r in refs]


def test_hosts_and_domains(spark):
    from crawlsift.operators.filters import domain_allowed

    df = spark.createDataFrame([("https://x.forum.example.test/a",), ("https://xforum.example.test/a",),
                                ("https://FORUM.example.test:443/a",), ("https://u:p@forum.example.test/",),
                                ("https://forum.example.test.mirror.test/",), ("/relative",), (None,)], "u string")
    got = [r.ok for r in df.select(domain_allowed(F.col("u"), ["forum.example.test"]).alias("ok")).collect()]
    assert got == [True, False, True, True, False, False, False]
