"""Pointer-doubling chain traversal and redirect resolution against brute force."""

import random
import re

from crawlsift.operators.traversal import follow_chains


def brute_force(seeds, succ):
    best = {}
    for key, label in seeds:
        seen = set()
        node, depth = key, 0
        while node is not None and node not in seen:
            seen.add(node)
            cand = (depth, label)
            if node not in best or cand < best[node]:
                best[node] = cand
            node = succ.get(node)
            depth += 1
    return best


def run(spark, seeds, succ):
    s = spark.createDataFrame([(k, f"u:{k}", lab) for k, lab in seeds], "key string, url string, label string")
    e = spark.createDataFrame([(k, n, f"u:{n}") for k, n in succ.items()],
                              "key string, next_key string, next_url string")
    return {r.key: (r.depth, r.label) for r in follow_chains(s, e).collect()}


def test_long_chain_reached_once(spark):
    succ = {f"p{i}": f"p{i + 1}" for i in range(999)}
    got = run(spark, [("p0", "a")], succ)
    assert len(got) == 1000
    assert got["p999"] == (999, "a")


def test_cycles_and_meetings_match_brute_force(spark):
    rng = random.Random(3)
    nodes = [f"n{i}" for i in range(300)]
    # a functional graph: every node has at most one successor, with cycles and merges
    succ = {n: rng.choice(nodes) for n in nodes if rng.random() < 0.85}
    seeds = [(n, f"app{i % 7}") for i, n in enumerate(rng.sample(nodes, 25))]
    assert run(spark, seeds, succ) == brute_force(seeds, succ)


def test_chain_back_to_its_first_page(spark):
    succ = {"a": "b", "b": "c", "c": "a"}
    assert run(spark, [("a", "x")], succ) == {"a": (0, "x"), "b": (1, "x"), "c": (2, "x")}


def test_estimated_size_does_not_grow_with_the_rounds(spark, capsys):
    pages = spark.range(300).selectExpr("concat('p', id) as key", "concat('p', id + 1) as next_key", "'' as next_url")
    seed = spark.createDataFrame([("p0", "", "a")], "key string, url string, label string")
    reached = follow_chains(seed, pages)
    assert reached.count() == 301
    reached.explain("cost")
    # sizes beyond exbibytes are written as powers of ten
    sizes = re.findall(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)
    assert sizes and all(size.endswith((" B", " KiB")) and "E+" not in size for size in sizes)
