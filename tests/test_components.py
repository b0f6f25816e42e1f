"""Connected components against a brute-force search."""

import random

from motorlake.operators.components import connected_components


def test_long_chain_and_random_graph(spark):
    r = random.Random(2)
    nodes = [f"n{i:04}" for i in range(600)]
    chain = nodes[:400]
    r.shuffle(chain)
    edges = list(zip(chain, chain[1:])) + [(r.choice(nodes[400:]), r.choice(nodes[400:])) for _ in range(120)]
    edges += [(None, "x"), ("x", None), ("y", "y"), edges[0], edges[0][::-1]]
    root = {}
    find = lambda n: n if root.setdefault(n, n) == n else find(root[n])
    import sys
    sys.setrecursionlimit(10_000)
    for a, b in edges:
        if a and b and a != b:
            lo, hi = sorted((find(a), find(b)))
            root[hi] = lo
    got = connected_components(spark.createDataFrame(edges, "p string, q string"), "p", "q").collect()
    assert len(got) == len({x.node for x in got})
    assert {x.node: x.component for x in got} == {n: find(n) for n in root}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
