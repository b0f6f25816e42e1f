"""Greedy string tiling on documents that hold whole, reordered or partial benchmark items."""

import random
import time

import numpy as np

from motorlake.llm.decontamination import drop_contaminated, find_contamination, tile

ITEM = [f"q{i}" for i in range(40)]


def tiled(doc, item, size):
    """Tiles of two lists of words, from the seeds that both have."""
    seeds = [[hash(tuple(t[i:i + size])) % 2**64 for i in range(len(t) - size + 1)] for t in (doc, item)]
    both = set(seeds[0]) & set(seeds[1])
    places = [[(i, h) for i, h in enumerate(s) if h in both] for s in seeds]
    return tile(*(np.array([x[k] for x in side], t) for side in places for k, t in ((0, np.int64), (1, np.uint64))), size)


def plainly_tiled(doc, item, size):
    """The same by trying every pair of places for the longest match, over and over."""
    doc, item, tiles = list(doc), list(item), []
    while True:
        best = (0, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] is not None and doc[d + n] == item[i + n]:
                    n += 1
                best = max(best, (n, -d, -i))
        n, d, i = best[0], -best[1], -best[2]
        if n < size:
            return sorted(tiles)
        doc[d:d + n] = item[i:i + n] = [None] * n
        tiles.append((d, i, n))


def test_tiles_do_not_overlap_and_longest_come_first():
    # The item's words 0-5 stand at 10-15, and its words 3-4 again at 20-21.
    doc = [f"d{i}" for i in range(10)] + ITEM[:6] + ["x"] * 4 + ITEM[3:5]
    assert tiled(doc, ITEM, 2) == [(10, 0, 6)]
    # A match that is partly marked already keeps its free part.
    assert tiled(ITEM[:7] + ["x"] * 23 + ITEM[4:10], ITEM, 2) == [(0, 0, 7), (33, 7, 3)]
    assert tiled([], [], 2) == []


def test_tiles_equal_those_of_a_plain_search():
    r = random.Random(2)
    for _ in range(400):
        doc, item = ([r.choice("abc"[:r.randint(1, 3)]) for _ in range(r.randint(0, 40))] for _ in "di")
        size = r.randint(2, 4)
        assert tiled(doc, item, size) == plainly_tiled(doc, item, size), (doc, item, size)


def test_a_phrase_repeated_a_million_times_takes_no_pairs_of_places():
    began = time.monotonic()
    assert tiled(["a", "b"] * 500_000, ["a", "b"] * 1000, 5) == [(0, 0, 2000)]
    assert time.monotonic() - began < 30


def test_finds_reordered_items_and_leaves_short_quotes(spark):
    j = " ".join
    docs = spark.createDataFrame([
        (1, f"intro {j(ITEM).upper()} end"), (2, f"{j(ITEM[20:])}. And {j(ITEM[:20])}"), (3, j(ITEM[:12])),
        (4, None), (5, ""), (6, "q1 q2 " * 50_000), (7, j(ITEM[:25])), (8, "a b"), (8, j(ITEM)), (None, j(ITEM)), (9, "r s " * 500_000), (1, f"intro {j(ITEM).upper()} end")],
        "doc_id long, text string").selectExpr("*", "'x' AS item_id", "1 AS seed")
    benchmark = spark.createDataFrame([(70, j(ITEM)), (71, "a b"), (72, None), (73, j(ITEM)), (None, "zz"),
                                       (70, j(ITEM)), (74, "r s " * 500)], "item_id int, text string")
    got = {(r.doc_id, r.item_id): (round(r.coverage, 3), len(r.tiles)) for r in find_contamination(docs, benchmark).collect()}
    want = {(i, k): v for k in (70, 73) for i, v in ((1, (1.0, 1)), (2, (1.0, 2)), (7, (0.625, 1)), (8, (1.0, 1)), (None, (1.0, 1)))}
    assert got == want | {(8, 71): (1.0, 1), (9, 74): (1.0, 1)}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()
    assert find_contamination(docs.limit(0), benchmark).count() == 0
