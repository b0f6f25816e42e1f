"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import pytest

from motorlake.llm import lexical_search, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def brute(docs, items, k=50):
    counts = [(i, Counter(TERM.findall((t or "").translate(UPPER)))) for i, t in docs if i is not None]
    counts = [(i, c, sum(c.values())) for i, c in counts if c]
    n_docs, length = len(counts), sum(n for _, _, n in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    out = {}
    for item, text in items:
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in TERM.findall((text or "").translate(UPPER))}
        scores = []
        for i, c, n in counts:
            m = 50 + 50 * n * n_docs // length
            s = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items() if t in c)
            scores += [(-s, i)] * (s > 0)
        out |= {(item, r + 1): (i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])}
    return out


def searched(spark, docs, items, k=50):
    index = lexical_search.build_index(spark.createDataFrame(docs, "doc_id long, text string"))
    rows = lexical_search.search(index, spark.createDataFrame(items, "item_id long, text string"), k).collect()
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rows}
    assert len(got) == len(rows)
    return got


@pytest.mark.parametrize("limits", [{}, {"STRATUM_DOCS": 3, "MATRIX_CELLS": 20, "QUERY_TERMS": 60, "STRATUM_POSTINGS": 40}])
def test_equals_plain_scoring(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    r = random.Random(5)
    words = [f"w{i}é" if i % 3 else f"W{i}" for i in range(300)]
    text = lambda n: r.choice([" ", "-", "\n"]).join(words[int(300 * r.random() ** 3)] for _ in range(n))
    docs = [(i, text(r.choice([1, 5, 20, 20, 21, 300]))) for i in range(250)]
    docs += [(900, None), (901, ""), (902, "?!"), (-3, docs[7][1]), (None, docs[7][1]), (903, "w1é " * 5000)]
    items = [(i, text(15)) for i in range(20)] + [(50, None), (51, "..."), (52, "nowhere"), (53, docs[3][1])]
    assert searched(spark, docs, items, k=7) == brute(docs, items, k=7)


def test_no_rows(spark):
    assert searched(spark, [], [(1, "a")]) == {}
    assert searched(spark, [(1, "a")], []) == {}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_given_tables(spark, data_root, tables):
    docs, items = ([tuple(r)[:2] for r in queries.table(spark, f"{data_root}/{tables}", t).select(i, "text").collect()]
                   for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in queries.benchmark_sources(spark, f"{data_root}/{tables}").collect()}
    assert got == brute(docs, items)
