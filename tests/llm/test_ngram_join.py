"""Similarity join against all pairs, with small blocks, copies and odd rows."""

import random
import re

import numpy as np
import pytest

from motorlake.llm import ngram_join

WORDS = [f"w{i}" for i in range(900)]


def shingle_set(text):
    w = re.findall("[a-z0-9é]+", text.lower())
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def brute(rows, threshold=0.8):
    sets = {i: shingle_set(t or "") for i, t in rows}
    words = {i: tuple(re.findall("[a-z0-9é]+", (t or "").lower())) for i, t in rows}
    ids = sorted(sets)
    linked = {i: set() for i in ids}
    root = {i: i for i in ids}
    find = lambda i: i if root[i] == i else find(root[i])
    for i in ids:
        for j in ids:
            if i < j:
                same = words[i] == words[j]
                common, either = len(sets[i] & sets[j]), len(sets[i] | sets[j])
                if same or either and common >= threshold * either - 1e-9:
                    root[max(find(i), find(j))] = min(find(i), find(j))
                    if not same:
                        linked[i].add(words[j])
                        linked[j].add(words[i])
    return {i: (find(i), sum(words[j] == words[i] for j in ids), len(linked[i])) for i in ids}


@pytest.mark.parametrize("block", [1000, 7])
def test_matches_all_pairs(spark, block):
    r = random.Random(block)
    rows = []
    for _ in range(8):
        base = [r.choice(WORDS) for _ in range(r.choice([30, 120, 300]))]
        for _ in range(r.choice([1, 4, 25])):
            copy = list(base)
            for _ in range(r.randint(0, max(1, len(base) // 40))):
                copy[r.randrange(len(copy))] = r.choice(WORDS)
            rows.append(" ".join(copy))
    rows += [rows[0].upper(), rows[0].replace(" ", ", "), None, "", "?!", "one two", "One two", "one two three"]
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int")
    got = {x.doc_id: (x.class_id, x.n_copies, x.n_links) for x in ngram_join.similar_texts(docs, block=block).collect()}
    assert got == brute(rows)


def test_keeps_one_row_of_each_class(spark):
    long = " ".join(WORDS[:200])
    docs = spark.createDataFrame([(4, long, "a"), (2, long + " x", "b"), (9, "other", None), (None, "other", "d"), (3, None, "e")],
                                 "doc_id long, text string, class_id string")
    got = ngram_join.keep_first_of_class(docs)
    assert got.columns == docs.columns
    assert {r.doc_id for r in got.collect()} == {2, 9, None, 3}
    assert ngram_join.similar_texts(docs.limit(0)).count() == 0


def test_few_matches_are_asked_for_at_first():
    least = ngram_join.least_matches(0.8, 1e-4)
    assert [n for n, _ in least] == [25, 50, 75, 100, 125]
    assert all(0.4 * n < m < 0.8 * n for n, m in least)


def test_pairs_at_the_threshold_are_rarely_dropped():
    r, n, lost = np.random.default_rng(1), 10_000, 0
    for _ in range(10):
        common, own = r.integers(0, 2**64, (n, 40), np.uint64), r.integers(0, 2**64, (2, n, 5), np.uint64)
        left, right = (ngram_join.sketch(np.hstack([common, x]).ravel(), np.arange(n + 1) * 45) for x in own)
        pairs = np.repeat(np.arange(n)[:, None], 2, axis=1)  # 40 of 50 shingles in common
        lost += n - len(ngram_join.similar_pairs(left, right, pairs, 0.8, 1e-4))
    assert lost <= 20  # of 100,000, where 10 are allowed on average
