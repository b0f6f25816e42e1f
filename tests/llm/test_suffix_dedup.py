"""Removal of repeated byte strings against a brute-force version, and the sorting behind it."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from motorlake.llm import suffix_dedup
from motorlake.llm.suffix_dedup import common_prefix, deep_shallow_order, remove_repeats


def brute(texts, length):
    seen = {}
    data = [(t or "").encode() for t in texts]
    for b in data:
        for p in range(len(b) - length + 1):
            seen[b[p:p + length]] = seen.get(b[p:p + length], 0) + 1
    out = []
    for b in data:
        gone = np.zeros(len(b), bool)
        for p in range(len(b) - length + 1):
            if seen[b[p:p + length]] > 1:
                gone[p:p + length] = True
        out.append(np.frombuffer(b, np.uint8)[~gone].tobytes())
    return out


@settings(max_examples=80, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.sampled_from([b"", b"ab" * 30, b"a" * 40, b"ab" * 16 + b"c"]),
                          st.binary(max_size=3)), min_size=1))
def test_deep_shallow_order_is_sorted(rows):
    groups, texts = np.array([g for g, _, _ in rows], np.int64), [a + b for _, a, b in rows]
    order, shared = deep_shallow_order(groups, texts)
    assert [(groups[i], texts[i]) for i in order] == sorted(zip(groups, texts))
    for k in range(1, len(order)):
        i, j = order[k - 1], order[k]
        assert shared[k] == (common_prefix(texts[i], texts[j]) if groups[i] == groups[j] else 0)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "WINDOW", 3000)
    r = random.Random(4)
    words = [f"{r.randrange(10**6):06}é" for _ in range(3000)]
    prose = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared = [prose(n) for n in (10, 12, 13, 14, 30, 60)]
    texts = [prose(r.randint(0, 80)) + part + prose(r.randint(0, 80)) for part in shared for _ in range(4)]
    texts += [shared[4][3:] + shared[5], shared[5][:200] + "x" + shared[4], None, "", "short", texts[0], texts[0] + "!", "a" * 700,
              "line one and more.\n" * 60, prose(900)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, at int")
    got = {x.doc_id: x for x in remove_repeats(docs, length=100).collect()}
    want = brute(texts, 100)
    assert [bytes(got[i].kept) for i in range(len(texts))] == want
    assert all(got[i].n_bytes == len((t or "").encode()) for i, t in enumerate(texts))
    assert got[len(texts) - 1].runs is None


def test_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(300)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x" + text[:500]), (2, "y")], "doc_id long, text string")
    got = sorted((x.doc_id or 0, bytes(x.kept)) for x in remove_repeats(docs).collect())
    assert got == [(0, b"x"), (1, b""), (1, b""), (2, b"y")]
    assert remove_repeats(docs.limit(0)).count() == 0
