"""Exact de-duplication against a brute-force version, over one and several batches."""

import hashlib
import re

from motorlake.llm.exact_dedup import deduplicate, drop_known_texts, new_index

ROWS = [(5, "a  b"), (3, "a\tb"), (9, "a\x0b\r\nb"), (4, "c"), (7, None), (6, ""), (8, " "), (2, "c "), (1, "a\xa0b"),
        (10, "x" * 200_000), (11, "x" * 200_000), (12, "ÿ"), (12, "ÿ"), (None, "c")]


def digest(text):
    return hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).digest()


def test_one_batch_matches_brute_force(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    got = deduplicate(docs, **new_index(docs), buckets=3).collect()
    groups = {}
    for i, t in ROWS:
        groups.setdefault(digest(t), []).append(i)
    want = []
    for i, t in ROWS:
        ids = groups[digest(t)]
        keep = min((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, digest(t)))
    key = lambda r: (r[0] is None, r[0] or 0)
    assert sorted((tuple(r[:4]) + (bytes(r.digest),) for r in got), key=key) == sorted(want, key=key)


def test_later_batches_yield_to_the_index_and_repeat_safely(spark):
    first = spark.createDataFrame([(10, "a"), (11, "b")], "doc_id long, text string")
    later = spark.createDataFrame([(1, "a"), (2, "c"), (3, "c"), (4, "d")], "doc_id long, text string")
    index = new_index(first)
    deduplicate(first, **index, buckets=2).collect()
    for _ in range(2):
        got = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(later, **index).collect()}
        assert got == {1: (10, False), 2: (2, True), 3: (2, False), 4: (4, True)}
        assert spark.table(index["index"]).count() == 4


def test_kept_rows_have_all_columns(spark):
    docs = spark.createDataFrame([(1, "a", "x", "k"), (2, "a", "y", "k"), (None, "b", None, "k"), (1, "c", "z", "k")],
                                 "doc_id long, text string, digest string, kept string")
    got = drop_known_texts(docs, **new_index(docs), buckets=2)
    assert got.columns == docs.columns
    assert sorted(r.digest or "" for r in got.collect()) == ["", "x", "z"]
    empty = docs.limit(0)
    assert drop_known_texts(empty, **new_index(empty), buckets=2).count() == 0
