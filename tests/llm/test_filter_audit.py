"""The audit of text filters against a plain run of every order."""

import re
from itertools import permutations

import pytest

from motorlake.llm import filter_audit, queries

NAMES = "ABCDE"


def brute(docs, good, toxic):
    fails = {}
    for row, (i, text, _) in enumerate(docs):
        t = text or ""
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", t) if x]
        fails[row] = {k for k, failed in zip(NAMES, (
            len(w) < 100, 100 * len(set(w)) < 80 * len(w), 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
            re.search(r"[#$%&*|]", t), any(j is not None and i is not None and j < i and (u or "") == t for j, u, _ in docs))) if failed}
    out, shapley = {}, {}
    for part in {p or "" for _, _, p in docs}:
        rows = [r for r in fails if (docs[r][2] or "") == part]
        for order in permutations(NAMES):
            left = set(rows)
            for k, f in enumerate(order):
                gone = {r for r in left if f in fails[r]}
                left -= gone
                shapley[part, f] = shapley.get((part, f), 0) + len(gone)
                out[part, "".join(order), k + 1] = (
                    len(left), len(gone), sum(f in fails[r] for r in rows) - len(gone), sum(fails[r] == {f} for r in rows),
                    sum(docs[r][0] in good for r in gone), sum(docs[r][0] in toxic for r in gone))
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def audited(spark, docs, labels):
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    filters = filter_audit.text_filters(filter_audit.F.coalesce("text", filter_audit.F.lit("")))
    parts, failing = filter_audit.failing_ids(df, filters, copies="E")
    ids = [spark.createDataFrame([(i,) for i in x], "id long") for x in labels]
    rows = filter_audit.audit(parts, failing, list(NAMES), *ids).collect()
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}, len(rows)


def test_equals_plain_run(spark):
    plain = " ".join(f"word{i}" for i in range(120))
    docs = [(1, plain, "en"), (2, plain, "en"), (3, plain + " 100%", "fr"), (4, "few words", "en"), (5, "few words", None), (6, None, "en"),
            (7, "", "fr"), (8, "again " * 200, "en"), (9, "AGAIN " * 200, "en"), (10, "AGAIN " * 200, "en"), (11, "A|B", ""),
            (12, plain.upper(), "de"), (12, plain.upper(), "de"), (None, "few words", "en"), (13, "\x0bfew words " * 99, "de")]
    labels = [1, 2, 8, 8, 12], [4, 9, 10, 99]
    got, n = audited(spark, docs, labels)
    assert got == brute(docs, *map(set, labels))
    assert n == 120 * 5 * 4


def test_no_documents(spark):
    assert audited(spark, [], ([], [])) == ({}, 0)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_given_tables(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    docs = [tuple(r) for r in queries.table(spark, folder, "documents").select("doc_id", "text", "lang").collect()]
    labels = queries.table(spark, folder, "labels").collect()
    want = brute(docs, {r.doc_id for r in labels if r.quality == 1}, {r.doc_id for r in labels if r.toxic == 1})
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in queries.filter_interactions(spark, folder).collect()}
    assert got == want
