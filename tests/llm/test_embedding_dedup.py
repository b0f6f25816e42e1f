"""Near-duplicate embeddings against all pairs, with many cells, small blocks, dense groups and odd rows."""

import numpy as np
import pytest

from motorlake.llm import embedding_dedup


def brute(rows, threshold=0.9):
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v in rows if v is not None and None not in v
            and np.isfinite(v).all() and np.any(v) and len(v) == len(rows[0][1])}
    ids = sorted(unit)
    m = np.array([unit[i] for i in ids])
    linked = m @ m.T >= threshold
    np.fill_diagonal(linked, False)
    label = np.arange(len(ids))
    while True:
        new = np.minimum(label, np.where(linked, label, len(ids)).min(axis=1))
        if (new == label).all():
            break
        label = new
    out = {i: (0, i) for i, _ in rows}
    return out | {i: (int(linked[k].sum()), ids[label[k]]) for k, i in enumerate(ids)}


def groups_and_noise(seed=3, width=16):
    r = np.random.default_rng(seed)
    near = lambda v, spread: v + spread * r.normal(size=width) / np.sqrt(width)
    centres = [v / np.linalg.norm(v) for v in r.normal(size=(12, width))]
    rows = [v for v in r.normal(size=(300, width))]
    for k, c in enumerate(centres):
        rows += [near(c, 0.1 + 0.05 * k) for _ in range(250 if k == 0 else 3 * k)]
    rows += [rows[5], 7 * rows[5], rows[305] * 1e-30]
    r.shuffle(rows)
    return [(int(i), v.tolist()) for i, v in zip(r.permutation(10 * len(rows)), rows)]


@pytest.mark.parametrize("cell_rows,block", [(10_000, 2048), (60, 40), (25, 7)])
def test_full_reach_equals_all_pairs(spark, cell_rows, block):
    rows = groups_and_noise()
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), reach=1.0,
                                          cell_rows=cell_rows, block=block).collect()
    want = brute(rows)
    assert len(got) == len(rows)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_recall_at_the_threshold(spark):
    r = np.random.default_rng(8)
    x = r.normal(size=(1500, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    z = r.normal(size=x.shape)
    z -= (z * x).sum(axis=1, keepdims=True) * x
    y = 0.905 * x + np.sqrt(1 - 0.905**2) * z / np.linalg.norm(z, axis=1, keepdims=True)
    rows = list(enumerate(np.concatenate([x, y]).tolist()))
    got = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), cell_rows=100)
    found = got.where("n_links > 0").count() / len(rows)
    assert found >= 0.97


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(4, [1.0, 0.0]), (2, [2.0, 0.1]), (2, [2.0, 0.1]), (3, None), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [nan, 1.0]),
            (8, [inf, 1.0]), (9, [1.0]), (10, []), (None, [1.0, 0.0]), (11, [-1.0, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, n_links string")
    got = sorted(((r.vec_id or -1), r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicates(df).collect())
    alone = [(i, 0, i, True) for i in (3, 5, 6, 7, 8, 9, 10, 11)]
    assert got == sorted([(-1, 0, None, True), (2, 1, 2, True), (2, 1, 2, True), (4, 1, 2, False), *alone])
    assert embedding_dedup.near_duplicates(df.limit(0)).count() == 0
