"""Near-duplicate embeddings: spherical k-means cells, blocked cosine products, one vector kept per group.

Spherical k-means cuts the vectors into cells.  Cosine products are computed
within cells only, in blocks, so a task holds two blocks at a time.  Two vectors
within an angle t of each other may lie on both sides of a cell border, but then
one of them is within t/2 of it.  So each vector also visits the cells whose border
is near, which makes the search as complete as its ``reach`` asks for.

A dense group of any size costs no comparisons among its own vectors: those within
t/2 of their cell's centre are within t of each other, so all of them are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.storage import saved
from motorlake.llm.words import sorted_groups
from motorlake.operators.components import connected_components

CELL_ROWS = 1000
MAX_CELLS = 8192
SAMPLE_PER_CELL = 50
BLOCK = 2048


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of each id with a vector that has a direction and the most usual length."""
    vector = F.col(vector_col)
    norm = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = vectors.where(F.col(id_col).isNotNull() & (norm > 0) & (norm < float("inf"))) \
        .select(F.col(id_col).alias("id"), vector.alias("vector"))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual.n if usual else 0)) \
        .groupBy("id").agg(F.max_by("vector", F.xxhash64("vector")).alias("vector"))


def fit_cells(vectors: DataFrame, cell_rows: int = CELL_ROWS, threshold: float = 0.9) -> np.ndarray:
    """Unit centres of about one cell per ``cell_rows`` vectors, MAX_CELLS at most.

    They are learnt from about SAMPLE_PER_CELL vectors a cell, chosen by a hash of
    the id.  Of centres as near to each other as duplicates one stays, so that no
    border runs through a dense group.
    """
    n = vectors.count()
    cells = min(-(-n // cell_rows), MAX_CELLS)
    if cells < 2:
        return np.zeros((1, 1))
    sample = vectors.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_003)) < 1_000_003 * SAMPLE_PER_CELL * cells / n)
    points = sample.select(array_to_vector("vector").alias("features")).cache()
    model = KMeans(k=cells, distanceMeasure="cosine", initMode="random", maxIter=8, seed=1).fit(points)
    points.unpersist()
    centres = np.array(model.clusterCenters())
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    kept: list[int] = []
    for i, row in enumerate(centres):
        if not kept or (centres[kept] @ row).max() < threshold:
            kept.append(i)
    return centres[kept]


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    m = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    m /= np.abs(m).max(axis=1, keepdims=True)  # very small or large components would lose digits when squared
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def place(vectors: DataFrame, centres: np.ndarray, threshold: float, reach: float) -> DataFrame:
    """Each vector's ``home`` cell, the other cells ``near`` enough to visit, and whether it is at the ``core`` of its own."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)
    half = np.sqrt((1 - threshold) / 2)  # the sine of half the angle between vectors at the threshold
    core_cosine = np.sqrt((1 + threshold) / 2) + 1e-12

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = shared.value
        apart = np.sqrt(np.maximum(2 - 2 * c @ c.T, 1e-12))
        for whole in batches:
            for at in range(0, len(whole), 1024):
                b = whole.slice(at, 1024)
                if len(c) == 1:
                    home, core, near = np.zeros(len(b), np.int32), np.zeros(len(b), bool), np.zeros((len(b), 1), bool)
                else:
                    cosine = _unit(b.column("vector")) @ c.T
                    home, top = cosine.argmax(axis=1).astype(np.int32), cosine.max(axis=1)
                    core, near = top >= core_cosine, top[:, None] - cosine <= reach * half * apart[home]
                    near[np.arange(len(b)), home] = False
                ends = np.concatenate([[0], np.cumsum(near.sum(axis=1))]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(near)[1].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(home), lists, pa.array(core)],
                                                 names=[*b.schema.names, "home", "near", "core"])

    kind = dict(vectors.dtypes)
    return vectors.mapInArrow(assign, f"id {kind['id']}, vector {kind['vector']}, home int, near array<int>, core boolean")


def _deal(placed: DataFrame, block: int) -> DataFrame:
    """One row for each pair of blocks (``i``, ``j``) of a ``cell`` that a vector takes part in.

    Vectors at the core fill blocks of their own, which are not compared with each other.
    """
    rows = placed.withColumn("cell", F.explode(F.concat(F.array("home"), "near"))) \
        .withColumn("core", F.col("core") & (F.col("cell") == F.col("home")))
    blocks = lambda core: F.ceil(F.count_if(F.col("core") == core) / block).cast("int")
    sizes = rows.groupBy("cell").agg(blocks(False).alias("outer"), blocks(True).alias("inner"))
    spread = F.xxhash64("id", F.lit("block"))
    own = F.when(F.col("core"), F.col("outer") + F.pmod(spread, "inner")).otherwise(F.pmod(spread, "outer")).cast("int")
    last = F.when(F.col("core"), F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    return rows.join(sizes, "cell").withColumn("own", own).where(last >= 0) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), last))) \
        .select("cell", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "vector", "home",
                F.when(F.col("cell") == F.col("home"), F.col("near")).otherwise(F.array().cast("array<int>")).alias("near"))


def _already_compared(cell: int, home: np.ndarray, near: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``barred`` and ``column``: rows a and b must not be compared here if barred[a, column[b]] or barred[b, column[a]].

    Two visitors meet in their own cells.  A visitor from a smaller cell that b
    visits in turn has met b there.
    """
    homes = np.unique(home[home != cell])
    column = np.where(home == cell, len(homes), np.searchsorted(homes, home))
    barred = np.zeros((len(home), len(homes) + 1), bool)
    barred[home != cell, :-1] = True
    row, value = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy()), near.flatten().to_numpy()
    at = np.searchsorted(homes, value)
    met = (value < cell) & (at < len(homes))
    met[met] = homes[at[met]] == value[met]
    barred[row[met], at[met]] = True
    return barred, column


def _labels(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the rows and columns of a link matrix the first column of the group that links tie them into."""
    n = linked.shape[1]
    cols = np.arange(n)
    while True:
        rows = np.where(linked, cols, n).min(axis=1)
        new = np.minimum(cols, np.where(linked, rows[:, None], n).min(axis=0))
        if (new == cols).all():
            return rows, cols
        cols = new


def _compare(groups: Iterator[pa.Table], threshold: float) -> Iterator[pa.RecordBatch]:
    for t in groups:
        cell, i, j = (t.column(k)[0].as_py() for k in ("cell", "i", "j"))
        unit, own, home = _unit(t.column("vector")), t.column("own").to_numpy(), t.column("home").to_numpy()
        barred, column = _already_compared(cell, home, t.column("near").combine_chunks())
        left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
        linked = unit[left] @ unit[right].T >= threshold
        linked &= ~(barred[left][:, column[right]] | barred[right][:, column[left]].T)
        if i == j:
            np.fill_diagonal(linked, False)
        a, b = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        if not len(a):
            continue
        linked = linked[np.ix_(a, b)]
        rows, cols = _labels(linked)
        ids = t.column("id").combine_chunks()
        names = ids.take(pa.array(right[b]))
        parts = [(ids.take(pa.array(left[a])), linked.sum(axis=1), rows)]
        if i != j:
            parts.append((names, linked.sum(axis=0), cols))
        for who, n, label in parts:
            yield pa.RecordBatch.from_arrays([who, pa.array(n.astype(np.int64)), names.take(pa.array(label))],
                                             names=["id", "n_links", "tied_to"])
        if i == j:  # ties between the groups of its rows and of its columns
            yield pa.RecordBatch.from_arrays([names, pa.array(np.zeros(len(b), np.int64)), names.take(pa.array(cols))],
                                             names=["id", "n_links", "tied_to"])


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                    reach: float = 0.4, cell_rows: int = CELL_ROWS, block: int = BLOCK) -> DataFrame:
    """Groups of vectors tied together by links, pairs with a cosine of ``threshold`` or more.

    One row per row of ``vectors``: ``id_col``, ``n_links`` (other ids linked directly), ``component_id``
    (smallest id reachable by links, itself included) and ``kept`` (it is that id).

    No link below the threshold is reported.  With ``reach`` 1 all others are found;
    0.4 finds more than 99% of those right at the threshold, and of closer ones
    practically all, with far fewer comparisons.

    A vector that is null or zero, holds null or non-finite components or has
    another length than most links with nothing.  Rows that repeat an id share one
    result; if their vectors differ, one of them counts.  A row without id links with
    nothing and stays.  Equal vectors link like any others.
    """
    usable = saved(usable_vectors(vectors, id_col, vector_col), "vectors")
    placed = saved(place(usable, fit_cells(usable, cell_rows, threshold), threshold, reach), "cells")
    kind = dict(placed.dtypes)["id"]
    links = saved(_deal(placed, block).repartition("cell", "i", "j").sortWithinPartitions("cell", "i", "j").mapInArrow(
        lambda batches: _compare(sorted_groups(batches, ["cell", "i", "j"]), threshold),
        f"id {kind}, n_links long, tied_to {kind}"), "links")
    core = placed.where("core")
    cores = core.groupBy("home").agg((F.count("*") - 1).alias("n_links"), F.min("id").alias("tied_to"))
    links = links.union(core.join(cores, "home").select("id", "n_links", "tied_to"))
    groups = connected_components(links, "id", "tied_to")
    found = links.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(groups, F.col("id") == F.col("node"), "left")
    ids = vectors.select(F.col(id_col).alias("id"))
    component = F.coalesce("component", "id")
    return ids.join(found.select("id", "n_links", "component"), "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))
