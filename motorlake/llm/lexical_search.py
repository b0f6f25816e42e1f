"""Ranked search for the words of a query, over an index in strata of equally long documents.

A document's length enters its score only through a normaliser ``m``, 100 for a
document of average length.  The index groups documents of equal ``m``, and within
such a stratum the documents that hold a term by how often they do.  A term's impact
is then the same for a whole posting list and worked out once.

A search reads every stratum's terms, which bound the scores that it can hold.
Strata are visited from the highest bound down, and a query skips those that
cannot reach its best documents so far.  Terms are 64-bit hashes, so that two
different terms meet about once in 10^19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.llm.storage import saved
from motorlake.llm.words import slices, split_words, text_bounds

SLICE_CHARS = 1 << 18
STRATUM_DOCS = 512
STRATUM_POSTINGS = 100_000
FILE_STRATA = 32
QUERY_TERMS = 1_000_000  # that one pass over the index looks up
MATRIX_CELLS = 1 << 22
INDEX = "m long, ids array<long>, terms array<long>, tfs array<int>, sizes array<int>, docs array<int>"


def term_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, number of terms ``n``, different ``terms`` and how often each occurs (``tfs``), for rows with id and terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (whole.slice(at, 500) for whole in batches for at in range(0, len(whole), 500)):
            texts = b.column("text").to_pylist()
            for s in slices(texts, SLICE_CHARS):
                hashes, starts, _, _ = split_words(texts[s])
                bounds = text_bounds(texts[s], starts)
                text = np.repeat(np.arange(s.stop - s.start), np.diff(bounds))
                order = np.lexsort((hashes, text))
                h, t = hashes[order], text[order]
                first = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (t[1:] != t[:-1])])[:len(h)])
                ends = pa.array(np.searchsorted(t[first], np.arange(s.stop - s.start + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [b.column("id").slice(s.start, s.stop - s.start), pa.array(np.diff(bounds).astype(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array(h[first].view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(np.diff(first, append=len(h)).astype(np.int32)))],
                    names=["id", "n", "terms", "tfs"])

    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(count, f"id {dict(rows.dtypes)['id']}, n long, terms array<long>, tfs array<int>").where("n > 0")


def _stratum(m: int, rows: pa.RecordBatch) -> dict[str, object]:
    """The postings of documents with equal ``m``, ordered by term and number of occurrences."""
    terms, tfs = (rows.column(k).flatten().to_numpy() for k in ("terms", "tfs"))
    doc = np.repeat(np.arange(len(rows), dtype=np.int32), rows.column("terms").value_lengths().to_numpy())
    order = np.lexsort((tfs, terms))
    terms, tfs = terms[order], tfs[order]
    first = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (tfs[1:] != tfs[:-1])]))
    return {"m": m, "ids": rows.column("id").to_numpy(), "terms": terms[first], "tfs": tfs[first],
            "sizes": np.diff(first, append=len(terms)).astype(np.int32), "docs": doc[order]}


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index all documents that have a term; others are never found.  The ids are whole numbers.

    One row per stratum, or part of a large one: ``m``, the documents' ``ids``, and the posting lists: their
    ``terms``, ``tfs`` (occurrences in each of the documents) and ``sizes``, and the places of their ``docs`` in ``ids``.
    A row without id is left out; rows that repeat an id are documents of their own.
    """
    counted = saved(term_counts(docs, id_col, text_col), "term_counts")
    total = counted.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    ordered = counted.select(F.expr(f"50 + 50 * n * {total.docs}L div {total.terms or 1}L").alias("m"), "id", "terms", "tfs") \
        .repartitionByRange("m", "id").sortWithinPartitions("m", "id")

    def strata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("m", pa.int64()), ("ids", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64())),
                            ("tfs", pa.list_(pa.int32())), ("sizes", pa.list_(pa.int32())), ("docs", pa.list_(pa.int32()))])
        for b in batches:
            m = b.column("m").to_numpy()
            edges = np.flatnonzero(np.diff(m, prepend=-1, append=-1))
            filled = np.cumsum(b.column("terms").value_lengths().to_numpy())
            for start, stop in zip(edges, edges[1:]):
                while start < stop:
                    full = np.searchsorted(filled, (filled[start - 1] if start else 0) + STRATUM_POSTINGS, side="right")
                    end = min(stop, start + STRATUM_DOCS, max(full, start + 1))
                    yield pa.RecordBatch.from_pylist([_stratum(int(m[start]), b.slice(start, end - start))], schema=schema)
                    start = end

    # Spark reads up to 4,096 rows of a file at once, which are too many of these.
    return saved(ordered.mapInArrow(strata, INDEX), "search_index", maxRecordsPerFile=FILE_STRATA)


@dataclass(frozen=True)
class Queries:
    """Queries as runs of places in the sorted ``vocabulary``, with a weight for each; ``cuts`` has where each begins and the end."""
    names: pa.Array
    vocabulary: np.ndarray
    places: np.ndarray
    cuts: np.ndarray
    weights: np.ndarray


def _known(vocabulary: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``terms`` in the vocabulary, and which of them are there."""
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    return at, vocabulary[at] == terms


def _document_frequencies(index: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """For each term of the vocabulary the number of documents that hold it."""
    shared = index.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value), np.int64)
        for b in (whole.slice(i, 1) for whole in batches for i in range(len(whole))):
            at, known = _known(shared.value, b.column("terms").flatten().to_numpy())
            np.add.at(total, at[known], b.column("sizes").flatten().to_numpy()[known])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["place", "df"])

    found = index.select("terms", "sizes").mapInArrow(count, "place long, df long").groupBy("place").agg(F.sum("df").alias("df")).toPandas()
    out = np.zeros(len(vocabulary), np.int64)
    out[found["place"].to_numpy(np.int64)] = found["df"].to_numpy(np.int64)
    return out


class _Best:
    """The ``k`` best documents of each query so far."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.least = k, np.ones(queries, np.int64)
        self.scores = [np.empty(0, np.int64)] * queries
        self.ids = [np.empty(0, np.int64)] * queries

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least[query]
        if good.any():
            scores, ids = np.concatenate([self.scores[query], scores[good]]), np.concatenate([self.ids[query], ids[good]])
            order = np.lexsort((ids, -scores))[:self.k]
            self.scores[query], self.ids[query] = scores[order], ids[order]
            if len(order) == self.k:
                self.least[query] = scores[order[-1]]


def _bounds(q: Queries, m: int, terms: np.ndarray, tfs: np.ndarray) -> np.ndarray:
    """The highest score that each query could reach in a stratum, were one document to hold all its largest impacts."""
    at, known = _known(q.vocabulary, terms)
    largest = np.zeros(len(q.vocabulary), np.int64)
    np.maximum.at(largest, at[known], _impact(m, tfs[known]))
    return np.add.reduceat(q.weights * largest[q.places], q.cuts[:-1])


def _impact(m: int, tfs: np.ndarray) -> np.ndarray:
    tf = tfs.astype(np.int64)
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


def _visit(q: Queries, best: _Best, wanted: np.ndarray, cells: int, m: int, ids: np.ndarray, terms: np.ndarray, tfs: np.ndarray,
           sizes: np.ndarray, docs: np.ndarray) -> None:
    """Score the documents of a stratum for the ``wanted`` queries, as many at once as a matrix of ``cells`` impacts holds."""
    at, known = _known(q.vocabulary, terms)
    used, row = np.unique(at[known], return_inverse=True)
    row_of = np.full(len(q.vocabulary), -1)
    row_of[used] = np.arange(len(used))
    row, impact = np.repeat(row, sizes[known]), np.repeat(_impact(m, tfs[known]), sizes[known])
    docs = docs[np.repeat(known, sizes)]
    step = max(1, cells // max(1, len(used)))
    for lo in range(0, len(ids), step):
        part = ids[lo:lo + step]
        here = (docs >= lo) & (docs < lo + step)
        impacts = np.zeros((len(used), len(part)), np.int64)
        impacts[row[here], docs[here] - lo] = impact[here]
        for i in wanted:
            own = slice(q.cuts[i], q.cuts[i + 1])
            rows = row_of[q.places[own]]
            best.add(i, q.weights[own][rows >= 0] @ impacts[rows[rows >= 0]], part)


def _search(index: DataFrame, q: Queries, k: int) -> DataFrame:
    """The best ``k`` documents of each query among those that a task reads, for every task."""
    shared = index.sparkSession.sparkContext.broadcast(q)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        best = _Best(len(q.names), k)
        for b in batches:
            strata = [[b.column(0)[i].as_py(), *(b.column(c)[i].values.to_numpy() for c in range(1, 6))] for i in range(len(b))]
            bounds = np.array([_bounds(q, m, terms, tfs) for m, _, terms, tfs, _, _ in strata])
            for i in np.argsort(-bounds.max(axis=1)) if strata else ():
                if len(wanted := np.flatnonzero(bounds[i] >= best.least)):
                    _visit(q, best, wanted, MATRIX_CELLS, *strata[i])
        yield pa.RecordBatch.from_arrays(
            [q.names.take(pa.array(np.repeat(np.arange(len(q.names)), [len(x) for x in best.ids]))),
             pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))], names=["query", "doc_id", "score"])

    kind = {pa.int64(): "long", pa.int32(): "int"}.get(q.names.type, "string")
    return index.select("m", "ids", "terms", "tfs", "sizes", "docs").mapInArrow(run, f"query {kind}, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: ``id_col``, ``rank`` from 1, ``doc_id`` and ``score``.

    A document's score is the sum, over the query's different terms, of a weight that falls with the number of documents that
    hold the term, times an impact that grows with its occurrences and falls with the document's length, in whole numbers.
    Of equal scores the smaller ``doc_id`` comes first.  A document without any of the terms is not found, so a query may have fewer than
    ``k`` rows, or none if it has no terms or no id.  Rows that repeat a query's id count as one query with all their terms.

    Queries are looked up by up to QUERY_TERMS terms in one pass over the index, so any number of them will do.
    """
    pairs = saved(term_counts(queries, id_col, text_col).select("id", F.explode("terms").alias("term")).distinct(), "query_terms")
    kind = dict(pairs.dtypes)["id"]
    n_docs = index.agg(F.sum(F.size("ids"))).first()[0] or 0
    passes = -(-pairs.count() // QUERY_TERMS)
    found = index.sparkSession.createDataFrame([], f"query {kind}, doc_id long, score long")
    for i in range(passes if n_docs else 0):
        some = pairs.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).orderBy("id").toArrow().combine_chunks()
        names = some.column("id").combine_chunks().dictionary_encode()
        vocabulary, places = np.unique(some.column("term").to_numpy(), return_inverse=True)
        df = _document_frequencies(index, vocabulary)
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * df + 1))).astype(np.int64)
        cuts = np.flatnonzero(np.diff(names.indices.to_numpy(), prepend=-1, append=-1))
        found = found.union(_search(index, Queries(names.dictionary, vocabulary, places, cuts, weights[places]), k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select(F.col("query").alias(id_col), "rank", "doc_id", "score")
