"""Similarity join on word n-grams with Bayesian pruning of candidate pairs.

Every text gets a MinHash sketch of its word shingles.  Sketches that agree on
a band of values put their texts into a common bucket.  Within a bucket, pairs
are compared on more and more MinHash values, and a pair is dropped as soon as
the posterior probability that its Jaccard similarity reaches the threshold
falls below the tolerance.  What remains is verified on the full shingle sets.

Texts with the same words are one node, however many copies there are.  Large
buckets are cut into blocks that are compared two by two, so a task holds two
blocks at a time.  Pairs never leave their task: it reports each text's number
of links and one link that ties it to its group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.storage import saved
from motorlake.llm.words import shingles, slices, sorted_groups, split_words, text_bounds
from motorlake.operators.components import connected_components

SHINGLE = 5
BANDS, ROWS = 25, 5
STEP = 25
BLOCK = 1000


@lru_cache(maxsize=1)
def _functions() -> np.ndarray:
    r = np.random.default_rng(20_240_601)
    return r.integers(0, 2**32, (BANDS * ROWS, 2), np.uint32) | np.array([0, 1], np.uint32)


def sketch(shingle: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of MinHash values per text; a text without shingles has all values at the maximum."""
    low = (shingle >> np.uint64(32)).astype(np.uint32)
    full = np.flatnonzero(np.diff(bounds))
    out = np.full((len(bounds) - 1, BANDS * ROWS), 0xFFFFFFFF, np.uint32)
    if len(full):
        for k, (flip, factor) in enumerate(_functions()):
            out[full, k] = np.minimum.reduceat((low ^ flip) * factor, bounds[full])
    return out


@lru_cache(maxsize=4)
def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """After how many values at least how many must agree for a pair to stay.

    A pair at ``threshold`` has at most m agreements among n values with the
    probability that a Binomial(n, threshold) variable is at most m.  Each step may
    lose an equal share of ``tolerance``, so all of them together lose no more than
    that.  With a uniform prior the posterior probability that the pair reaches
    ``threshold``, the same with n+1 for n, is lower still.
    """
    out, steps = [], range(STEP, BANDS * ROWS + 1, STEP)
    for n in steps:
        chance, m = 0.0, -1
        while chance < tolerance / len(steps):
            m += 1
            chance += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        out.append((n, m))
    return out


def similar_pairs(left: np.ndarray, right: np.ndarray, pairs: np.ndarray, threshold: float,
                  tolerance: float) -> np.ndarray:
    """The rows of ``pairs`` that survive the incremental comparison of their sketches."""
    agree, seen = np.zeros(len(pairs), np.int64), 0
    for n, least in least_matches(threshold, tolerance):
        agree += (left[pairs[:, 0], seen:n] == right[pairs[:, 1], seen:n]).sum(axis=1)
        pairs, agree, seen = pairs[agree >= least], agree[agree >= least], n
    return pairs


def _shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    out = []
    for s in slices(texts):
        hashes, starts, _, _ = split_words(texts[s])
        shingle, bounds = shingles(hashes, text_bounds(texts[s], starts), size)
        out += [np.unique(shingle[a:b]) for a, b in zip(bounds, bounds[1:])]
    return out


def verified(packed: list[bytes], pairs: np.ndarray, size: int, threshold: float) -> np.ndarray:
    """The rows of ``pairs`` whose shingle sets have a Jaccard similarity of ``threshold`` or more."""
    if not len(pairs):
        return pairs
    used, at = np.unique(pairs, return_inverse=True)
    at = at.reshape(pairs.shape)
    unzip = zstandard.ZstdDecompressor()
    sets = _shingle_sets([unzip.decompress(packed[i]).decode() for i in used], size)
    sizes = np.array([len(x) for x in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    order = np.argsort(at[:, 0], kind="stable")
    keep = np.zeros(len(pairs), bool)
    marked = np.zeros(codes.max(initial=0) + 1, bool)
    for rows in np.split(order, np.flatnonzero(np.diff(at[order, 0])) + 1):
        i = at[rows[0], 0]
        marked[codes[cuts[i]:cuts[i + 1]]] = True
        common = np.array([np.count_nonzero(marked[codes[cuts[j]:cuts[j + 1]]]) for j in at[rows, 1]])
        keep[rows] = common >= threshold * (sizes[i] + sizes[at[rows, 1]] - common) - 1e-9
        marked[codes[cuts[i]:cuts[i + 1]]] = False
    return pairs[keep]


def _roots(n: int, pairs: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that ``pairs`` connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[pairs[:, 0]], root[pairs[:, 1]])
        new = root.copy()
        np.minimum.at(new, pairs[:, 0], low)
        np.minimum.at(new, pairs[:, 1], low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def similar_texts(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4, size: int = SHINGLE,
                  id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """One row per document: ``id_col``, ``class_id``, ``n_copies``, ``n_links``.

    Two texts are linked if the sets of their ``size``-word shingles have a
    Jaccard similarity of ``threshold`` or more; ``class_id`` is the smallest id
    among the documents that links connect.  ``n_copies`` counts the documents
    with the same words (case and punctuation ignored), ``n_links`` the other texts
    linked to this one.  A text of fewer than ``size`` words has one shingle.  Null
    texts count as empty, and texts without words are copies of one another.
    A pair at the threshold shares no bucket with a chance of 5 in 100,000, and
    is dropped unseen with a chance of ``tolerance`` at most.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zip_ = zstandard.ZstdCompressor(level=3)
        for b in batches:
            texts = b.column(1).to_pylist()
            for s in slices(texts):
                hashes, starts, _, _ = split_words(texts[s])
                bounds = text_bounds(texts[s], starts)
                values = sketch(*shingles(hashes, bounds, size))
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(s.start, s.stop - s.start),
                    pa.array([hashlib.blake2b(hashes[x:y].tobytes(), digest_size=16).digest()
                              for x, y in zip(bounds, bounds[1:])], pa.binary()),
                    pa.array([v.tobytes() if y > x else None for v, x, y in zip(values, bounds, bounds[1:])], pa.binary()),
                    pa.array([zip_.compress(t.encode()) for t in texts[s]], pa.binary())],
                    names=["id", "node", "sketch", "packed"])

    signed = saved(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
                   .mapInArrow(sign, f"id {kind}, node binary, sketch binary, packed binary"), "signed_texts")

    # Buckets with two different texts or more, cut into blocks.
    band = 4 * ROWS
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: F.xxhash64(i, F.substring(F.col("sketch"), i * band + 1, F.lit(band))))
    members = saved(signed.where("sketch IS NOT NULL").select("node", F.posexplode(keys).alias("band", "bucket")).distinct(),
                    "buckets")
    # Texts that agree on several bands meet in several buckets of the same members; the first of these does for all.
    alike = [F.bit_xor(F.xxhash64("node", F.lit(k))).alias(f"members{k}") for k in (0, 1)]
    sizes = saved(members.groupBy("bucket").agg(F.count("*").alias("count"), F.first("band").alias("band"), *alike)
                  .where("count > 1").groupBy("count", "members0", "members1")
                  .agg(F.min_by("bucket", "band").alias("bucket")).select("bucket", "count"), "bucket_sizes")
    blocks = F.ceil(F.col("count") / block).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    placed = members.join(sizes, "bucket").withColumn("own", own).select(
        "node", "band", "bucket", "own", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")) \
        .select("node", "band", "bucket", "own", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
    texts = signed.groupBy("node").agg(F.first("sketch").alias("sketch"), F.first("packed").alias("packed"))
    dealt = placed.join(texts, "node").repartition("bucket", "lo", "hi").sortWithinPartitions("bucket", "lo", "hi")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[bytes, bytes, int]] = []
        for t in sorted_groups(batches, ["bucket", "lo", "hi"]):
            nodes, own_ = t.column("node").to_pylist(), t.column("own").to_numpy()
            lo, hi = t.column("lo")[0].as_py(), t.column("hi")[0].as_py()
            order = sorted(range(len(nodes)), key=nodes.__getitem__)
            values = np.frombuffer(b"".join(t.column("sketch").to_pylist()), np.uint32).reshape(len(nodes), -1)[order]
            own_ = own_[order]
            bands, band_ = values.reshape(len(nodes), BANDS, ROWS), t.column("band")[0].as_py()
            pairs = [np.empty((0, 2), np.int64)]
            for i in range(len(nodes) - 1):
                j = np.arange(i + 1, len(nodes))
                if lo != hi:
                    j = j[own_[j] != own_[i]]
                # A pair with several common bands counts in the first.
                j = j[~(bands[j, :band_] == bands[i, :band_]).all(axis=2).any(axis=1)]
                pairs.append(similar_pairs(values, values, np.stack([np.full(len(j), i), j], axis=1), threshold, tolerance))
            packed = t.column("packed").to_pylist()
            kept = verified([packed[k] for k in order], np.concatenate(pairs), size, threshold)
            if len(kept):
                links = np.bincount(kept.ravel(), minlength=len(nodes))
                root = _roots(len(nodes), kept)
                found += [(nodes[order[k]], nodes[order[root[k]]], int(links[k])) for k in np.flatnonzero(links)]
            if len(found) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["node", "tie", "links"])
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["node", "tie", "links"])

    links = saved(dealt.mapInArrow(link, "node binary, tie binary, links long"), "links")
    groups = connected_components(links, "node", "tie")
    copies = signed.groupBy("node").agg(F.min("id").alias("first_id"), F.count("*").alias("n_copies"))
    known = copies.join(links.groupBy("node").agg(F.sum("links").alias("n_links")), "node", "left") \
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    known = saved(known.where("n_copies > 1 OR n_links IS NOT NULL"), "linked_texts")
    firsts = saved(known.groupBy("component").agg(F.min("first_id").alias("class_id")), "classes")
    known = saved(known.join(firsts, "component").select("node", "class_id", "n_copies", "n_links"), "text_classes")
    return signed.select("id", "node").join(known, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_first_of_class(docs: DataFrame, id_col: str = "doc_id", **options: object) -> DataFrame:
    """The rows of ``docs`` without those whose class has a document of smaller id; rows without id stay."""
    gone = similar_texts(docs, id_col=id_col, **options).where(F.col(id_col) != F.col("class_id")) \
        .select(F.col(id_col).alias("gone_id")).distinct()
    return docs.join(gone, docs[id_col] == gone.gone_id, "left_anti")
