"""Removal of long byte strings that occur more than once in a corpus, by sparse suffix arrays.

Any string of ``length`` bytes holds an anchor: of its 50-byte pieces the one with
the smallest hash.  Equal strings have their anchor in the same place, so it is
enough to compare strings whose anchors are equal.  Anchors that occur once are
dropped; the others are gathered with the bytes around them, each distinct
surrounding once.

A task then sorts the suffixes that begin at its anchors, and likewise the
reversed text before them.  Sorting is deep-shallow: a multikey quicksort on
eight bytes at a time orders suffixes to a shallow depth, and blind tries order
the groups that still agree there, which have long common prefixes.  Common
prefix lengths of neighbours tell which anchors agree on how many bytes to
either side, and so which strings around them are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.storage import saved
from motorlake.llm.words import WINDOW, mix, powers, sorted_groups

PIECE = 50
SHALLOW_WORDS = 4
CONTEXTS = 20_000


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For the strings of ``length`` bytes within texts that end at ``ends``: each run of strings with one anchor.

    Gives the anchor's position and hash, and the positions of the run's first and last string.
    """
    span = length - PIECE + 1
    up, down = powers(2 * WINDOW)
    for lo in range(0, len(data), WINDOW):
        part = data[lo:lo + WINDOW + length - 1]
        n = len(part) - length + 1
        if n <= 0:
            return
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=total[1:])
        hashes = mix((total[PIECE:] - total[:-PIECE]) * down[:len(total) - PIECE])
        least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        rest = span - width
        at = ((np.minimum(least[:-rest], least[rest:]) if rest else least) & np.uint64(0xFFFFFFFF)).astype(np.int64)[:n]
        crossing = np.zeros(n + 1, np.int64)
        near = ends[(ends > lo) & (ends < lo + n + length)] - lo
        np.add.at(crossing, np.clip(near - length + 1, 0, n), 1)
        np.add.at(crossing, np.minimum(near, n), -1)
        whole = np.cumsum(crossing[:-1]) == 0
        new = np.ones(n, bool)
        new[1:] = (at[1:] != at[:-1]) | (whole[1:] != whole[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], n) - 1
        first, last = first[whole[first]], last[whole[first]]
        yield at[first] + lo, hashes[at[first]], first + lo, last + lo


def common_prefix(a: bytes, b: bytes) -> int:
    if a == b:
        return len(a)
    lo, hi = 0, min(len(a), len(b))
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if a[lo:mid] == b[lo:mid]:
            lo = mid
        else:
            hi = mid - 1
    return lo


class _Node:
    """A branching point of a blind trie: how many bytes are shared below it, and the children by next byte."""
    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict):
        self.depth, self.children = depth, children


def blind_trie_order(texts: list[bytes], rows: list[int]) -> tuple[list[int], list[int]]:
    """``rows`` sorted by text, and the common prefix length of each with the one before."""
    root: _Node | list[int] = [rows[0]]
    for row in rows[1:]:
        text, node = texts[row], root
        while isinstance(node, _Node):  # blind: only branching bytes are looked at
            node = node.children.get(text[node.depth] if node.depth < len(text) else -1) or next(iter(node.children.values()))
        near = texts[node[0]]
        depth = common_prefix(text, near)
        if depth == len(text) == len(near):
            node.append(row)
            continue
        byte = lambda t: t[depth] if depth < len(t) else -1
        parent, node = None, root
        while isinstance(node, _Node) and node.depth < depth:
            parent, node = node, node.children[text[node.depth]]
        if isinstance(node, _Node) and node.depth == depth:
            node.children[byte(text)] = [row]
            continue
        split = _Node(depth, {byte(near): node, byte(text): [row]})
        if parent is None:
            root = split
        else:
            parent.children[text[parent.depth]] = split
    order, shared, stack, between = [], [], [(root, 0)], 0
    while stack:
        node, between = stack.pop()
        if isinstance(node, _Node):
            kids = [node.children[k] for k in sorted(node.children)]
            stack += [(kid, node.depth) for kid in kids[:0:-1]] + [(kids[0], between)]
        else:
            order += node
            shared += [between] + [len(texts[node[0]])] * (len(node) - 1)
    return order, shared


def deep_shallow_order(groups: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``texts`` within their groups, and the common prefix length of each with the one before (0 across groups)."""
    width = 8 * SHALLOW_WORDS
    words = np.frombuffer(b"".join(t[:width].ljust(width, b"\0") for t in texts), ">u8").reshape(-1, SHALLOW_WORDS)
    order = np.argsort(groups, kind="stable")
    tied = np.concatenate([[False], groups[order][1:] == groups[order][:-1]])
    for k in range(SHALLOW_WORDS):  # sort what is still tied by the next eight bytes
        block = np.cumsum(~tied)
        order = order[np.lexsort((words[order, k], block))]
        tied[1:] &= words[order, k][1:] == words[order, k][:-1]
    shared = np.zeros(len(texts), np.int64)
    starts = np.flatnonzero(~tied)
    for a, z in zip(starts.tolist(), [*starts[1:].tolist(), len(texts)]):
        if a and groups[order[a]] == groups[order[a - 1]]:
            shared[a] = -1  # ends within the shallow depth; set below
        if z - a > 1:
            rows, lengths = blind_trie_order(texts, order[a:z].tolist())
            order[a:z], shared[a + 1:z] = rows, lengths[1:]
    for a in np.flatnonzero(shared < 0):
        shared[a] = common_prefix(texts[order[a - 1]], texts[order[a]])
    return order, shared


def repeated_runs(groups: np.ndarray, copies: np.ndarray, before: list[bytes], after: list[bytes],
                  length: int) -> list[list[tuple[int, int]]]:
    """For each surrounding the ranges of bytes, relative to its anchor, that strings with a copy elsewhere cover.

    ``before`` holds the bytes ahead of the anchor in reverse, ``after`` those from it on.
    """
    n = len(groups)
    right, right_shared = deep_shallow_order(groups, after)
    left, left_shared = deep_shallow_order(groups, before)
    most, least = np.array([len(x) for x in before]), length - np.array([len(x) for x in after])
    valid = np.zeros((n, int(most.max(initial=0)) + 1), bool)
    same_right, same_left = np.empty(n, np.int64), np.empty(n, np.int64)
    for ahead in range(valid.shape[1]):  # strings that begin so many bytes ahead of their anchor
        same_right[right] = np.cumsum(right_shared < length - ahead)
        # Nothing lies ahead at 0: all of a group agree there.
        same_left[left] = np.cumsum(left_shared < ahead) if ahead else 0
        here = np.flatnonzero((least <= ahead) & (ahead <= most))
        _, which, times = np.unique(same_right[here] * (n + 1) + same_left[here], return_inverse=True, return_counts=True)
        valid[here, ahead] = (times[which] > 1) | (copies[here] > 1)
    edges = np.diff(np.pad(valid.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    (row, lo), (_, hi) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    out: list[list[tuple[int, int]]] = [[] for _ in range(n)]
    for r, a, z in zip(row.tolist(), lo.tolist(), hi.tolist()):
        out[r].append((1 - z, length - a))
    return out


def _unzip(column: pa.Array) -> list[bytes]:
    unzip = zstandard.ZstdDecompressor()
    return [unzip.decompress(x) for x in column.to_pylist()]


def find_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text_hash``, ``packed`` text and ``runs`` for every row of ``docs``.

    ``runs`` are the maximal ranges (``lo``, ``hi``) of UTF-8 bytes covered by strings
    of ``length`` bytes that also begin anywhere else in the corpus, the same text
    included; null if there are none.  Null texts count as empty.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zip_ = zstandard.ZstdCompressor(level=3)
        for b in batches:
            yield pa.RecordBatch.from_arrays([*b.columns[:2], pa.array(
                [zip_.compress(t.encode()) for t in b.column(2).to_pylist()], pa.binary())],
                names=["id", "text_hash", "packed"])

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo in range(0, b.num_rows, 1000):
                part = b.slice(lo, 1000)
                texts = [t.encode() for t in part.column(2).to_pylist()]
                ends = np.cumsum([len(t) for t in texts])
                for at, hashes, first, last in anchors(np.frombuffer(b"".join(texts), np.uint8), ends, length):
                    text = np.searchsorted(ends, first, side="right")
                    begin = np.concatenate([[0], ends])[text]
                    rows = pa.array(text)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(rows), part.column(1).take(rows), pa.array(hashes.view(np.int64)),
                         pa.array(at - begin), pa.array((at - last).astype(np.int32)), pa.array((at - first).astype(np.int32))],
                        names=["id", "text_hash", "anchor", "at", "least", "most"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    packed = rows.mapInArrow(pack, f"id {kind}, text_hash long, packed binary")
    found = saved(rows.mapInArrow(find_anchors, f"id {kind}, text_hash long, anchor long, at long, least int, most int"),
                  "anchors")
    often = saved(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated_anchors")
    wanted = found.join(often, "anchor").groupBy("id", "text_hash") \
        .agg(F.collect_set(F.struct("anchor", "at", "least", "most")).alias("anchors"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[bytes] = set()
        for b in batches:
            for lo in range(0, b.num_rows, 200):
                part, out = b.slice(lo, 200), []
                for i, th, text, marks in zip(part.column(0).to_pylist(), part.column(1).to_pylist(),
                                              _unzip(part.column(2)), part.column(3)):
                    for anchor, at, least, most in zip(*(marks.values.field(k).to_pylist() for k in range(4))):
                        around = text[at - most:at - least + length]
                        key = hashlib.blake2b(around, digest_size=16, key=b"%d %d" % (anchor, most)).digest()
                        out.append((i, th, at, key, anchor, most, None if key in sent else around))
                        sent.add(key)
                    if len(sent) > 200_000:
                        sent.clear()
                    if len(out) > 5000:
                        yield batch(out, part.schema.field(0).type)
                        out = []
                yield batch(out, part.schema.field(0).type)

    def batch(out: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * 7
        types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          names=["id", "text_hash", "at", "key", "anchor", "most", "around"])

    same = packed.id.eqNullSafe(wanted.id) & (packed.text_hash == wanted.text_hash)
    places = saved(packed.join(wanted, same).select(packed.id, packed.text_hash, "packed", "anchors").mapInArrow(
        surroundings, f"id {kind}, text_hash long, at long, key binary, anchor long, most int, around binary"),
        "surroundings")
    distinct = places.groupBy("anchor", "key", "most").agg(
        F.first("around", ignorenulls=True).alias("around"), F.count("*").alias("copies"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in sorted_groups(batches, ["anchor"], CONTEXTS):
            most, around = t.column("most").to_pylist(), t.column("around").to_pylist()
            runs = repeated_runs(t.column("anchor").to_numpy(), t.column("copies").to_numpy(),
                                 [x[:m][::-1] for x, m in zip(around, most)], [x[m:] for x, m in zip(around, most)], length)
            keys = t.column("key").to_pylist()
            found_ = [(k, a, z) for k, r in zip(keys, runs) for a, z in r]
            if found_:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found_)], names=["key", "lo", "hi"])

    covered = saved(distinct.repartition("anchor").sortWithinPartitions("anchor")
                    .mapInArrow(compare, "key binary, lo long, hi long"), "covered")
    # Ranges of one text that touch become one run.
    merge = F.aggregate(
        F.sort_array("ranges"), F.array().cast("array<struct<lo:long,hi:long>>"),
        lambda done, r: F.when((F.size(done) > 0) & (F.element_at(done, -1)["hi"] >= r["lo"]), F.concat(
            F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["lo"].alias("lo"), F.greatest(F.element_at(done, -1)["hi"], r["hi"]).alias("hi")))))
        .otherwise(F.concat(done, F.array(r))))
    runs = places.select("id", "text_hash", "at", "key").join(covered, "key") \
        .groupBy(F.col("id").alias("run_id"), F.col("text_hash").alias("run_hash")) \
        .agg(F.collect_set(F.struct((F.col("at") + F.col("lo")).alias("lo"), (F.col("at") + F.col("hi")).alias("hi"))).alias("ranges")) \
        .select("run_id", "run_hash", merge.alias("runs"))
    mine = packed.id.eqNullSafe(runs.run_id) & (packed.text_hash == runs.run_hash)
    return packed.join(runs, mine, "left").select("id", "text_hash", "packed", "runs")


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_bytes``, ``kept`` (binary: the bytes left) and ``runs`` (those removed).

    Cuts may fall within a character, so ``kept`` need not be valid UTF-8.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    found = find_repeats(docs, length, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                b = batch.slice(lo, 1000)
                texts, kept = _unzip(b.column(2)), []
                for text, runs in zip(texts, b.column(3).to_pylist()):
                    edges = [0, *(x for r in runs or () for x in (r["lo"], r["hi"])), len(text)]
                    kept.append(b"".join(text[a:z] for a, z in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array([len(t) for t in texts], pa.int64()),
                                                  pa.array(kept, pa.binary()), b.column(3)],
                                                 names=[id_col, "n_bytes", "kept", "runs"])

    return found.mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, kept binary, runs array<struct<lo:long,hi:long>>")
