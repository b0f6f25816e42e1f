"""Token files: ids in a compact binary form, in document order.

Ids are replaced by their frequency rank, so that the most frequent ones take a
single byte.  Ranks are stored little-endian in one to four bytes; how many is
kept apart, two bits a rank, in control bytes.  A reader looks each control
byte up in a table of four lengths and rebuilds all ranks with numpy.

A set of token files is a folder with ``ranks`` (rank and id) and ``tokens``: one
sub-folder per shard, in ascending order of ids, with a row for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.llm import bpe
from motorlake.llm.storage import saved
from motorlake.llm.words import slices

# Bytes of each of the four ranks that a control byte stands for.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)


def _used(counts: np.ndarray) -> np.ndarray:
    """Which of the four places in each control byte hold a rank: the last ones of a document may not."""
    ends = 4 * np.cumsum(-(-counts // 4))
    used = np.ones(ends[-1] if len(ends) else 0, bool)
    for k in range(1, 4):
        used[ends[-counts % 4 >= k] - k] = False
    return used


def pack_ranks(ranks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and their bounds per document, data bytes and their bounds."""
    counts = np.diff(bounds)
    size = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF) + np.uint8(1)
    used = _used(counts)
    quads = np.zeros(len(used), np.uint8)
    quads[used] = size - 1
    control = quads[::4] | quads[1::4] << 2 | quads[2::4] << 4 | quads[3::4] << 6
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4, dtype=np.uint8) < size[:, None]]
    at = np.zeros(len(size) + 1, np.int64)
    np.cumsum(size, out=at[1:])
    return control, np.concatenate([[0], np.cumsum(-(-counts // 4))]).astype(np.int64), data, at[bounds]


def unpack_ranks(control: np.ndarray, data: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranks of consecutive documents with ``counts`` ranks each."""
    size = LENGTHS[control].reshape(-1)[_used(counts)]
    ranks = np.zeros((len(size), 4), np.uint8)
    ranks[np.arange(4, dtype=np.uint8) < size[:, None]] = data
    return ranks.view("<u4").reshape(-1)


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    offsets = pa.array(bounds, pa.int32())
    return pa.BinaryArray.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(data)])


def id_type(spec: str, end_id: int) -> str:
    """The smallest of numpy's types of 16 and 32 bits that holds all ids of a tokenizer and ``end_id``."""
    return "<u2" if max(len(bpe.load_tokenizer(spec)[2]) - 1, end_id) <= 0xFFFF else "<u4"


def tokenize_in_order(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      shards: int | None = None) -> DataFrame:
    """``shard``, ``id``, ``first`` (ids before the document in its shard) and ``ids`` ending in ``end_id``.

    ``ids`` are little-endian numbers of the type ``id_type`` names.  Shards and
    the documents within them ascend by id.  A task encodes each distinct word of
    its texts once.  After the documents of a shard comes a row with ``uses``,
    null elsewhere: how often the shard has each id from 0 on, as 64-bit numbers.
    """
    spec = bpe.read_tokenizer(tokenizer)
    number_type = id_type(spec, end_id)
    shards = shards or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema[id_col].dataType.simpleString()
    # Dealing by range reads the input twice, so nothing is done to the texts before.
    ordered = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .repartitionByRange(shards, "id").sortWithinPartitions("id", "text").withColumn("shard", F.spark_partition_id())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        specials, known = bpe.load_tokenizer(spec)[1], bpe.known_words(spec)
        uses = np.zeros(1, np.int64)
        first, shard = 0, None
        for b in batches:
            texts = b.column("text").to_pylist()
            for s in slices(texts):
                hashes, spell, number, bounds = bpe.hashed_words(texts[s], specials)
                lists = bpe.place_ids(number, bounds, *known.look_up(hashes, spell))
                flat, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy()[1:]
                flat = np.insert(flat.astype(number_type), ends, end_id)
                offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]).astype(np.int64)
                uses = _add(uses, np.bincount(flat))
                part = b.slice(s.start, s.stop - s.start)
                shard = part.column("shard")[:1]
                yield pa.RecordBatch.from_arrays(
                    [part.column("shard"), part.column("id"), pa.array(first + offsets[:-1]),
                     _binary(flat.view(np.uint8), flat.itemsize * offsets), pa.nulls(len(part), pa.binary())],
                    names=["shard", "id", "first", "ids", "uses"])
                first += int(offsets[-1])
        if shard is not None:
            yield pa.RecordBatch.from_arrays(
                [shard, pa.nulls(1, part.schema.field("id").type), pa.array([first]), pa.nulls(1, pa.binary()),
                 pa.array([uses.tobytes()])], names=["shard", "id", "first", "ids", "uses"])

    return ordered.mapInArrow(tokenize, f"shard int, id {kind}, first long, ids binary, uses binary")


def _add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of two arrays, the shorter one filled up with zeros."""
    out = np.zeros(max(len(a), len(b)), np.int64)
    out[:len(a)] += a
    out[:len(b)] += b
    return out


def _ids(column: pa.Array, number_type: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column, and their bounds by row."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), number_type), np.cumsum([0, *map(len, rows)]) // np.dtype(number_type).itemsize


def rank_ids(uses: DataFrame) -> DataFrame:
    """``rank`` (from 0) and ``id``: ids by falling frequency, then by number.  As many rows as ids in use."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for b in batches:
            for row in b.column(0).to_pylist():
                total = _add(total, np.frombuffer(row, np.int64))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    sums = uses.select("uses").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ranked = [(i, r.id) for i, r in enumerate(sums.orderBy(F.desc("n"), "id").select("id").collect())]
    return uses.sparkSession.createDataFrame(ranked, "rank long, id long")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", shards: int | None = None) -> None:
    """Encode every text, a null one as empty, end it with ``end_id`` and write the token files to ``folder``."""
    spark = docs.sparkSession
    rows = saved(tokenize_in_order(docs, tokenizer, end_id, id_col, text_col, shards), "token_ids")
    tokens, ranks = rows.where("uses IS NULL").drop("uses"), rank_ids(rows.where("uses IS NOT NULL"))
    number_type = id_type(bpe.read_tokenizer(tokenizer), end_id)
    ranks.coalesce(1).write.parquet(f"{folder}/ranks")
    ids = np.array([r.id for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], np.int64)
    rank_of = np.zeros(ids.max(initial=0) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                b = batch.slice(lo, 1000)
                flat, bounds = _ids(b.column("ids"), number_type)
                control, controls, data, cuts = pack_ranks(rank_of[flat], bounds)
                yield pa.RecordBatch.from_arrays(
                    [b.column("shard"), b.column("id"), b.column("first"), pa.array(np.diff(bounds)),
                     _binary(control, controls), _binary(data, cuts)],
                    names=["shard", "id", "first", "n_tokens", "control", "data"])

    kind = tokens.schema["id"].dataType.simpleString()
    tokens.mapInArrow(pack, f"shard int, id {kind}, first long, n_tokens long, control binary, data binary") \
        .sortWithinPartitions("shard", "first") \
        .write.option("compression", "zstd").partitionBy("shard").parquet(f"{folder}/tokens")


def read_token_files(spark: SparkSession, folder: str, id_type: str = "bigint", raw: bool = False) -> DataFrame:
    """``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every document.

    ``ids`` is an array<int>, or with ``raw`` the same as little-endian 32-bit numbers in a binary.
    """
    ids = np.array([r.id for r in spark.read.parquet(f"{folder}/ranks").orderBy("rank").collect()], np.int32)
    files = spark.read.schema(f"id {id_type}, first long, n_tokens long, control binary, data binary, shard int") \
        .parquet(f"{folder}/tokens")
    sizes = sorted((r.shard, r.n) for r in files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect())
    before = dict(zip([k for k, _ in sizes], np.cumsum([0, *[n for _, n in sizes]]).tolist()))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                b = batch.slice(lo, 1000)
                counts = b.column("n_tokens").to_numpy()
                joined = [np.frombuffer(b"".join(b.column(c).to_pylist()), np.uint8) for c in ("control", "data")]
                flat = ids[unpack_ranks(*joined, counts)]
                bounds = np.concatenate([[0], np.cumsum(counts)])
                start = b.column("first").to_numpy() + np.array([before[s] for s in b.column("shard").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [b.column("id"), pa.array(start, pa.int64()), b.column("n_tokens"),
                     _binary(flat.view(np.uint8), 4 * bounds) if raw else
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat, pa.int32()))],
                    names=["id", "start", "n_tokens", "ids"])

    return files.mapInArrow(unpack, f"id {id_type}, start long, n_tokens long, ids {'binary' if raw else 'array<int>'}")
