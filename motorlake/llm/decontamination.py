"""Benchmark decontamination by greedy string tiling.

Seeds, hashes of a few consecutive words, are joined between documents and
benchmark items.  For every document and item the longest match is marked again
and again, each word at most once, until none is left.  Karp-Rabin hashes of the
words not marked yet find it: once for each length tried, on both texts.  The
share of the item's words that end up marked tells whether the document contains
it, in whatever order its parts stand.  Each text lists where a seed stands, never
the pairs of places, so that a phrase repeated without end takes no more room than
the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.storage import saved
from motorlake.llm.words import powers, shingles, slices, split_words, text_bounds

SEED_WORDS = 5
FILTER_BITS, PAGE_BITS = 22, 15


class _Side:
    """The seeds of one text that the other text has too, and which of them are still free."""

    def __init__(self, at: np.ndarray, seeds: np.ndarray, size: int):
        self.at, first = np.unique(at, return_index=True)
        self.size, self.free = size, np.ones(len(self.at), bool)
        up, self.down = powers(1 << len(self.at).bit_length())
        self.total = np.zeros(len(self.at) + 1, np.uint64)
        np.cumsum(seeds[first].astype(np.uint64) * up[:len(self.at)], out=self.total[1:])
        self.measure()

    def measure(self) -> None:
        """For each seed, how many free ones stand in a row from there on."""
        n = len(self.at)
        last = ~self.free
        last[:-1] |= (np.diff(self.at) != 1) | ~self.free[1:]
        last[-1:] = True
        stops = np.flatnonzero(last)
        self.row = np.where(self.free, stops[np.searchsorted(stops, np.arange(n))] - np.arange(n) + 1, 0)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and Karp-Rabin hashes of ``k`` free seeds in a row."""
        i = np.flatnonzero(self.row >= k)
        return self.at[i], (self.total[i + k] - self.total[i]) * self.down[i]

    def mark(self, start: int, words: int) -> None:
        self.free[slice(*np.searchsorted(self.at, (start - self.size + 1, start + words)))] = False


def tile(doc_at: np.ndarray, doc_seeds: np.ndarray, item_at: np.ndarray, item_seeds: np.ndarray,
         size: int) -> list[tuple[int, int, int]]:
    """Tiles (start in the document, start in the item, words) from the places of seeds of ``size`` words.

    Of equally long matches the one earliest in the document, then in the item, is marked first.
    """
    doc, item = _Side(doc_at, doc_seeds, size), _Side(item_at, item_seeds, size)
    tiles: list[tuple[int, int, int]] = []
    most = len(item.at)
    while most := min(most, doc.row.max(initial=0), item.row.max(initial=0)):
        k, over = 0, most + 1
        while over - k > 1:
            middle = (k + over) // 2
            k, over = (middle, over) if np.isin(item.windows(middle)[1], doc.windows(middle)[1]).any() else (k, middle)
        if not k:
            break
        words, places = k + size - 1, {}
        for i, h in zip(*(x[::-1].tolist() for x in item.windows(k))):
            places.setdefault(h, []).append(i)
        at, hashes = doc.windows(k)
        shared = np.isin(hashes, np.fromiter(places, np.uint64, len(places)))
        used, end = np.zeros(int(item.at[-1]) + size, bool), 0
        for d, h in zip(at[shared].tolist(), hashes[shared].tolist()):
            left = places.get(h)
            if d < end or not left:
                continue
            while left and used[left[-1]:left[-1] + words].any():
                left.pop()
            if left:
                i, end = left.pop(), d + words
                used[i:i + words] = True
                doc.mark(d, words)
                item.mark(i, words)
                tiles.append((d, i, words))
        doc.measure()
        item.measure()
        most = k - 1
    return sorted(tiles)


def seed_places(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each seed of ``texts`` in order: its hash, text and place, and each text's number of words."""
    hashes, starts, _, _ = split_words(texts)
    words = text_bounds(texts, starts)
    seed, bounds = shingles(hashes, words, size)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    return seed, text, np.arange(len(seed)) - bounds[text], np.diff(words)


def by_seed(seed: np.ndarray, text: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """One entry for each text and distinct seed in it: text, seed and the list of its places."""
    order = np.lexsort((at, seed, text))
    seed, text = seed[order], text[order]
    new = np.flatnonzero(np.concatenate([np.ones(min(len(seed), 1), bool), (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])]))
    return text[new], seed[new].view(np.int64), pa.ListArray.from_arrays(pa.array([*new, len(seed)], pa.int32()), pa.array(at[order]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, size: int = SEED_WORDS,
                       id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                       item_text_col: str = "text") -> DataFrame:
    """Documents that contain a benchmark item: ``id_col``, ``text_hash``, ``item_id``, ``coverage``, ``tiles``.

    One row per document and item of which at least ``min_coverage`` of the words
    are found; ``tiles`` lists the places (``doc_word``, ``item_word``, ``words``).
    Words ignore case and punctuation.  An item of fewer than ``size`` words counts
    only if it makes up a whole document.  Null and empty texts match nothing.
    Documents that repeat an id are told apart by ``text_hash`` (xxhash64 of the
    text); items that repeat one with another text are each looked for.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    item_kind = benchmark.schema[item_col].dataType.simpleString()

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(2).to_pylist()
            for s in slices(texts):
                seed, text, at, words = seed_places(texts[s], size)
                text, seed, at = by_seed(seed, text, at)
                rows = pa.array(text + s.start)
                yield pa.RecordBatch.from_arrays([b.column(0).take(rows), b.column(1).take(rows), pa.array(seed), at, pa.array(words[text])],
                                                 names=["item_id", "item_hash", "seed", "item_at", "item_words"])

    items = benchmark.select(F.col(item_col).alias("item_id"), F.xxhash64(F.col(item_text_col)).alias("item_hash"),
                             F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    seeds = saved(items.mapInArrow(item_seeds, f"item_id {item_kind}, item_hash long, seed long, item_at array<long>, item_words long")
                  .distinct(), "seeds")

    # A bitmap of fixed size keeps seeds of no item from being shuffled, however large the benchmark is.
    slot = F.col("seed").bitwiseAND((1 << FILTER_BITS) - 1)
    pages = seeds.groupBy(F.shiftright(slot, PAGE_BITS).alias("page")) \
        .agg(F.bitmap_construct_agg(slot.bitwiseAND((1 << PAGE_BITS) - 1)).alias("bits")).collect()
    wanted = np.zeros((1 << FILTER_BITS - PAGE_BITS, 1 << PAGE_BITS - 3), np.uint8)
    for p in pages:
        wanted[p.page] = np.frombuffer(p.bits, np.uint8)
    bitmap = docs.sparkSession.sparkContext.broadcast(wanted.ravel())

    def doc_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(2).to_pylist()
            for s in slices(texts):
                seed, text, at, _ = seed_places(texts[s], size)
                low = seed & np.uint64((1 << FILTER_BITS) - 1)
                hit = np.flatnonzero(bitmap.value[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8) & 1)
                text, seed, at = by_seed(seed[hit], text[hit], at[hit])
                rows = pa.array(text + s.start)
                yield pa.RecordBatch.from_arrays([b.column(0).take(rows), b.column(1).take(rows), pa.array(seed), at],
                                                 names=["id", "text_hash", "seed", "doc_at"])

    hits = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .mapInArrow(doc_seeds, f"id {kind}, text_hash long, seed long, doc_at array<long>").join(seeds, "seed")

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_ = pa.list_(pa.struct([(k, pa.int64()) for k in ("doc_word", "item_word", "words")]))
        for b in batches:
            found = []
            for hit, words in zip(b.column("hits"), b.column("item_words").to_pylist()):
                seed = hit.values.field("seed").to_numpy().view(np.uint64)
                places = []
                for side in ("item_at", "doc_at"):
                    at = hit.values.field(side)
                    places += [at.flatten().to_numpy(), np.repeat(seed, at.value_lengths().to_numpy())]
                reach = np.diff(np.unique(places[0]), append=places[0].max() + size).clip(max=size).sum()
                enough = min(reach, words) >= min_coverage * words
                found.append([{"doc_word": d, "item_word": i, "words": min(n, words)}
                              for d, i, n in (tile(*places[2:], *places[:2], size) if enough else [])])
            yield pa.RecordBatch.from_arrays([*b.select(["id", "text_hash", "item_id", "item_words"]).columns, pa.array(found, kind_)],
                                             names=["id", "text_hash", "item_id", "item_words", "tiles"])

    marked = F.aggregate("tiles", F.lit(0).cast("long"), lambda n, t: n + t["words"])
    return hits.groupBy("id", "text_hash", "item_id", "item_hash", "item_words") \
        .agg(F.collect_list(F.struct("seed", "doc_at", "item_at")).alias("hits")) \
        .mapInArrow(tiles, f"id {kind}, text_hash long, item_id {item_kind}, item_words long, "
                           "tiles array<struct<doc_word: long, item_word: long, words: long>>") \
        .withColumn("coverage", marked / F.col("item_words")) \
        .where((F.size("tiles") > 0) & (F.col("coverage") >= min_coverage)) \
        .select(F.col("id").alias(id_col), "text_hash", "item_id", "coverage", "tiles")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options: object) -> DataFrame:
    """The rows of ``docs`` without those that contain a benchmark item."""
    gone = find_contamination(docs, benchmark, id_col=id_col, text_col=text_col, **options) \
        .select(F.col(id_col).alias("gone_id"), F.col("text_hash").alias("gone_hash")).distinct()
    same = docs[id_col].eqNullSafe(gone.gone_id) & (F.xxhash64(docs[text_col]) == gone.gone_hash)
    return docs.join(gone, same, "left_anti")
