"""Byte-pair encoding through a table of distinct words.

A byte-pair tokenizer that splits words before it merges gives a word the same
ids wherever it stands.  ``encode`` therefore deals the documents into blocks,
lists the distinct words of each block, encodes every distinct word of the
corpus once (of each terabyte, so that no row grows without end), sends the ids
back to the blocks that hold the word and puts them together by position.  Texts are shuffled once, compressed; the other shuffles
carry distinct words only.  ``decode`` joins ids to the pieces of the
vocabulary, which is small and fixed.

The tokenizer file must lower-case, drop white space and mark word ends, as
CLIP's vocabulary does; ``read_tokenizer`` refuses others.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from motorlake.llm.words import slices, split_words, text_bounds

WORD_END = "</w>"
# The word pattern of the supported tokenizers; ``bpe_words`` cuts by the same rule.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Unicode's White_Space characters.
WHITE_SPACE = ("\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
SPACE, LETTER, NUMBER, OTHER, SPECIAL = range(5)
# Text of one block, and for how many blocks at most a word is encoded and sent out in one row.
BLOCK_BYTES, BLOCKS_PER_WORD = 16 << 20, 1 << 16


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, which the tasks get by value; raises ValueError if its kind is not supported.

    It is changed to take words as ``distinct_words`` gives them, normalised and cut, with white space between them.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
    pattern = [s["pattern"].get("Regex") for s in (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
               if s["type"] == "Split"]
    if steps != ["NFC", "Replace", "Lowercase"] or pattern != [WORD_PATTERN] \
            or spec["model"].get("end_of_word_suffix") != WORD_END:
        raise ValueError(f"{path}: not a lower-casing word tokenizer with word ends")
    steps = spec["pre_tokenizer"]["pretokenizers"]
    spec["normalizer"] = None
    spec["pre_tokenizer"]["pretokenizers"] = [{"type": "WhitespaceSplit"} if s["type"] == "Split" else s for s in steps]
    return json.dumps(spec)


@lru_cache(maxsize=2)
def load_tokenizer(spec: str) -> tuple[Tokenizer, dict[str, int], np.ndarray]:
    """The tokenizer without truncation and padding, its special tokens, and which ids end a word."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tok = Tokenizer.from_str(spec)
    tok.no_truncation()
    tok.no_padding()
    vocab = tok.get_vocab(with_added_tokens=True)
    ends = np.zeros(max(vocab.values()) + 1, bool)
    for piece, i in vocab.items():
        ends[i] = piece.endswith(WORD_END)
    return tok, {t.content: i for i, t in tok.get_added_tokens_decoder().items()}, ends


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.array([kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)], np.uint8)
    out[[ord(c) for c in WHITE_SPACE]] = SPACE
    return out


def bpe_words(codes: np.ndarray, special: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words: runs of letters, single digits, runs of other signs, English contractions."""
    kind = _classes()[codes]
    for c in special:
        kind[codes == c] = SPECIAL
    edge = np.ones(len(codes) + 1, bool)
    edge[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER) | (kind[1:] == SPECIAL)
    for at in np.flatnonzero(edge[:-1] & (codes == 39)):
        tail = codes[at + 1:at + 3].tobytes().decode("utf-32-le")
        size = 1 if tail[:1] in ("s", "t", "m", "d") else 2 if tail in ("re", "ve", "ll") else 0
        if size:
            edge[at + 1:at + size + 1] = False
            edge[at + size + 1] = True
    cuts = np.flatnonzero(edge)
    word = kind[cuts[:-1]] != SPACE
    return cuts[:-1][word], cuts[1:][word]


def hashed_words(texts: list[str], specials: dict[str, int]) \
        -> tuple[np.ndarray, Callable[[np.ndarray], list[str]], np.ndarray, np.ndarray]:
    """Hashes of the distinct words of ``texts``, a function that spells the words of given numbers, the number of
    the word at each position, and each text's bounds.  The hash of a special token is its id."""
    marks: dict[str, str] = {}
    for token in specials:
        if any(token in t for t in texts):
            mark = next(c for c in map(chr, range(0xF0000, 0x10FFFE))
                        if c not in marks and not any(c in t for t in texts))
            marks[mark] = token
            texts = [t.replace(token, mark) for t in texts]
    texts = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower() for t in texts]
    codes = tuple(map(ord, marks))
    hashes, starts, ends, joined = split_words(texts, lambda c: bpe_words(c, codes))
    number, found = pd.factorize(hashes)
    first = np.empty(len(found), np.int64)
    first[number[::-1]] = np.arange(len(number))[::-1]

    def spell(numbers: np.ndarray) -> list[str]:
        at = first[numbers]
        words = [joined[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        return [marks.get(w, w) for w in words] if marks else words

    if marks:  # the sign that stands for a token differs between calls
        for i, word in enumerate(spell(np.arange(len(found)))):
            if word in specials:
                found[i] = specials[word]
    return found, spell, number, text_bounds(texts, starts)


def distinct_words(texts: list[str], specials: dict[str, int]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of ``texts``, the number of the word at each position, and each text's bounds."""
    found, spell, number, bounds = hashed_words(texts, specials)
    return spell(np.arange(len(found))), number, bounds


def encode_words(words: list[str], spec: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of each word, one after another, and their bounds; ``words`` come from ``distinct_words``."""
    tok, specials, ends = load_tokenizer(spec)
    ids, sizes = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
    for i in range(0, len(words), 250):
        some = words[i:i + 250]
        got = np.array(tok.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.int64)
        last = np.flatnonzero(ends[got])
        if len(last) == len(some) and specials.keys().isdisjoint(some):
            size = np.diff(last, prepend=-1)
        else:
            each = [tok.encode(w, add_special_tokens=False).ids for w in some]
            got, size = np.array([x for e in each for x in e], np.int64), np.array([len(e) for e in each], np.int64)
        ids.append(got)
        sizes.append(size)
    return np.concatenate(ids), np.cumsum(np.concatenate(sizes))


class KnownWords:
    """Ids of the words that a worker has met, in its earlier texts and tasks too; forgotten beyond about ``most`` words."""

    def __init__(self, spec: str, most: int = 800_000):
        self.spec, self.most = spec, most
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.rows = np.empty(0, np.uint64), np.empty(0, np.int64)  # ascending hashes, and places in ``cuts``
        self.ids, self.cuts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def look_up(self, hashes: np.ndarray, spell: Callable[[np.ndarray], list[str]]) \
            -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where in them those of each word start and how many they are; takes what ``hashed_words`` gives."""
        if len(self.hashes) > self.most:
            self._forget()
        order = np.argsort(hashes)
        wanted = hashes[order]
        at = np.searchsorted(self.hashes, wanted)
        new = np.append(self.hashes, np.uint64(0))[at] != wanted
        new |= at == len(self.hashes)
        if new.any():
            ids, cuts = encode_words(spell(order[new]), self.spec)
            self.rows = np.insert(self.rows, at[new], len(self.cuts) - 1 + np.arange(len(cuts) - 1))
            self.hashes = np.insert(self.hashes, at[new], wanted[new])
            self.cuts = np.concatenate([self.cuts, self.cuts[-1] + cuts[1:]])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            at += np.cumsum(new) - new
        row = np.empty(len(hashes), np.int64)
        row[order] = self.rows[at]
        return self.ids, self.cuts[row], self.cuts[row + 1] - self.cuts[row]


@lru_cache(maxsize=1)
def known_words(spec: str) -> KnownWords:
    """What this worker remembers of the tokenizer's words."""
    return KnownWords(spec)


def place_ids(number: np.ndarray, bounds: np.ndarray, ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Lists of ids per text: the ids of each position's word, in order."""
    size = sizes[number]
    total = np.zeros(len(number) + 1, np.int64)
    np.cumsum(size, out=total[1:])
    at = np.arange(total[-1]) + np.repeat(starts[number] - total[:-1], size)
    return pa.ListArray.from_arrays(pa.array(total[bounds], pa.int32()), pa.array(ids[at], pa.int32()))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    zip_ = zstandard.ZstdCompressor(level=3)
    for b in batches:
        text = [zip_.compress(t.encode()) for t in b.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([b.column(0), pa.array(text, pa.binary())], names=["id", "packed"])


def unpack(column: pa.ChunkedArray | pa.Array) -> list[str]:
    unzip = zstandard.ZstdDecompressor()
    return [unzip.decompress(x).decode() for x in column.to_pylist()]


def packed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``packed``: the compressed text, empty for null, to be shuffled in less space."""
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .mapInArrow(_pack, f"id {kind}, packed binary")


class _Pieces:
    """The vocabulary's piece of each id, and which ids have one."""

    def __init__(self, spec: str):
        vocab = load_tokenizer(spec)[0].get_vocab(with_added_tokens=True)
        pieces: list[str | None] = [None] * (max(vocab.values()) + 2)
        for piece, i in vocab.items():
            pieces[i] = piece
        self.table = pa.array(pieces, pa.string())
        self.known = np.array([p is not None for p in pieces])

    def join(self, lists: pa.ListArray) -> pa.StringArray:
        """Look up the pieces of each list's ids, ids outside the vocabulary left out, and join them by one space."""
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
        keep = self.known[np.where((ids < 0) | (ids >= len(self.known)), -1, ids)]
        cuts = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), self.table.take(pa.array(ids[keep]))), " ")


@lru_cache(maxsize=2)
def _pieces(spec: str) -> _Pieces:
    return _Pieces(spec)


def _pack_words(words: list[str], ids: list[np.ndarray]) -> tuple[bytes, bytes, bytes]:
    """Sorted words, their numbers of ids, and the ids, each compressed."""
    zip_ = zstandard.ZstdCompressor(level=3)
    order = sorted(range(len(words)), key=words.__getitem__)
    counts = np.array([len(ids[i]) for i in order], "<i4")
    return (zip_.compress("\n".join(words[i] for i in order).encode()), zip_.compress(counts.tobytes()),
            zip_.compress(np.concatenate([ids[i] for i in order]).astype("<i4").tobytes()))


def blocks_for(text_bytes: int) -> int:
    """The number of blocks that texts of this size are dealt to."""
    return -(-text_bytes // BLOCK_BYTES)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
           blocks: int | None = None, decoded: bool = False) -> DataFrame:
    """``id_col`` and ``ids`` (array<int>) of every row, as the tokenizer encodes the whole text.

    No special tokens are added; those written in a text get their ids.  A null
    or empty text has no ids.  Rows that repeat an id are each encoded.
    A task holds one of the ``blocks`` at a time; by default there are enough of
    them for BLOCK_BYTES of text each, and as many as shuffle partitions at least.
    ``decoded`` adds what ``decode`` would, without another pass over the ids.
    """
    spec = read_tokenizer(tokenizer)
    blocks = blocks or max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                           blocks_for(docs.agg(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0))
    kind = docs.schema[id_col].dataType.simpleString()
    dealt = packed_texts(docs, id_col, text_col) \
        .withColumn("block", F.pmod(F.xxhash64("id", "packed"), F.lit(blocks)).cast("int")).repartition(blocks, "block")

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        specials = load_tokenizer(spec)[1]
        seen: dict[int, set[str]] = {}
        for b in batches:
            for block, rows in pd.Series(range(b.num_rows)).groupby(b.column("block").to_numpy()):
                texts = unpack(b.column("packed").take(pa.array(rows)))
                had = seen.setdefault(int(block), set())
                for s in slices(texts):
                    new = set(distinct_words(texts[s], specials)[0]) - had
                    had |= new
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(list(new), pa.string()), pa.array(np.full(len(new), block), pa.int32())],
                        names=["word", "block"])

    def encode_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: dict[int, tuple[list[str], list[np.ndarray]]] = {}
        n = 0

        def packed() -> pa.RecordBatch:
            rows = [(block, *_pack_words(*g)) for block, g in gathered.items()]
            gathered.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], names=["block", "words", "counts", "word_ids"])

        for b in batches:
            words = b.column("word").to_pylist()
            ids, cuts = encode_words(words, spec)
            for w, blocks_, a, z in zip(words, b.column("blocks").to_pylist(), cuts.tolist(), cuts[1:].tolist()):
                for block in blocks_:
                    group = gathered.setdefault(block, ([], []))
                    group[0].append(w)
                    group[1].append(ids[a:z])
                    n += 1
            if n > 100_000:
                yield packed()
                n = 0
        if n:
            yield packed()

    def place(texts: pa.Table, words: pa.Table) -> pa.Table:
        specials, unzip = load_tokenizer(spec)[1], zstandard.ZstdDecompressor()
        column = lambda c: [unzip.decompress(x) for x in words.column(c).to_pylist()]
        row = {w: i for i, w in enumerate(w for x in column("words") for w in x.decode().split("\n"))}
        flat = np.frombuffer(b"".join(column("word_ids")), "<i4")
        cuts = np.concatenate([[0], np.cumsum(np.frombuffer(b"".join(column("counts")), "<i4"))]).astype(np.int64)
        plain, out = unpack(texts.column("packed")), []
        for s in slices(plain):
            found, number, bounds = distinct_words(plain[s], specials)
            at = np.fromiter((row[w] for w in found), np.int64, len(found))
            out.append(place_ids(number, bounds, flat, cuts[at], np.diff(cuts)[at]))
        columns = {id_col: texts.column("id"), "ids": pa.chunked_array(out, pa.list_(pa.int32()))}
        if decoded:
            columns["decoded"] = pa.chunked_array([_pieces(spec).join(x) for x in out], pa.string())
        return pa.table(columns)

    table = dealt.mapInArrow(list_words, "word string, block int") \
        .groupBy("word", F.expr(f"block div {BLOCKS_PER_WORD}")).agg(F.collect_list("block").alias("blocks")) \
        .select("word", "blocks") \
        .mapInArrow(encode_each, "block int, words binary, counts binary, word_ids binary")
    return dealt.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(
        place, f"`{id_col}` {kind}, ids array<int>" + ", decoded string" * decoded)


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the pieces of each row's ids, joined by one space.

    Special tokens are kept, ids outside the vocabulary are left out, and null
    or empty lists give an empty text, as the tokenizer's own decoder has it.
    """
    spec = read_tokenizer(tokenizer)

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo in range(0, b.num_rows, 1000):
                part = b.slice(lo, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, _pieces(spec).join(part.column(ids_col))],
                                                 names=[*part.schema.names, "decoded"])

    return encoded.mapInArrow(join_pieces, encoded.withColumn("decoded", F.lit("")).schema)
