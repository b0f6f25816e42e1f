"""Vectorised word splitting for tasks that read whole texts.

Texts of an Arrow batch are joined into one string, turned into an array of
code points and cut into words with numpy.  Words are identified by a 64-bit
hash, so no Python object exists per occurrence.  Work proceeds in windows of
about a million characters, cut at a separator, which bounds memory for texts
of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WINDOW = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

Splitter = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def slices(texts: list[str], chars: int = WINDOW) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``chars`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hashes' base, and of its inverse."""
    out = np.ones((2, n), np.uint64)
    out[:, 1:] = [[_BASE], [_INVERSE]]
    return tuple(np.multiply.accumulate(out, axis=1))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def plain_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words: runs of ASCII letters and digits and of all other characters beyond ASCII.

    Lower-cases A-Z in place, so that the hashes ignore their case.
    """
    codes += ((codes >= 65) & (codes <= 90)) * np.uint32(32)
    inside = np.zeros(len(codes) + 2, np.int8)
    inside[1:-1] = (codes >= 128) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def _windows(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about WINDOW characters that end after a space or line break, unless none follows."""
    start = 0
    while start < len(codes):
        stop = start + WINDOW
        while stop < len(codes):
            tail = codes[max(start, stop - 4096):stop]
            gaps = np.flatnonzero((tail == 32) | (tail == 10))
            if len(gaps):
                stop += int(gaps[-1]) + 1 - len(tail)
                break
            stop += 4096
        stop = min(stop, len(codes))
        yield start, stop
        start = stop


def split_words(texts: list[str], splitter: Splitter = plain_words) -> tuple[np.ndarray, np.ndarray, np.ndarray, str]:
    """Hash, start and end of each word of ``texts``, and the joined string the offsets refer to.

    Texts are joined by line breaks, which no splitter takes into a word.
    """
    joined = "\n".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    hashes, starts, ends = [], [], []
    for lo, hi in _windows(codes):
        part = codes[lo:hi].copy()
        s, e = splitter(part)
        up, down = powers(1 << (hi - lo).bit_length())
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=total[1:])
        hashes.append(mix((total[e] - total[s]) * down[s]))
        starts.append(s + lo)
        ends.append(e + lo)
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), joined
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends), joined


def text_bounds(texts: list[str], starts: np.ndarray) -> np.ndarray:
    """For each text the index of its first word, and the number of words at the end."""
    begin = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begin[1:])
    return np.searchsorted(starts, begin)


def word_hash(word: str) -> int:
    """The hash that ``split_words`` gives one plain word."""
    return int(split_words([word])[0][0])


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within each text, and their bounds.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths == 0, 0, np.maximum(lengths - size + 1, 1))
    out_bounds = np.zeros(len(bounds), np.int64)
    np.cumsum(counts, out=out_bounds[1:])
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(text)) - out_bounds[text] + bounds[text]
    last = bounds[text + 1]
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    out = np.zeros(len(text), np.uint64)
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(first + k < last, padded[first + k], np.uint64(0))
    return mix(out), out_bounds


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 1) -> Iterator[pa.Table]:
    """Tables of whole groups with equal ``keys``, out of batches sorted by them, with ``rows`` rows or more if they last."""
    rest: list[pa.Table] = []
    for b in batches:
        t = pa.Table.from_batches([b])
        new = np.zeros(len(t), bool)
        for k in keys:
            v = t.column(k).to_numpy()
            new[1:] |= v[1:] != v[:-1]
            new[:1] |= bool(rest) and rest[-1].column(k)[-1].as_py() != v[0]
        begin = 0
        for cut in np.flatnonzero(new).tolist():
            if sum(map(len, rest)) + cut - begin >= rows:
                yield pa.concat_tables([*rest, t.slice(begin, cut - begin)])
                rest, begin = [], cut
        if begin < len(t):
            rest.append(t.slice(begin))
    if rest:
        yield pa.concat_tables(rest)
