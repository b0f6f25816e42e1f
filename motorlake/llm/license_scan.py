"""Licence scan with a positional index of rare licence words.

Document frequencies of all licence words are counted over the corpus.  Each
licence phrase is indexed under its rarest words, with their positions.  A text
is searched for these anchor words only; every hit says where the phrase would
have to begin.  Beginnings on which enough anchors agree are then checked word
by word: the share of the phrase found there is its score, and its mandatory
words must all stand in their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.words import slices, split_words, text_bounds, word_hash


@dataclass(frozen=True)
class Phrase:
    """``words`` (lower case, one space between) under ``label``.  ``mandatory`` are parts that must stand
    exactly where the phrase has them; None demands the whole phrase."""
    label: str
    words: str
    mandatory: tuple[str, ...] | None = None


NAMES = [Phrase("gpl", "gnu general public license"), Phrase("apache", "apache license"),
         Phrase("cc-by", "cc by"), Phrase("mit", "mit license")]

# Names and versions of common licences, and the terms by which their texts are known.
NOTICES = [
    Phrase("gpl-3.0", "gnu general public license version 3", ("general public license", "3")),
    Phrase("gpl-2.0", "gnu general public license version 2", ("general public license", "2")),
    Phrase("lgpl", "gnu lesser general public license"),
    Phrase("agpl", "gnu affero general public license"),
    Phrase("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "2 0")),
    Phrase("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
           ("free of charge", "obtaining a copy")),
    Phrase("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
           ("source and binary forms", "are permitted")),
    Phrase("bsd-3-clause", "nor the names of its contributors may be used to endorse or promote products derived from this "
           "software without specific prior written permission", ("endorse or promote products derived from this software",)),
    Phrase("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted provided that the above copyright notice and this permission notice appear in all copies",
           ("with or without fee is hereby granted", "appear in all copies")),
    Phrase("zlib", "permission is granted to anyone to use this software for any purpose including commercial applications and "
           "to alter it and redistribute it freely", ("granted to anyone", "alter it and redistribute it freely")),
    Phrase("unlicense", "this is free and unencumbered software released into the public domain",
           ("unencumbered software", "public domain")),
    Phrase("cc0-1.0", "cc0 1 0 universal"), Phrase("epl", "eclipse public license"),
    Phrase("bsl-1.0", "boost software license version 1 0", ("boost software license", "1 0")),
    Phrase("mpl-2.0", "mozilla public license version 2 0", ("mozilla public license", "2 0")),
    Phrase("cc-by-nc", "cc by nc"), Phrase("cc-by-sa", "cc by sa"), Phrase("cc-by-nd", "cc by nd"),
    Phrase("cc-by", "creative commons attribution"),
    Phrase("all-rights-reserved", "all rights reserved"),
]


@dataclass(frozen=True)
class _Entry:
    label: str
    words: np.ndarray
    must: np.ndarray
    anchors: np.ndarray


def document_frequencies(docs: DataFrame, words: list[str], text_col: str = "text") -> tuple[dict[str, int], int]:
    """In how many texts each of ``words`` occurs, and the number of texts."""
    hashes = np.array([word_hash(w) for w in words], np.uint64)
    order = np.argsort(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words) + 1, np.int64)
        for b in batches:
            texts = b.column(0).to_pylist()
            total[-1] += len(texts)
            for s in slices(texts):
                found, starts, _, _ = split_words(texts[s])
                at = np.minimum(np.searchsorted(hashes[order], found), len(words) - 1)
                hit = np.flatnonzero(hashes[order][at] == found)
                text = np.searchsorted(text_bounds(texts[s], starts), hit, side="right") - 1
                pairs = np.unique(text * len(words) + order[at[hit]])
                total[:-1] += np.bincount(pairs % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "n"])

    sums = {r.word: r.n for r in docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: sums.get(i, 0) for i, w in enumerate(words)}, sums.get(len(words), 0)


def _index(phrases: list[Phrase], frequency: dict[str, int], anchors: int) -> list[_Entry]:
    out = []
    for p in phrases:
        words = p.words.split()
        must = np.zeros(len(words), bool)
        for part in (p.words,) if p.mandatory is None else p.mandatory:
            part_words = part.split()
            at = next(i for i in range(len(words)) if words[i:i + len(part_words)] == part_words)
            must[at:at + len(part_words)] = True
        rare = sorted(range(len(words)), key=lambda i: (frequency[words[i]], i))
        # With a whole phrase demanded one anchor finds every place; else the rarest of its words have to agree.
        count = 1 if must.all() else min(anchors, len(words))
        out.append(_Entry(p.label, np.array([word_hash(w) for w in words], np.uint64), must, np.array(rare[:count])))
    return out


def _places(entry: _Entry, hashes: np.ndarray, hits: dict[int, np.ndarray], bounds: np.ndarray,
            min_share: float) -> tuple[np.ndarray, np.ndarray]:
    """First words of the places where the phrase stands, and the share of its words found there."""
    begins = np.concatenate([hits[int(entry.words[i])] - i for i in entry.anchors])
    begin, votes = np.unique(begins, return_counts=True)
    begin = begin[(votes * 2 >= len(entry.anchors)) & (begin >= 0) & (begin + len(entry.words) <= len(hashes))]
    end = bounds[np.searchsorted(bounds, begin, side="right")]
    begin = begin[begin + len(entry.words) <= end]
    same = hashes[begin[:, None] + np.arange(len(entry.words))] == entry.words
    share = same.mean(axis=1)
    fits = same[:, entry.must].all(axis=1) & (share >= min_share)
    return begin[fits], share[fits]


def scan_licenses(docs: DataFrame, text_col: str = "text", names: list[Phrase] = NAMES,
                  notices: list[Phrase] = NOTICES, anchors: int = 4, min_share: float = 0.75) -> DataFrame:
    """Every row of ``docs`` with what licences its text names, in place of columns so named.

    ``n_words`` counts the words.  ``name_starts`` holds the first word of every
    place where one of ``names`` stands (ascending, from 0), ``name_labels`` their
    labels, ``labels`` also those of ``notices`` (distinct and sorted, like
    ``name_labels``), ``score`` the best share of a phrase found, 1 for a whole one and
    0 without any.  A null text counts as empty.
    """
    words = sorted({w for p in [*names, *notices] for w in p.words.split()})
    frequency, _ = document_frequencies(docs, words, text_col)
    index = _index([*names, *notices], frequency, anchors)
    own = {"n_words": "long", "name_starts": "array<long>", "name_labels": "array<string>",
           "labels": "array<string>", "score": "double"}
    docs = docs.drop(*own)
    at = docs.columns.index(text_col)
    schema = docs.select("*", *[F.lit(None).cast(t).alias(c) for c, t in own.items()]).schema

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unique(np.concatenate([e.words[e.anchors] for e in index]))
        for b in batches:
            texts = [t or "" for t in b.column(at).to_pylist()]
            n = np.zeros(len(texts), np.int64)
            starts: list[list[int]] = [[] for _ in texts]
            name_labels: list[set[str]] = [set() for _ in texts]
            labels: list[set[str]] = [set() for _ in texts]
            score = np.zeros(len(texts))
            for s in slices(texts):
                hashes, first, _, _ = split_words(texts[s])
                bounds = text_bounds(texts[s], first)
                n[s] = np.diff(bounds)
                hit = np.flatnonzero(np.isin(hashes, wanted))
                hits = {int(w): hit[hashes[hit] == w] for w in wanted}
                for k, entry in enumerate(index):
                    for begin, share in zip(*_places(entry, hashes, hits, bounds, min_share)):
                        text = int(np.searchsorted(bounds, begin, side="right")) - 1
                        labels[s.start + text].add(entry.label)
                        score[s.start + text] = max(score[s.start + text], share)
                        if k < len(names):
                            name_labels[s.start + text].add(entry.label)
                            starts[s.start + text].append(int(begin - bounds[text]))
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(n), pa.array([sorted(x) for x in starts], pa.list_(pa.int64())),
                 pa.array([sorted(x) for x in name_labels], pa.list_(pa.string())),
                 pa.array([sorted(x) for x in labels], pa.list_(pa.string())), pa.array(score)],
                names=[*b.schema.names, *own])

    return docs.mapInArrow(scan, schema)
