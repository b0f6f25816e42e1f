"""Language identification by multinomial naive Bayes over hashed character trigrams.

Training counts trigrams per language in Spark; the resulting matrix of log
probabilities has a fixed number of rows and one column per language, so it is
small enough to go to every task.  Scoring gathers the matrix rows of a text's
trigrams with numpy and adds them up.

The most likely language may still be the wrong one, as a text can be in none of
those learnt.  That shows in its fit: how much better the language explains the
text than random letters do.  Only trigrams that the language has can raise it, and
others lower it by a bounded amount, so prose of another style than the training texts
still fits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.llm.storage import saved
from motorlake.llm.words import WINDOW, slices

SLOTS = 1 << 16
UNKNOWN = "und"
RANDOM_TRIGRAMS = 26**3
LEAST_FIT = -3.0  # random letters explain the text e^3, about 20, times better


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` and, for each trigram slot, what a trigram adds to each language's log probability and then to its fit."""
    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def trigram_slots(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For windows of the texts: slots of their trigrams, and the text each belongs to.

    Trigrams are taken of lower-case letters; anything between two words counts
    as one space, as do a text's beginning and end.  A text without letters has none.
    """
    lowered = [t.lower() for t in texts]
    ends = np.cumsum([len(t) + 2 for t in lowered])
    codes = np.frombuffer("".join(f" {t} " for t in lowered).encode("utf-32-le"), np.uint32)
    is_letter = _letters()
    carry_codes, carry_text = np.empty(0, np.uint32), np.empty(0, np.int64)
    for lo in range(0, len(codes), WINDOW):
        part = codes[lo:lo + WINDOW]
        letter = is_letter[part]
        text = np.searchsorted(ends, np.arange(lo, lo + len(part)), side="right")
        part, near = np.where(letter, part, np.uint32(32)), letter.copy()
        near[1:] |= letter[:-1]  # the first sign after a word
        near[:-1] |= letter[1:] & ~letter[:-1]  # and the last before one
        near[[0, -1]] = True
        c, t = np.concatenate([carry_codes, part[near]]), np.concatenate([carry_text, text[near]])
        single = np.ones(len(c), bool)
        single[1:] = (c[1:] != 32) | (c[:-1] != 32) | (t[1:] != t[:-1])
        c, t = c[single], t[single]
        whole = (t[2:] == t[:-2]) & (c[1:-1] != 32)
        slot = (c[:-2] * np.uint32(0x9E3779B1) ^ c[1:-1] * np.uint32(0x85EBCA77) ^ c[2:] * np.uint32(0xC2B2AE3D))
        slot = ((slot ^ (slot >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
        yield slot[whole].astype(np.int64), t[2:][whole]
        carry_codes, carry_text = c[-2:], t[-2:]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          rows_per_language: int = 20_000, smoothing: float = 0.5) -> LanguageModel:
    """Fit on rows whose language is not null; an empty table gives a model without languages.

    Copies of a text count once.  A language with more than ``rows_per_language``
    different texts is thinned to about that many, chosen by a hash of the text.  Languages count as equally likely,
    as a corpus's make-up says nothing about a single text.
    """
    rows = labelled.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                           F.col(lang_col).cast("string").alias("lang")).where(F.col("lang").isNotNull()) \
        .withColumn("hash", F.xxhash64("text"))
    sizes = {r.lang: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32), np.zeros(0))
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, rows_per_language / sizes[k])])
    some = saved(rows.where(F.pmod("hash", F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
                 .dropDuplicates(["lang", "hash"]).select("text", "lang"), "language_sample")
    column = {k: i for i, k in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS * len(column), np.int64)
        for b in batches:
            texts = b.column("text").to_pylist()
            langs = np.array([column[k] for k in b.column("lang").to_pylist()], np.int64)
            for s in slices(texts):
                for slot, text in trigram_slots(texts[s]):
                    total += np.bincount(langs[s][text] * SLOTS + slot, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["cell", "n"])

    found = some.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(SLOTS * len(languages))
    counts[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.float64)
    counts = counts.reshape(len(languages), SLOTS).T
    # Half of a text's trigrams may come from anywhere, so that an unknown one costs log 2 at most.
    gains = np.log(0.5 + 0.5 * RANDOM_TRIGRAMS * counts / counts.sum(axis=0).clip(1))
    counts = counts + smoothing
    weights = np.concatenate([np.log(counts / counts.sum(axis=0)), gains], axis=1).astype(np.float32)
    return LanguageModel(languages, weights, np.full(len(languages), -np.log(len(languages))))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` and ``fit`` in place of columns so named.

    ``score`` is the posterior probability of the predicted language, given that
    the text is in one of the model's.  ``fit`` tells whether it is: the log of how many times
    likelier the text is in that language than as random letters.  A text that is null or
    has no letter is ``und`` with score 0 and no fit, as is every text if the model
    knows no language; of equally likely languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score", "fit")
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).cast("double").alias("score"),
                         F.lit(0.0).cast("double").alias("fit")).schema
    for field in schema:
        field.nullable = True
    at = docs.columns.index(text_col)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names, k = np.array([*m.languages, UNKNOWN], object), len(m.languages)
        for b in batches:
            texts = [t or "" for t in b.column(at).to_pylist()]
            best, score, fit = np.full(len(texts), len(m.languages)), np.zeros(len(texts)), np.zeros(len(texts))
            for s in slices(texts) if m.languages else ():
                total, seen = np.tile(np.append(m.priors, np.zeros(k)), (s.stop - s.start, 1)), np.zeros(s.stop - s.start, bool)
                for slot, text in trigram_slots(texts[s]):
                    if len(text):
                        first = np.flatnonzero(np.diff(text, prepend=-1))
                        total[text[first]] += np.add.reduceat(m.weights[slot], first, axis=0, dtype=np.float64)
                        seen[text[first]] = True
                total, gain = total[:, :k], total[:, k:]
                top, likely = total.max(axis=1, keepdims=True), total.argmax(axis=1)
                best[s] = np.where(seen, likely, len(m.languages))
                score[s] = np.where(seen, 1 / np.exp(total - top).sum(axis=1), 0.0)
                fit[s] = gain[np.arange(len(gain)), likely]
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(names[best].tolist(), pa.string()), pa.array(score),
                 pa.array(fit, mask=best == len(m.languages))],
                names=[*b.schema.names, "lang_pred", "score", "fit"])

    return docs.mapInArrow(predict, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    languages: list[str] | None = None, min_fit: float = LEAST_FIT) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose language is known and, if given, among ``languages``.

    A text of any style stays if it is in one of them, as does a short text that fits two alike or is too short to tell.
    Languages closely related to a known one may stay too.
    """
    wanted = (F.col("lang_pred") != UNKNOWN) & (F.col("fit") >= min_fit)
    if languages is not None:
        wanted &= F.col("lang_pred").isin(languages)
    row = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    return identify(row, model).where(wanted).select("row.*")
