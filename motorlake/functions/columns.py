"""Reusable column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation, and all are safe under ANSI mode: divisions go through
``try_divide``, text-to-number through ``try_cast``.  Null handling follows the
rule used across the library: a predicate on a null input is ``false``
(``flag``), an aggregate over nothing is ``0`` only where a report says so.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days per year used for ages (Gregorian mean year).
DAYS_PER_YEAR = 365.2425


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(c: str | Column) -> Column:
    """A boolean where null counts as false."""
    return F.coalesce(col(c), F.lit(False))


def label(c: str | Column) -> Column:
    """Text label compared trimmed and upper-cased (accents kept)."""
    return F.upper(F.trim(col(c)))


def text_key(c: str | Column) -> Column:
    """Text compared trimmed, case-insensitive, with curly and straight apostrophes equal."""
    return F.lower(F.trim(F.regexp_replace(col(c), "[’‘`]", "'")))


def is_bound(status: str | Column = "period_status") -> Column:
    """Status ``Bound``, trimmed, case ignored; null is not bound."""
    return flag(F.lower(F.trim(col(status))) == F.lit("bound"))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def month_lit(month: str) -> Column:
    """First day of a ``YYYY-MM`` month as a date literal."""
    return F.lit(parse_month(month))


def parse_month(month: str | _dt.date) -> _dt.date:
    if isinstance(month, _dt.date):
        return month.replace(day=1)
    y, m = month.split("-")[:2]
    return _dt.date(int(y), int(m), 1)


def add_months(d: _dt.date, n: int) -> _dt.date:
    m = d.month - 1 + n
    return _dt.date(d.year + m // 12, m % 12 + 1, 1)


def parse_date(value: str | _dt.date) -> _dt.date:
    return value if isinstance(value, _dt.date) else _dt.date.fromisoformat(value)


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole days ``later - earlier``; null if either is null."""
    return F.datediff(col(later), col(earlier))


def years_between(later: str | Column, earlier: str | Column) -> Column:
    """Exact years as days / 365.2425 (not ``months_between``)."""
    return days_between(later, earlier) / F.lit(DAYS_PER_YEAR)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den``; null when ``den`` is 0 or null."""
    return F.try_divide(col(num), col(den))


def pad_left(c: str | Column, width: int, fill: str = "0") -> Column:
    """Trim and left-pad to ``width``; longer values are kept whole, never cut."""
    t = F.trim(col(c))
    return F.when(F.length(t) < width, F.lpad(t, width, fill)).otherwise(t)


def parse_number(c: str | Column) -> Column:
    """Numeric text with spaces (thousands) and a decimal comma; null when it is not a number."""
    cleaned = F.regexp_replace(F.regexp_replace(col(c), "[\\s\\u00a0\\u202f]", ""), ",", ".")
    return cleaned.try_cast("double")


def left_closed_bands(x: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Labelled bins ``[edges[i], edges[i+1])``; null outside the edges or for null input.

    ``edges`` may end with ``float('inf')`` for an open last band.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    v = col(x)
    expr = None
    for lo, hi, lab in zip(edges[:-1], edges[1:], labels):
        cond = v >= F.lit(lo)
        if hi != float("inf"):
            cond = cond & (v < F.lit(hi))
        expr = F.when(cond, F.lit(lab)) if expr is None else expr.when(cond, F.lit(lab))
    return expr


def poisson_sf(k: str | Column, mu: str | Column) -> Column:
    """``P(X > k)`` for ``X ~ Poisson(mu)``, as ``1 - CDF(k)``, computed in log space.

    The CDF is summed term by term inside the JVM with ``aggregate``; the
    number of terms is bounded by where the remaining tail is below 1e-16
    (``mu + 12 sqrt(mu) + 40``), so the cost per row does not grow with ``k``.
    Null ``k`` or ``mu`` gives null; ``k < 0`` gives 1.
    """
    kk, m = col(k), col(mu)
    bound = F.ceil(m + F.lit(12.0) * F.sqrt(m) + F.lit(40.0)).cast("int")
    n = F.least(kk, bound)
    log_mu = F.log(m)
    start = F.struct((-m).alias("lt"), F.exp(-m).alias("cdf"))
    terms = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    acc = F.aggregate(
        terms, start,
        lambda a, i: F.struct((a["lt"] + log_mu - F.log(i.cast("double"))).alias("lt"),
                              (a["cdf"] + F.exp(a["lt"] + log_mu - F.log(i.cast("double")))).alias("cdf")),
    )
    sf = F.greatest(F.lit(0.0), F.lit(1.0) - acc["cdf"])
    return (F.when(kk.isNull() | m.isNull(), F.lit(None).cast("double"))
            .when(kk < 0, F.lit(1.0))
            .when(m <= 0, F.lit(0.0))
            .otherwise(sf))


def any_true(*flags: str | Column) -> Column:
    """OR of null-safe flags."""
    out = F.lit(False)
    for f in flags:
        out = out | flag(f)
    return out
