"""Conversion-lag model: Poisson regression of days to convert, and pending conversions.

Training rows are converting prospects; the target is whole days from the
prospect's first to last quote and the features are two 0/1 prospect flags.
With binary features the data collapses to at most four cells, so Spark
aggregates ``(rows, sum of lag)`` per cell in one distributed pass and the
penalised Poisson likelihood is solved exactly from those sufficient
statistics by Newton's method on the driver (three parameters).  The
objective is ``mean half-deviance + alpha/2 * |coefficients|^2`` with an
unpenalised intercept and log link.

Scoring stays in Spark: each quote looks up ``P(lag > age)`` in a short table of
the Poisson tail for its flags.
"""

from __future__ import annotations

import datetime as _dt
import math
from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("not_yet_bought", "anonymous")
TERMS = ("intercept",) + FEATURES


def lag_training_cells(summary: DataFrame) -> DataFrame:
    """Per feature cell of converting prospects: row count and total lag in days."""
    t = summary.where(F.col("any_bound") == F.lit(True)).select(
        F.col("any_not_yet_bought").cast("int").alias("not_yet_bought"),
        F.col("any_anonymous").cast("int").alias("anonymous"),
        F.datediff("last_date", "first_date").alias("lag"))
    t = t.fillna(0, subset=list(FEATURES))
    return t.groupBy(*FEATURES).agg(F.count(F.lit(1)).alias("n"), F.sum("lag").alias("s"))


def solve_poisson(cells: list[tuple[tuple[float, ...], int, float]], alpha: float = 1.0,
                  max_iter: int = 100, tol: float = 1e-12) -> tuple[np.ndarray, int]:
    """Penalised Poisson fit from cell statistics ``(x, n, sum_y)``; returns (beta, n_rows)."""
    n_rows = int(sum(c[1] for c in cells))
    k = len(cells[0][0]) if cells else len(FEATURES)
    beta = np.zeros(k + 1)
    if n_rows == 0:
        return np.full(k + 1, np.nan), 0
    X = np.array([[1.0, *c[0]] for c in cells])
    n = np.array([float(c[1]) for c in cells])
    s = np.array([float(c[2] or 0.0) for c in cells])
    beta[0] = math.log(max(s.sum() / n_rows, 1e-12))
    pen = np.full(k + 1, alpha)
    pen[0] = 0.0

    def objective(b: np.ndarray) -> float:
        eta = X @ b
        return float((n * np.exp(eta) - s * eta).sum() / n_rows + 0.5 * (pen * b * b).sum())

    for _ in range(max_iter):
        eta = X @ beta
        mu = np.exp(eta)
        grad = X.T @ (n * mu - s) / n_rows + pen * beta
        hess = (X.T * (n * mu)) @ X / n_rows + np.diag(pen)
        step = np.linalg.solve(hess + 1e-12 * np.eye(k + 1), grad)
        t, f0 = 1.0, objective(beta)
        while t > 1e-10 and objective(beta - t * step) > f0 + 1e-15:
            t *= 0.5
        beta = beta - t * step
        if np.max(np.abs(t * step)) < tol:
            break
    return beta, n_rows


def fit_conversion_lag(summary: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Fit the lag model; one row per term with its coefficient and the training row count."""
    rows = lag_training_cells(summary).collect()  # at most 2^len(FEATURES) cells
    cells = [((float(r["not_yet_bought"]), float(r["anonymous"])), int(r["n"]), float(r["s"] or 0.0))
             for r in rows]
    beta, n_rows = solve_poisson(cells, alpha)
    spark: SparkSession = summary.sparkSession
    data = [(t, None if math.isnan(b) else float(b), n_rows) for t, b in zip(TERMS, beta)]
    return spark.createDataFrame(data, "term string, coefficient double, n_rows long")


def coefficients(model: DataFrame) -> dict[str, float]:
    """The fitted coefficients as a small dict (three rows)."""
    return {r["term"]: r["coefficient"] for r in model.collect()}


def poisson_tail(mu: float) -> list[float]:
    """``P(X > k)`` for ``X ~ Poisson(mu)`` and k = 0, 1, ... up to where nothing is left of it."""
    k = np.arange(1, math.ceil(mu + 12 * math.sqrt(mu) + 40) + 1)
    log_terms = np.concatenate([[0.0], np.cumsum(math.log(mu) - np.log(k))]) - mu
    return np.maximum(0.0, 1.0 - np.cumsum(np.exp(log_terms))).tolist()


def pending_columns(coef: dict[str, float], as_of: _dt.date) -> dict[str, Column]:
    """``mu``, ``age_days`` and ``pending`` as expressions over a row with ``quote_date``,
    ``bound`` and the feature flags.

    The chance depends only on the flags and the age in days, so it is looked up
    in one short table for each combination of flags.
    """
    age = F.datediff(F.lit(as_of), F.col("quote_date"))
    mu, chance = F.lit(None).cast("double"), F.lit(None).cast("double")
    if all(coef.get(t) is not None for t in TERMS):
        for flags in product((False, True), repeat=len(FEATURES)):
            mean = math.exp(coef["intercept"] + sum(coef[f] for f, on in zip(FEATURES, flags) if on))
            here = reduce(lambda x, y: x & y, [F.col(f) == on for f, on in zip(FEATURES, flags)])
            tail = F.coalesce(F.get(F.lit(poisson_tail(mean)), age), F.lit(0.0))
            mu = F.when(here, F.lit(mean)).otherwise(mu)
            chance = F.when(here, F.when(age < 0, 1.0).when(age >= 0, tail)).otherwise(chance)
    return {"mu": mu, "age_days": age, "pending": F.when(F.col("bound"), F.lit(0.0)).otherwise(chance)}


def pending_conversions(kept: DataFrame, coef: dict[str, float], as_of: _dt.date) -> DataFrame:
    """Chance per kept quote that its conversion lag has not yet elapsed (0 when bound).

    ``kept`` carries ``quote_date`` and the funnel flags.
    """
    return kept.select("job_number", *[v.alias(k) for k, v in pending_columns(coef, as_of).items()])


def _normal_equations(cells: DataFrame, features: tuple[str, ...], beta: dict[str, np.ndarray]) -> dict[str, tuple]:
    """Value, gradient and curvature of each event's log likelihood at its ``beta``, summed up by the tasks."""
    x = [F.lit(1.0), *[F.col(f).cast("double") for f in features]]
    coefficient = F.element_at(F.create_map(*[F.lit(v) for e, b in beta.items() for v in (e, b.tolist())]), F.col("event"))
    eta = reduce(lambda a, b: a + b, [coefficient[i] * v for i, v in enumerate(x)])
    rows = cells.where(F.col("event").isin(*beta)).select("event", F.array(*x).alias("x"), "n", "days", eta.alias("eta")) \
        .withColumn("expected", F.col("n") * F.exp("eta"))
    k = range(len(x))
    sums = rows.groupBy("event").agg(
        F.sum(F.col("expected") - F.col("days") * F.col("eta")).alias("value"),
        F.array(*[F.sum((F.col("expected") - F.col("days")) * F.col("x")[i]) for i in k]).alias("gradient"),
        F.array(*[F.sum(F.col("expected") * F.col("x")[i] * F.col("x")[j]) for i in k for j in k]).alias("curvature"))
    return {r.event: (r.value, np.array(r.gradient), np.array(r.curvature).reshape(len(x), -1)) for r in sums.collect()}


def fit_event_lags(lags: DataFrame, features: tuple[str, ...], alpha: float = 1.0, tolerance: float = 1e-9) -> DataFrame:
    """Poisson regression of ``lag`` (days) on any numeric ``features``, one model for each ``event``.

    Newton's method: each pass over the data adds up every model's gradient and
    curvature, so only a few numbers per event reach the driver.  The objective is
    that of ``solve_poisson``.  Returns ``factor`` (exp of the coefficient) per ``event`` and
    ``term``, with the training rows and the share of deviance explained, null if all lags are equal.
    Rows with a null lag or feature are left out.
    """
    lag = F.col("lag").cast("double")
    cells = lags.dropna(subset=["event", "lag", *features]).groupBy("event", *features).agg(
        F.count("*").alias("n"), F.sum(lag).alias("days"), F.sum(F.when(lag > 0, lag * F.log(lag)).otherwise(0.0)).alias("log_days")).persist()
    totals = {r.event: r for r in cells.groupBy("event").agg(*[F.sum(c).alias(c) for c in ("n", "days", "log_days")]).collect()}
    penalty = np.array([0.0] + [alpha] * len(features))
    best = {e: np.array([math.log(t.days / t.n)] + [0.0] * len(features)) for e, t in totals.items() if t.days > 0}
    value, step = dict.fromkeys(best, math.inf), {e: np.zeros_like(b) for e, b in best.items()}
    open_events = set(best)
    while open_events:
        found = _normal_equations(cells, features, {e: best[e] - step[e] for e in open_events})
        for e, (likelihood, gradient, curvature) in found.items():
            tried, n = best[e] - step[e], totals[e].n
            new = likelihood / n + 0.5 * (penalty * tried * tried).sum()
            if math.isfinite(new) and new <= value[e] + 1e-12 * abs(new):
                best[e], value[e] = tried, new
                step[e] = np.linalg.solve(curvature / n + np.diag(penalty), gradient / n + penalty * tried)
            else:
                step[e] = step[e] / 2
            if np.abs(step[e]).max() < tolerance:
                open_events.discard(e)
    cells.unpersist()
    rows = []
    for e, t in totals.items():
        score, factors = None, [0.0] + [1.0] * len(features)  # without any lag the mean is 0
        if e in best:
            flat = t.log_days - t.days * math.log(t.days / t.n)
            left = t.log_days - t.days + (value[e] - 0.5 * (penalty * best[e] ** 2).sum()) * t.n
            score, factors = (float(1 - left / flat) if flat > 1e-9 * t.days else None), np.exp(best[e]).tolist()
        rows += [(e, term, f, t.n, score) for term, f in zip(("intercept", *features), factors)]
    return lags.sparkSession.createDataFrame(rows, "event string, term string, factor double, n_rows long, score double")
