"""Claims: policy attributes on claims, monthly claims statement, fraud triage, triangles.

Claims arrive with exact repeated rows; every operator starts from one row
per claim id.  Labels (phase, nature, accident type, status) compare trimmed
and upper-cased with accents kept.  The policy side is the latest quote
carrying each policy number, found with one aggregation (``max_by``) so no
claim ever multiplies; it grows with the data, so it is joined by shuffle,
not broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.columns import flag, is_bound, label
from motorlake.operators import quotes as Q
from motorlake.operators.accounting import DEFAULT_CALENDAR, Calendar

# Claim labels, as stored after trimming and upper-casing.
CLOSED_PHASE = "CLOS"
OPEN_STATUS = "OUVERT"
MATERIAL_ONLY = "MATÉRIEL"
WINDSCREEN_TYPES = ("BRIS DE GLACE - REMPLACEMENT", "BRIS DE GLACE - RÉPARATION")
NO_THIRD_PARTY_TYPES = ("DÉLIT DE FUITE", "COLLISION ANIMAL SAUVAGE")

# Fraud warning thresholds.
EARLY_DAYS = 5
LATE_REPORT_DAYS = 10
MANY_QUOTES = 10
FRAUD_REASONS = ("early", "late_report", "no_third_party", "many_quotes")

POLICY_COLUMNS = ("job_number", "period_start", "reinsurer_segment", "policy_risk_profile")


def distinct_claims(claims: DataFrame) -> DataFrame:
    """Claims with repeated rows collapsed.

    Rows sharing a ``claim_id`` are copies, so de-duplicating on the key alone
    gives the distinct rows while letting the scan read only the columns a
    report uses (a full-row ``distinct`` would read them all).
    """
    return claims.dropDuplicates(["claim_id"])


def latest_policy_quote(quotes: DataFrame, cols: tuple[str, ...] = POLICY_COLUMNS) -> DataFrame:
    """Per policy number, the columns of its latest quote (submission time, then job number)."""
    payload = F.struct(*cols)
    g = (quotes.where(F.col("policy_number").isNotNull())
               .groupBy("policy_number")
               .agg(F.max_by(payload, F.struct("submission_created_at", "job_number")).alias("p")))
    return g.select("policy_number", *[F.col(f"p.{c}").alias(c) for c in cols])


def attach_policy(claims: DataFrame, quotes: DataFrame) -> DataFrame:
    """Distinct claims with their policy's job number, start, segment and risk profile."""
    pol = latest_policy_quote(quotes).withColumnRenamed("policy_number", "policy_name")
    return distinct_claims(claims).join(pol, "policy_name", "left")


def claim_flags() -> dict[str, Column]:
    nature = label("nature")
    return {
        "closed": flag(label("phase") == CLOSED_PHASE),
        "injury": nature.isNull() | (nature != MATERIAL_ONLY),
        "windscreen": flag(label("accident_type").isin(*WINDSCREEN_TYPES)),
    }


def monthly_claims(attached: DataFrame, calendar: Calendar = DEFAULT_CALENDAR,
                   segment: str = "reinsurer_segment") -> DataFrame:
    """Claim counts, cost and reserve per calendar month and segment, zero-filled.

    Every calendar month appears for every segment with at least one dated
    claim.  The grid comes from exploding the calendar once per segment (a
    handful of rows), not from crossing claims with months.
    """
    first, last = F.lit(calendar.first_month), F.lit(calendar.last_month)
    dated = attached.where(F.col("claim_date").isNotNull()).withColumns(claim_flags()).withColumn(
        "month", F.trunc("claim_date", "month"))
    in_cal = dated.where(F.col("month").between(first, last))

    def cnt(c: Column | None = None) -> Column:
        return F.count(F.lit(1)) if c is None else F.count_if(c)

    def total(v: str, c: Column | None = None) -> Column:
        x = F.col(v) if c is None else F.when(c, F.col(v))
        return F.coalesce(F.sum(x), F.lit(0.0))

    agg = in_cal.groupBy("month", segment).agg(
        cnt().alias("claim_count"), total("cost").alias("claim_cost"),
        F.coalesce(F.sum(F.coalesce("reserved", F.lit(0.0))), F.lit(0.0)).alias("claim_reserve"),
        cnt(F.col("closed")).alias("closed_count"), total("cost", F.col("closed")).alias("closed_cost"),
        cnt(F.col("injury")).alias("injury_count"), total("cost", F.col("injury")).alias("injury_cost"),
        cnt(F.col("windscreen")).alias("windscreen_count"),
        total("cost", F.col("windscreen")).alias("windscreen_cost"))
    grid = (dated.select(segment).distinct()
                 .withColumn("month", F.explode(F.sequence(first, last, F.expr("interval 1 month")))))
    g, a = grid.alias("g"), agg.alias("a")
    cond = (F.col("g.month") == F.col("a.month")) & F.col(f"g.{segment}").eqNullSafe(F.col(f"a.{segment}"))
    out = [F.col("g.month").alias("month"), F.col(f"g.{segment}").alias(segment)]
    for c in MONTHLY_CLAIM_COLUMNS:
        zero = F.lit(0) if c.endswith("_count") else F.lit(0.0)
        out.append(F.coalesce(F.col(f"a.{c}"), zero).cast("long" if c.endswith("_count") else "double").alias(c))
    return g.join(a, cond, "left").select(*out)


MONTHLY_CLAIM_COLUMNS = ("claim_count", "claim_cost", "claim_reserve", "closed_count", "closed_cost",
                         "injury_count", "injury_cost", "windscreen_count", "windscreen_cost")


def submission_watchlist(quotes: DataFrame) -> DataFrame:
    """Per bound policy number: its prospect and how many quotes that prospect made.

    The prospect's quote count is an aggregation over all quotes; the bound
    quote per policy number is the latest one (``max_by``).  Both sides are
    aggregates, so the join never multiplies rows.
    """
    q = quotes.withColumn("prospect_id", Q.prospect_key())
    per_prospect = q.groupBy("prospect_id").agg(F.count(F.lit(1)).alias("submission_count"))
    bound = (q.where(is_bound("period_status") & F.col("policy_number").isNotNull())
              .groupBy("policy_number")
              .agg(F.max_by("prospect_id", F.struct("submission_created_at", "job_number")).alias("prospect_id")))
    return bound.join(per_prospect, "prospect_id").select("policy_number", "prospect_id", "submission_count")


def fraud_candidates(attached: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every distinct claim with the four warning signs and the reason text."""
    wl = watchlist.select(F.col("policy_number").alias("policy_name"), "submission_count")
    j = attached.join(wl, "policy_name", "left")
    cd = F.coalesce(F.col("claim_date"), F.col("date_opened"))
    j = j.withColumn("claim_date", cd)
    reasons = {
        "early": flag(F.datediff(F.col("claim_date"), F.col("period_start")) < EARLY_DAYS),
        "late_report": flag(F.datediff(F.col("date_opened"), F.col("claim_date")) > LATE_REPORT_DAYS),
        "no_third_party": flag(label("accident_type").isin(*NO_THIRD_PARTY_TYPES)),
        "many_quotes": flag(F.col("submission_count") > MANY_QUOTES),
    }
    j = j.withColumns(reasons)
    text = F.concat_ws(", ", *[F.when(F.col(r), F.lit(r)) for r in FRAUD_REASONS])
    return j.withColumn("reasons", text).withColumn("is_open", flag(label("status") == OPEN_STATUS))


def fraud_flags(candidates: DataFrame) -> DataFrame:
    """Open claims with at least one warning sign."""
    any_reason = F.lit(False)
    for r in FRAUD_REASONS:
        any_reason = any_reason | F.col(r)
    return candidates.where(F.col("is_open") & any_reason).select(
        "claim_id", "policy_name", "claim_date", *FRAUD_REASONS, "reasons")


def reporting_delay(claims: DataFrame) -> DataFrame:
    """Claim counts and mean reporting delay by occurrence and opening month."""
    c = distinct_claims(claims)
    return c.groupBy(F.trunc("claim_date", "month").alias("occurrence_month"),
                     F.trunc("date_opened", "month").alias("opened_month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.avg(F.datediff("date_opened", "claim_date")).alias("mean_delay_days"))


def claim_cost_triangle(claims: DataFrame) -> DataFrame:
    """Claim count, cost and cumulative cost by occurrence month and development month."""
    c = distinct_claims(claims).where(F.col("claim_date").isNotNull())
    occ, opn = F.trunc("claim_date", "month"), F.trunc("date_opened", "month")
    dev = ((F.year(opn) * 12 + F.month(opn)) - (F.year(occ) * 12 + F.month(occ))).cast("int")
    g = c.groupBy(occ.alias("occurrence_month"), dev.alias("development")).agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("cost").alias("cost"))
    # The aggregate has one row per (occurrence month, development): a small window per month.
    w = Window.partitionBy("occurrence_month").orderBy("development").rowsBetween(Window.unboundedPreceding, 0)
    return g.withColumn("cumulative_cost", F.sum("cost").over(w))


def technical_account(statement: DataFrame, claims_by_month: DataFrame,
                      segment: str = "reinsurer_segment") -> DataFrame:
    """Premium statement rows with the same month's and segment's claims beside them."""
    s, c = statement.alias("s"), claims_by_month.alias("c")
    cond = (F.col("s.month") == F.col("c.month")) & F.col(f"s.{segment}").eqNullSafe(F.col(f"c.{segment}"))
    return s.join(c, cond, "left").select(
        F.col("s.month").alias("month"), F.col(f"s.{segment}").alias(segment),
        "s.written_premium", "s.earned_premium", "s.earned_exposure", "s.unearned_reserve",
        "c.claim_count", "c.claim_cost", "c.claim_reserve")

