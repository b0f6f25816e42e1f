"""Claims experience: exposure, frequency, loss ratios and expected late claims.

Exposure here is time on risk: the days a policy period ran, both ends
included, over the length of a year.  All inputs are reduced to one row per
policy and month before they meet, and again to one row per report cell, so
the final joins are between small tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.columns import DAYS_PER_YEAR
from motorlake.operators.accounting import DEFAULT_CALENDAR, Calendar
from motorlake.operators.claims import distinct_claims

PREMIUM_TOLERANCE = 0.005


def ratio(part: Column, whole: Column, tolerance: float = 0.0) -> Column:
    """``part / whole``; null when ``whole`` is within ``tolerance`` of 0."""
    return F.when(F.abs(whole) > tolerance, part / whole)


def exposure_months(terms: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Days on risk of each policy period in each calendar month that it touches."""
    start = F.greatest("effective_date", F.lit(calendar.first_month))
    end = F.least("end_date", F.lit(calendar.end))
    on_risk = terms.where(F.col("effective_date").isNotNull() & F.col("end_date").isNotNull()).withColumns(
        {"start": start, "end": end}).where(F.col("end") >= F.col("start"))
    months = on_risk.withColumn("month", F.explode(F.sequence(
        F.trunc("start", "month"), F.trunc("end", "month"), F.expr("interval 1 month"))))
    days = F.datediff(F.least("end", F.last_day("month")), F.greatest("start", "month")) + 1
    return months.select("policy_period_id", "policy_number", "month", days.alias("days"))


def exposure_by(exposure: DataFrame, policies: DataFrame, factor: str) -> DataFrame:
    """Periods on risk and earned policy-years per month and ``factor`` of the policy (null: a group)."""
    return exposure.join(policies.select("policy_number", factor), "policy_number", "left").groupBy(
        "month", factor).agg(F.count(F.lit(1)).alias("periods"), (F.sum("days") / DAYS_PER_YEAR).alias("earned_years"))


def claims_by(attached: DataFrame, factor: str, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Claims, cost and reserve per occurrence month and ``factor``; undated claims are left out."""
    month = F.trunc("claim_date", "month")
    return attached.where(month.between(F.lit(calendar.first_month), F.lit(calendar.last_month))).groupBy(
        month.alias("month"), factor).agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum(F.coalesce("cost", F.lit(0.0))).alias("claim_cost"),
        F.sum(F.coalesce("reserved", F.lit(0.0))).alias("claim_reserve"))


def side_by_side(left: DataFrame, right: DataFrame, factor: str) -> DataFrame:
    """Rows of both per (month, ``factor``), null factors matching; a missing side is 0."""
    def zeros(df: DataFrame, like: DataFrame) -> DataFrame:
        missing = [c for c in like.columns if c not in df.columns]
        return df.withColumns({c: F.lit(0).cast(like.schema[c].dataType) for c in missing})

    values = [c for c in dict.fromkeys([*left.columns, *right.columns]) if c not in ("month", factor)]
    return zeros(left, right).unionByName(zeros(right, left)).groupBy("month", factor).agg(
        *[F.sum(c).alias(c) for c in values])


def claim_frequency(exposure: DataFrame, claims: DataFrame, factor: str = "reinsurer_segment") -> DataFrame:
    """Claims per earned policy-year."""
    both = side_by_side(exposure.drop("periods"), claims.select("month", factor, "claim_count"), factor)
    return both.select("month", factor, "claim_count", "earned_years",
                       ratio(F.col("claim_count"), F.col("earned_years")).alias("frequency"))


def loss_ratio(allocated: DataFrame, policies: DataFrame, claims: DataFrame,
               factor: str = "reinsurer_segment") -> DataFrame:
    """Claim cost (its reserve included) and reserve over earned premium, per month and ``factor``."""
    premium = allocated.join(policies.select("policy_number", factor), "policy_number", "left").groupBy(
        "month", factor).agg(F.coalesce(F.sum("earned_premium"), F.lit(0.0)).alias("earned_premium"))
    both = side_by_side(premium, claims.drop("claim_count"), factor)
    return both.select(
        "month", factor, "earned_premium", "claim_cost", "claim_reserve",
        ratio(F.col("claim_cost"), F.col("earned_premium"), PREMIUM_TOLERANCE).alias("loss_ratio"),
        ratio(F.col("claim_reserve"), F.col("earned_premium"), PREMIUM_TOLERANCE).alias("reserve_ratio"))


def _months_between(late: Column, early: Column) -> Column:
    months = (F.year(late) - F.year(early)) * 12 + F.month(late) - F.month(early)
    return F.greatest(months, F.lit(0)).cast("int")


def ultimate_claims(claims: DataFrame) -> DataFrame:
    """Chain-ladder estimate of final claim count and cost per occurrence month.

    Claims are first reduced to one row per occurrence month and development
    month; the ladder is worked out on that small triangle.  A claim without an
    opening date counts as opened in its occurrence month.
    """
    dated = distinct_claims(claims).where(F.col("claim_date").isNotNull())
    month = F.trunc("claim_date", "month")
    opened = F.trunc("date_opened", "month")
    cells = dated.groupBy(month.alias("month"), F.coalesce(_months_between(opened, month), F.lit(0)).alias("dev")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum(F.coalesce("cost", F.lit(0.0))).alias("cost"),
        F.max(opened).alias("opened"))
    last = cells.agg(F.max("opened").alias("valued"))
    totals = cells.groupBy("month").agg(F.sum("n").alias("reported"), F.sum("cost").alias("reported_cost")).join(
        F.broadcast(last)).withColumn("age", F.coalesce(_months_between(F.col("valued"), F.col("month")), F.lit(0)))
    # Running sums need every development month up to the age, also those without a claim.
    grid = totals.select("month", "age", F.explode(F.sequence(F.lit(0), F.col("age"))).alias("dev"))
    so_far = Window.partitionBy("month").orderBy("dev")
    ladder = grid.join(cells.drop("opened"), ["month", "dev"], "left").select(
        "month", "age", "dev", F.sum(F.coalesce("n", F.lit(0.0))).over(so_far).alias("c"),
        F.sum(F.coalesce("cost", F.lit(0.0))).over(so_far).alias("v")).withColumns(
        {"next_c": F.lead("c").over(so_far), "next_v": F.lead("v").over(so_far)})
    factors = ladder.where(F.col("next_c").isNotNull()).groupBy("dev").agg(
        F.coalesce(ratio(F.sum("next_c"), F.sum("c")), F.lit(1.0)).alias("f"),
        F.coalesce(ratio(F.sum("next_v"), F.sum("v")), F.lit(1.0)).alias("g"))
    # Factors from an age upwards, multiplied: the months of the triangle bound their number.
    growth = totals.select("month", "age").join(factors, F.col("dev") >= F.col("age")).groupBy("month").agg(
        F.product("f").alias("f"), F.product("g").alias("g"))
    expected = {c: F.col(v) * F.coalesce(F.col(g), F.lit(1.0))
                for c, v, g in (("ultimate_count", "reported", "f"), ("ultimate_cost", "reported_cost", "g"))}
    return totals.join(growth, "month", "left").withColumns(expected).select(
        F.col("month").alias("occurrence_month"), "age", F.col("reported").cast("long").alias("reported_count"),
        "ultimate_count", (F.col("ultimate_count") - F.col("reported")).alias("late_count"),
        "reported_cost", "ultimate_cost")


FACTS = {"earned_years": "double", "earned_premium": "double", "claim_count": "long", "claim_cost": "double"}


def policy_facts(policies: DataFrame, exposure: DataFrame, allocated: DataFrame, claims: DataFrame,
                 calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Time on risk, earned premium and claims of every policy number, in the calendar's months.

    A number among the ``policies`` or on a claim has a row, whether or not it has any of them.
    """
    month = F.trunc("claim_date", "month")
    dated = F.coalesce(month.between(F.lit(calendar.first_month), F.lit(calendar.last_month)), F.lit(False))
    sources = (
        policies.select("policy_number"),
        exposure.select("policy_number", (F.col("days") / DAYS_PER_YEAR).alias("earned_years")),
        allocated.select("policy_number", "earned_premium"),
        distinct_claims(claims).select(F.col("policy_name").alias("policy_number"), dated.cast("long").alias("claim_count"),
                                       F.when(dated, F.col("cost")).alias("claim_cost")))
    stacked = None
    for df in sources:
        stacked = df if stacked is None else stacked.unionByName(df, allowMissingColumns=True)
    return stacked.groupBy("policy_number").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in FACTS.items()])


def experience_by_factor(facts: DataFrame, factors: tuple[str, ...]) -> DataFrame:
    """Frequency, average cost, pure premium and loss ratio of every value of every factor, from one pass over the policies."""
    long = facts.select(*FACTS, F.explode(F.array(*[F.struct(F.lit(f).alias("dimension"), F.col(f).alias("value")) for f in factors])).alias("f"))
    cells = long.groupBy("f.dimension", "f.value").agg(*[F.sum(c).alias(c) for c in FACTS])
    years, premium, count, cost = (F.col(c) for c in FACTS)
    return cells.select("dimension", "value", *FACTS, ratio(count, years).alias("frequency"), ratio(cost, count).alias("mean_cost"),
                        ratio(cost, years).alias("pure_premium"), ratio(cost, premium, PREMIUM_TOLERANCE).alias("loss_ratio"))
