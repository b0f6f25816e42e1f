"""Quote-funnel reporting: recency, prospect weights, funnel measures, scorecards, conversions.

Conventions:

* the quote date is the date of ``submission_created_at``; rows after the
  as-of date are dropped before anything is weighted;
* a prospect (``link_prospects``) counts once per funnel stage: each of its
  quotes with the stage flag carries ``1 / (number of its quotes with it)``;
* per-prospect and per-account facts are aggregations joined back, so a hot
  prospect or account is pre-aggregated inside each task;
* reports with a fixed set of cells (scorecards, waterfalls) are aggregated
  first and then laid onto a small literal grid of all cells, so empty cells
  appear with zeros.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.columns import flag, is_bound, parse_date
from motorlake.operators import quotes as Q

AS_OF = _dt.date(2024, 6, 30)
BUCKETS = ("day", "week", "older")
CHANNELS = ("all", "aggregator", "organic")
COMPARE_DATES = (_dt.date(2024, 6, 23), _dt.date(2024, 6, 30))
# Aggregator quotes enter the two-date reports only from this campaign.
COMPARE_CAMPAIGN = "cmp_compare_main"

# Elimination order of the underwriting rules in the waterfall, per profile.
WATERFALL_RULES = {
    "young": ("crm_above_1", "excluded_area", "age_under_18", "delivery_use", "low_power_ratio",
              "speed_over_235", "vehicle_over_30", "prior_termination", "non_eu_licence"),
    "standard": ("crm_above_1", "excluded_area", "age_under_21", "delivery_use", "low_power_ratio",
                 "speed_over_235", "vehicle_over_30", "prior_termination", "non_eu_licence"),
    "no_history": ("crm_above_1", "excluded_area", "age_under_21", "delivery_use", "low_power_ratio",
                   "speed_over_235", "vehicle_over_30", "prior_termination", "non_eu_licence"),
}

MEASURES = ("quotes", "weighted_quotes", "weighted_views", "weighted_leads", "sales")


def with_quote_date(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("quote_date", Q.quote_date())


def bucket_expr(as_of: _dt.date) -> Column:
    d = F.col("quote_date")
    return (F.when(d == F.lit(as_of), F.lit("day"))
             .when(d > F.date_sub(F.lit(as_of), 7), F.lit("week"))
             .otherwise(F.lit("older")))


def kept_quotes(quotes: DataFrame, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Quotes dated on or before ``as_of`` with their recency ``bucket``."""
    d = parse_date(as_of)
    q = with_quote_date(quotes)
    return q.where(F.col("quote_date") <= F.lit(d)).withColumn("bucket", bucket_expr(d))


def recency_bucket(quotes: DataFrame, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Day, week (six days before) or older bucket per quote; later quotes dropped."""
    return kept_quotes(quotes, as_of).select("job_number", "quote_date", "bucket")


def weighted_quotes(quotes: DataFrame, as_of: _dt.date | str = AS_OF, keep_only: bool = True) -> DataFrame:
    """Quotes with prospect, recency bucket, funnel flags and per-stage prospect weights.

    ``w_called`` (called forced true), ``w_viewed`` and ``w_lead`` (not
    anonymous) are ``flag / count of the prospect's kept quotes with flag``.
    Counts are conditional aggregates over the ``kept`` rows, and the as-of
    filter itself is applied last (``keep_only``), after every derived column:
    a filter under many aliased expressions makes Catalyst's constraint
    inference grow very quickly.  Callers that add more columns pass
    ``keep_only=False`` and filter on ``kept`` themselves.
    """
    d = parse_date(as_of)
    q = with_quote_date(quotes).withColumn("prospect_id", Q.prospect_key())
    flags = Q.funnel_flag_columns()
    kept = F.col("quote_date") <= F.lit(d)
    per = (q.withColumns(flags).groupBy("prospect_id").agg(
        F.count_if(kept).alias("_n_called"),
        F.count_if(kept & F.col("viewed")).alias("_n_viewed"),
        F.count_if(kept & ~F.col("anonymous")).alias("_n_lead")))
    j = q.join(per, "prospect_id").withColumns(flags).withColumns(
        {"kept": kept, "bucket": bucket_expr(d)})

    def w(f: Column, n: str) -> Column:
        return F.when(f, F.lit(1.0) / F.col(n)).otherwise(F.lit(0.0))

    out = j.withColumns({
        "w_called": w(F.lit(True), "_n_called"),
        "w_viewed": w(F.col("viewed"), "_n_viewed"),
        "w_lead": w(~F.col("anonymous"), "_n_lead"),
    }).drop("_n_called", "_n_viewed", "_n_lead")
    return out.where("kept") if keep_only else out


def prospect_weights(quotes: DataFrame, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Per-quote weights so each prospect counts once per funnel stage."""
    return weighted_quotes(quotes, as_of).select("job_number", "prospect_id", "w_called", "w_viewed", "w_lead")


def prospect_summary(quotes: DataFrame) -> DataFrame:
    """One row per prospect: any-true stage flags, quote count, first and last quote date."""
    q = with_quote_date(quotes).withColumns(Q.funnel_flag_columns()).withColumn("prospect_id", Q.prospect_key())
    return q.groupBy("prospect_id").agg(
        F.max("called").alias("any_called"), F.max("viewed").alias("any_viewed"),
        F.max("bound").alias("any_bound"), F.max("anonymous").alias("any_anonymous"),
        F.max("not_yet_bought").alias("any_not_yet_bought"),
        F.count(F.lit(1)).alias("quote_count"),
        F.min("quote_date").alias("first_date"), F.max("quote_date").alias("last_date"))


JOURNEY_FLAGS = ("any_called", "any_viewed", "any_bound", "any_anonymous", "any_not_yet_bought")


def journey_counts(summary: DataFrame) -> DataFrame:
    """Prospects per combination of the five journey flags (nulls kept as values)."""
    return summary.groupBy(*JOURNEY_FLAGS).agg(F.count(F.lit(1)).alias("prospects"))


def _measures(pending: bool) -> list[Column]:
    out = [F.count(F.lit(1)).alias("quotes"),
           F.sum("w_called").alias("weighted_quotes"),
           F.sum("w_viewed").alias("weighted_views"),
           F.sum("w_lead").alias("weighted_leads"),
           F.count_if("bound").alias("sales")]
    if pending:
        out.append(F.coalesce(F.sum(F.coalesce("pending", F.lit(0.0))), F.lit(0.0)).alias("pending"))
    return out


def funnel_by_axis(weighted: DataFrame, axis: str = "bucket") -> DataFrame:
    """Six funnel measures per axis value (null kept) plus a total row (``is_total``).

    ``weighted`` carries weights, the ``bound`` flag and optionally ``pending``;
    ``rollup`` computes values and total in one aggregation.
    """
    if "pending" not in weighted.columns:
        weighted = weighted.withColumn("pending", F.lit(0.0))
    g = weighted.withColumn("axis_value", F.col(axis).cast("string")).rollup("axis_value").agg(
        F.grouping("axis_value").alias("_g"), *_measures(True))
    return g.select("axis_value", (F.col("_g") == 1).alias("is_total"), *MEASURES, "pending")


def scorecard_labels(flags: dict[str, Column], any_col: Column) -> Column:
    """Array of labels a row counts under: 'total', 'any' or 'none', and each true flag."""
    items = [F.lit("total"), F.when(any_col, F.lit("any")).otherwise(F.lit("none"))]
    items += [F.when(flag(v), F.lit(k)) for k, v in flags.items()]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def scorecard_cells() -> Column:
    """(rule group, label) cells of a raw quote row joined to its vehicle features.

    Written as one expression straight over the raw columns instead of a
    column per flag: many aliased flag columns on top of joins make Catalyst's
    constraint inference grow very quickly.
    """
    rules = Q.inline_rule_flags()
    any_rule = F.lit(False)
    for v in rules.values():
        any_rule = any_rule | v
    segs = Q.segment_flag_columns(rules["crm_above_1"], any_rule)
    seg_any = F.lit(False)
    for v in segs.values():
        seg_any = seg_any | v
    uw = scorecard_labels(rules, any_rule)
    seg = scorecard_labels(segs, seg_any)
    return F.concat(
        F.transform(uw, lambda x: F.named_struct(F.lit("rule_group"), F.lit("underwriting"), F.lit("label"), x)),
        F.transform(seg, lambda x: F.named_struct(F.lit("rule_group"), F.lit("segment"), F.lit("label"), x)))


def rule_scorecard(weighted_flags: DataFrame, pending: bool = False) -> DataFrame:
    """Funnel measures per (channel, rule group, label, recency bucket), zero-filled.

    ``weighted_flags`` holds weighted quote rows with their raw quote columns
    and vehicle features (and a ``kept`` flag, applied here).  Each row is
    exploded into the (channel, group, label) cells it belongs to -- a handful
    per quote -- and everything is aggregated once; the full grid of cells is
    a small literal table joined on afterwards.
    """
    cells = scorecard_cells()
    w = weighted_flags
    if "pending" not in w.columns:
        w = w.withColumn("pending", F.lit(0.0))
    if "kept" not in w.columns:
        w = w.withColumn("kept", F.lit(True))
    x = (w.select("w_called", "w_viewed", "w_lead", "bound", "pending", "bucket", "kept",
                  F.explode(F.array(F.lit("all"), F.col("channel"))).alias("channel"),
                  cells.alias("cells"))
          .where("kept")
          .select("*", F.explode("cells").alias("cell"))
          .select("channel", "cell.rule_group", "cell.label", "bucket", "w_called", "w_viewed", "w_lead",
                  "bound", "pending"))
    agg = x.groupBy("channel", "rule_group", "label", "bucket").agg(*_measures(pending))
    spark = weighted_flags.sparkSession
    grid_rows = [(c, g, lab, b) for c in CHANNELS
                 for g, labels in (("underwriting", ("total", "any", "none") + Q.RULE_FLAGS),
                                   ("segment", ("total", "any", "none") + Q.SEGMENT_FLAGS))
                 for lab in labels for b in BUCKETS]
    grid = spark.createDataFrame(grid_rows, "channel string, rule_group string, label string, bucket string")
    keys = ["channel", "rule_group", "label", "bucket"]
    # ``agg`` has at most one row per grid cell (a few hundred), so broadcasting it is bounded.
    j = grid.join(F.broadcast(agg), keys, "left")
    cols = [F.coalesce("quotes", F.lit(0)).cast("long").alias("quotes"),
            F.coalesce("weighted_quotes", F.lit(0.0)).alias("weighted_quotes"),
            F.coalesce("weighted_views", F.lit(0.0)).alias("weighted_views"),
            F.coalesce("weighted_leads", F.lit(0.0)).alias("weighted_leads"),
            F.coalesce("sales", F.lit(0)).cast("long").alias("sales")]
    if pending:
        cols.append(F.coalesce("pending", F.lit(0.0)).alias("pending"))
    return j.select(*keys, *cols)


def two_date_quotes(quotes: DataFrame, dates: tuple = COMPARE_DATES,
                    campaign: str | None = COMPARE_CAMPAIGN) -> DataFrame:
    """Quotes of the report dates with funnel flags; aggregator quotes only from ``campaign``."""
    ds = [parse_date(d) for d in dates]
    q = with_quote_date(quotes).where(F.col("quote_date").isin(*ds))
    if campaign is not None:
        q = q.where(~flag("is_from_aggregator") | flag(F.col("utm_campaign") == campaign))
    return q.withColumns(Q.funnel_flag_columns()).withColumnRenamed("quote_date", "report_date")


def _pct(num: Column, den: Column) -> Column:
    return F.bround(F.try_divide(F.lit(100.0) * num, den), 0).cast("long")


def conversion_cells(tq: DataFrame, dim: str) -> DataFrame:
    """Counts per (report date, dimension value) with quotes, viewed and sold."""
    return tq.groupBy("report_date", F.col(dim).cast("string").alias("dim_value")).agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if("viewed").alias("viewed"),
        F.count_if("bound_by_date").alias("sold"))


def two_date_study(cells: DataFrame, dates: tuple = COMPARE_DATES,
                   dimensions: tuple[str, ...] | None = None) -> DataFrame:
    """Counts, rates and shares per (date, value), with a total row per date that skips null values.

    ``cells`` may hold several ``dimensions``, named in its column ``dimension``; each gets
    its own totals.  A date without quotes has a total row of zeros.
    """
    by = ["report_date"] if dimensions is None else ["report_date", "dimension"]
    counts = ("quotes", "viewed", "sold")
    every = [(parse_date(d),) if dimensions is None else (parse_date(d), dim)
             for d in dict.fromkeys(dates) for dim in dimensions or (None,)]
    grid = cells.sparkSession.createDataFrame(every, ", ".join(
        f"{c} {t}" for c, t in zip(by, ("date", "string")))).withColumns(
        {"dim_value": F.lit(None).cast("string"), "is_total": F.lit(True), **{c: F.lit(0) for c in counts}})
    named = cells.where(F.col("dim_value").isNotNull()).withColumns(
        {"dim_value": F.lit(None).cast("string"), "is_total": F.lit(True)})
    totals = grid.unionByName(named).groupBy(*by, "dim_value", "is_total").agg(*[F.sum(c).alias(c) for c in counts])
    rows = cells.withColumn("is_total", F.lit(False)).unionByName(totals)
    w = Window.partitionBy(*by)

    def share(c: str) -> Column:
        whole = F.max(F.when(F.col("is_total"), F.col(c))).over(w)
        return (F.when(F.col("is_total"), F.lit(100))
                 .when(F.col("dim_value").isNotNull(), F.coalesce(_pct(F.col(c), whole), F.lit(0))).cast("long"))

    return rows.select(
        *by, "dim_value", "is_total", *[F.col(c).cast("long").alias(c) for c in counts],
        _pct(F.col("viewed"), F.col("quotes")).alias("footprint"),
        _pct(F.col("sold"), F.col("viewed")).alias("conversion"),
        share("quotes").alias("quote_share"), share("viewed").alias("view_share"), share("sold").alias("sale_share"))


def compare_conversion(cells: DataFrame, dates: tuple = COMPARE_DATES) -> DataFrame:
    """Volume, footprint and conversion per (date, value) plus a per-date total skipping nulls."""
    return two_date_study(cells, dates).drop("quote_share", "view_share", "sale_share")


def compare_mix(cells: DataFrame, dates: tuple = COMPARE_DATES) -> DataFrame:
    """Share of quotes, views and sales per non-null value and date; totals are exactly 100."""
    return two_date_study(cells, dates).where(F.col("is_total") | F.col("dim_value").isNotNull()).select(
        "report_date", "dim_value", "is_total", "quote_share", "view_share", "sale_share")


def rule_waterfall(flagged: DataFrame, dates: tuple = COMPARE_DATES) -> DataFrame:
    """Quotes left per (date, profile) as ordered rules eliminate them at their first true rule."""
    ds = [parse_date(d) for d in dates]
    q = with_quote_date(flagged).where(F.col("quote_date").isin(*ds))
    # One pass: the step of each quote's first failed rule, by its profile's rule order.
    step = None
    for profile, rules in WATERFALL_RULES.items():
        first = F.lit(len(rules) + 1)
        for i in range(len(rules), 0, -1):
            first = F.when(flag(rules[i - 1]), F.lit(i)).otherwise(first)
        cond = F.col("policy_risk_profile") == profile
        step = F.when(cond, first) if step is None else step.when(cond, first)
    allq = q.where(F.col("policy_risk_profile").isin(*WATERFALL_RULES)).select(
        F.col("quote_date").alias("report_date"), F.col("policy_risk_profile").alias("profile"), step.alias("step"))
    counts = allq.groupBy("report_date", "profile", "step").agg(F.count(F.lit(1)).alias("n"))
    spark = flagged.sparkSession
    grid = spark.createDataFrame(
        [(d, p, i, ["start", *rules][i]) for d in ds
         for p, rules in WATERFALL_RULES.items() for i in range(len(rules) + 1)],
        "report_date date, profile string, step int, rule string")
    starts = counts.groupBy("report_date", "profile").agg(F.sum("n").alias("start"))
    # Both aggregates have at most one row per cell of the small literal grid.
    j = (grid.join(F.broadcast(counts), ["report_date", "profile", "step"], "left")
             .join(F.broadcast(starts), ["report_date", "profile"], "left"))
    elim = F.when(F.col("step") == 0, F.lit(0)).otherwise(F.coalesce("n", F.lit(0)))
    cum = Window.partitionBy("report_date", "profile").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return j.select("report_date", "profile", "step", "rule", elim.cast("long").alias("eliminated"),
                    (F.coalesce("start", F.lit(0)) - F.sum(elim).over(cum)).cast("long").alias("remaining"))


def account_touches(quotes: DataFrame) -> DataFrame:
    """Per account: first and last quote, and the earliest bound quote, in one aggregation."""
    q = with_quote_date(quotes).withColumn("viewed", flag("has_formulas"))
    key = F.struct("submission_created_at", "job_number", "quote_date", "viewed")
    bound = F.when(is_bound("period_status"), F.struct("submission_created_at", "job_number", "bind_date"))
    return q.groupBy("account_id").agg(F.min(key).alias("first"), F.max(key).alias("last"),
                                       F.min(bound).alias("sale"))


def attribute_conversion(touches: DataFrame, touches_wanted: tuple[str, ...] = ("first", "last")) -> DataFrame:
    """Each account's sale tied to its first and/or last quote, with 0- and 3-day flags."""
    parts = []
    for t in touches_wanted:
        delay = F.datediff(F.col("sale.bind_date"), F.col(f"{t}.quote_date"))
        parts.append(touches.select(
            "account_id", F.lit(t).alias("touch"), F.col(f"{t}.job_number").alias("job_number"),
            F.col("sale").isNotNull().alias("sold"), delay.alias("delay_days"),
            flag(delay == 0).alias("sold_0d"), flag(delay <= 3).alias("sold_3d"),
            F.col(f"{t}.quote_date").alias("quote_date"), F.col(f"{t}.viewed").alias("viewed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cohort_conversion(attributed: DataFrame) -> DataFrame:
    """Footprint and 0-/3-day conversion per (touch, quote date) of the picked quote."""
    g = attributed.groupBy("touch", "quote_date").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if("viewed").alias("viewed"),
        F.count_if("sold_0d").alias("s0"), F.count_if("sold_3d").alias("s3"))
    return g.select("touch", "quote_date", "accounts", "viewed",
                    F.try_divide(F.col("viewed").cast("double"), F.col("accounts")).alias("footprint"),
                    F.try_divide(F.col("s0").cast("double"), F.col("viewed")).alias("conversion_0d"),
                    F.try_divide(F.col("s3").cast("double"), F.col("viewed")).alias("conversion_3d"))


def weekly_volume(quotes: DataFrame, segments: tuple[str, ...] = Q.SEGMENTS) -> DataFrame:
    """Bound quotes per week (Monday start) and reinsurer segment, wide by segment."""
    b = quotes.where(is_bound("period_status"))
    day = F.coalesce(F.col("bind_date"), Q.quote_date())
    b = b.select(F.date_trunc("week", day).cast("date").alias("week_start"), "reinsurer_segment")
    aggs = [F.count_if(F.col("reinsurer_segment") == s).alias(s) for s in segments]
    aggs.append(F.count_if(F.col("reinsurer_segment").isNull()).alias("no_segment"))
    return b.groupBy("week_start").agg(*aggs)


def approx_distinct_prospects(quotes: DataFrame) -> DataFrame:
    """Quotes and distinct prospects per quote day and channel.

    Counted exactly with two aggregations -- distinct (day, channel, prospect)
    keys, then a count per (day, channel) -- both combined inside each task
    before the shuffle.  A HyperLogLog sketch (``approx_count_distinct``)
    would shuffle less but misses the 5% bound on the many small daily
    groups; exact keys keep every group within it at one extra shuffle.
    """
    q = with_quote_date(quotes).withColumn("prospect_id", Q.prospect_key()).withColumn(
        "channel", Q.funnel_flag_columns()["channel"])
    per = q.groupBy("quote_date", "channel", "prospect_id").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("quote_date", "channel").agg(
        F.sum("n").alias("quotes"), F.count(F.lit(1)).alias("prospects"))


def leads_by_channel(quotes: DataFrame, as_of: _dt.date | str = AS_OF) -> DataFrame:
    """Funnel by channel, risk profile and recency with all their totals, empty cells included.

    A comparison site hands over a lead as a named quote; an organic visitor is
    one by viewing a price, counted once per prospect.
    """
    profile = F.when(F.col("policy_risk_profile").isin(*Q.PROFILES), F.col("policy_risk_profile")).otherwise("other")
    rows = weighted_quotes(quotes, as_of).select(
        "channel", profile.alias("profile"), "bucket", "w_called", "w_viewed", "bound",
        F.when(F.col("channel") == "aggregator", F.col("lead").cast("double")).otherwise(F.col("w_viewed")).alias("lead"))
    axes = {"channel": "all", "profile": "total", "bucket": "total"}
    sums = {"weighted_quotes": F.sum("w_called"), "weighted_views": F.sum("w_viewed"), "leads": F.sum("lead")}
    cells = rows.cube(*axes).agg(F.grouping_id().alias("level"), F.count("*").alias("quotes"), *[v.alias(k) for k, v in sums.items()],
                                 F.count_if("bound").alias("sales"))
    # A bit of the level is set for each axis that a row sums over, the first axis having the highest.
    cells = cells.withColumns({a: F.when(F.col("level").bitwiseAND(4 >> i) > 0, total).otherwise(F.col(a))
                               for i, (a, total) in enumerate(axes.items())}).drop("level")
    grid = quotes.sparkSession.createDataFrame([(c, p, b) for c in CHANNELS for p in ("total", *Q.PROFILES) for b in ("total", *BUCKETS)],
                                               "channel string, profile string, bucket string")
    return grid.join(cells, list(axes), "left").na.fill(0)


def footprint_rows(quotes: DataFrame, catalog: DataFrame, as_of: _dt.date | str = AS_OF, test_share: float = 0.2) -> DataFrame:
    """Whether a prospect was shown a price, with the rating factors of each of its quotes and no personal data.

    All quotes of a prospect agree on ``price_shown`` and ``sample`` and share a
    ``weight`` of 1.  The sample follows from the prospect alone, so it holds as
    the table grows.
    """
    kept = kept_quotes(quotes, as_of).withColumn("prospect_id", Q.prospect_key())
    prospects = kept.groupBy("prospect_id").agg(F.max(flag("has_formulas")).alias("price_shown"), (1 / F.count("*")).alias("weight"))
    rated = Q.with_rule_flags(kept.join(prospects, "prospect_id"), catalog)
    return rated.select(
        "job_number", "price_shown", "weight", Q.holdout_label(F.concat(F.lit("footprint "), "prospect_id"), test_share).alias("sample"),
        F.floor(F.datediff("quote_date", F.lit(Q.LAUNCH_DATE)) / 7).cast("int").alias("week_since_launch"),
        "policy_risk_profile", "driver_age", "licence_years", "vehicle_age", "weight_power_ratio", "any_rule")


LAG_EVENTS = ("viewed", "lead", "bound")


def prospect_lags(quotes: DataFrame) -> DataFrame:
    """One row per prospect and event that any of its quotes reached, with the days from its first to its last quote."""
    q = with_quote_date(quotes).withColumns(Q.funnel_flag_columns()).withColumn("prospect_id", Q.prospect_key())
    prospects = q.groupBy("prospect_id").agg(
        F.array_compact(F.array(*[F.when(F.max(e), F.lit(e)) for e in LAG_EVENTS])).alias("events"),
        F.datediff(F.max("quote_date"), F.min("quote_date")).alias("lag"),
        F.max("not_yet_bought").cast("int").alias("not_yet_bought"), F.max("anonymous").cast("int").alias("anonymous"),
        F.count("*").alias("quote_count"))
    return prospects.select(F.explode("events").alias("event"), "lag", "not_yet_bought", "anonymous", "quote_count")
