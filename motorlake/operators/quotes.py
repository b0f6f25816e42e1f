"""Quote preparation: dates and ages, funnel flags, histories, bands, vehicles, rules, prospects.

Every operator is row-local (a projection) except where a grouping is the
point (``link_prospects``, ``pick_quote``, ``multi_policy_accounts``).  The
groupings are written as aggregations followed by a join back, never as a
window over the group: aggregations combine partially before the shuffle, so
a hot key (one technical account holds about a tenth of all quotes) costs one
pre-aggregated row per task instead of a single straggler task, and the
join back is split by adaptive execution's skew-join handling.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.columns import (
    any_true, days_between, flag, is_bound, label, left_closed_bands, pad_left, parse_number,
    years_between,
)
from motorlake.operators.joins import lookup_join

# Technical account that holds the anonymous comparison-site quotes.
HOT_ACCOUNT = "AC000000000000"

# ISO 3166 codes of the 27 EU member states (Greece also as EL, the EU's own code).
EU_COUNTRIES = (
    "AT", "BE", "BG", "HR", "CY", "CZ", "DK", "EE", "FI", "FR", "DE", "GR", "EL", "HU", "IE",
    "IT", "LV", "LT", "LU", "MT", "NL", "PL", "PT", "RO", "SK", "SI", "ES", "SE",
)

# Band edges and labels of the five rating factors (left-closed bins).
DRIVER_AGE_EDGES = (17.999, 21.999, 30.999, 50.999, float("inf"))
DRIVER_AGE_LABELS = ("18-21", "22-30", "31-50", "51+")
VEHICLE_AGE_EDGES = (0.0, 5.999, 10.999, 15.999, 20.999, float("inf"))
VEHICLE_AGE_LABELS = ("0-5", "6-10", "11-15", "16-20", "21+")
LICENCE_EDGES = (0.0, 1.999, 3.999, 5.999, 10.999, 13.999, 20.999, 30.999, 40.999, 50.999, float("inf"))
LICENCE_LABELS = ("0-1", "2-3", "4-5", "6-10", "11-13", "14-20", "21-30", "31-40", "41-50", "51+")
CRM_UPPER_EDGES = (0.5, 0.6, 0.7, 0.8, 0.9)

# Excluded areas: postcodes starting with these departments, or equal to these codes.
EXCLUDED_DEPARTMENTS = ("13", "93")
EXCLUDED_POSTCODES = ("98000",)

LAUNCH_DATE = _dt.date(2023, 1, 1)

RULE_FLAGS = (
    "crm_above_1", "age_under_18", "age_under_21", "vehicle_over_30", "speed_over_235",
    "excluded_area", "non_eu_licence", "delivery_use", "prior_termination", "non_payment",
    "low_power_ratio", "more_than_2_claims", "alcohol",
)

PROFILES = ("young", "standard", "no_history")
SEGMENTS = ("young_good_score", "young_poor_score", "young_no_score", "standard", "standard_poor_crm")


def quote_date(c: str = "submission_created_at") -> Column:
    return F.to_date(F.col(c))


def normalise_quotes(quotes: DataFrame) -> DataFrame:
    """Quote date, driver/licence/vehicle ages in exact years, floored driver age, days uninsured."""
    q = quotes.withColumn("quote_date", quote_date())
    return q.select(
        "job_number", "quote_date",
        years_between("quote_date", "md_birthdate").alias("driver_age"),
        F.floor(years_between("quote_date", "md_birthdate")).cast("int").alias("driver_age_floor"),
        years_between("quote_date", "md_license_date").alias("licence_years"),
        years_between("quote_date", "vh_circulation_date").alias("vehicle_age"),
        days_between("quote_date", "vh_insurance_end_date").alias("days_uninsured"),
    )


def lead_expr() -> Column:
    named = F.col("ph_first_name").isNotNull() & ~F.lower(F.col("ph_first_name")).contains("anonymous")
    return flag(F.col("is_from_aggregator")) & flag(named)


def funnel_flag_columns() -> dict[str, Column]:
    """Funnel stage flags as named expressions over a quotes row."""
    qd = quote_date()
    lead = lead_expr()
    return {
        "called": F.col("carrier_quote_id").isNotNull(),
        "viewed": flag("has_formulas"),
        "bound": is_bound("period_status"),
        "bound_by_date": F.col("bind_date").isNotNull(),
        "lead": lead,
        "anonymous": flag(F.col("is_from_aggregator")) & ~lead,
        "channel": F.when(flag("is_from_aggregator"), F.lit("aggregator")).otherwise(F.lit("organic")),
        "not_yet_bought": flag(F.datediff(F.col("vh_purchase_date"), qd) > 5),
    }


def funnel_flags(quotes: DataFrame) -> DataFrame:
    """Called, viewed, bound, bound-by-date, lead, anonymous, channel and vehicle not yet bought."""
    cols = funnel_flag_columns()
    return quotes.select("job_number", *[v.alias(k) for k, v in cols.items()])


def history_count_columns() -> dict[str, Column]:
    def n(c: str) -> Column:
        return F.coalesce(F.array_size(F.col(c)), F.lit(0)).cast("int")
    return {
        "prior_claims": n("previous_claims"),
        "prior_insurers": n("previous_insurers"),
        "prior_terminations": n("previous_terminations"),
        "licence_sanctions": n("previous_license_sanctions"),
    }


def history_counts(quotes: DataFrame) -> DataFrame:
    """Numbers of declared prior claims, insurers, terminations and licence sanctions (0 if none)."""
    return quotes.select("job_number", *[v.alias(k) for k, v in history_count_columns().items()])


def crm_band(c: str | Column) -> Column:
    v = F.col(c) if isinstance(c, str) else c
    expr = F.when(v <= F.lit(CRM_UPPER_EDGES[0]), F.lit(f"<={CRM_UPPER_EDGES[0]}"))
    for hi in CRM_UPPER_EDGES[1:]:
        expr = expr.when(v <= F.lit(hi), F.lit(f"<={hi}"))
    return expr.when(v < 1, F.lit("<1")).when(v == 1, F.lit("=1")).when(v > 1, F.lit(">1"))


def risk_bands(quotes: DataFrame) -> DataFrame:
    """Driver age, vehicle age, prior claims, licence years and CRM bands per quote."""
    return risk_band_columns(quotes).select("job_number", *BAND_COLUMNS)


BAND_COLUMNS = ("driver_age_band", "vehicle_age_band", "claims_band", "licence_band", "crm_band")


def risk_band_columns(quotes: DataFrame) -> DataFrame:
    """``quotes`` with the five band columns added in one projection (no join)."""
    qd = quote_date()
    return quotes.withColumns({
        "driver_age_band": left_closed_bands(years_between(qd, "md_birthdate"), DRIVER_AGE_EDGES, DRIVER_AGE_LABELS),
        "vehicle_age_band": left_closed_bands(years_between(qd, "vh_circulation_date"),
                                              VEHICLE_AGE_EDGES, VEHICLE_AGE_LABELS),
        "claims_band": (lambda n: F.when(n == 0, "0").when(n == 1, "1").when(n >= 2, "2+"))(
            history_count_columns()["prior_claims"]),
        "licence_band": left_closed_bands(years_between(qd, "md_license_date"), LICENCE_EDGES, LICENCE_LABELS),
        "crm_band": crm_band("md_crm_coefficient"),
    })


def vehicle_features(catalog: DataFrame) -> DataFrame:
    """Parsed catalogue: class, group, weight, power, top speed and weight-to-power ratio."""
    c = catalog.select(
        "sra_code", "vehicle_class", "vehicle_group",
        parse_number("dry_weight_kg").alias("weight_kg"),
        parse_number("max_power_din_hp").alias("power_hp"),
        parse_number("top_speed_kmh").alias("top_speed_kmh"),
    )
    return c.withColumn("weight_power_ratio", F.try_divide(F.col("weight_kg"), F.col("power_hp")))


def vehicle_quarantine(catalog: DataFrame) -> DataFrame:
    """Catalogue rows whose weight, power or speed text is present but does not parse."""
    bad = F.lit(False)
    for c in ("dry_weight_kg", "max_power_din_hp", "top_speed_kmh"):
        bad = bad | (F.col(c).isNotNull() & parse_number(c).isNull())
    return catalog.where(bad)


ENRICHED_COLUMNS = ("driver_age", "licence_years", "vehicle_age", "prior_claims", "prior_terminations",
                    "vehicle_class", "vehicle_group", "top_speed_kmh", "weight_power_ratio")


def join_vehicle(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """``quotes`` plus the vehicle features of the catalogue row matching ``vh_sra_code``.

    Codes match trimmed and exactly; unknown or null codes give null vehicle
    columns.  The catalogue is a fixed-size reference table, broadcast only
    after its row count is checked (:func:`motorlake.operators.joins.lookup_join`).
    """
    vf = vehicle_features(catalog).select(F.col("sra_code").alias("_sra_code"), "vehicle_class", "vehicle_group",
                                          "top_speed_kmh", "weight_power_ratio")
    return lookup_join(quotes.withColumn("_sra_code", F.trim("vh_sra_code")), vf, "_sra_code").drop("_sra_code")


def enrichment_columns() -> dict[str, Column]:
    """Ages and history counts as expressions over a raw quote row."""
    qd = quote_date()
    hist = history_count_columns()
    return {
        "driver_age": years_between(qd, "md_birthdate"),
        "licence_years": years_between(qd, "md_license_date"),
        "vehicle_age": years_between(qd, "vh_circulation_date"),
        "prior_claims": hist["prior_claims"],
        "prior_terminations": hist["prior_terminations"],
    }


def add_enrichment(df: DataFrame) -> DataFrame:
    """Ages and history counts as columns."""
    return df.withColumns(enrichment_columns())


def with_enrichment(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """``quotes`` (any columns kept) plus ages, history counts and vehicle features."""
    return add_enrichment(join_vehicle(quotes, catalog))


def add_rule_flags(df: DataFrame) -> DataFrame:
    """Rule flags and ``any_rule`` over an enriched row."""
    return df.withColumns(rule_flag_columns()).withColumn("any_rule", any_true(*RULE_FLAGS))


def add_segment_flags(df: DataFrame) -> DataFrame:
    """Profile, segment and combination flags over a row with rule flags."""
    return df.withColumns(segment_flag_columns())


def enrich_quotes(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """One wide row per quote: ages, history counts and vehicle features (no personal data)."""
    return with_enrichment(quotes, catalog).select("job_number", *ENRICHED_COLUMNS)


def rule_flag_columns(src=F.col) -> dict[str, Column]:
    """Underwriting rule predicates over an enriched quote row (null inputs give false).

    ``src(name)`` supplies the enriched inputs; by default they are columns,
    :func:`inline_rule_flags` passes their expressions instead.
    """
    pc = pad_left("postcode", 5)
    area = F.lit(False)
    for d in EXCLUDED_DEPARTMENTS:
        area = area | pc.startswith(d)
    area = area | pc.isin(*EXCLUDED_POSTCODES)
    age, ratio = src("driver_age"), src("weight_power_ratio")
    low_power = ((ratio < 8.5) & (age >= 18) & (age < 25)) | ((ratio < 7.5) & (age >= 25) & (age < 30))
    term_reason = F.exists("previous_terminations", lambda t: F.lower(F.trim(t["reason"])) == "non_payment")
    alcohol = F.exists("previous_license_sanctions", lambda s: F.lower(F.trim(s["cause"])) == "alcohol")
    flags = {
        "crm_above_1": F.col("md_crm_coefficient") > 1,
        "age_under_18": age < 18,
        "age_under_21": age < 21,
        "vehicle_over_30": src("vehicle_age") > 30,
        "speed_over_235": src("top_speed_kmh") > 235,
        "excluded_area": area,
        "non_eu_licence": ~label("md_license_country").isin(*EU_COUNTRIES),
        "delivery_use": F.lower(F.trim("vh_usage")) == "delivery_round",
        "prior_termination": src("prior_terminations") > 0,
        "non_payment": term_reason,
        "low_power_ratio": low_power,
        "more_than_2_claims": src("prior_claims") > 2,
        "alcohol": alcohol,
    }
    return {k: flag(v) for k, v in flags.items()}


def inline_rule_flags() -> dict[str, Column]:
    """Rule predicates written directly over a raw quote row joined to its vehicle features."""
    e = enrichment_columns()
    return rule_flag_columns(lambda n: e[n] if n in e else F.col(n))


def with_rule_flags(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """``quotes`` with enrichment and all rule flags plus ``any_rule``, in one projection."""
    return add_rule_flags(with_enrichment(quotes, catalog))


def underwriting_flags(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Profile, exclusion and aggravated-risk flags per quote, with ``any_rule``."""
    return with_rule_flags(quotes, catalog).select("job_number", *RULE_FLAGS, "any_rule")


def segment_flag_columns(crm_above_1: Column | None = None, any_rule: Column | None = None) -> dict[str, Column]:
    """Profile, segment and profile-and-rule flags; rule inputs default to columns."""
    crm = flag(crm_above_1 if crm_above_1 is not None else F.col("crm_above_1"))
    anyr = flag(any_rule if any_rule is not None else F.col("any_rule"))
    prof = F.col("policy_risk_profile")
    seg = F.col("reinsurer_segment")
    out: dict[str, Column] = {}
    for p in PROFILES:
        out[f"is_{p}"] = flag(prof == p)
    for s in SEGMENTS:
        out[f"seg_{s}"] = flag(seg == s)
    for p in PROFILES:
        out[f"{p}_crm_above_1"] = flag(prof == p) & crm
    for p in PROFILES:
        out[f"{p}_any_rule"] = flag(prof == p) & anyr
    return out


SEGMENT_FLAGS = (
    tuple(f"is_{p}" for p in PROFILES) + tuple(f"seg_{s}" for s in SEGMENTS)
    + tuple(f"{p}_crm_above_1" for p in PROFILES) + tuple(f"{p}_any_rule" for p in PROFILES)
)


def segment_flags(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """One flag per profile and reinsurer segment, and profile-and-rule combinations."""
    return with_segment_flags(quotes, catalog).select("job_number", *SEGMENT_FLAGS)


def with_segment_flags(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """``quotes`` with enrichment, rule flags and segment flags, computed after the only join."""
    return add_segment_flags(with_rule_flags(quotes, catalog))


def prospect_key() -> Column:
    """Birth date | make | model | padded postcode; a standalone key when any part is null."""
    parts = [F.date_format("md_birthdate", "yyyy-MM-dd"), label("vh_make"), label("vh_model"),
             pad_left("postcode", 5)]
    has_all = F.lit(True)
    for p in parts:
        has_all = has_all & p.isNotNull()
    return F.when(has_all, F.concat_ws("|", *parts)).otherwise(F.concat(F.lit("Q|"), F.col("job_number")))


def with_prospects(quotes: DataFrame) -> DataFrame:
    """``quotes`` plus ``prospect_id``, ``prospect_has_named`` and ``prospect_quotes``.

    Per-prospect facts come from an aggregation joined back on the key.
    """
    q = quotes.withColumn("prospect_id", prospect_key()).withColumn("_named", ~(flag("is_from_aggregator") & ~lead_expr()))
    per = q.groupBy("prospect_id").agg(F.max("_named").alias("prospect_has_named"),
                                       F.count(F.lit(1)).alias("prospect_quotes"))
    return q.join(per, "prospect_id").drop("_named")


def link_prospects(quotes: DataFrame) -> DataFrame:
    """Prospect key per quote, linking anonymous comparison-site quotes to named ones."""
    return with_prospects(quotes).select("job_number", "prospect_id", "prospect_has_named", "prospect_quotes")


def pick_quote(quotes: DataFrame, which: str = "first") -> DataFrame:
    """First (or last) quote of each account, by submission time then job number.

    ``min``/``max`` over a struct is an ordinary aggregate, combined inside each
    task before the shuffle, so the hot technical account is no straggler.
    """
    key = F.struct("submission_created_at", "job_number")
    pick = F.min(key) if which == "first" else F.max(key)
    g = quotes.groupBy("account_id").agg(pick.alias("k"), F.count(F.lit(1)).alias("quotes_in_account"))
    return g.select("account_id", F.col("k.job_number").alias("job_number"),
                    F.col("k.submission_created_at").alias("submission_created_at"), "quotes_in_account")


def multi_policy_accounts(quotes: DataFrame) -> DataFrame:
    """Bound quotes of accounts holding two or more bound quotes, with that number."""
    b = quotes.where(is_bound("period_status")).select("account_id", "job_number", "policy_number")
    per = b.groupBy("account_id").agg(F.count(F.lit(1)).alias("bound_in_account")).where("bound_in_account >= 2")
    return b.join(per, "account_id").select("account_id", "job_number", "policy_number", "bound_in_account")


def holdout_label(key: str | Column, share: float = 0.2) -> Column:
    """Deterministic train/test label from the key alone (xxhash64 bucket of 10,000)."""
    k = F.col(key) if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(k), F.lit(10000))
    return F.when(bucket < F.lit(int(share * 10000)), F.lit("test")).otherwise(F.lit("train"))


def modelling_extract(quotes: DataFrame, catalog: DataFrame, launch: _dt.date = LAUNCH_DATE,
                      test_share: float = 0.2) -> DataFrame:
    """Quotes for an external pricing-model tool: enrichment, week since launch, train/test label."""
    j = with_enrichment(quotes, catalog).withColumn("quote_date", quote_date())
    return j.select(
        "job_number",
        F.floor(F.datediff(F.col("quote_date"), F.lit(launch)) / 7).cast("int").alias("week_since_launch"),
        holdout_label("job_number", test_share).alias("sample"),
        "driver_age", "vehicle_age", "prior_claims", "weight_power_ratio",
    )


def quality_rule_columns() -> dict[str, Column]:
    """Basic validity rules over a quote row joined to the known vehicle codes (``_known``)."""
    qd = quote_date()
    pc = F.trim("postcode")
    return {
        "bound_without_policy": is_bound("period_status") & F.col("policy_number").isNull(),
        "bind_without_bound": F.col("bind_date").isNotNull() & ~is_bound("period_status"),
        "birth_after_licence": flag(F.col("md_birthdate") > F.col("md_license_date")),
        "future_purchase": flag(F.col("vh_purchase_date") > qd),
        "unknown_vehicle": F.col("vh_sra_code").isNotNull() & F.col("_known").isNull(),
        "bad_postcode": ~flag(pc.rlike("^[0-9]{5}$")),
    }


QUALITY_RULES = ("bound_without_policy", "bind_without_bound", "birth_after_licence", "future_purchase",
                 "unknown_vehicle", "bad_postcode")


def quote_violations(quotes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each quote breaking a basic rule, with the array of rule names it breaks."""
    codes = catalog.select(F.col("sra_code").alias("vh_sra_code"), F.lit(True).alias("_known")).distinct()
    q = lookup_join(quotes, codes, "vh_sra_code")
    rules = quality_rule_columns()
    names = F.filter(F.array(*[F.when(v, F.lit(k)) for k, v in rules.items()]), lambda x: x.isNotNull())
    return q.withColumn("violations", names).where(F.size("violations") > 0).drop("_known")


def quote_quality_checks(violations: DataFrame, spark_rules: tuple[str, ...] = QUALITY_RULES) -> DataFrame:
    """Violating quote count per rule (every rule listed, 0 when clean)."""
    counts = (violations.select(F.explode("violations").alias("rule"))
                        .groupBy("rule").agg(F.count(F.lit(1)).alias("violations")))
    spark = violations.sparkSession
    all_rules = spark.createDataFrame([(r,) for r in spark_rules], "rule string")
    return (all_rules.join(counts, "rule", "left")
                     .select("rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))
