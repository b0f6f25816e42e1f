"""Funnel reports over a folder of tables: ``(spark, data_dir) -> DataFrame``.

Defaults: as-of date 2024-06-30, report dates 2024-06-23 and 2024-06-30.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from motorlake.functions.columns import parse_date
from motorlake.operators import funnel as FN
from motorlake.operators import lag as LG
from motorlake.operators import quotes as Q
from motorlake.sources.tables import read_table


def _q(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def recency_bucket(spark: SparkSession, data_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """Day, week or older bucket of each quote against the as-of date."""
    return FN.recency_bucket(_q(spark, data_dir), as_of)


def prospect_weights(spark: SparkSession, data_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """Per-quote prospect weights for each funnel stage."""
    return FN.prospect_weights(_q(spark, data_dir), as_of)


def prospect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per prospect with any-true flags, quote count and date range."""
    return FN.prospect_summary(_q(spark, data_dir))


def journey_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prospects per combination of five journey flags."""
    return FN.journey_counts(FN.prospect_summary(_q(spark, data_dir)))


def lag_model(quotes: DataFrame) -> DataFrame:
    return LG.fit_conversion_lag(FN.prospect_summary(quotes))


def fit_conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poisson regression of converting prospects' lag on two prospect flags."""
    return lag_model(_q(spark, data_dir))


def event_lag_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days prospects keep quoting until they see a price, become a lead or buy, and what that depends on."""
    return LG.fit_event_lags(FN.prospect_lags(_q(spark, data_dir)), ("not_yet_bought", "anonymous", "quote_count"))


def leads_by_channel(spark: SparkSession, data_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """Funnel by channel, risk profile and recency, leads measured the way each channel produces them."""
    return FN.leads_by_channel(_q(spark, data_dir), as_of)


def pending_frame(quotes: DataFrame, as_of: _dt.date) -> DataFrame:
    coef = LG.coefficients(lag_model(quotes))
    kept = FN.kept_quotes(quotes, as_of).withColumns(Q.funnel_flag_columns())
    return LG.pending_conversions(kept, coef, as_of)


def pending_conversions(spark: SparkSession, data_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """Chance per kept quote that its conversion lag has not yet elapsed."""
    return pending_frame(_q(spark, data_dir), parse_date(as_of))


def weighted_with_pending(quotes: DataFrame, as_of: _dt.date, keep_only: bool = True) -> DataFrame:
    coef = LG.coefficients(lag_model(quotes))
    return FN.weighted_quotes(quotes, as_of, keep_only).withColumn("pending", LG.pending_columns(coef, as_of)["pending"])


def funnel_by_axis(spark: SparkSession, data_dir: str, axis: str = "bucket",
                   as_of: str = "2024-06-30") -> DataFrame:
    """Six funnel measures per axis value with a total row."""
    return FN.funnel_by_axis(weighted_with_pending(_q(spark, data_dir), parse_date(as_of)), axis)


def scorecard_rows(quotes: DataFrame, catalog: DataFrame, as_of: _dt.date, pending: bool) -> DataFrame:
    # The catalogue lookup runs first on the raw quotes; every derived flag is
    # then computed above the last join.
    base = Q.join_vehicle(quotes, catalog)
    return weighted_with_pending(base, as_of, False) if pending else FN.weighted_quotes(base, as_of, False)


def rule_scorecard(spark: SparkSession, data_dir: str, as_of: str = "2024-06-30") -> DataFrame:
    """Funnel measures per channel, rule group, label and recency bucket."""
    q = _q(spark, data_dir)
    rows = scorecard_rows(q, read_table(spark, data_dir, "vehicle_catalog"), parse_date(as_of), False)
    return FN.rule_scorecard(rows)


def _cells(quotes: DataFrame, dimension: str, dates: tuple) -> DataFrame:
    tq = FN.two_date_quotes(Q.risk_band_columns(quotes), dates)
    return FN.conversion_cells(tq, dimension)


def compare_conversion(spark: SparkSession, data_dir: str, dimension: str = "driver_age_band",
                       date1: str = "2024-06-23", date2: str = "2024-06-30") -> DataFrame:
    """Volume, footprint and conversion by band on two dates."""
    return FN.compare_conversion(_cells(_q(spark, data_dir), dimension, (date1, date2)), (date1, date2))


def compare_mix(spark: SparkSession, data_dir: str, dimension: str = "driver_age_band",
                date1: str = "2024-06-23", date2: str = "2024-06-30") -> DataFrame:
    """Each band's share of quotes, views and sales on two dates."""
    return FN.compare_mix(_cells(_q(spark, data_dir), dimension, (date1, date2)), (date1, date2))


def rule_waterfall(spark: SparkSession, data_dir: str, date1: str = "2024-06-23",
                   date2: str = "2024-06-30") -> DataFrame:
    """Quotes left per profile as ordered rules eliminate them, on two dates."""
    q = _q(spark, data_dir)
    flagged = Q.with_rule_flags(q, read_table(spark, data_dir, "vehicle_catalog"))
    return FN.rule_waterfall(flagged, (date1, date2))


def attribute_conversion(spark: SparkSession, data_dir: str, touch: str | None = None) -> DataFrame:
    """Each account's sale tied to its first and last quote (or one ``touch``)."""
    wanted = ("first", "last") if touch is None else (touch,)
    a = FN.attribute_conversion(FN.account_touches(_q(spark, data_dir)), wanted)
    return a.select("account_id", "touch", "job_number", "sold", "delay_days", "sold_0d", "sold_3d")


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprint and conversion by picked quote's day, first against last touch."""
    return FN.cohort_conversion(FN.attribute_conversion(FN.account_touches(_q(spark, data_dir))))


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound quotes per week, wide by reinsurer segment."""
    return FN.weekly_volume(_q(spark, data_dir))


def approx_distinct_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes and approximate distinct prospects per quote day and channel."""
    return FN.approx_distinct_prospects(_q(spark, data_dir))


RECENCY_BUCKET_SQL = """
SELECT job_number, CAST(submission_created_at AS DATE) AS quote_date,
       CASE WHEN CAST(submission_created_at AS DATE) = DATE '2024-06-30' THEN 'day'
            WHEN CAST(submission_created_at AS DATE) > DATE '2024-06-23' THEN 'week'
            ELSE 'older' END AS bucket
FROM quotes WHERE CAST(submission_created_at AS DATE) <= DATE '2024-06-30'
"""

WEEKLY_VOLUME_SQL = """
SELECT CAST(date_trunc('week', coalesce(bind_date, CAST(submission_created_at AS DATE))) AS DATE) AS week_start,
       count(*) FILTER (WHERE reinsurer_segment = 'young_good_score') AS young_good_score,
       count(*) FILTER (WHERE reinsurer_segment = 'young_poor_score') AS young_poor_score,
       count(*) FILTER (WHERE reinsurer_segment = 'young_no_score') AS young_no_score,
       count(*) FILTER (WHERE reinsurer_segment = 'standard') AS standard,
       count(*) FILTER (WHERE reinsurer_segment = 'standard_poor_crm') AS standard_poor_crm,
       count(*) FILTER (WHERE reinsurer_segment IS NULL) AS no_segment
FROM quotes WHERE lower(trim(period_status)) = 'bound' GROUP BY 1
"""

ATTRIBUTE_CONVERSION_SQL = """
WITH q AS (SELECT *, CAST(submission_created_at AS DATE) AS qd FROM quotes),
f AS (SELECT account_id, job_number, qd FROM (SELECT *, row_number() OVER (PARTITION BY account_id
        ORDER BY submission_created_at, job_number) rn FROM q) WHERE rn = 1),
l AS (SELECT account_id, job_number, qd FROM (SELECT *, row_number() OVER (PARTITION BY account_id
        ORDER BY submission_created_at DESC, job_number DESC) rn FROM q) WHERE rn = 1),
s AS (SELECT account_id, bind_date FROM (SELECT *, row_number() OVER (PARTITION BY account_id
        ORDER BY submission_created_at, job_number) rn FROM q WHERE lower(trim(period_status)) = 'bound') WHERE rn = 1),
t AS (SELECT 'first' AS touch, * FROM f UNION ALL SELECT 'last', * FROM l)
SELECT t.account_id, t.touch, t.job_number, s.account_id IS NOT NULL AS sold,
       CAST(date_diff('day', t.qd, s.bind_date) AS INTEGER) AS delay_days,
       coalesce(date_diff('day', t.qd, s.bind_date) = 0, false) AS sold_0d,
       coalesce(date_diff('day', t.qd, s.bind_date) <= 3, false) AS sold_3d
FROM t LEFT JOIN s ON t.account_id = s.account_id
"""

PROSPECT_SUMMARY_SQL = """
WITH q AS (
  SELECT *, CASE WHEN md_birthdate IS NOT NULL AND vh_make IS NOT NULL AND vh_model IS NOT NULL AND postcode IS NOT NULL
     THEN strftime(md_birthdate, '%Y-%m-%d') || '|' || upper(trim(vh_make)) || '|' || upper(trim(vh_model)) || '|'
          || CASE WHEN length(trim(postcode)) < 5 THEN lpad(trim(postcode), 5, '0') ELSE trim(postcode) END
     ELSE 'Q|' || job_number END AS prospect_id,
     coalesce(is_from_aggregator, false) AND coalesce(ph_first_name IS NOT NULL
       AND NOT contains(lower(ph_first_name), 'anonymous'), false) AS lead
  FROM quotes
)
SELECT prospect_id, bool_or(carrier_quote_id IS NOT NULL) AS any_called, bool_or(coalesce(has_formulas, false)) AS any_viewed,
       bool_or(coalesce(lower(trim(period_status)) = 'bound', false)) AS any_bound,
       bool_or(coalesce(is_from_aggregator, false) AND NOT lead) AS any_anonymous,
       bool_or(coalesce(date_diff('day', CAST(submission_created_at AS DATE), vh_purchase_date) > 5, false))
         AS any_not_yet_bought,
       count(*) AS quote_count, min(CAST(submission_created_at AS DATE)) AS first_date,
       max(CAST(submission_created_at AS DATE)) AS last_date
FROM q GROUP BY prospect_id
"""

_TWO_DATE_CELLS_SQL = """
WITH q AS (
  SELECT CAST(submission_created_at AS DATE) AS report_date,
         CASE WHEN date_diff('day', md_birthdate, CAST(submission_created_at AS DATE)) / 365.2425 >= 50.999 THEN '51+'
              WHEN date_diff('day', md_birthdate, CAST(submission_created_at AS DATE)) / 365.2425 >= 30.999 THEN '31-50'
              WHEN date_diff('day', md_birthdate, CAST(submission_created_at AS DATE)) / 365.2425 >= 21.999 THEN '22-30'
              WHEN date_diff('day', md_birthdate, CAST(submission_created_at AS DATE)) / 365.2425 >= 17.999 THEN '18-21'
         END AS dim_value,
         coalesce(has_formulas, false) AS viewed, bind_date IS NOT NULL AS sold
  FROM quotes
  WHERE CAST(submission_created_at AS DATE) IN (DATE '2024-06-23', DATE '2024-06-30')
    AND (NOT coalesce(is_from_aggregator, false) OR coalesce(utm_campaign = 'cmp_compare_main', false))
), dates AS (
  SELECT unnest([DATE '2024-06-23', DATE '2024-06-30']) AS report_date
), cells AS (
  SELECT report_date, dim_value, count(*) AS quotes, count(*) FILTER (WHERE viewed) AS viewed,
         count(*) FILTER (WHERE sold) AS sold
  FROM q GROUP BY 1, 2
)
"""

COMPARE_CONVERSION_SQL = _TWO_DATE_CELLS_SQL + """, rows AS (
  SELECT report_date, dim_value, false AS is_total, quotes, viewed, sold FROM cells
  UNION ALL
  SELECT d.report_date, NULL, true, coalesce(sum(quotes), 0), coalesce(sum(viewed), 0), coalesce(sum(sold), 0)
  FROM dates d LEFT JOIN cells c ON c.report_date = d.report_date AND dim_value IS NOT NULL GROUP BY 1
)
SELECT report_date, dim_value, is_total, CAST(quotes AS BIGINT) AS quotes, CAST(viewed AS BIGINT) AS viewed,
       CAST(sold AS BIGINT) AS sold,
       CAST(CASE WHEN quotes > 0 THEN round_even(100.0 * viewed / quotes, 0) END AS BIGINT) AS footprint,
       CAST(CASE WHEN viewed = 0 THEN NULL ELSE round_even(100.0 * sold / viewed, 0) END AS BIGINT) AS conversion
FROM rows
"""

COMPARE_MIX_SQL = _TWO_DATE_CELLS_SQL + """, nn AS (
  SELECT *, sum(quotes) OVER (PARTITION BY report_date) AS tq, sum(viewed) OVER (PARTITION BY report_date) AS tv,
         sum(sold) OVER (PARTITION BY report_date) AS ts
  FROM cells WHERE dim_value IS NOT NULL
)
SELECT report_date, dim_value, false AS is_total,
       CAST(CASE WHEN tq = 0 THEN 0 ELSE round_even(100.0 * quotes / tq, 0) END AS BIGINT) AS quote_share,
       CAST(CASE WHEN tv = 0 THEN 0 ELSE round_even(100.0 * viewed / tv, 0) END AS BIGINT) AS view_share,
       CAST(CASE WHEN ts = 0 THEN 0 ELSE round_even(100.0 * sold / ts, 0) END AS BIGINT) AS sale_share
FROM nn
UNION ALL
SELECT report_date, NULL, true, 100, 100, 100 FROM dates
"""

JOURNEY_COUNTS_SQL = """
SELECT any_called, any_viewed, any_bound, any_anonymous, any_not_yet_bought, count(*) AS prospects
FROM (""" + PROSPECT_SUMMARY_SQL + """) s GROUP BY ALL
"""

COHORT_CONVERSION_SQL = """
WITH a AS (""" + ATTRIBUTE_CONVERSION_SQL + """), q AS (
  SELECT job_number, CAST(submission_created_at AS DATE) AS quote_date, coalesce(has_formulas, false) AS viewed
  FROM quotes
)
SELECT a.touch, q.quote_date, count(*) AS accounts, count(*) FILTER (WHERE q.viewed) AS viewed,
       count(*) FILTER (WHERE q.viewed) / count(*) AS footprint,
       CASE WHEN count(*) FILTER (WHERE q.viewed) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE a.sold_0d) / count(*) FILTER (WHERE q.viewed) END AS conversion_0d,
       CASE WHEN count(*) FILTER (WHERE q.viewed) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE a.sold_3d) / count(*) FILTER (WHERE q.viewed) END AS conversion_3d
FROM a JOIN q ON a.job_number = q.job_number
GROUP BY 1, 2
"""
