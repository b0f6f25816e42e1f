"""Quote preparation reports over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from motorlake.operators import quotes as Q
from motorlake.sources.tables import read_table


def _q(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def _cat(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vehicle_catalog")


def normalise_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote date and the driver, licence and vehicle ages, and days uninsured."""
    return Q.normalise_quotes(_q(spark, data_dir))


def funnel_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funnel stage flags of each quote."""
    return Q.funnel_flags(_q(spark, data_dir))


def history_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of declared prior claims, insurers, terminations and sanctions."""
    return Q.history_counts(_q(spark, data_dir))


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five banded rating factors per quote."""
    return Q.risk_bands(_q(spark, data_dir))


def vehicle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed vehicle catalogue."""
    return Q.vehicle_features(_cat(spark, data_dir))


def enrich_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per quote with ages, histories and vehicle features."""
    return Q.enrich_quotes(_q(spark, data_dir), _cat(spark, data_dir))


def underwriting_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Underwriting rule flags per quote."""
    return Q.underwriting_flags(_q(spark, data_dir), _cat(spark, data_dir))


def segment_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, segment and profile-and-rule flags per quote."""
    return Q.segment_flags(_q(spark, data_dir), _cat(spark, data_dir))


def link_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prospect key per quote."""
    return Q.link_prospects(_q(spark, data_dir))


def pick_quote(spark: SparkSession, data_dir: str, which: str = "first") -> DataFrame:
    """First (or last) quote of each account."""
    return Q.pick_quote(_q(spark, data_dir), which)


def multi_policy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts holding several bound quotes."""
    return Q.multi_policy_accounts(_q(spark, data_dir))


def modelling_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes for the external pricing-model tool with a stable train/test label."""
    return Q.modelling_extract(_q(spark, data_dir), _cat(spark, data_dir))


def quote_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violating quote count per basic rule."""
    return Q.quote_quality_checks(Q.quote_violations(_q(spark, data_dir), _cat(spark, data_dir)))


NORMALISE_QUOTES_SQL = """
SELECT job_number, CAST(submission_created_at AS DATE) AS quote_date,
       date_diff('day', md_birthdate, CAST(submission_created_at AS DATE)) / 365.2425 AS driver_age,
       CAST(floor(date_diff('day', md_birthdate, CAST(submission_created_at AS DATE)) / 365.2425) AS INTEGER) AS driver_age_floor,
       date_diff('day', md_license_date, CAST(submission_created_at AS DATE)) / 365.2425 AS licence_years,
       date_diff('day', vh_circulation_date, CAST(submission_created_at AS DATE)) / 365.2425 AS vehicle_age,
       CAST(date_diff('day', vh_insurance_end_date, CAST(submission_created_at AS DATE)) AS INTEGER) AS days_uninsured
FROM quotes
"""

FUNNEL_FLAGS_SQL = """
SELECT job_number,
       carrier_quote_id IS NOT NULL AS called,
       coalesce(has_formulas, false) AS viewed,
       coalesce(lower(trim(period_status)) = 'bound', false) AS bound,
       bind_date IS NOT NULL AS bound_by_date,
       coalesce(is_from_aggregator, false) AND coalesce(ph_first_name IS NOT NULL
            AND NOT contains(lower(ph_first_name), 'anonymous'), false) AS lead,
       coalesce(is_from_aggregator, false) AND NOT (coalesce(is_from_aggregator, false) AND coalesce(ph_first_name IS NOT NULL
            AND NOT contains(lower(ph_first_name), 'anonymous'), false)) AS anonymous,
       CASE WHEN coalesce(is_from_aggregator, false) THEN 'aggregator' ELSE 'organic' END AS channel,
       coalesce(date_diff('day', CAST(submission_created_at AS DATE), vh_purchase_date) > 5, false) AS not_yet_bought
FROM quotes
"""

HISTORY_COUNTS_SQL = """
SELECT job_number,
       CAST(coalesce(len(previous_claims), 0) AS INTEGER) AS prior_claims,
       CAST(coalesce(len(previous_insurers), 0) AS INTEGER) AS prior_insurers,
       CAST(coalesce(len(previous_terminations), 0) AS INTEGER) AS prior_terminations,
       CAST(coalesce(len(previous_license_sanctions), 0) AS INTEGER) AS licence_sanctions
FROM quotes
"""

PICK_FIRST_QUOTE_SQL = """
SELECT account_id, job_number, submission_created_at, quotes_in_account FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY submission_created_at, job_number) AS rn,
         count(*) OVER (PARTITION BY account_id) AS quotes_in_account
  FROM quotes) WHERE rn = 1
"""

MULTI_POLICY_ACCOUNTS_SQL = """
SELECT account_id, job_number, policy_number, bound_in_account FROM (
  SELECT account_id, job_number, policy_number, count(*) OVER (PARTITION BY account_id) AS bound_in_account
  FROM quotes WHERE lower(trim(period_status)) = 'bound') WHERE bound_in_account >= 2
"""


def prospect_identity_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes of one person across accounts, grouped by shared identity keys."""
    from motorlake.operators.identity import prospect_identity_graph as graph

    return graph(_q(spark, data_dir))

_PROSPECT_KEY_SQL = """
CASE WHEN md_birthdate IS NOT NULL AND vh_make IS NOT NULL AND vh_model IS NOT NULL AND postcode IS NOT NULL
     THEN strftime(md_birthdate, '%Y-%m-%d') || '|' || upper(trim(vh_make)) || '|' || upper(trim(vh_model)) || '|'
          || CASE WHEN length(trim(postcode)) < 5 THEN lpad(trim(postcode), 5, '0') ELSE trim(postcode) END
     ELSE 'Q|' || job_number END
"""

LINK_PROSPECTS_SQL = """
WITH q AS (
  SELECT job_number, """ + _PROSPECT_KEY_SQL + """ AS prospect_id,
         NOT (coalesce(is_from_aggregator, false) AND NOT coalesce(ph_first_name IS NOT NULL
              AND NOT contains(lower(ph_first_name), 'anonymous'), false)) AS named
  FROM quotes
)
SELECT job_number, prospect_id, bool_or(named) OVER (PARTITION BY prospect_id) AS prospect_has_named,
       count(*) OVER (PARTITION BY prospect_id) AS prospect_quotes
FROM q
"""

UNDERWRITING_FLAGS_SQL = """
WITH v AS (
  SELECT sra_code,
         TRY_CAST(replace(regexp_replace(dry_weight_kg, '\\s', '', 'g'), ',', '.') AS DOUBLE) AS w,
         TRY_CAST(replace(regexp_replace(max_power_din_hp, '\\s', '', 'g'), ',', '.') AS DOUBLE) AS p,
         TRY_CAST(replace(regexp_replace(top_speed_kmh, '\\s', '', 'g'), ',', '.') AS DOUBLE) AS speed
  FROM vehicle_catalog
), q AS (
  SELECT q.*, date_diff('day', md_birthdate, CAST(submission_created_at AS DATE)) / 365.2425 AS age,
         date_diff('day', vh_circulation_date, CAST(submission_created_at AS DATE)) / 365.2425 AS vage,
         v.speed, CASE WHEN v.p = 0 THEN NULL ELSE v.w / v.p END AS ratio,
         CASE WHEN length(trim(postcode)) < 5 THEN lpad(trim(postcode), 5, '0') ELSE trim(postcode) END AS pc
  FROM quotes q LEFT JOIN v ON trim(q.vh_sra_code) = v.sra_code
), f AS (
  SELECT job_number,
    coalesce(md_crm_coefficient > 1, false) AS crm_above_1,
    coalesce(age < 18, false) AS age_under_18,
    coalesce(age < 21, false) AS age_under_21,
    coalesce(vage > 30, false) AS vehicle_over_30,
    coalesce(speed > 235, false) AS speed_over_235,
    coalesce(starts_with(pc, '13') OR starts_with(pc, '93') OR pc = '98000', false) AS excluded_area,
    coalesce(upper(trim(md_license_country)) NOT IN ('AT', 'BE', 'BG', 'HR', 'CY', 'CZ', 'DK', 'EE', 'FI', 'FR',
      'DE', 'GR', 'EL', 'HU', 'IE', 'IT', 'LV', 'LT', 'LU', 'MT', 'NL', 'PL', 'PT', 'RO', 'SK', 'SI', 'ES', 'SE'),
      false) AS non_eu_licence,
    coalesce(lower(trim(vh_usage)) = 'delivery_round', false) AS delivery_use,
    coalesce(len(previous_terminations), 0) > 0 AS prior_termination,
    coalesce(len(list_filter(previous_terminations, lambda t: lower(trim(t.reason)) = 'non_payment')) > 0, false)
      AS non_payment,
    coalesce((ratio < 8.5 AND age >= 18 AND age < 25) OR (ratio < 7.5 AND age >= 25 AND age < 30), false)
      AS low_power_ratio,
    coalesce(len(previous_claims), 0) > 2 AS more_than_2_claims,
    coalesce(len(list_filter(previous_license_sanctions, lambda s: lower(trim(s.cause)) = 'alcohol')) > 0, false)
      AS alcohol
  FROM q
)
SELECT *, crm_above_1 OR age_under_18 OR age_under_21 OR vehicle_over_30 OR speed_over_235 OR excluded_area
          OR non_eu_licence OR delivery_use OR prior_termination OR non_payment OR low_power_ratio
          OR more_than_2_claims OR alcohol AS any_rule
FROM f
"""

VEHICLE_FEATURES_SQL = """
SELECT sra_code, vehicle_class, vehicle_group, w AS weight_kg, p AS power_hp, speed AS top_speed_kmh,
       CASE WHEN p = 0 THEN NULL ELSE w / p END AS weight_power_ratio
FROM (SELECT *, TRY_CAST(replace(regexp_replace(dry_weight_kg, '\\s', '', 'g'), ',', '.') AS DOUBLE) AS w,
             TRY_CAST(replace(regexp_replace(max_power_din_hp, '\\s', '', 'g'), ',', '.') AS DOUBLE) AS p,
             TRY_CAST(replace(regexp_replace(top_speed_kmh, '\\s', '', 'g'), ',', '.') AS DOUBLE) AS speed
      FROM vehicle_catalog)
"""

RISK_BANDS_SQL = """
WITH a AS (
  SELECT job_number, date_diff('day', md_birthdate, CAST(submission_created_at AS DATE)) / 365.2425 AS da,
         date_diff('day', vh_circulation_date, CAST(submission_created_at AS DATE)) / 365.2425 AS va,
         date_diff('day', md_license_date, CAST(submission_created_at AS DATE)) / 365.2425 AS la,
         coalesce(len(previous_claims), 0) AS nc, md_crm_coefficient AS crm
  FROM quotes
)
SELECT job_number,
  CASE WHEN da >= 50.999 THEN '51+' WHEN da >= 30.999 THEN '31-50' WHEN da >= 21.999 THEN '22-30'
       WHEN da >= 17.999 THEN '18-21' END AS driver_age_band,
  CASE WHEN va >= 20.999 THEN '21+' WHEN va >= 15.999 THEN '16-20' WHEN va >= 10.999 THEN '11-15'
       WHEN va >= 5.999 THEN '6-10' WHEN va >= 0 THEN '0-5' END AS vehicle_age_band,
  CASE WHEN nc = 0 THEN '0' WHEN nc = 1 THEN '1' ELSE '2+' END AS claims_band,
  CASE WHEN la >= 50.999 THEN '51+' WHEN la >= 40.999 THEN '41-50' WHEN la >= 30.999 THEN '31-40'
       WHEN la >= 20.999 THEN '21-30' WHEN la >= 13.999 THEN '14-20' WHEN la >= 10.999 THEN '11-13'
       WHEN la >= 5.999 THEN '6-10' WHEN la >= 3.999 THEN '4-5' WHEN la >= 1.999 THEN '2-3'
       WHEN la >= 0 THEN '0-1' END AS licence_band,
  CASE WHEN crm <= 0.5 THEN '<=0.5' WHEN crm <= 0.6 THEN '<=0.6' WHEN crm <= 0.7 THEN '<=0.7'
       WHEN crm <= 0.8 THEN '<=0.8' WHEN crm <= 0.9 THEN '<=0.9' WHEN crm < 1 THEN '<1' WHEN crm = 1 THEN '=1'
       WHEN crm > 1 THEN '>1' END AS crm_band
FROM a
"""

ENRICH_QUOTES_SQL = """
WITH v AS (
  SELECT sra_code, vehicle_class, vehicle_group,
         TRY_CAST(replace(regexp_replace(dry_weight_kg, '\\s', '', 'g'), ',', '.') AS DOUBLE) AS w,
         TRY_CAST(replace(regexp_replace(max_power_din_hp, '\\s', '', 'g'), ',', '.') AS DOUBLE) AS p,
         TRY_CAST(replace(regexp_replace(top_speed_kmh, '\\s', '', 'g'), ',', '.') AS DOUBLE) AS speed
  FROM vehicle_catalog
)
SELECT q.job_number,
       date_diff('day', md_birthdate, CAST(submission_created_at AS DATE)) / 365.2425 AS driver_age,
       date_diff('day', md_license_date, CAST(submission_created_at AS DATE)) / 365.2425 AS licence_years,
       date_diff('day', vh_circulation_date, CAST(submission_created_at AS DATE)) / 365.2425 AS vehicle_age,
       CAST(coalesce(len(previous_claims), 0) AS INTEGER) AS prior_claims,
       CAST(coalesce(len(previous_terminations), 0) AS INTEGER) AS prior_terminations,
       v.vehicle_class, v.vehicle_group, v.speed AS top_speed_kmh,
       CASE WHEN v.p = 0 THEN NULL ELSE v.w / v.p END AS weight_power_ratio
FROM quotes q LEFT JOIN v ON trim(q.vh_sra_code) = v.sra_code
"""

SEGMENT_FLAGS_SQL = """
WITH u AS (""" + UNDERWRITING_FLAGS_SQL + """), q AS (
  SELECT q.job_number, q.policy_risk_profile AS pr, q.reinsurer_segment AS rs, u.crm_above_1, u.any_rule
  FROM quotes q JOIN u ON q.job_number = u.job_number
)
SELECT job_number,
  coalesce(pr = 'young', false) AS is_young, coalesce(pr = 'standard', false) AS is_standard,
  coalesce(pr = 'no_history', false) AS is_no_history,
  coalesce(rs = 'young_good_score', false) AS seg_young_good_score,
  coalesce(rs = 'young_poor_score', false) AS seg_young_poor_score,
  coalesce(rs = 'young_no_score', false) AS seg_young_no_score,
  coalesce(rs = 'standard', false) AS seg_standard,
  coalesce(rs = 'standard_poor_crm', false) AS seg_standard_poor_crm,
  coalesce(pr = 'young', false) AND crm_above_1 AS young_crm_above_1,
  coalesce(pr = 'standard', false) AND crm_above_1 AS standard_crm_above_1,
  coalesce(pr = 'no_history', false) AND crm_above_1 AS no_history_crm_above_1,
  coalesce(pr = 'young', false) AND any_rule AS young_any_rule,
  coalesce(pr = 'standard', false) AND any_rule AS standard_any_rule,
  coalesce(pr = 'no_history', false) AND any_rule AS no_history_any_rule
FROM q
"""
