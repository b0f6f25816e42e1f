"""Declared schemas and readers for the insurer's tables.

Every job reads with a declared ``StructType`` so a changed or malformed file
fails when the plan is built, not halfway through a report, and so the
Parquet scan only asks for the columns the plan needs (Catalyst prunes the
declared schema down to the referenced fields, nested ones included).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, B, L, DB = (T.StringType(), T.DateType(), T.TimestampNTZType(),
                      T.BooleanType(), T.LongType(), T.DoubleType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PREVIOUS_CLAIM = _struct(("claim_date", D), ("category", S), ("injury", B), ("at_fault", B))
PREVIOUS_INSURER = _struct(("insurer_name", S), ("start_date", D), ("end_date", D))
PREVIOUS_TERMINATION = _struct(("termination_date", D), ("reason", S))
PREVIOUS_SANCTION = _struct(("sanction_date", D), ("kind", S), ("cause", S))

QUOTES = _struct(
    ("job_number", S), ("account_id", S), ("policy_id", S), ("policy_number", S),
    ("submission_created_at", TS), ("bind_date", D), ("period_start", D), ("period_status", S),
    ("carrier_quote_id", S), ("has_formulas", B), ("is_from_aggregator", B), ("utm_campaign", S),
    ("online_offline", S), ("policy_risk_profile", S), ("reinsurer_segment", S),
    ("ph_first_name", S), ("ph_email", S), ("md_birthdate", D), ("md_license_date", D),
    ("md_license_country", S), ("md_crm_coefficient", DB), ("md_driving_school_score", DB),
    ("sd_driver_id", S), ("vh_sra_code", S), ("vh_make", S), ("vh_model", S), ("postcode", S),
    ("vh_circulation_date", D), ("vh_purchase_date", D), ("vh_insurance_end_date", D),
    ("vh_financing_method", S), ("vh_usage", S), ("total_premium_rpt", DB), ("total_cost_rpt", DB),
    ("previous_claims", T.ArrayType(PREVIOUS_CLAIM)),
    ("previous_insurers", T.ArrayType(PREVIOUS_INSURER)),
    ("previous_terminations", T.ArrayType(PREVIOUS_TERMINATION)),
    ("previous_license_sanctions", T.ArrayType(PREVIOUS_SANCTION)),
    ("quote_comment", S),
)

INVOICES = _struct(
    ("invoice_id", L), ("invoice_number", S), ("policy_number", S), ("policy_period_id", S),
    ("premium_ht_to_insurer", DB), ("premium_ht", DB), ("invoice_amount", DB),
    ("policy_period_effective_date", D), ("policy_period_expiration_date", D),
    ("policy_period_cancellation_date", D), ("policy_period_bound_date", D), ("bill_date", D),
    ("is_cancellation", B), ("update_time", TS),
)

CLAIMS = _struct(
    ("claim_id", S), ("policy_name", S), ("claim_date", D), ("date_opened", D), ("paid", DB),
    ("recovered", DB), ("reserved", DB), ("cost", DB), ("phase", S), ("status", S),
    ("nature", S), ("accident_type", S),
)

MARKET_OFFERS = _struct(
    ("request_id", S), ("insurer", S), ("rank_shown", L), ("price", DB), ("median_price", DB),
    ("requested_cover", S), ("birth_year", L), ("licence_year", L), ("crm_pct", L),
    ("prior_insured_months", L), ("vh_make", S), ("vh_age_years", L), ("postcode_dept", S),
    ("request_date", D),
)

CARRIER_TARIFFS = _struct(
    ("request_id", S), ("cover", S), ("premium_ht", DB), ("premium_ttc", DB),
    ("pp_liability", DB), ("pp_theft", DB), ("pp_fire", DB), ("pp_glass", DB),
    ("pp_damage", DB), ("pp_driver", DB), ("message", S), ("priced_at", TS),
)

# A tariff file holds one cover, so it has no column for it.
TARIFF_FILE = T.StructType([f for f in CARRIER_TARIFFS if f.name != "cover"])

POLICY_DOCUMENTS = _struct(
    ("document_id", L), ("policy_number", S), ("period_start", D), ("document_type", S),
    ("document_status", S), ("document_sent_at", TS), ("document_received_at", TS),
    ("document_validated_at", TS), ("is_mandatory", B), ("is_validated", B), ("comments", S),
)

ESIGN_ENVELOPES = _struct(
    ("envelope_id", L), ("recipient_email", S), ("envelope_status", S), ("document_name", S),
    ("sent_at", TS), ("completed_at", TS),
)

ISSUED_POLICIES = _struct(("policy_number", S), ("issue_date", D))

VEHICLE_CATALOG = _struct(
    ("sra_code", S), ("make", S), ("model", S), ("vehicle_class", S), ("vehicle_group", L),
    ("dry_weight_kg", S), ("max_power_din_hp", S), ("top_speed_kmh", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "quotes": QUOTES,
    "invoices": INVOICES,
    "claims": CLAIMS,
    "market_offers": MARKET_OFFERS,
    "carrier_tariffs": CARRIER_TARIFFS,
    "policy_documents": POLICY_DOCUMENTS,
    "esign_envelopes": ESIGN_ENVELOPES,
    "issued_policies": ISSUED_POLICIES,
    "vehicle_catalog": VEHICLE_CATALOG,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``: a ``name.parquet`` file or folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the insurer's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read a CSV export with a header row, ``,`` or ``;`` separated, with a declared schema."""
    from motorlake.sources.sinks import CSV_OPTIONS

    return (spark.read.options(**CSV_OPTIONS).option("sep", sep)
            .option("mode", "PERMISSIVE").schema(schema).csv(path))


def read_files_by_key(spark: SparkSession, paths: dict[str, str], schema: T.StructType, key: str = "cover",
                      sep: str = ",") -> DataFrame:
    """Read one CSV file (or folder) per key value in one scan, tagging each row with its key.

    The key comes from each row's source file (``_metadata.file_path``), so
    the files are read together, in parallel, rather than one by one.
    """
    from pyspark.sql import functions as F

    from motorlake.sources.sinks import CSV_OPTIONS

    df = (spark.read.options(**CSV_OPTIONS).option("sep", sep).schema(schema)
               .csv(list(paths.values())).select("*", F.col("_metadata.file_path").alias("_file")))
    expr = None
    for k, p in paths.items():
        prefix = "file:" + os.path.abspath(p) if not p.startswith(("file:", "hdfs:", "s3", "gs:", "abfs")) else p
        cond = (F.col("_file") == prefix) | F.col("_file").startswith(prefix.rstrip("/") + "/")
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return df.withColumn(key, expr).drop("_file")
