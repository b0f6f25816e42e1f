"""End-to-end jobs: read with declared schemas, compute, write outputs, return the main result.

Every job takes ``(spark, data_dir)`` and an optional ``out_dir``.  Without
one, outputs go to a stable folder under the cluster's shared checkpoint
folder named after the job and the input folder, so a rerun over the same
inputs replaces (never appends to) its earlier outputs.  Intermediate results
that several outputs share (the invoice-month ledger, the neighbour list) are
written once and read back, which cuts the lineage and means no part of the
plan is recomputed or lost with an executor.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.operators import accounting as A
from motorlake.operators import claims as C
from motorlake.operators import experience as E
from motorlake.operators import funnel as FN
from motorlake.operators import market as M
from motorlake.operators import matching as K
from motorlake.operators import quotes as Q
from motorlake.operators.upsert import upsert
from motorlake.plans import documents as PD
from motorlake.plans import funnel as PF
from motorlake.sources.sinks import CSV_OPTIONS, work_dir, write_csv, write_parquet, write_partitioned
from motorlake.sources.tables import SCHEMAS, TARIFF_FILE, read_files_by_key, read_table


def job_dir(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """Stable output folder of ``job`` for the inputs in ``data_dir``."""
    if out_dir:
        return out_dir
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(work_dir(spark, job, fresh=False), tag)


def publish(spark: SparkSession, df: DataFrame, out: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``out/name`` and its CSV export ``out/name_csv``.

    The CSV export (header row) is what analysts and outside tools read; the
    returned DataFrame is the Parquet table, which keeps types and empty
    strings exactly (CSV text cannot tell an empty string from a null).
    """
    write_parquet(df, os.path.join(out, name))
    table = spark.read.parquet(os.path.join(out, name))
    write_csv(table, os.path.join(out, f"{name}_csv"))
    return table


def reinsurer_statement_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            cutoff: str = "2024-06", calendar: A.Calendar = A.DEFAULT_CALENDAR) -> DataFrame:
    """Monthly reinsurer job: checked ledger, reconciliations and technical account.

    Fails before writing anything when the calendar ends before the last
    policy period.  Writes the ledger, both reconciliation lists and the
    technical account (all replacing earlier output).
    """
    out = job_dir(spark, "reinsurer_statement", data_dir, out_dir)
    inv = read_table(spark, data_dir, "invoices")
    quotes = read_table(spark, data_dir, "quotes")
    claims = read_table(spark, data_dir, "claims")
    A.check_calendar(inv, calendar).collect()  # one row; raises on a short calendar
    led = A.with_net_exposure(A.ledger(inv, calendar), A.policy_terms(inv))
    write_parquet(led, os.path.join(out, "ledger"))
    led = spark.read.parquet(os.path.join(out, "ledger"))
    write_parquet(A.reconcile_policies(led), os.path.join(out, "reconcile_policies"))
    write_parquet(A.reconcile_invoices(led), os.path.join(out, "reconcile_invoices"))
    bad = spark.read.parquet(os.path.join(out, "reconcile_invoices"))
    write_parquet(A.reconciliation_drilldown(inv, bad, ["policy_number", "invoice_number"]),
                  os.path.join(out, "reconcile_drilldown"))
    segs = A.latest_segment(quotes)
    statement = A.reinsurer_statement(led, segs, cutoff)
    monthly = C.monthly_claims(C.attach_policy(claims, quotes), calendar)
    write_parquet(C.technical_account(statement, monthly), os.path.join(out, "technical_account"))
    return spark.read.parquet(os.path.join(out, "technical_account"))


def merge_invoices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the invoices into a stored table with one current row per invoice, the latest update winning; returns it.

    Rows may be applied again, and in any order or batches.  A small batch reads
    and rewrites only the buckets that hold its invoices.
    """
    table = os.path.join(job_dir(spark, "invoice_table", data_dir, out_dir), "current")
    stored = upsert(A.invoice_states(read_table(spark, data_dir, "invoices")), table, "invoice_id", A.latest_states)
    return stored.withColumn("versions", F.size("updates").cast("long")).drop("updates")


def fraud_screening_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Claims screening: flagged open claims as CSV, and claims without a policy set aside.

    The claim-date fill used for screening is a derived column; the claims
    data itself is never modified.
    """
    out = job_dir(spark, "fraud_screening", data_dir, out_dir)
    quotes = read_table(spark, data_dir, "quotes")
    attached = C.attach_policy(read_table(spark, data_dir, "claims"), quotes)
    write_parquet(attached.where(F.col("job_number").isNull()).withColumn("reason", F.lit("no_policy")),
                  os.path.join(out, "no_policy"))
    flagged = C.fraud_flags(C.fraud_candidates(attached, C.submission_watchlist(quotes)))
    return publish(spark, flagged, out, "flagged")


def document_compliance_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Document compliance: per-document status written as CSV."""
    out = job_dir(spark, "document_compliance", data_dir, out_dir)
    status = PD.document_status(spark, data_dir)
    return publish(spark, status, out, "documents")


def daily_underwriting_funnel_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                  as_of: str = "2024-06-30", snapshot_dir: str | None = None) -> DataFrame:
    """Daily funnel: fits the lag model, scores pending conversions, writes one folder per channel.

    Reads quotes with the declared schema, or from a snapshot written by
    :func:`quote_snapshot_refresh` when ``snapshot_dir`` is given.
    """
    out = job_dir(spark, "daily_underwriting_funnel", data_dir, out_dir)
    quotes = read_quotes(spark, data_dir, snapshot_dir)
    d = FN.parse_date(as_of)
    rows = PF.scorecard_rows(quotes, read_table(spark, data_dir, "vehicle_catalog"), d, True)
    card = FN.rule_scorecard(rows, pending=True)
    write_partitioned(card, os.path.join(out, "scorecard"), "channel")
    return (spark.read.options(**CSV_OPTIONS).schema(
        "rule_group string, label string, bucket string, quotes long, weighted_quotes double, "
        "weighted_views double, weighted_leads double, sales long, pending double, channel string")
        .csv(os.path.join(out, "scorecard"))
        .select("channel", "rule_group", "label", "bucket", "quotes", "weighted_quotes", "weighted_views",
                "weighted_leads", "sales", "pending"))


def market_matching_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Matching: approximate neighbours written, then market indicators imputed onto quotes (CSV)."""
    out = job_dir(spark, "market_matching", data_dir, out_dir)
    offers = read_table(spark, data_dir, "market_offers")
    facts = M.request_facts(offers)
    profiles, quotes = K.different_profiles(
        K.standardised(K.harmonise_sources(read_table(spark, data_dir, "quotes"), facts)))
    write_parquet(K.approx_nearest_neighbours(profiles), os.path.join(out, "profile_neighbours"))
    nn = spark.read.parquet(os.path.join(out, "profile_neighbours"))
    write_parquet(K.for_quotes(nn, quotes), os.path.join(out, "neighbours"))
    pos = M.positions(facts, read_table(spark, data_dir, "carrier_tariffs"))
    imputed = K.for_quotes(K.neighbour_means(nn, pos, M.benchmark_gap(pos, ("priced",))), quotes)
    return publish(spark, imputed, out, "imputed_quotes")


def two_date_rows(quotes: DataFrame, dates: tuple = FN.COMPARE_DATES) -> DataFrame:
    """Footprint, conversion and mix for every band dimension from one pass over the quotes."""
    tq = FN.two_date_quotes(Q.risk_band_columns(quotes), dates)
    long = tq.select("report_date", "viewed", "bound_by_date", F.explode(F.array(*[
        F.named_struct(F.lit("dimension"), F.lit(b), F.lit("dim_value"), F.col(b)) for b in Q.BAND_COLUMNS
    ])).alias("kv")).select("report_date", "viewed", "bound_by_date", "kv.dimension", "kv.dim_value")
    cells = long.groupBy("dimension", "report_date", "dim_value").agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if("viewed").alias("viewed"),
        F.count_if("bound_by_date").alias("sold"))
    return FN.two_date_study(cells, dates, tuple(Q.BAND_COLUMNS)).drop("viewed", "sold", "view_share")


def two_date_reporting_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-date study for every banded dimension; one report folder per dimension."""
    out = job_dir(spark, "two_date_reporting", data_dir, out_dir)
    rows = two_date_rows(read_table(spark, data_dir, "quotes"))
    write_partitioned(rows, os.path.join(out, "reports"), "dimension", fmt="parquet")
    return spark.read.schema(rows.schema).parquet(os.path.join(out, "reports")).select(
        "dimension", "report_date", "dim_value", "is_total", "quotes", "footprint", "conversion", "quote_share",
        "sale_share")


def production_report_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Production report: cohort conversion by touch and day; multi-policy accounts written."""
    out = job_dir(spark, "production_report", data_dir, out_dir)
    quotes = read_table(spark, data_dir, "quotes")
    write_parquet(Q.multi_policy_accounts(quotes), os.path.join(out, "multi_policy_accounts"))
    cohort = FN.cohort_conversion(FN.attribute_conversion(FN.account_touches(quotes)))
    write_parquet(cohort, os.path.join(out, "cohort_conversion"))
    return spark.read.parquet(os.path.join(out, "cohort_conversion"))


def market_position_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        tariff_files: dict[str, str] | None = None) -> DataFrame:
    """Market positioning: one row per request for analysts, written as CSV.

    The pricing engine exports one CSV file (or folder) per cover, without a
    column for it: ``tariff_files`` maps each cover's code to its path.  Without
    them the tariffs come from the ``carrier_tariffs`` table.
    """
    out = job_dir(spark, "market_position", data_dir, out_dir)
    tariffs = read_files_by_key(spark, tariff_files, TARIFF_FILE) if tariff_files else read_table(spark, data_dir, "carrier_tariffs")
    pos = M.positions(M.request_facts(read_table(spark, data_dir, "market_offers")), tariffs)
    result = M.market_position(pos)
    return publish(spark, result, out, "positions")


HISTORY_LISTS = {
    "claim": ("previous_claims", "claim_date", "category"),
    "insurer": ("previous_insurers", "start_date", "insurer_name"),
    "termination": ("previous_terminations", "termination_date", "reason"),
    "sanction": ("previous_license_sanctions", "sanction_date", "kind"),
}


def flatten_histories(quotes: DataFrame) -> DataFrame:
    """One row per element of the four history lists: parent key, kind, 1-based position, date, label.

    ``element`` keeps the whole element as JSON so the lists can be rebuilt
    exactly from the snapshot.
    """
    def element(kind: str, date_field: str, label_field: str):
        return lambda e, i: F.named_struct(
            F.lit("kind"), F.lit(kind), F.lit("position"), i + 1, F.lit("event_date"), e[date_field],
            F.lit("label"), e[label_field], F.lit("element"), F.to_json(e))

    items = [F.transform(F.coalesce(F.col(col), F.array()), element(kind, d, lab))
             for kind, (col, d, lab) in HISTORY_LISTS.items()]
    return (quotes.select("job_number", F.explode(F.concat(*items)).alias("h"))
                  .select("job_number", "h.kind", F.col("h.position").cast("int").alias("position"),
                          "h.event_date", "h.label", "h.element"))


def quote_snapshot_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the quotes snapshot: quotes without their lists, plus the flattened child table."""
    out = job_dir(spark, "quote_snapshot", data_dir, out_dir)
    quotes = read_table(spark, data_dir, "quotes")
    # Null and empty lists differ in the source; a flag per list keeps that apart.
    flags = {f"_{v[0]}_null": F.col(v[0]).isNull() for v in HISTORY_LISTS.values()}
    write_parquet(quotes.withColumns(flags).drop(*[v[0] for v in HISTORY_LISTS.values()]),
                  os.path.join(out, "quotes"))
    write_parquet(flatten_histories(quotes), os.path.join(out, "histories"))
    return spark.read.parquet(os.path.join(out, "histories")).select(
        "job_number", "kind", "position", "event_date", "label")


def _parse_element(et):
    return lambda e: F.from_json(e["element"], et)


def read_quotes(spark: SparkSession, data_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Quotes from the source table, or rebuilt from a snapshot written by :func:`quote_snapshot_refresh`.

    Lists are regrouped per quote in position order; a quote with no element
    of a kind gets an empty list.
    """
    if not snapshot_dir:
        return read_table(spark, data_dir, "quotes")
    schema = SCHEMAS["quotes"]
    base = spark.read.parquet(os.path.join(snapshot_dir, "quotes"))
    hist = spark.read.parquet(os.path.join(snapshot_dir, "histories"))
    aggs = []
    for kind, (col, _, _) in HISTORY_LISTS.items():
        et = schema[col].dataType.elementType
        picked = F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("position", "element"))))
        aggs.append(F.transform(picked, _parse_element(et)).alias(col))
    lists = hist.groupBy("job_number").agg(*aggs)
    j = base.join(lists, "job_number", "left")
    rebuilt = {col: F.when(F.col(f"_{col}_null"), F.lit(None)).otherwise(
        F.coalesce(F.col(col), F.array())).cast(schema[col].dataType) for col, _, _ in HISTORY_LISTS.values()}
    return j.withColumns(rebuilt).select(*[f.name for f in schema.fields])


def export_modelling_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Modelling extract written as CSV for the external pricing-model tool."""
    out = job_dir(spark, "modelling_extract", data_dir, out_dir)
    ext = Q.modelling_extract(read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "vehicle_catalog"))
    return publish(spark, ext, out, "extract")


def export_market_extract(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Request positions with their first three principal components, written as CSV."""
    out = job_dir(spark, "market_extract", data_dir, out_dir)
    result = market_extract(spark, data_dir)
    return publish(spark, result, out, "extract")


def market_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request positions, 'priced'-scope loss ratio and gap, and first three components."""
    facts = M.request_facts(read_table(spark, data_dir, "market_offers"))
    pos = M.positions(facts, read_table(spark, data_dir, "carrier_tariffs"))
    g = M.gap_columns()
    p = pos.select("request_id", "priced", "own_top5", "bench_top5",
                   F.when(M.in_scope("priced"), g["own_elr"]).alias("own_elr"),
                   F.when(M.in_scope("priced"), g["gap"]).alias("gap"))
    emb = K.embed_profiles(K.standardised(K.harmonise_sources(read_table(spark, data_dir, "quotes"), facts)))
    pcs = emb.where(F.col("source") == "market").select(F.col("id").alias("request_id"), "pc1", "pc2", "pc3")
    return p.join(pcs, "request_id", "left")


def quarantine_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quality checks: violating quotes written to a quarantine table; counts per rule returned."""
    out = job_dir(spark, "quote_quality", data_dir, out_dir)
    v = Q.quote_violations(read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "vehicle_catalog"))
    write_parquet(v, os.path.join(out, "quarantine"))
    return Q.quote_quality_checks(spark.read.parquet(os.path.join(out, "quarantine")))



def vehicle_catalogue_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed vehicle catalogue written; rows whose numbers do not parse go to a quarantine table."""
    out = job_dir(spark, "vehicle_catalogue", data_dir, out_dir)
    cat = read_table(spark, data_dir, "vehicle_catalog")
    write_parquet(Q.vehicle_quarantine(cat), os.path.join(out, "quarantine"))
    write_parquet(Q.vehicle_features(cat), os.path.join(out, "features"))
    return spark.read.parquet(os.path.join(out, "features"))


def statement_changes_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, previous: str = "2024-06-30",
                          current: str = "2024-12-31", last_reported: str = "2024-06") -> DataFrame:
    """Restatement: how invoices that arrived or changed since the previous run moved months already reported.

    Writes the changed invoices with both runs' amounts, and the changes per
    month and segment, which it returns.
    """
    out = job_dir(spark, "statement_changes", data_dir, out_dir)
    sums = A.sums_by_run(read_table(spark, data_dir, "invoices"), FN.parse_date(previous), FN.parse_date(current))
    write_parquet(sums, os.path.join(out, "premium_sums"))
    write_parquet(A.restated_invoices(spark.read.parquet(os.path.join(out, "premium_sums"))), os.path.join(out, "restated_invoices"))
    restated = spark.read.parquet(os.path.join(out, "restated_invoices"))
    publish(spark, restated.where("changed").drop("changed"), out, "changed_invoices")
    changes = A.statement_changes(restated, A.latest_segment(read_table(spark, data_dir, "quotes")), last_reported)
    return publish(spark, changes, out, "changes")


def experience_study_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Experience of every rating factor's values, for setting the next tariff.

    Writes one row per policy with its exposure, premium, claims and factors;
    the claims whose policy has no invoice; and the study, which it returns.
    """
    out = job_dir(spark, "experience_study", data_dir, out_dir)
    invoices, quotes, claims = (read_table(spark, data_dir, t) for t in ("invoices", "quotes", "claims"))
    factors = (*Q.BAND_COLUMNS, "policy_risk_profile")
    rated = C.latest_policy_quote(Q.risk_band_columns(quotes), factors)
    facts = E.policy_facts(invoices, E.exposure_months(A.policy_terms(invoices)), A.premium_from_sums(A.premium_sums(invoices)), claims)
    write_parquet(facts.join(rated, "policy_number", "left"), os.path.join(out, "policies"))
    write_parquet(C.distinct_claims(claims).join(invoices.select(F.col("policy_number").alias("policy_name")), "policy_name", "left_anti"),
                  os.path.join(out, "claims_without_invoice"))
    return publish(spark, E.experience_by_factor(spark.read.parquet(os.path.join(out, "policies")), factors), out, "study")


def footprint_model_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: str = "2024-06-30") -> DataFrame:
    """Export for modelling which quotes get a price, written as CSV for the modelling tool."""
    out = job_dir(spark, "footprint_model", data_dir, out_dir)
    rows = FN.footprint_rows(read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "vehicle_catalog"), as_of)
    return publish(spark, rows, out, "extract")
