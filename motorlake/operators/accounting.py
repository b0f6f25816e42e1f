"""Premium accounting: written, earned and unearned premium and exposure per month.

The ledger is the heart of the module.  Each invoice row is spread over the
calendar months its cover touches:

* a month ``m`` is the half-open day range ``[b, e)``;
* a policy ends one day before its cancellation date, else its expiration
  date; its duration ``D`` is end minus effective date in days, with 0 made 1
  and a negative made 0;
* earned days ``E = min(e, end) - max(b, effective)``; ``E = 0`` with ``D = 1``
  counts as 1 (a one-day cover touching a month boundary earns in both
  months) and a negative ``E`` is 0;
* the raw earned ratio is ``E / D`` (0 when ``D`` is 0) and the raw written
  ratio is 1 in the month holding the bound date;
* premium ratios are normalised over all rows and months of the invoice
  ``(policy_number, invoice_number)``.  When nothing of an invoice is earned
  inside the calendar, its written month earns everything;
* exposure is each of these final ratios over their sum in the policy period,
  so that every invoice of a period weighs the same, however long it covers.

Instead of crossing every invoice with every month, each row is exploded only
over the months it can touch -- from the month of ``effective - 1 day`` (the
one-day rule can earn in the month before a cover starting on the 1st) to the
month of ``end``, plus the bound month -- clipped to the calendar.  The
expansion is therefore linear in the data, not in data x calendar length.

Exact repeated invoice rows are first collapsed into one row with a
``copies`` weight (a partial aggregation, so a hot invoice costs nothing
extra).  The normalising sums are aggregations joined back on the invoice and
period keys rather than windows, so no key's rows need to meet in one task.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.columns import add_months, flag, parse_month


@dataclass(frozen=True)
class Calendar:
    """Accounting calendar of whole months ``first_month`` .. ``last_month``."""

    first_month: _dt.date = _dt.date(2023, 1, 1)
    last_month: _dt.date = _dt.date(2026, 12, 1)

    @classmethod
    def of(cls, first: str | _dt.date = "2023-01", last: str | _dt.date = "2026-12") -> "Calendar":
        return cls(parse_month(first), parse_month(last))

    @property
    def end(self) -> _dt.date:
        """Last day of the last month."""
        return add_months(self.last_month, 1) - _dt.timedelta(days=1)


DEFAULT_CALENDAR = Calendar()

_VERSION_COLS = [
    "invoice_id", "invoice_number", "policy_number", "policy_period_id", "premium_ht_to_insurer",
    "policy_period_effective_date", "policy_period_expiration_date",
    "policy_period_cancellation_date", "policy_period_bound_date", "is_cancellation", "update_time",
]


def policy_end(cancellation: str | Column = "policy_period_cancellation_date",
               expiration: str | Column = "policy_period_expiration_date") -> Column:
    """Real end of cover: the cancellation date if present, else expiration, minus one day."""
    c = F.col(cancellation) if isinstance(cancellation, str) else cancellation
    e = F.col(expiration) if isinstance(expiration, str) else expiration
    return F.date_sub(F.coalesce(c, e), 1)


def duration_days(end: Column, effective: Column) -> Column:
    """End minus effective date in days; 0 becomes 1, a negative value 0, null stays null."""
    d = F.datediff(end, effective)
    return F.when(d == 0, F.lit(1)).when(d < 0, F.lit(0)).otherwise(d)


def policy_terms(invoices: DataFrame) -> DataFrame:
    """One row per policy period: effective and real end dates, real cancellation, duration.

    Dates and policy number come from the period's latest invoice row
    (``update_time``, then ``invoice_id``).  A period is really cancelled when
    that row has a cancellation date or any row of the period is flagged.
    One aggregation, partially combined before the shuffle.
    """
    latest = F.max_by(
        F.struct("policy_number", "policy_period_effective_date",
                 "policy_period_expiration_date", "policy_period_cancellation_date"),
        F.struct("update_time", "invoice_id"),
    )
    agg = invoices.groupBy("policy_period_id").agg(
        latest.alias("r"), F.max(flag("is_cancellation")).alias("any_flag"))
    end = policy_end(F.col("r.policy_period_cancellation_date"), F.col("r.policy_period_expiration_date"))
    return agg.select(
        "policy_period_id",
        F.col("r.policy_number").alias("policy_number"),
        F.col("r.policy_period_effective_date").alias("effective_date"),
        end.alias("end_date"),
        (F.col("r.policy_period_cancellation_date").isNotNull() | F.col("any_flag")).alias("really_cancelled"),
        duration_days(end, F.col("r.policy_period_effective_date")).cast("int").alias("duration_days"),
    )


def check_calendar(invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row: latest real end over all invoice rows against the calendar's last day.

    The check is lazy and distributed (a single global ``max``): when the
    calendar is too short, evaluating the result raises an error naming both
    dates, so no report built on top of it can return rows.
    """
    cal_end = F.lit(calendar.end)
    agg = invoices.agg(F.max(policy_end()).alias("last_end"))
    ok = F.coalesce(F.col("last_end") <= cal_end, F.lit(True))
    msg = F.concat(F.lit("accounting calendar ends on "), cal_end.cast("string"),
                   F.lit(" but a policy period runs until "), F.col("last_end").cast("string"))
    return agg.select(
        "last_end", cal_end.alias("calendar_end"),
        F.when(ok, F.lit(True)).otherwise(F.raise_error(msg)).cast("boolean").alias("ok"))


def invoice_versions(invoices: DataFrame) -> DataFrame:
    """Distinct invoice rows with the number of exact copies of each (``copies``)."""
    return invoices.groupBy(*_VERSION_COLS).agg(F.count(F.lit(1)).alias("copies"))


def covered_months(invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Each row once per calendar month that it earns or is written in, with its raw ratios there."""
    first, last = F.lit(calendar.first_month), F.lit(calendar.last_month)
    eff = F.col("policy_period_effective_date")
    end = policy_end()
    v = invoices.withColumn("end", end).withColumn("dur", duration_days(F.col("end"), eff))
    lo = F.greatest(F.trunc(F.date_sub(eff, 1), "month"), first)
    hi = F.least(F.trunc(F.col("end"), "month"), last)
    empty = F.array().cast("array<date>")
    earn_months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 month"))).otherwise(empty)
    bound_month = F.trunc("policy_period_bound_date", "month")
    in_cal = flag(bound_month.between(first, last))
    months = F.array_distinct(F.concat(F.coalesce(earn_months, empty),
                                       F.when(in_cal, F.array(bound_month)).otherwise(empty)))
    x = v.withColumn("month", F.explode(months))
    nxt = F.add_months("month", 1)
    e_raw = F.datediff(F.least(nxt, F.col("end")), F.greatest(F.col("month"), eff))
    e_days = (F.when((e_raw == 0) & (F.col("dur") == 1), F.lit(1))
              .when(e_raw < 0, F.lit(0)).otherwise(e_raw))
    return (x.withColumn("earned_days", e_days)
             .withColumn("raw_earned", F.coalesce(F.try_divide(F.col("earned_days"), F.col("dur")), F.lit(0.0)).cast("double"))
             .withColumn("raw_written", F.when(flag(bound_month == F.col("month")), F.lit(1.0)).otherwise(F.lit(0.0)))
             .where(((F.col("earned_days") > 0) & (F.col("dur") > 0)) | (F.col("raw_written") > 0)))


def ledger(invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Invoice-row x month ledger with normalised premium and exposure.

    One row per distinct invoice row and touched calendar month that is kept
    (``E > 0 and D > 0``, or the written month).  Amount columns already carry
    the ``copies`` weight, so any grouping of the ledger just sums them.
    """
    x = covered_months(invoice_versions(invoices), calendar)

    # Normalising sums per invoice and per policy period: aggregations (combined
    # inside each task) joined back on their keys, so a key holding a large
    # share of the rows is pre-aggregated and its join is split by adaptive
    # execution, instead of one window partition landing in a single task.
    n = F.col("copies")
    inv_keys, per_key = ["policy_number", "invoice_number"], ["policy_period_id"]
    parts = x.groupBy(*inv_keys, *per_key).agg(F.sum(n * F.col("raw_written")).alias("w"), F.sum(n * F.col("raw_earned")).alias("e"))
    inv_sums = parts.groupBy(*inv_keys).agg(F.sum("w").alias("s_w"), F.sum("e").alias("s_e"))

    def share(written: str, earned: str) -> tuple[Column, Column]:
        """Final written and earned share of an invoice."""
        w = F.coalesce(F.try_divide(written, "s_w"), F.lit(0.0))
        return w, F.when(F.col("s_e") == 0, w).otherwise(F.try_divide(earned, "s_e"))

    shares = parts.join(inv_sums, inv_keys).withColumns(dict(zip(("w", "e"), share("w", "e"))))
    per_sums = shares.groupBy(*per_key).agg(F.sum("w").alias("p_w"), F.sum("e").alias("p_e"))
    x = x.join(inv_sums, inv_keys).join(per_sums, per_key)
    w_ratio, e_ratio = share("raw_written", "raw_earned")
    w_exp = F.coalesce(F.try_divide(w_ratio, "p_w"), F.lit(0.0))
    e_exp = F.coalesce(F.try_divide(e_ratio, "p_e"), F.lit(0.0))
    prem = F.col("premium_ht_to_insurer")
    return x.select(
        "policy_number", "invoice_number", "policy_period_id", "invoice_id", "month",
        "premium_ht_to_insurer", "policy_period_bound_date", "is_cancellation", "copies",
        "earned_days", "dur",
        (prem * w_ratio * n).alias("written_premium"),
        (prem * e_ratio * n).alias("earned_premium"),
        (w_exp * n).alias("written_exposure"),
        (e_exp * n).alias("earned_exposure"),
    )


def with_net_exposure(led: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``net_written_exposure``: written exposure, or 0 for really cancelled periods."""
    t = terms.select("policy_period_id", "really_cancelled")
    return (led.join(t, "policy_period_id", "left")
               .withColumn("net_written_exposure",
                           F.when(flag("really_cancelled"), F.lit(0.0)).otherwise(F.col("written_exposure"))))


def allocate_premium(led: DataFrame) -> DataFrame:
    """Written and earned premium per ``(policy_number, invoice_number, month)``."""
    return (led.groupBy("policy_number", "invoice_number", "month")
               .agg(F.sum("written_premium").alias("written_premium"),
                    F.sum("earned_premium").alias("earned_premium")))


INVOICE_MONTH = ("policy_number", "invoice_number", "month")


def premium_sums(invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR, *by: str) -> DataFrame:
    """Sums per invoice, month and ``by`` from which the invoice's premium is allocated.

    The sums of two sets of invoice rows add up to those of both together, so
    new rows never need the earlier ones again.
    """
    premium = F.col("premium_ht_to_insurer")
    return covered_months(invoices, calendar).groupBy(*INVOICE_MONTH, *by).agg(
        F.sum("raw_written").alias("written"), F.sum("raw_earned").alias("earned"),
        F.sum(premium * F.col("raw_written")).alias("premium_written"),
        F.sum(premium * F.col("raw_earned")).alias("premium_earned"))


def premium_from_sums(sums: DataFrame) -> DataFrame:
    """Written and earned premium per invoice and month out of any number of ``premium_sums``."""
    parts = ("written", "earned", "premium_written", "premium_earned")
    months = sums.groupBy(*INVOICE_MONTH).agg(*[F.sum(c).alias(c) for c in parts])
    invoice = Window.partitionBy("policy_number", "invoice_number")  # at most one row per calendar month
    months = months.withColumns({"all_written": F.sum("written").over(invoice), "all_earned": F.sum("earned").over(invoice)})
    written = F.coalesce(F.try_divide("premium_written", "all_written"), "premium_written")
    return months.select(*INVOICE_MONTH, written.alias("written_premium"), F.when(F.col("all_earned") == 0, written)
                         .otherwise(F.try_divide("premium_earned", "all_earned")).alias("earned_premium"))


def sums_by_run(invoices: DataFrame, previous: _dt.date, current: _dt.date, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """``premium_sums`` of the rows known at the end of ``current``; ``late`` marks those that ``previous`` did not know."""
    updated = F.to_date("update_time")
    known = invoices.where(updated <= F.lit(current)).withColumn("late", updated > F.lit(previous))
    return premium_sums(known, calendar, "late")


def restated_invoices(sums: DataFrame) -> DataFrame:
    """Written and earned premium of each invoice and month ``before`` the late rows arrived and ``now``, out of ``sums_by_run``.

    An invoice that a run did not know, or whose premium is null, counts as 0.
    ``changed`` tells whether either amount moved by more than a cent.
    """
    amounts = ("written", "earned")
    runs = [premium_from_sums(rows.drop("late")).select(*INVOICE_MONTH, *[
        (F.col(f"{a}_premium") if run == side else F.lit(None).cast("double")).alias(f"{a}_{side}")
        for side in ("before", "now") for a in amounts]) for run, rows in (("before", sums.where(~F.col("late"))), ("now", sums))]
    both = runs[0].union(runs[1]).groupBy(*INVOICE_MONTH).agg(*[
        F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in runs[0].columns if c not in INVOICE_MONTH])
    moved = [F.abs(F.col(f"{a}_now") - F.col(f"{a}_before")) > 0.01 for a in amounts]
    return both.withColumn("changed", moved[0] | moved[1])


def statement_changes(restated: DataFrame, segments: DataFrame, last_reported: str | _dt.date = "2024-06",
                      segment: str = "reinsurer_segment") -> DataFrame:
    """Premium of reported months and segments before and now, where an invoice changed."""
    amounts = ("written_before", "written_now", "earned_before", "earned_now")
    reported = restated.where(F.col("month") <= F.lit(parse_month(last_reported)))
    return reported.join(segments, "policy_number", "left").groupBy("month", segment).agg(
        F.count_if("changed").alias("changed_invoices"), *[F.sum(a).alias(a) for a in amounts]).where("changed_invoices > 0")


def policy_exposure(led_net: DataFrame) -> DataFrame:
    """Written, net written and earned exposure per ``(policy_period_id, month)``."""
    return (led_net.groupBy("policy_period_id", "month")
                   .agg(F.sum("written_exposure").alias("written_exposure"),
                        F.sum("net_written_exposure").alias("net_written_exposure"),
                        F.sum("earned_exposure").alias("earned_exposure")))


def monthly_premium(led: DataFrame, invoices: DataFrame, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """Per-month premium and exposure totals plus a total row (``month`` null).

    ``input_premium`` on the total row is the control total before allocation:
    premium of distinct ``(policy_number, invoice_number, premium)`` rows
    bound inside the calendar.
    """
    sums = [F.sum(c).alias(c) for c in
            ("written_premium", "earned_premium", "written_exposure", "earned_exposure")]
    per_month = led.rollup("month").agg(*sums)
    bm = F.trunc("policy_period_bound_date", "month")
    control = (invoices.where(bm.between(F.lit(calendar.first_month), F.lit(calendar.last_month)))
                       .select("policy_number", "invoice_number", "premium_ht_to_insurer").distinct()
                       .agg(F.sum("premium_ht_to_insurer").alias("input_premium")))
    # ``control`` is a single-row global aggregate, so broadcasting it is bounded.
    return per_month.join(F.broadcast(control), per_month["month"].isNull(), "left")


def latest_segment(quotes: DataFrame, segment: str = "reinsurer_segment") -> DataFrame:
    """Segment of each policy number: from its latest quote (submission time, then job number)."""
    return (quotes.where(F.col("policy_number").isNotNull())
                  .groupBy("policy_number")
                  .agg(F.max_by(F.col(segment), F.struct("submission_created_at", "job_number")).alias(segment)))


def premium_snapshot(led_net: DataFrame, segments: DataFrame, reporting_month: str | _dt.date = "2024-06",
                     segment: str = "reinsurer_segment") -> DataFrame:
    """Position at reporting month ``R`` per segment, with the unearned reserve.

    The reserve is earned premium of months after ``R`` for invoices bound by
    the end of ``R``.  Written exposure ignores zero- or null-premium invoices
    and nets out rows flagged as cancellations.
    """
    r = parse_month(reporting_month)
    r_end = add_months(r, 1) - _dt.timedelta(days=1)
    in_r = F.col("month") == F.lit(r)
    after = (F.col("month") > F.lit(r)) & flag(F.col("policy_period_bound_date") <= F.lit(r_end))
    prem = F.col("premium_ht_to_insurer")
    w_exp = F.when(prem.isNull() | (prem == 0), F.lit(0.0)).otherwise(F.col("written_exposure"))
    net = F.when(flag("is_cancellation"), F.lit(0.0)).otherwise(w_exp)
    j = led_net.join(segments, "policy_number", "left")

    def s(cond: Column, val: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, val)), F.lit(0.0)).alias(name)

    return j.groupBy(segment).agg(
        s(in_r, F.col("written_premium"), "written_premium"),
        s(in_r, F.col("earned_premium"), "earned_premium"),
        s(after, F.col("earned_premium"), "reserve"),
        s(in_r, w_exp, "written_exposure"),
        s(in_r, net, "net_written_exposure"),
        s(in_r, F.col("earned_exposure"), "earned_exposure"),
    )


def reinsurer_statement(led_net: DataFrame, segments: DataFrame, cutoff: str | _dt.date = "2024-06",
                        segment: str = "reinsurer_segment") -> DataFrame:
    """Month x segment statement up to cut-off ``C`` with the unearned reserve on ``C``.

    Later months fold into ``C``'s row through conditional sums, so the whole
    statement is one aggregation; every segment gets a ``C`` row even when it
    has nothing in ``C`` itself.
    """
    c = parse_month(cutoff)
    j = led_net.join(segments, "policy_number", "left")
    upto = F.col("month") <= F.lit(c)
    keyed = j.withColumn("m", F.when(upto, F.col("month")).otherwise(F.lit(c)))
    amounts = ["written_premium", "earned_premium", "written_exposure", "net_written_exposure", "earned_exposure"]
    g = keyed.groupBy("m", segment).agg(
        *[F.coalesce(F.sum(F.when(upto, F.col(a))), F.lit(0.0)).alias(a) for a in amounts],
        F.coalesce(F.sum(F.when(~upto, F.col("earned_premium"))), F.lit(0.0)).alias("reserve"))
    # Segments without a row at C get one with zeros; both sides are small aggregates.
    at_c = g.where(F.col("m") == F.lit(c)).select(F.col(segment).alias("_s"))
    segs = g.select(segment).distinct()
    missing = segs.join(at_c, segs[segment].eqNullSafe(at_c["_s"]), "left_anti")
    zeros = missing.select(F.lit(c).alias("m"), segment, *[F.lit(0.0).alias(a) for a in amounts],
                           F.lit(0.0).alias("reserve"))
    out = g.unionByName(zeros)
    return out.select(
        F.col("m").alias("month"), segment, *amounts,
        F.when(F.col("m") == F.lit(c), F.col("reserve")).alias("unearned_reserve"))


def reconcile_policies(led: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Policy periods whose earned premium exceeds written premium by more than ``tolerance``."""
    g = led.groupBy("policy_period_id").agg(
        F.max("policy_number").alias("policy_number"),
        F.sum("written_premium").alias("written_premium"),
        F.sum("earned_premium").alias("earned_premium"))
    return g.where(F.col("earned_premium") > F.col("written_premium") + F.lit(tolerance))


def reconcile_invoices(led: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Invoices whose written and earned totals differ by more than ``tolerance``."""
    g = allocate_premium(led).groupBy("policy_number", "invoice_number").agg(
        F.sum("written_premium").alias("written_premium"),
        F.sum("earned_premium").alias("earned_premium"))
    return (g.where(F.abs(F.col("written_premium") - F.col("earned_premium")) > F.lit(tolerance))
             .withColumn("gap", F.col("written_premium") - F.col("earned_premium")))


def invoice_current_state(invoices: DataFrame) -> DataFrame:
    """One current row per invoice: the latest ``update_time`` wins; ``versions`` counts updates.

    An order-insensitive aggregate (``max_by`` over a total order), so applying
    the same rows again, in any order or batching, gives the same result.
    """
    payload = F.struct("invoice_number", "policy_number", "premium_ht_to_insurer", "invoice_amount", "update_time")
    order = F.struct("update_time", "invoice_number", "policy_number",
                     "premium_ht_to_insurer", "invoice_amount")
    g = invoices.groupBy("invoice_id").agg(
        F.max_by(payload, order).alias("r"),
        F.count_distinct("update_time").alias("versions"))
    return g.select("invoice_id", "r.invoice_number", "r.policy_number", "r.premium_ht_to_insurer",
                    "r.invoice_amount", "r.update_time", "versions")


def invoice_states(invoices: DataFrame) -> DataFrame:
    """Each invoice row as the state of its invoice: its values, and the times of its updates."""
    return invoices.select("invoice_id", "invoice_number", "policy_number", "premium_ht_to_insurer", "invoice_amount", "update_time",
                           F.array("update_time").alias("updates")).distinct()


def latest_states(states: DataFrame) -> DataFrame:
    """One state per invoice: the latest update's values, and the times of all updates."""
    values = [c for c in states.columns if c not in ("invoice_id", "updates")]
    g = states.groupBy("invoice_id").agg(
        F.max_by(F.struct(*values), F.struct("update_time", *[c for c in values if c != "update_time"])).alias("r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("updates")))).alias("updates"))
    return g.select("invoice_id", *[f"r.{c}" for c in values], "updates")


def reconciliation_drilldown(invoices: DataFrame, offenders: DataFrame, keys: list[str]) -> DataFrame:
    """Invoice rows behind every offender, for a person to inspect."""
    return invoices.join(offenders.select(*keys).distinct(), keys, "left_semi")


def fault_records(faulty: DataFrame, invoices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Every invoice row and quote of the policies behind ``faulty`` periods, as stored, listed under each such period."""
    records = invoices.select(
        "policy_number", F.lit("invoice").alias("source"), F.col("invoice_id").cast("string").alias("record_id"),
        F.col("update_time").alias("recorded_at"), F.col("premium_ht_to_insurer").alias("premium"),
        F.col("policy_period_effective_date").alias("start_date"), F.col("policy_period_bound_date").alias("bound_date"),
    ).distinct().union(quotes.select("policy_number", F.lit("quote"), "job_number", "submission_created_at", "total_premium_rpt",
                                     "period_start", "bind_date"))
    return faulty.select("policy_period_id", "policy_number").join(records, "policy_number").select("policy_period_id", *records.columns)
