"""Market price positioning: own carrier prices against comparison-site offers.

All per-request facts (request fields, prices at ranks 1/3/5, the benchmark
brands' best offer, the offer count) come from ONE aggregation of the offers
by ``request_id``; tariffs are reduced to their latest rerun per (request,
cover) by another aggregation; the two meet in a single equi-join.  Both
sides grow with the data, so nothing here is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.columns import flag, label

# Brands whose best-placed offer is the benchmark.
BENCHMARK_INSURERS = ("INS-03", "INS-17")
REFERENCE_YEAR = 2023

# Carrier cover codes and the comparison site's cover names.
COVER_NAMES = {"TP": "third_party", "TPF": "theft_fire", "CMP": "comprehensive"}
# Assistance surcharge added to the carrier's price, by marketing segment.
SEGMENT_SURCHARGE = {"young_18_21": 21.6, "young_over_21": 21.6, "standard": 17.5, "no_history": 25.0}
PURE_PREMIUMS = ("pp_liability", "pp_theft", "pp_fire", "pp_glass", "pp_damage", "pp_driver")

REQUEST_FIELDS = ("requested_cover", "birth_year", "licence_year", "crm_pct", "prior_insured_months",
                  "vh_make", "vh_age_years", "postcode_dept", "median_price", "request_date")


def distinct_offers(offers: DataFrame) -> DataFrame:
    """Offers with repeated rows collapsed.

    Offers sharing (``request_id``, ``rank_shown``) are copies, so the key
    alone de-duplicates while the scan reads only the columns a report uses.
    """
    return offers.dropDuplicates(["request_id", "rank_shown"])


def segment_expr(reference_year: int = REFERENCE_YEAR) -> Column:
    """Marketing segment: first matching rule; all need ``crm_pct <= 100``; null otherwise."""
    crm_ok = F.col("crm_pct") <= 100
    lic, born, ins = F.col("licence_year"), F.col("birth_year"), F.col("prior_insured_months")
    return (F.when(crm_ok & (lic > 2020) & born.between(2002, 2005), F.lit("young_18_21"))
             .when(crm_ok & (lic > 2020) & (born < 2002), F.lit("young_over_21"))
             .when(crm_ok & (lic <= 2020) & (ins >= 9), F.lit("standard"))
             .when(crm_ok & (lic <= 2020) & (ins < 9), F.lit("no_history")))


def request_facts(offers: DataFrame, benchmark: tuple[str, ...] = BENCHMARK_INSURERS,
                  reference_year: int = REFERENCE_YEAR) -> DataFrame:
    """One row per request: request fields, segment, age, rank prices, benchmark offer, offer count.

    Request fields repeat on every offer (some copies have nulls), so the
    non-null value is kept.  Repeated identical offers count once.
    """
    o = distinct_offers(offers)
    bench = label("insurer").isin(*benchmark)
    rank = F.col("rank_shown")
    # Lowest rank first; at equal rank a priced copy wins over an unpriced one.
    best_bench = F.min(F.when(bench, F.struct(rank.alias("r"), F.col("price").isNull().alias("n"),
                                               F.col("price").alias("p"))))
    g = o.groupBy("request_id").agg(
        *[F.max(c).alias(c) for c in REQUEST_FIELDS],
        F.max(F.when(rank == 1, F.col("price"))).alias("price_rank1"),
        F.max(F.when(rank == 3, F.col("price"))).alias("price_rank3"),
        F.max(F.when(rank == 5, F.col("price"))).alias("price_rank5"),
        best_bench.alias("_bench"),
        F.count(F.lit(1)).alias("offer_count"))
    return g.withColumns({
        "bench_rank": F.col("_bench.r"), "bench_price": F.col("_bench.p"),
        "segment": segment_expr(reference_year),
        "age": (F.lit(reference_year) - F.col("birth_year")).cast("long"),
    }).drop("_bench")


def market_requests(facts: DataFrame) -> DataFrame:
    return facts.select("request_id", "requested_cover", "segment", "age", "median_price", "request_date")


def marketing_segment(facts: DataFrame) -> DataFrame:
    return facts.select("request_id", "segment", "age")


def rank_prices(facts: DataFrame) -> DataFrame:
    return facts.select("request_id", "price_rank1", "price_rank3", "price_rank5", "bench_rank", "bench_price",
                        "offer_count")


def cover_name(c: str | Column = "cover") -> Column:
    code = label(c)
    expr = None
    for k, v in COVER_NAMES.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr


def attach_tariffs(tariffs: DataFrame) -> DataFrame:
    """Latest rerun per (request, cover): premiums, total pure premium and the cover name."""
    payload = F.struct("premium_ht", "premium_ttc", *PURE_PREMIUMS)
    g = tariffs.groupBy("request_id", "cover").agg(F.max_by(payload, F.col("priced_at")).alias("t"))
    pp = F.lit(0.0)
    for c in PURE_PREMIUMS:
        pp = pp + F.coalesce(F.col(f"t.{c}"), F.lit(0.0))
    return g.select("request_id", "cover", cover_name("cover").alias("cover_name"),
                    F.col("t.premium_ht").alias("premium_ht"), F.col("t.premium_ttc").alias("premium_ttc"),
                    F.when(F.col("t.premium_ht").isNotNull(), pp).alias("pp_total"))


def surcharge_expr(segment: str | Column = "segment") -> Column:
    s = F.col(segment) if isinstance(segment, str) else segment
    expr = F.lit(0.0)
    for k, v in SEGMENT_SURCHARGE.items():
        expr = F.when(s == k, F.lit(v)).otherwise(expr)
    return expr


def positions(facts: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per request: requested price, surcharge, own price and position flags."""
    t = attach_tariffs(tariffs).select("request_id", F.col("cover_name").alias("requested_cover"),
                                       "premium_ht", "premium_ttc", "pp_total")
    j = facts.join(t, ["request_id", "requested_cover"], "left")
    j = j.withColumn("surcharge", surcharge_expr()).withColumn("own_price", F.col("premium_ttc") + F.col("surcharge"))
    priced = F.col("premium_ht").isNotNull()
    own5 = priced & flag(F.col("own_price") <= F.col("price_rank5"))
    bench5 = F.col("bench_rank").isNotNull()
    return j.withColumns({
        "priced": priced, "own_top5": own5, "bench_top5": bench5,
        "own_only": own5 & ~bench5, "bench_only": priced & bench5 & ~own5,
    })


def requested_price(pos: DataFrame) -> DataFrame:
    return pos.select("request_id", "requested_cover", "segment", "premium_ht", "premium_ttc", "pp_total",
                      "surcharge", "own_price")


def position_flags(pos: DataFrame) -> DataFrame:
    return pos.select("request_id", "priced", "own_top5", "bench_top5", "own_only", "bench_only")


def position_summary(pos: DataFrame) -> DataFrame:
    return pos.groupBy("requested_cover", "priced", "own_top5", "bench_top5").agg(F.count(F.lit(1)).alias("requests"))


def gap_columns(net_of_surcharge: bool = False) -> dict[str, Column]:
    """Loss ratios and price gap to the benchmark (division by zero gives null)."""
    ht = F.col("premium_ht")
    own_elr = F.try_divide(F.col("pp_total"), ht)
    if net_of_surcharge:
        own_elr = F.try_divide(F.col("pp_total"), ht - F.col("surcharge"))
    bench_ht = F.try_divide(F.col("bench_price") * ht, F.col("premium_ttc"))
    gap = F.col("own_price") - F.col("bench_price")
    return {"own_elr": own_elr, "bench_elr": F.try_divide(F.col("pp_total"), bench_ht),
            "gap": gap, "gap_ratio": F.try_divide(gap, F.col("bench_price"))}


def in_scope(scope: str) -> Column:
    base = F.col("priced") & F.col("bench_price").isNotNull()
    if scope == "priced":
        return base
    if scope == "dearer":
        return base & flag(F.col("own_price") > F.col("price_rank5"))
    raise ValueError(f"unknown scope {scope!r}")


def benchmark_gap(pos: DataFrame, scopes: tuple[str, ...] = ("priced", "dearer")) -> DataFrame:
    """One row per (scope, request in scope) with loss ratios and the gap to the benchmark.

    Both scopes come from one pass: each request is exploded into the scopes
    it belongs to.
    """
    names = F.filter(F.array(*[F.when(in_scope(s), F.lit(s)) for s in scopes]), lambda x: x.isNotNull())
    x = pos.withColumns(gap_columns()).withColumn("scope", F.explode(names))
    return x.select("scope", "request_id", "requested_cover", "own_elr", "bench_elr", "gap", "gap_ratio")


def market_position(pos: DataFrame) -> DataFrame:
    """One row per request for analysts; the 'dearer' scope overrides 'priced' for the gap."""
    scope = F.when(in_scope("dearer"), F.lit("dearer")).when(in_scope("priced"), F.lit("priced"))
    g = gap_columns()
    x = pos.withColumn("gap_scope", scope)
    return x.select("request_id", "segment", "price_rank5", "bench_price", "own_price", "priced", "own_top5",
                    "bench_top5", "gap_scope",
                    F.when(F.col("gap_scope").isNotNull(), g["own_elr"]).alias("own_elr"),
                    F.when(F.col("gap_scope").isNotNull(), g["gap"]).alias("gap"))


def offer_quantiles(offers: DataFrame, facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price deciles per (requested cover, segment) over distinct priced offers.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches across tasks, so a hot group costs no more than any other; the
    rank error is at most ``n / accuracy``.
    """
    o = distinct_offers(offers).where(F.col("price").isNotNull()).drop("requested_cover").join(
        facts.select("request_id", "requested_cover", "segment"), "request_id")
    probs = [i / 10 for i in range(1, 10)]
    g = o.groupBy("requested_cover", "segment").agg(
        F.percentile_approx("price", probs, accuracy).alias("q"), F.count(F.lit(1)).alias("n"))
    return g.select("requested_cover", "segment",
                    F.posexplode("q").alias("decile", "price"), "n").withColumn(
        "decile", (F.col("decile") + 1).cast("int"))


PAYLOAD_FIELDS = {
    "job_number": "job_number", "birth_date": "md_birthdate", "licence_date": "md_license_date",
    "licence_country": "md_license_country", "crm": "md_crm_coefficient", "postcode": "postcode",
    "vehicle_code": "vh_sra_code", "usage": "vh_usage", "financing": "vh_financing_method",
}


def pricing_payloads(quotes: DataFrame) -> DataFrame:
    """A sparse JSON pricing request per quote; null values and null claim fields are left out.

    ``to_json`` drops null struct fields, so the record is built entirely
    inside the JVM.  The two claims are the first by date (then category),
    with undated claims last.
    """
    ordered = F.sort_array(F.transform(
        F.coalesce(F.col("previous_claims"), F.array().cast("array<struct<claim_date:date,category:string,"
                                                            "injury:boolean,at_fault:boolean>>")),
        lambda c: F.named_struct(
            F.lit("k1"), c["claim_date"].isNull(), F.lit("k2"), c["claim_date"],
            F.lit("k3"), c["category"].isNull(), F.lit("k4"), c["category"],
            F.lit("v"), F.named_struct(F.lit("date"), c["claim_date"], F.lit("category"), c["category"],
                                       F.lit("injury"), c["injury"], F.lit("at_fault"), c["at_fault"]))))

    def claim(i: int) -> Column:
        return F.when(F.size(ordered) > i, ordered.getItem(i)["v"])

    fields = [F.col("job_number").alias("job_number"), F.to_date("submission_created_at").alias("quote_date")]
    fields += [F.col(src).alias(k) for k, src in PAYLOAD_FIELDS.items() if k != "job_number"]
    fields += [F.col("sd_driver_id").isNotNull().alias("second_driver"), claim(0).alias("claim_1"),
               claim(1).alias("claim_2")]
    return quotes.select("job_number", F.to_json(F.struct(*fields)).alias("payload"))

