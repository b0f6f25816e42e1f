"""Distributions and data-quality profiles (the numbers behind charts and profile reports).

* ``describe_by``: count, mean, sample deviation, min, quartiles, max per group;
* ``histogram``: equal-width bins over the overall range, per series, zero-filled;
* ``density_by``: Gaussian kernel density on a fixed grid per group and variable;
  each value is exploded over the grid and the kernels are summed by a
  partially-combined aggregation, so the work is distributed over the values;
* ``profile_columns``: nulls, distinct values, range and mean of every column,
  from one wide aggregation plus one distinct-count over the unpivoted values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = (0.25, 0.5, 0.75)

# Density variables: (name, lower bound, upper bound, bandwidth factor).
DENSITY_VARIABLES = (
    ("own_elr", 0.0, 3.0, 0.10),
    ("bench_elr", 0.0, 3.0, 0.10),
    ("own_price", 0.0, 2000.0, 0.25),
    ("bench_price", 0.0, 2000.0, 0.25),
    ("gap", -1000.0, 1000.0, 0.25),
    ("gap_ratio", -2.0, 2.0, 0.25),
)
GRID_POINTS = 200


def exact_quantiles(df: DataFrame, measure: str, group: str, probs=QUARTILES, accuracy: int = 100_000) -> DataFrame:
    """Exact quantiles per group (linear interpolation at rank ``(n - 1) q``) without gathering groups.

    Groups of at most ``accuracy`` rows use Spark's exact ``percentile`` (a
    bounded group).  For larger groups a mergeable sketch
    (``percentile_approx``, rank error at most ``n / accuracy``) brackets each
    wanted rank between two values ``3 n / accuracy`` ranks away; a second pass
    counts the values below each bracket and gathers only the distinct values
    inside it with their multiplicities -- a few per hundred thousand rows --
    from which the exact order statistics are read.  Every pass is an
    aggregation combined inside each task.
    """
    v = F.col(measure).cast("double")
    g = df.select(F.col(group).cast("string").alias("group_value"), v.alias("v")).where(F.col("v").isNotNull())
    eps = 3.0 / accuracy
    lo_p = [max(0.0, q - eps) for q in probs]
    hi_p = [min(1.0, q + eps) for q in probs]
    br = g.groupBy("group_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", lo_p, accuracy).alias("lo"),
        F.percentile_approx("v", hi_p, accuracy).alias("hi"))
    x = g.alias("x").join(br.alias("b"), F.col("x.group_value").eqNullSafe(F.col("b.group_value"))).select(
        F.col("x.group_value").alias("group_value"), "x.v", "b.n", "b.lo", "b.hi")
    small = (x.where(F.col("n") <= accuracy).groupBy("group_value")
              .agg(F.percentile("v", list(probs)).alias("_q"))
              .select("group_value", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(probs))]))
    x = x.where(F.col("n") > accuracy)
    below = x.groupBy("group_value").agg(
        F.first("n").alias("n"), *[F.count_if(F.col("v") < F.col("lo")[i]).alias(f"b{i}") for i in range(len(probs))])
    which = F.filter(F.array(*[F.when(F.col("v").between(F.col("lo")[i], F.col("hi")[i]), F.lit(i))
                               for i in range(len(probs))]), lambda e: e.isNotNull())
    inside = (x.select("group_value", "v", F.explode(which).alias("i"))
               .groupBy("group_value", "i", "v").agg(F.count(F.lit(1)).alias("c"))
               .groupBy("group_value", "i").agg(F.sort_array(F.collect_list(F.struct("v", "c"))).alias("vals")))
    t = inside.alias("y").join(below.alias("w"), F.col("y.group_value").eqNullSafe(F.col("w.group_value")))
    qs = F.array(*[F.lit(float(q)) for q in probs])
    r = (F.col("w.n") - 1) * qs[F.col("y.i")]
    r0 = F.floor(r).cast("long")
    below_i = F.array(*[F.col(f"w.b{i}") for i in range(len(probs))])[F.col("y.i")]

    def at(rank: Column) -> Column:
        target = rank - below_i
        acc = F.aggregate(F.col("y.vals"),
                          F.struct(F.lit(0).cast("long").alias("s"), F.lit(None).cast("double").alias("f")),
                          lambda a, e: F.struct((a["s"] + e["c"]).alias("s"),
                                                F.when(a["f"].isNull() & (a["s"] + e["c"] > target), e["v"])
                                                 .otherwise(a["f"]).alias("f")))
        return acc["f"]

    v0, v1 = at(r0), at(F.ceil(r).cast("long"))
    vals = t.select(F.col("y.group_value").alias("group_value"), F.col("y.i").alias("i"),
                    (v0 + (r - r0) * (v1 - v0)).alias("q"))
    large = vals.groupBy("group_value").agg(
        *[F.max(F.when(F.col("i") == i, F.col("q"))).alias(f"q{i}") for i in range(len(probs))])
    return small.unionByName(large)


def describe_by(df: DataFrame, measure: str, group: str) -> DataFrame:
    """Summary statistics of ``measure`` per ``group`` (null group kept, null values skipped).

    Quartiles are exact, interpolating linearly between order statistics at
    position ``(n - 1) q`` (see :func:`exact_quantiles`).
    """
    base = df.groupBy(F.col(group).cast("string").alias("group_value")).agg(
        F.count(measure).alias("count"), F.avg(measure).alias("mean"), F.stddev_samp(measure).alias("std"),
        F.min(measure).alias("min"), F.max(measure).alias("max"))
    qs = exact_quantiles(df, measure, group)
    j = base.alias("a").join(qs.alias("q"), F.col("a.group_value").eqNullSafe(F.col("q.group_value")), "left")
    return j.select(F.col("a.group_value").alias("group_value"), "a.count", "a.mean", "a.std", "a.min",
                    F.col("q.q0").alias("q25"), F.col("q.q1").alias("q50"), F.col("q.q2").alias("q75"), "a.max")


def histogram(df: DataFrame, measure: str, series_col: str | None = None, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins over the overall range, for 'all' and per series value.

    Bins are left-closed; the maximum falls in the last bin.  Every (series,
    bin) appears, zero when empty.
    """
    rng = df.agg(F.min(measure).alias("lo"), F.max(measure).alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "series string, bin int, bin_low double, bin_high double, count long")
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    v = F.col(measure).cast("double")
    b = F.lit(1) if width == 0 else F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    names = [F.lit("all")]
    if series_col is not None:
        names.append(F.coalesce(F.col(series_col).cast("string"), F.lit("null")))
    x = df.where(v.isNotNull()).select(F.explode(F.array(*names)).alias("series"), b.alias("bin"))
    counts = x.groupBy("series", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = (counts.select("series").distinct()
                  .withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))))
    j = grid.join(counts, ["series", "bin"], "left")
    return j.select("series", F.col("bin").cast("int").alias("bin"),
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_low"),
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_high"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"))


KERNEL_REACH = 8


def density_by(df: DataFrame, group: str, variables=DENSITY_VARIABLES, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per (group, variable) on ``points`` grid points over each variable's bounds.

    Values outside the bounds are dropped first; the bandwidth is Scott's rule
    ``factor * sample std * n^(-1/5)``.  Point ``i`` (1-based) sits at
    ``lower + (i - 1) * (upper - lower) / (points - 1)``.  A value counts at the
    points within KERNEL_REACH bandwidths; beyond, its kernel is 0 to 14 digits.
    """
    items = [F.named_struct(F.lit("variable"), F.lit(name), F.lit("value"), F.col(name).cast("double"),
                            F.lit("lo"), F.lit(lo), F.lit("hi"), F.lit(hi), F.lit("f"), F.lit(f))
             for name, lo, hi, f in variables]
    long = (df.select(F.col(group).alias(group), F.explode(F.array(*items)).alias("kv"))
              .select(group, "kv.*")
              .where(F.col("value").isNotNull() & F.col("value").between(F.col("lo"), F.col("hi"))))
    stats = long.groupBy(group, "variable").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("sd"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.first("f").alias("f"))
    stats = stats.withColumn("h", F.col("f") * F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    keys = [group, "variable"]
    vals = long.select(*keys, "value").alias("v").join(
        stats.select(*keys, "h", "lo", "hi").alias("s"),
        (F.col(f"v.{group}").eqNullSafe(F.col(f"s.{group}"))) & (F.col("v.variable") == F.col("s.variable")))
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    reach = KERNEL_REACH * F.col("h")
    first = F.greatest(F.ceil((F.col("value") - reach - F.col("lo")) / step).cast("int") + 1, F.lit(1))
    last = F.least(F.floor((F.col("value") + reach - F.col("lo")) / step).cast("int") + 1, F.lit(points))
    pts = vals.where((F.col("h") > 0) & (first <= last)).select(
        F.col(f"v.{group}").alias(group), F.col("v.variable").alias("variable"), "value", "h", "lo", "hi",
        F.explode(F.sequence(first, last)).alias("point"))
    x = F.col("lo") + (F.col("point") - 1) * step
    kernel = F.exp(F.lit(-0.5) * F.pow((x - F.col("value")) / F.col("h"), 2)) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    sums = pts.withColumn("x", x).groupBy(group, "variable", "point").agg(F.sum(kernel).alias("ksum"))
    grid = stats.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points)))).withColumn("x", x)
    out = grid.alias("s").join(sums.alias("k"), F.col(f"k.{group}").eqNullSafe(F.col(f"s.{group}"))
                               & (F.col("k.variable") == F.col("s.variable")) & (F.col("k.point") == F.col("s.point")), "left")
    return out.select(F.col(f"s.{group}").alias(group), F.col("s.variable").alias("variable"),
                      F.col("s.point").cast("int").alias("point"), "x",
                      F.when(F.col("h") > 0, F.coalesce("ksum", F.lit(0.0)) / F.col("n")).alias("density"))


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per top-level column: rows, nulls, distinct non-null values, min, max (as text) and mean.

    List and map columns are profiled by nulls only.  Min and max use the
    column's own ordering.  Distinct values are all counted, by digests of 128
    bits that each task reduces to different ones before they are shuffled.
    """
    fields = df.schema.fields
    simple = [f for f in fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if f in simple:
            aggs += [F.min(c).cast("string").alias(f"lo{i}"), F.max(c).cast("string").alias(f"hi{i}")]
            if isinstance(f.dataType, _NUMERIC):
                aggs.append(F.avg(c).alias(f"m{i}"))
    wide = df.agg(*aggs)
    rows = []
    for i, f in enumerate(fields):
        is_simple = f in simple
        rows.append(F.named_struct(
            F.lit("column_name"), F.lit(f.name), F.lit("nulls"), F.col(f"n{i}"),
            F.lit("min_value"), F.col(f"lo{i}") if is_simple else F.lit(None).cast("string"),
            F.lit("max_value"), F.col(f"hi{i}") if is_simple else F.lit(None).cast("string"),
            F.lit("mean"), F.col(f"m{i}").cast("double") if is_simple and isinstance(f.dataType, _NUMERIC)
            else F.lit(None).cast("double")))
    summary = wide.select(F.col("_rows").alias("rows"), F.explode(F.array(*rows)).alias("r")).select("rows", "r.*")
    # Two hashes with different seeds, 128 bits in all, stand for a value of any length.
    values = df.select(F.explode(F.array(*[
        F.when(F.col(f"`{f.name}`").isNotNull(), F.struct(
            F.lit(i).alias("i"), F.xxhash64(f"`{f.name}`").alias("h1"), F.xxhash64(F.lit(1), f"`{f.name}`").alias("h2")))
        for i, f in enumerate(simple)])).alias("v")).where("v IS NOT NULL").select("v.*")
    name = F.element_at(F.array(*[F.lit(f.name) for f in simple]), F.col("i") + 1)
    distinct = values.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("distinct")).select(name.alias("column_name"), "distinct")
    j = summary.join(distinct, "column_name", "left")
    is_simple = F.col("column_name").isin(*[f.name for f in simple])
    return j.select("column_name", "rows", "nulls",
                    F.when(is_simple, F.coalesce("distinct", F.lit(0))).cast("long").alias("distinct"),
                    "min_value", "max_value", "mean")
