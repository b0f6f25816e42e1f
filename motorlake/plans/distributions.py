"""Distribution and profile reports over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motorlake.operators import distributions as DS
from motorlake.operators import funnel as FN
from motorlake.operators import market as M
from motorlake.plans import market as M_SQL
from motorlake.sources.tables import read_table


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.positions(M.request_facts(read_table(spark, data_dir, "market_offers")),
                       read_table(spark, data_dir, "carrier_tariffs"))


def describe_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap ratio to the benchmark ('priced' scope) described per requested cover."""
    gaps = M.benchmark_gap(_positions(spark, data_dir), ("priced",))
    return DS.describe_by(gaps, "gap_ratio", "requested_cover")


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion lag of converting prospects in 30 bins, overall and by vehicle-not-yet-bought."""
    s = FN.prospect_summary(read_table(spark, data_dir, "quotes")).where(F.col("any_bound") == F.lit(True))
    s = s.withColumn("lag_days", F.datediff("last_date", "first_date"))
    return DS.histogram(s, "lag_days", "any_not_yet_bought")


def density_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel densities of loss ratios, prices and gaps per requested cover ('priced' scope)."""
    p = _positions(spark, data_dir).where(M.in_scope("priced")).withColumns(M.gap_columns())
    return DS.density_by(p, "requested_cover")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the quotes table."""
    return DS.profile_columns(read_table(spark, data_dir, "quotes"))


DESCRIBE_BY_SQL_TEMPLATE = """
SELECT CAST({group} AS VARCHAR) AS group_value, count({m}) AS count, avg({m}) AS mean, stddev_samp({m}) AS std,
       min({m}) AS min, quantile_cont({m}, 0.25) AS q25, quantile_cont({m}, 0.5) AS q50,
       quantile_cont({m}, 0.75) AS q75, max({m}) AS max
FROM ({source}) GROUP BY 1
"""

# Gap ratio to the benchmark described per cover, over the 'priced' scope of the benchmark gap.
DESCRIBE_BY_SQL = DESCRIBE_BY_SQL_TEMPLATE.format(
    group="requested_cover", m="gap_ratio",
    source=M_SQL.BENCHMARK_GAP_SQL.split("UNION ALL")[0])
