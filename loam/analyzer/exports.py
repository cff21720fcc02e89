"""Checks over the raw analyser export rows: clock problems, repeated exports, rejection rates and
cheap whole-history statistics (approximate distinct counts and percentiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.clean import month_of
from loam.operators.prefix import blocked_running
from loam.sources.sheets import clean_sheet_sql, read_sheet

# Relative standard deviation of the distinct-count sketch (well inside a 5 % error budget).
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def analyzer_late_rows(injections: DataFrame) -> DataFrame:
    """Rows stamped earlier than some row above them in the same file, with the lag in seconds."""
    d = blocked_running(injections, "run_file", "line_no", "analysed_at", "max", "prior_max", inclusive=False, distinct=True)
    late = d.filter(F.col("analysed_at") < F.col("prior_max"))
    return late.select(
        "run_file", "line_no", "sample_name", "analysed_at", "prior_max",
        F.timestamp_diff("SECOND", F.col("analysed_at"), F.col("prior_max")).alias("lag_seconds"),
    )


def repeated_exports(injections: DataFrame) -> DataFrame:
    """Export files holding repeated rows, with row and distinct-row counts."""
    per_row = injections.groupBy(*injections.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_file = per_row.groupBy("run_file").agg(
        F.sum("__n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    )
    return per_file.withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct_rows")).filter(
        F.col("n_repeated") > 0
    )


def excluded_injection_rate(injections: DataFrame) -> DataFrame:
    """Share of injections the instrument rejected, per (run_file, analysis)."""
    return (
        injections.distinct()
        .groupBy("run_file", "analysis")
        .agg(
            F.count(F.lit(1)).alias("n_injections"),
            F.sum((F.col("excluded") == 1).cast("long")).alias("n_excluded"),
        )
        .withColumn("excluded_share", F.col("n_excluded") / F.col("n_injections"))
    )


def approx_distinct_samples_by_month(injections: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row count and sketched distinct sample names per month (mergeable, so skew-proof)."""
    return (
        injections.filter(F.col("analysed_at").isNotNull())
        .groupBy(month_of("analysed_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("sample_name", rsd).alias("approx_distinct_names"))
    )


def approx_median_conc_by_name(injections: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Sketched median and 95th percentile of kept injection concentrations per sample name."""
    kept = injections.distinct().filter((F.col("excluded") == 0) & F.col("conc").isNotNull())
    q = F.percentile_approx("conc", [0.5, 0.95], accuracy)
    return kept.groupBy("sample_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "sample_name", "n", F.col("q")[0].alias("median_conc"), F.col("q")[1].alias("p95_conc")
    )


def _injections(spark: SparkSession, base: str) -> DataFrame:
    return read_sheet(spark, base, "analyzer_injections")


def analyzer_late_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return analyzer_late_rows(_injections(spark, base))


def repeated_exports_job(spark: SparkSession, base: str) -> DataFrame:
    return repeated_exports(_injections(spark, base))


def excluded_injection_rate_job(spark: SparkSession, base: str) -> DataFrame:
    return excluded_injection_rate(_injections(spark, base))


def approx_distinct_samples_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_samples_by_month(_injections(spark, base))


def approx_median_conc_by_name_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_median_conc_by_name(_injections(spark, base))


_INJ = clean_sheet_sql("analyzer_injections", distinct=True)

ANALYZER_LATE_ROWS_SQL = f"""
SELECT run_file, line_no, sample_name, analysed_at, prior_max,
       date_diff('second', analysed_at, prior_max) AS lag_seconds
FROM (SELECT *, max(analysed_at) OVER (
                  PARTITION BY run_file ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
                ) AS prior_max
      FROM ({_INJ}))
WHERE analysed_at < prior_max
"""

REPEATED_EXPORTS_SQL = """
SELECT run_file, sum(n) AS n_rows, count(*) AS n_distinct_rows, sum(n) - count(*) AS n_repeated
FROM (SELECT *, count(*) AS n FROM analyzer_injections GROUP BY ALL)
GROUP BY run_file HAVING sum(n) > count(*)
"""

EXCLUDED_INJECTION_RATE_SQL = f"""
SELECT run_file, analysis, count(*) AS n_injections, count(*) FILTER (WHERE excluded = 1) AS n_excluded,
       (count(*) FILTER (WHERE excluded = 1))::DOUBLE / count(*) AS excluded_share
FROM ({_INJ}) GROUP BY run_file, analysis
"""
