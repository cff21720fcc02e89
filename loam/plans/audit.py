"""Data-quality reports over the lab sheets.

* ``horizon_level_check``: horizon codes outside each sheet's level list
  (these load as NULL while the row is kept).
* ``audit_samples``: repeated assay keys, horizons contradicting the registry,
  poor fraction recovery and sites spelt two ways.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.assays.fractions import SIZE_FRACTION_MASSES_SQL, size_fraction_masses
from loam.sources.sheets import HORIZON_LEVELS, SAMPLE_SHEETS, clean_sheet_sql, read_raw, read_sheets

# Sheets checked for repeated keys and horizon conflicts, and the accepted fraction recovery (%).
KEYED_ASSAY_SHEETS = ("carbonate_ph", "bulk_cn", "size_fractions", "toc_extracts")
RECOVERY_RANGE = (90.0, 110.0)
LEVEL_CHECK_SHEETS = (
    "soil_samples", "moisture_cores", "loose_moisture", "carbonate_ph", "bulk_cn", "size_fractions",
    "toc_extracts", "exchange_cations", "incubation_jars",
)


def horizon_level_check(raw_sheets: dict[str, DataFrame]) -> DataFrame:
    """Per (table_name, raw_value): rows whose stored horizon is not a valid code (NULL included)."""
    parts = []
    for name, df in raw_sheets.items():
        levels = list(HORIZON_LEVELS[name])
        valid = F.coalesce(F.trim(F.col("horizon")).isin(levels), F.lit(False))
        parts.append(
            df.filter(~valid).groupBy(F.col("horizon").alias("raw_value")).agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(name).alias("table_name"), "raw_value", "n_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def audit_samples(sheets: dict[str, DataFrame]) -> DataFrame:
    """One row per finding: ``check``, ``table_name``, ``item`` (sample or pedon id as text) and ``n`` rows."""
    findings = []
    registry = sheets["soil_samples"].select("unique_ID", F.col("horizon").alias("__reg_h"))
    for name in KEYED_ASSAY_SHEETS:
        rows = sheets[name].distinct()
        findings.append(
            rows.groupBy("unique_ID", "rep").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .select(F.lit("repeat_key").alias("check"), F.lit(name).alias("table_name"),
                    F.col("unique_ID").cast("string").alias("item"), "n")
        )
        conflict = rows.filter(F.col("horizon").isNotNull()).join(registry, "unique_ID", "inner").filter(
            F.col("horizon") != F.col("__reg_h")
        )
        findings.append(
            conflict.groupBy("unique_ID").agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit("horizon_conflict").alias("check"), F.lit(name).alias("table_name"),
                    F.col("unique_ID").cast("string").alias("item"), "n")
        )
    lo, hi = RECOVERY_RANGE
    rec = size_fraction_masses(sheets["size_fractions"])
    findings.append(
        rec.filter((F.col("recovery_percent") < lo) | (F.col("recovery_percent") > hi))
        .select(F.lit("recovery").alias("check"), F.lit("size_fractions").alias("table_name"),
                F.col("unique_ID").cast("string").alias("item"), F.lit(1).cast("long").alias("n"))
    )
    findings.append(
        sheets["soil_samples"].filter(F.col("pedon_ID").isNotNull()).groupBy("pedon_ID")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("location").alias("__names"))
        .filter(F.col("__names") > 1)
        .select(F.lit("site_name").alias("check"), F.lit("soil_samples").alias("table_name"),
                F.col("pedon_ID").cast("string").alias("item"), "n")
    )
    return reduce(DataFrame.unionByName, findings)


def horizon_level_check_job(spark: SparkSession, base: str) -> DataFrame:
    return horizon_level_check({n: read_raw(spark, base, n) for n in LEVEL_CHECK_SHEETS})


def audit_samples_job(spark: SparkSession, base: str) -> DataFrame:
    return audit_samples(read_sheets(spark, base, SAMPLE_SHEETS))


HORIZON_LEVEL_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, horizon AS raw_value, count(*) AS n_rows FROM {n} "
    f"WHERE NOT coalesce(trim(horizon) IN ({', '.join(repr(x) for x in HORIZON_LEVELS[n])}), false) GROUP BY horizon"
    for n in LEVEL_CHECK_SHEETS
)


def _audit_sql() -> str:
    parts = []
    reg = clean_sheet_sql("soil_samples")
    for n in KEYED_ASSAY_SHEETS:
        rows = clean_sheet_sql(n, distinct=True)
        parts.append(
            f"SELECT 'repeat_key' AS \"check\", '{n}' AS table_name, unique_ID::VARCHAR AS item, count(*) AS n "
            f"FROM ({rows}) GROUP BY unique_ID, rep HAVING count(*) > 1"
        )
        parts.append(
            f"SELECT 'horizon_conflict', '{n}', a.unique_ID::VARCHAR, count(*) FROM ({rows}) a "
            f"JOIN ({reg}) r ON a.unique_ID = r.unique_ID WHERE a.horizon IS NOT NULL AND a.horizon <> r.horizon "
            f"GROUP BY a.unique_ID"
        )
    lo, hi = RECOVERY_RANGE
    parts.append(
        f"SELECT 'recovery', 'size_fractions', unique_ID::VARCHAR, 1 FROM ({SIZE_FRACTION_MASSES_SQL}) "
        f"WHERE recovery_percent < {lo} OR recovery_percent > {hi}"
    )
    parts.append(
        f"SELECT 'site_name', 'soil_samples', pedon_ID::VARCHAR, count(*) FROM ({reg}) WHERE pedon_ID IS NOT NULL "
        f"GROUP BY pedon_ID HAVING count(DISTINCT location) > 1"
    )
    return " UNION ALL ".join(parts)


AUDIT_SAMPLES_SQL = _audit_sql()
