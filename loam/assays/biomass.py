"""Dissolved and microbial-biomass carbon and nitrogen from extracts.

Each sample is extracted twice: as is (control) and after chloroform
fumigation, which releases microbial carbon and nitrogen.  Concentrations
(mg/L) are scaled by the extract volume and the soil mass (g).  Biomass is the
fumigated mean minus the control mean (no extraction-efficiency factor).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.clean import safe_div, strict_avg
from loam.sources.sheets import clean_sheet_sql, read_sheet
from loam.sources.storage import output_path, store

# Extract volume in litres.
EXTRACT_VOLUME_L = 0.05


def extract_rows(extracts: DataFrame, volume: float = EXTRACT_VOLUME_L) -> DataFrame:
    """Per distinct extract row: DOC and DN (control), FumC and FumN (fumigated), mg per g wet soil."""
    v = F.lit(volume)
    return extracts.distinct().withColumns({
        "DOC": safe_div(F.col("NPOC") * v, "unfum_weight"),
        "DN": safe_div(F.col("TN") * v, "unfum_weight"),
        "FumC": safe_div(F.col("fum_NPOC") * v, "fum_weight"),
        "FumN": safe_div(F.col("fum_TN") * v, "fum_weight"),
    })


def microbial_biomass(extracts: DataFrame, volume: float = EXTRACT_VOLUME_L) -> DataFrame:
    """Per (pedon_ID, horizon): wet means and biomass C and N as a difference of means."""
    return (
        extract_rows(extracts, volume)
        .groupBy("pedon_ID", "horizon")
        .agg(
            F.avg("DOC").alias("mean_DOC_wet"),
            F.avg("DN").alias("mean_DN_wet"),
            F.avg("FumC").alias("mean_FumC_wet"),
            F.avg("FumN").alias("mean_FumN_wet"),
        )
        .withColumns({
            "mean_MBC_mg_g_wet": F.col("mean_FumC_wet") - F.col("mean_DOC_wet"),
            "mean_MBN_mg_g_wet": F.col("mean_FumN_wet") - F.col("mean_DN_wet"),
        })
    )


def fumigated_extract(extracts: DataFrame, volume: float = EXTRACT_VOLUME_L) -> DataFrame:
    """Exploratory form: strict per-sample means of control and fumigated extracts, nothing subtracted."""
    return (
        extract_rows(extracts, volume)
        .groupBy("unique_ID", "pedon_ID", "horizon")
        .agg(
            strict_avg("DOC").alias("mean_DOC_wet"),
            strict_avg("DN").alias("mean_DN_wet"),
            strict_avg("FumC").alias("mean_MBC_wet"),
            strict_avg("FumN").alias("mean_MBN_wet"),
        )
    )


def extract_summary(extracts: DataFrame) -> DataFrame:
    """Per sample: mean and standard error of NPOC, TN and the fumigated-minus-control differences."""
    rows = extracts.distinct().withColumns({
        "C_diff": F.col("fum_NPOC") - F.col("NPOC"),
        "N_diff": F.col("fum_TN") - F.col("TN"),
    })
    aggs = []
    for c in ("NPOC", "TN", "C_diff", "N_diff"):
        aggs += [
            F.avg(c).alias(f"mean_{c}"),
            (F.stddev_samp(c) / F.sqrt(F.count(c).cast("double"))).alias(f"se_{c}"),
        ]
    return rows.groupBy("unique_ID").agg(*aggs)


def microbial_biomass_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Biomass per pedon and horizon; writes it as the ``microbial_biomass`` stage table."""
    df = microbial_biomass(read_sheet(spark, base, "toc_extracts"))
    return store(df, output_path(spark, "microbial_biomass", out))


def fumigated_extract_job(spark: SparkSession, base: str) -> DataFrame:
    return fumigated_extract(read_sheet(spark, base, "toc_extracts"))


def extract_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return extract_summary(read_sheet(spark, base, "toc_extracts"))


EXTRACT_ROWS_SQL = f"""
SELECT *, NPOC * {EXTRACT_VOLUME_L} / NULLIF(unfum_weight, 0) AS DOC,
       TN * {EXTRACT_VOLUME_L} / NULLIF(unfum_weight, 0) AS DN,
       fum_NPOC * {EXTRACT_VOLUME_L} / NULLIF(fum_weight, 0) AS FumC,
       fum_TN * {EXTRACT_VOLUME_L} / NULLIF(fum_weight, 0) AS FumN
FROM ({clean_sheet_sql("toc_extracts", distinct=True)})
"""

MICROBIAL_BIOMASS_SQL = f"""
SELECT pedon_ID, horizon, mean_DOC_wet, mean_DN_wet, mean_FumC_wet, mean_FumN_wet,
       mean_FumC_wet - mean_DOC_wet AS mean_MBC_mg_g_wet, mean_FumN_wet - mean_DN_wet AS mean_MBN_mg_g_wet
FROM (SELECT pedon_ID, horizon, avg(DOC) AS mean_DOC_wet, avg(DN) AS mean_DN_wet,
             avg(FumC) AS mean_FumC_wet, avg(FumN) AS mean_FumN_wet
      FROM ({EXTRACT_ROWS_SQL}) GROUP BY pedon_ID, horizon)
"""

FUMIGATED_EXTRACT_SQL = f"""
SELECT unique_ID, pedon_ID, horizon,
       CASE WHEN count(DOC) = count(*) THEN avg(DOC) END AS mean_DOC_wet,
       CASE WHEN count(DN) = count(*) THEN avg(DN) END AS mean_DN_wet,
       CASE WHEN count(FumC) = count(*) THEN avg(FumC) END AS mean_MBC_wet,
       CASE WHEN count(FumN) = count(*) THEN avg(FumN) END AS mean_MBN_wet
FROM ({EXTRACT_ROWS_SQL}) GROUP BY unique_ID, pedon_ID, horizon
"""

EXTRACT_SUMMARY_SQL = f"""
SELECT unique_ID,
       avg(NPOC) AS mean_NPOC, stddev_samp(NPOC) / sqrt(count(NPOC)) AS se_NPOC,
       avg(TN) AS mean_TN, stddev_samp(TN) / sqrt(count(TN)) AS se_TN,
       avg(C_diff) AS mean_C_diff, stddev_samp(C_diff) / sqrt(count(C_diff)) AS se_C_diff,
       avg(N_diff) AS mean_N_diff, stddev_samp(N_diff) / sqrt(count(N_diff)) AS se_N_diff
FROM (SELECT *, fum_NPOC - NPOC AS C_diff, fum_TN - TN AS N_diff
      FROM ({clean_sheet_sql("toc_extracts", distinct=True)}))
GROUP BY unique_ID
"""
