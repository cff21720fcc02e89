"""Carbonate, pH and organic carbon.

The carbonate sheet reports inorganic carbon (mg C per g soil, already clamped
at zero in ``mg_IC_g_soil_zero``) with pH.  Organic carbon is total carbon from
the elemental analyser minus inorganic carbon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.sources.sheets import clean_sheet_sql, read_sheet

# Molar masses (g/mol) of calcium carbonate and of carbon, to turn mg C into % CaCO3.
MW_CARBONATE = 100.0869
MW_CARBON = 12.0107

CARBONATE_KEYS = ["unique_ID", "pedon_ID", "horizon", "rep"]


def carbonate_percent(carbonate: DataFrame, mw_carbonate: float = MW_CARBONATE, mw_c: float = MW_CARBON) -> DataFrame:
    """Percent calcium carbonate per distinct carbonate row (the input is not clamped again).

    Note the unit: ``percent_carbonate`` is % CaCO3 by mass, not % carbon.
    """
    return carbonate.distinct().select(
        "unique_ID", "pedon_ID", "horizon", "mg_IC_g_soil", "mg_IC_g_soil_zero", "pH", "rep",
        (F.col("mg_IC_g_soil_zero") / F.lit(1000.0) * F.lit(mw_carbonate / mw_c) * F.lit(100.0)).alias(
            "percent_carbonate"
        ),
    )


def organic_carbon(bulk: DataFrame, carbonate_rows: DataFrame) -> DataFrame:
    """Organic carbon per distinct bulk C/N row, matched to carbonate rows.

    ``carbonate_rows`` is ``carbonate_percent`` output.  Rows match on
    ``(unique_ID, pedon_ID, horizon, rep)``; several matches give several rows;
    no match (or a NULL matched value) counts inorganic carbon as 0 while pH
    and percent carbonate stay NULL.  ``SOC = percent_C - mg_IC_g_soil_zero * 0.1``.
    """
    c = carbonate_rows.select(*CARBONATE_KEYS, "mg_IC_g_soil_zero", "pH", "percent_carbonate")
    j = bulk.distinct().join(c, CARBONATE_KEYS, "left")
    ic = F.coalesce(F.col("mg_IC_g_soil_zero"), F.lit(0.0))
    return j.select(
        "unique_ID", "pedon_ID", "horizon", "rep", "percent_C", "percent_N",
        ic.alias("mg_IC_g_soil_zero"),
        "pH", "percent_carbonate",
        (F.col("percent_C") - ic * F.lit(0.1)).alias("SOC"),
        F.col("percent_N").alias("TN"),
        F.col("delta13C_vs_VPDB").alias("delta13C_bulk"),
        F.col("delta15N_vs_at_air_air").alias("delta15N_bulk"),
    )


def carbonate_percent_job(spark: SparkSession, base: str) -> DataFrame:
    return carbonate_percent(read_sheet(spark, base, "carbonate_ph"))


def organic_carbon_from(spark: SparkSession, base: str) -> DataFrame:
    return organic_carbon(read_sheet(spark, base, "bulk_cn"), carbonate_percent(read_sheet(spark, base, "carbonate_ph")))


def organic_carbon_job(spark: SparkSession, base: str) -> DataFrame:
    return organic_carbon_from(spark, base)


CARBONATE_PERCENT_SQL = f"""
SELECT unique_ID, pedon_ID, horizon, mg_IC_g_soil, mg_IC_g_soil_zero, pH, rep,
       mg_IC_g_soil_zero / 1000.0 * ({MW_CARBONATE}::DOUBLE / {MW_CARBON}::DOUBLE) * 100.0 AS percent_carbonate
FROM ({clean_sheet_sql("carbonate_ph", distinct=True)})
"""

ORGANIC_CARBON_SQL = f"""
SELECT b.unique_ID, b.pedon_ID, b.horizon, b.rep, b.percent_C, b.percent_N,
       coalesce(c.mg_IC_g_soil_zero, 0) AS mg_IC_g_soil_zero, c.pH, c.percent_carbonate,
       b.percent_C - coalesce(c.mg_IC_g_soil_zero, 0) * 0.1 AS SOC, b.percent_N AS TN,
       b.delta13C_vs_VPDB AS delta13C_bulk, b.delta15N_vs_at_air_air AS delta15N_bulk
FROM ({clean_sheet_sql("bulk_cn", distinct=True)}) b
LEFT JOIN ({CARBONATE_PERCENT_SQL}) c
  ON b.unique_ID = c.unique_ID AND b.pedon_ID = c.pedon_ID AND b.horizon = c.horizon AND b.rep = c.rep
"""
