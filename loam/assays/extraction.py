"""Chemical extraction of carbon, iron and aluminium.

Extract concentrations (ppm) are scaled by the dilution and extract volume and
divided by the soil mass to give mg per g of soil.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.clean import safe_div
from loam.sources.sheets import clean_sheet_sql, read_sheet

# Extract volume in litres and the metals instrument's dilution factor.
EXTRACT_VOLUME_L = 0.01
METAL_DILUTION = 10.0


def hh_extraction_per_gram(
    extraction: DataFrame, volume: float = EXTRACT_VOLUME_L, dilution: float = METAL_DILUTION
) -> DataFrame:
    """Extractable C, Fe and Al in mg per g of soil, one row per lab row."""
    soil = F.col("soil_weight_g")
    return (
        extraction.select(
            "lab_id", "unique_ID", (F.col("npoc_ppm") * F.col("toc_dilution")).alias("HH_DOC_ppm"),
            "Fe_ppm", "Al_ppm", "soil_weight_g",
        )
        .withColumns({
            "HH_DOC_mg_g": safe_div(F.col("HH_DOC_ppm") * F.lit(volume), soil),
            "Fe_mg_g": safe_div(F.col("Fe_ppm") * F.lit(dilution) * F.lit(volume), soil),
            "Al_mg_g": safe_div(F.col("Al_ppm") * F.lit(dilution) * F.lit(volume), soil),
        })
        .withColumn("Fe_plus_Al", F.col("Fe_mg_g") + F.col("Al_mg_g"))
        .select("lab_id", "unique_ID", "HH_DOC_ppm", "HH_DOC_mg_g", "Fe_mg_g", "Al_mg_g", "Fe_plus_Al")
    )


def hh_extraction_per_gram_job(spark: SparkSession, base: str) -> DataFrame:
    return hh_extraction_per_gram(read_sheet(spark, base, "hh_extraction"))


HH_EXTRACTION_PER_GRAM_SQL = f"""
SELECT lab_id, unique_ID, HH_DOC_ppm, HH_DOC_mg_g, Fe_mg_g, Al_mg_g, Fe_mg_g + Al_mg_g AS Fe_plus_Al
FROM (SELECT lab_id, unique_ID, npoc_ppm * toc_dilution AS HH_DOC_ppm,
             npoc_ppm * toc_dilution * {EXTRACT_VOLUME_L} / NULLIF(soil_weight_g, 0) AS HH_DOC_mg_g,
             Fe_ppm * {METAL_DILUTION} * {EXTRACT_VOLUME_L} / NULLIF(soil_weight_g, 0) AS Fe_mg_g,
             Al_ppm * {METAL_DILUTION} * {EXTRACT_VOLUME_L} / NULLIF(soil_weight_g, 0) AS Al_mg_g
      FROM ({clean_sheet_sql("hh_extraction")}))
"""
