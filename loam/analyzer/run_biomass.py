"""Microbial biomass straight from the analyser's rows, so that no concentration is copied by hand.

Only the soil masses come from the hand-kept extract sheet.  Concentrations, masses and moisture are stacked and averaged in one
aggregate per sample, so no joins are needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.analyzer.measurements import ANALYZER_CONCENTRATIONS_SQL, analyzer_concentrations, measurements
from loam.assays.biomass import EXTRACT_VOLUME_L
from loam.assays.moisture import COMPLETE_MOISTURE_SQL, complete_moisture_from
from loam.functions.clean import safe_div
from loam.sources.sheets import clean_sheet_sql, read_sheets
from loam.sources.storage import output_path, store

KINDS = ("control", "fumigated")


def biomass_from_runs(concentrations: DataFrame, extracts: DataFrame, moisture: DataFrame, volume: float = EXTRACT_VOLUME_L) -> DataFrame:
    """DOC, DN, MBC and MBN (mg per g of dry soil) of each sample that the analyser has a control or fumigated concentration of.

    A missing input or a mass of zero gives NULL; negative results stay.  Neither dilution nor blanks are applied.
    """
    measured = concentrations.filter(F.col("kind").isin(*KINDS) & F.col("mean_conc").isNotNull()).select(
        "unique_ID", F.lit(True).alias("measured"),
        *[F.when((F.col("kind") == kind) & (F.col("analysis") == analysis), F.col("mean_conc")).alias(f"{kind}_{analysis}")
          for kind in KINDS for analysis in ("NPOC", "TN")])
    masses = extracts.distinct().select("unique_ID", "unfum_weight", "fum_weight")
    parts = [measured, masses, moisture.select("unique_ID", "mean_GWC")]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).filter("unique_ID IS NOT NULL")
    means = [F.avg(c).alias(c) for c in stacked.columns if c not in ("unique_ID", "measured")]
    inputs = stacked.groupBy("unique_ID").agg(F.max("measured").alias("measured"), *means).filter("measured")
    per_gram = lambda conc, mass: safe_div(F.col(conc) * F.lit(volume), mass)
    dry = F.col("mean_GWC") + 1
    carbon, nitrogen = per_gram("control_NPOC", "unfum_weight"), per_gram("control_TN", "unfum_weight")
    return inputs.select(
        "unique_ID", (carbon * dry).alias("DOC"), (nitrogen * dry).alias("DN"),
        ((per_gram("fumigated_NPOC", "fum_weight") - carbon) * dry).alias("MBC"),
        ((per_gram("fumigated_TN", "fum_weight") - nitrogen) * dry).alias("MBN"))


def biomass_from_runs_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes ``biomass_from_runs``, and the analyser rows whose sample can't be told to ``reports/run_biomass_quarantine``."""
    sheets = read_sheets(spark, base, ("analyzer_injections", "soil_samples", "toc_extracts"))
    measured = store(measurements(sheets["analyzer_injections"]), output_path(spark, "stages/run_measurements", out))
    concentrations, unreadable = analyzer_concentrations(measured, sheets["soil_samples"])
    concentrations = store(concentrations, output_path(spark, "stages/run_concentrations", out))
    unregistered = concentrations.filter("unique_ID IS NULL").select(
        F.col("sample_ref").alias("sample_name"), "analysis", F.lit("no sample has this number").alias("reason"))
    quarantine = unreadable.unionByName(unregistered, allowMissingColumns=True)
    store(quarantine, output_path(spark, "reports/run_biomass_quarantine", out))
    table = biomass_from_runs(concentrations, sheets["toc_extracts"], complete_moisture_from(spark, base))
    return store(table, output_path(spark, "biomass_from_runs", out))


BIOMASS_FROM_RUNS_SQL = f"""
WITH c AS (SELECT unique_ID,
                  avg(mean_conc) FILTER (kind = 'control' AND analysis = 'NPOC') AS control_c, avg(mean_conc) FILTER (kind = 'control' AND analysis = 'TN') AS control_n,
                  avg(mean_conc) FILTER (kind = 'fumigated' AND analysis = 'NPOC') AS fumigated_c, avg(mean_conc) FILTER (kind = 'fumigated' AND analysis = 'TN') AS fumigated_n
           FROM ({ANALYZER_CONCENTRATIONS_SQL})
           WHERE unique_ID IS NOT NULL AND kind IN ('control', 'fumigated') AND mean_conc IS NOT NULL GROUP BY unique_ID),
w AS (SELECT unique_ID, nullif(avg(unfum_weight), 0) AS unfum, nullif(avg(fum_weight), 0) AS fum
      FROM ({clean_sheet_sql("toc_extracts", distinct=True)}) GROUP BY unique_ID),
m AS (SELECT unique_ID, avg(mean_GWC) + 1 AS dry FROM ({COMPLETE_MOISTURE_SQL}) GROUP BY unique_ID)
SELECT unique_ID, control_c * {EXTRACT_VOLUME_L} / unfum * dry AS DOC, control_n * {EXTRACT_VOLUME_L} / unfum * dry AS DN,
       (fumigated_c * {EXTRACT_VOLUME_L} / fum - control_c * {EXTRACT_VOLUME_L} / unfum) * dry AS MBC,
       (fumigated_n * {EXTRACT_VOLUME_L} / fum - control_n * {EXTRACT_VOLUME_L} / unfum) * dry AS MBN
FROM c LEFT JOIN w USING (unique_ID) LEFT JOIN m USING (unique_ID)
"""
