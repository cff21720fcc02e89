"""Which soil properties go with each other across samples: carbon mineralizability, clay and exchange capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.assays.texture import TEXTURE_REPORT_SQL, texture_report
from loam.incubation.respiration import respiration_curves
from loam.operators.regression import multiple_regression
from loam.operators.stats import linear_fit
from loam.plans.sample_table import SAMPLE_TABLE_SQL, sample_table_from
from loam.sources.sheets import read_sheet

DRIVERS = ("Days", "pH", "SOC", "silt_clay", "MAT_C")
#: Below this percentage of calcium carbonate, soil counts as free of it.
CARBONATE_FREE = 0.01


def sample_texture(reports: DataFrame) -> DataFrame:
    """Mean clay and silt-plus-clay percentage per sample."""
    return texture_report(reports).groupBy("unique_ID").agg(F.avg("clay").alias("clay"), F.avg("silt_clay").alias("silt_clay"))


def respiration_drivers(curves: DataFrame, samples: DataFrame, texture: DataFrame) -> DataFrame:
    """How strongly each of ``DRIVERS`` goes with cumulative mineralizability, per horizon of the sample table.

    A case is a sample in an incubation group at its last reading day.
    """
    last = curves.groupBy("incubation_group", "unique_ID").agg(F.max(F.struct("Days", "min_c")).alias("last"))
    cases = last.select("unique_ID", "last.*").join(samples.select("unique_ID", "horizon", "pH", "SOC", "MAT_C"), "unique_ID")
    return multiple_regression(cases.join(texture, "unique_ID"), ["horizon"], "min_c", DRIVERS)


def texture_fits(samples: DataFrame, texture: DataFrame) -> DataFrame:
    """Two lines per horizon: exchange capacity on clay in carbonate-free soils (``exchange``), and the fine fraction of the
    size fractionation on the lab's silt plus clay (``fine_fraction``).

    Both extracts' capacities count, so a sample may give two pairs.
    """
    rows = samples.join(texture, "unique_ID")
    fine = rows.select(F.lit("fine_fraction").alias("relation"), "horizon", F.col("silt_clay").alias("x"), F.col("relative_fine_fraction").alias("y"))
    capacities = F.explode(F.array("CEC_ammonium_chloride", "CEC_ammonium_acetate")).alias("y")
    exchange = rows.filter(F.col("IC") < CARBONATE_FREE).select(F.lit("exchange").alias("relation"), "horizon", F.col("clay").alias("x"), capacities)
    pairs = fine.union(exchange).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    fits = linear_fit(pairs, ["relation", "horizon"], "x", "y")
    return fits.select("relation", "horizon", "n", "slope", "intercept", "r2")


def respiration_drivers_job(spark: SparkSession, base: str) -> DataFrame:
    curves = respiration_curves(read_sheet(spark, base, "jar_readings"), read_sheet(spark, base, "incubation_jars"))
    return respiration_drivers(curves, sample_table_from(spark, base), sample_texture(read_sheet(spark, base, "texture_reports")))


def texture_fits_job(spark: SparkSession, base: str) -> DataFrame:
    return texture_fits(sample_table_from(spark, base), sample_texture(read_sheet(spark, base, "texture_reports")))


TEXTURE_FITS_SQL = f"""
WITH t AS (SELECT s.*, x.clay, x.silt_clay FROM ({SAMPLE_TABLE_SQL}) s
           JOIN (SELECT unique_ID, avg(clay) AS clay, avg(silt_clay) AS silt_clay FROM ({TEXTURE_REPORT_SQL}) GROUP BY unique_ID) x USING (unique_ID)),
pairs AS (SELECT 'fine_fraction' AS relation, horizon, silt_clay AS x, relative_fine_fraction AS y FROM t
          UNION ALL SELECT 'exchange', horizon, clay, CEC_ammonium_chloride FROM t WHERE IC < {CARBONATE_FREE}
          UNION ALL SELECT 'exchange', horizon, clay, CEC_ammonium_acetate FROM t WHERE IC < {CARBONATE_FREE})
SELECT relation, horizon, count(*) AS n, CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2
FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY relation, horizon
"""
