"""Soil moisture and bulk density.

Core replicates give gravimetric (GWC), hygroscopic (HWC) and volumetric (VWC)
water content and bulk density (db) per sample.  Loose soil, weighed per pedon
and horizon, gives a fallback GWC and HWC for samples whose cores failed.
Moisture later converts wet-extract and air-dry values to an oven-dry basis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.clean import safe_div
from loam.sources.sheets import clean_sheet_sql, read_sheet
from loam.sources.storage import output_path, store

# Inner volume of the moisture sampling core, in cm3.
CORE_VOLUME_CM3 = 79.52156404


def core_replicates(cores: DataFrame, core_volume: float = CORE_VOLUME_CM3) -> DataFrame:
    """Per distinct core row: wet and oven-dry mass, GWC, db, VWC and HWC."""
    wet = F.col("bag_wet_soil") - F.col("bag_weight")
    dry = F.col("tin_ovendry_weight") - F.col("tin_weight")
    return (
        cores.distinct()
        .withColumns({"wet_weight": wet, "ovendry_weight": dry})
        .withColumns({
            "GWC": safe_div(F.col("wet_weight") - F.col("ovendry_weight"), "ovendry_weight"),
            "db": safe_div("ovendry_weight", F.lit(core_volume)),
            "HWC": safe_div(F.col("tin_airdry_weight") - F.col("tin_ovendry_weight"), "ovendry_weight"),
        })
        .withColumn("VWC", F.col("GWC") * F.col("db"))
    )


def core_moisture(cores: DataFrame, core_volume: float = CORE_VOLUME_CM3) -> DataFrame:
    """One row per sample: replicate count and mean GWC, HWC, VWC (mean of products) and db."""
    return (
        core_replicates(cores, core_volume)
        .groupBy("unique_ID")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("GWC").alias("mean_GWC"),
            F.avg("HWC").alias("mean_HWC"),
            F.avg("VWC").alias("mean_VWC"),
            F.avg("db").alias("mean_db"),
        )
    )


def loose_soil_moisture(loose: DataFrame) -> DataFrame:
    """Fallback GWC and HWC per (pedon_ID, horizon) from loose-soil weights.

    ``location`` is ignored because the same site is spelt several ways.
    """
    dry = F.col("soil_ovendry_weight")
    return (
        loose.distinct()
        .withColumns({
            "GWC": safe_div(F.col("soil_weight_wet") - dry, dry),
            "HWC": safe_div(F.col("soil_airdry_weight") - dry, dry),
        })
        .groupBy("pedon_ID", "horizon")
        .agg(F.avg("GWC").alias("mean_GWC"), F.avg("HWC").alias("mean_HWC"))
    )


def beaker_hygroscopic(beakers: DataFrame) -> DataFrame:
    """Hygroscopic water content per sample from beaker weights (air-dry and oven-dry soil in a beaker).

    A sample's beakers are averaged, repeated rows counting once; a beaker without oven-dry soil has no value.
    """
    content = safe_div(
        F.col("beaker_airdry_g") - F.col("beaker_oven_dry_g"), F.col("beaker_oven_dry_g") - F.col("beaker_weight_g"))
    rows = beakers.distinct().withColumn("beaker_HWC", content)
    return rows.groupBy("unique_ID").agg(F.count("beaker_HWC").alias("n_beakers"), F.avg("beaker_HWC").alias("beaker_HWC"))


def complete_moisture(
    core: DataFrame, loose: DataFrame, samples: DataFrame, beaker: DataFrame | None = None
) -> DataFrame:
    """Core moisture with GWC and HWC gaps filled.

    ``core`` is ``core_moisture`` output, ``loose`` is ``loose_soil_moisture``
    output and ``samples`` the sample registry, which supplies each sample's
    pedon and horizon.  HWC is filled from ``beaker`` (``unique_ID``,
    ``beaker_HWC``) when given, then from loose soil; GWC from loose soil only.
    VWC and db are never filled.  NULL keys find no fallback.
    """
    reg = samples.select("unique_ID", "pedon_ID", "horizon")
    out = core.join(reg, "unique_ID", "left")
    fb = loose.select(
        "pedon_ID", "horizon", F.col("mean_GWC").alias("loose_GWC"), F.col("mean_HWC").alias("loose_HWC")
    )
    out = out.join(fb, ["pedon_ID", "horizon"], "left")
    hwc_sources = [F.col("mean_HWC")]
    if beaker is not None:
        out = out.join(beaker.select("unique_ID", "beaker_HWC"), "unique_ID", "left")
        hwc_sources.append(F.col("beaker_HWC"))
    hwc_sources.append(F.col("loose_HWC"))
    return out.select(
        "unique_ID",
        "pedon_ID",
        "horizon",
        F.coalesce(F.col("mean_GWC"), F.col("loose_GWC")).alias("mean_GWC"),
        F.coalesce(*hwc_sources).alias("mean_HWC"),
        "mean_VWC",
        "mean_db",
    )


def moisture_replicate_spread(cores: DataFrame, core_volume: float = CORE_VOLUME_CM3) -> DataFrame:
    """Spread of GWC over each sample's core replicates: count, mean, sd, se and cv."""
    return (
        core_replicates(cores, core_volume)
        .groupBy("unique_ID")
        .agg(
            F.count("GWC").alias("n_values"),
            F.avg("GWC").alias("mean_GWC"),
            F.stddev_samp("GWC").alias("sd_GWC"),
        )
        .withColumns({
            "se_GWC": safe_div(F.col("sd_GWC"), F.sqrt(F.col("n_values").cast("double"))),
            "cv_GWC": safe_div(F.col("sd_GWC"), F.col("mean_GWC")),
        })
    )


# ---------------------------------------------------------------- jobs


def core_moisture_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-sample core moisture; writes the core moisture stage table."""
    df = core_moisture(read_sheet(spark, base, "moisture_cores"))
    return store(df, output_path(spark, "core_moisture", out))


def loose_soil_moisture_job(spark: SparkSession, base: str) -> DataFrame:
    return loose_soil_moisture(read_sheet(spark, base, "loose_moisture"))


def complete_moisture_from(spark: SparkSession, base: str) -> DataFrame:
    """Complete moisture from the sheets under ``base`` (lazy)."""
    return complete_moisture(
        core_moisture(read_sheet(spark, base, "moisture_cores")),
        loose_soil_moisture(read_sheet(spark, base, "loose_moisture")),
        read_sheet(spark, base, "soil_samples"),
    )


def complete_moisture_job(spark: SparkSession, base: str) -> DataFrame:
    return complete_moisture_from(spark, base)


def beaker_hygroscopic_job(spark: SparkSession, base: str) -> DataFrame:
    """Complete moisture with beakers as the middle source of hygroscopic water, and where each value came from.

    One row per sample with core rows.  ``HWC_source`` is ``core``, ``beaker`` or ``loose``, NULL without a value.
    """
    core = core_moisture(read_sheet(spark, base, "moisture_cores"))
    beakers = beaker_hygroscopic(read_sheet(spark, base, "beaker_moisture"))
    filled = complete_moisture(
        core, loose_soil_moisture(read_sheet(spark, base, "loose_moisture")), read_sheet(spark, base, "soil_samples"), beakers)
    own = core.select("unique_ID", F.col("mean_HWC").alias("core_HWC"))
    joined = filled.join(own, "unique_ID").join(beakers, "unique_ID", "left")
    source = (F.when(F.col("core_HWC").isNotNull(), "core").when(F.col("beaker_HWC").isNotNull(), "beaker")
              .when(F.col("mean_HWC").isNotNull(), "loose"))
    return joined.select(
        "unique_ID", "pedon_ID", "horizon", "mean_HWC", source.alias("HWC_source"), "core_HWC", "beaker_HWC",
        F.coalesce("n_beakers", F.lit(0)).alias("n_beakers"))


def moisture_replicate_spread_job(spark: SparkSession, base: str) -> DataFrame:
    return moisture_replicate_spread(read_sheet(spark, base, "moisture_cores"))


# ---------------------------------------------------------------- SQL statements of the results

CORE_MOISTURE_ROWS_SQL = f"""
SELECT *, GWC * db AS VWC FROM (
  SELECT unique_ID,
         ((bag_wet_soil - bag_weight) - (tin_ovendry_weight - tin_weight))
           / NULLIF(tin_ovendry_weight - tin_weight, 0) AS GWC,
         (tin_ovendry_weight - tin_weight) / {CORE_VOLUME_CM3}::DOUBLE AS db,
         (tin_airdry_weight - tin_ovendry_weight) / NULLIF(tin_ovendry_weight - tin_weight, 0) AS HWC
  FROM ({clean_sheet_sql("moisture_cores", distinct=True)})
)"""

CORE_MOISTURE_SQL = f"""
SELECT unique_ID, count(*) AS n_rows, avg(GWC) AS mean_GWC, avg(HWC) AS mean_HWC,
       avg(VWC) AS mean_VWC, avg(db) AS mean_db
FROM ({CORE_MOISTURE_ROWS_SQL}) GROUP BY unique_ID
"""

LOOSE_SOIL_MOISTURE_SQL = f"""
SELECT pedon_ID, horizon,
       avg((soil_weight_wet - soil_ovendry_weight) / NULLIF(soil_ovendry_weight, 0)) AS mean_GWC,
       avg((soil_airdry_weight - soil_ovendry_weight) / NULLIF(soil_ovendry_weight, 0)) AS mean_HWC
FROM ({clean_sheet_sql("loose_moisture", distinct=True)})
GROUP BY pedon_ID, horizon
"""

COMPLETE_MOISTURE_SQL = f"""
SELECT c.unique_ID, s.pedon_ID, s.horizon,
       coalesce(c.mean_GWC, l.mean_GWC) AS mean_GWC,
       coalesce(c.mean_HWC, l.mean_HWC) AS mean_HWC,
       c.mean_VWC, c.mean_db
FROM ({CORE_MOISTURE_SQL}) c
LEFT JOIN ({clean_sheet_sql("soil_samples")}) s ON c.unique_ID = s.unique_ID
LEFT JOIN ({LOOSE_SOIL_MOISTURE_SQL}) l ON l.pedon_ID = s.pedon_ID AND l.horizon = s.horizon
"""

MOISTURE_REPLICATE_SPREAD_SQL = f"""
SELECT unique_ID, n_values, mean_GWC, sd_GWC,
       sd_GWC / sqrt(n_values) AS se_GWC, sd_GWC / NULLIF(mean_GWC, 0) AS cv_GWC
FROM (SELECT unique_ID, count(GWC) AS n_values, avg(GWC) AS mean_GWC, stddev_samp(GWC) AS sd_GWC
      FROM ({CORE_MOISTURE_ROWS_SQL}) GROUP BY unique_ID)
"""

BEAKER_HYGROSCOPIC_SQL = f"""
SELECT c.unique_ID, s.pedon_ID, s.horizon, coalesce(c.mean_HWC, b.beaker_HWC, l.mean_HWC) AS mean_HWC,
       CASE WHEN c.mean_HWC IS NOT NULL THEN 'core' WHEN b.beaker_HWC IS NOT NULL THEN 'beaker'
            WHEN l.mean_HWC IS NOT NULL THEN 'loose' END AS HWC_source,
       c.mean_HWC AS core_HWC, b.beaker_HWC, coalesce(b.n_beakers, 0) AS n_beakers
FROM ({CORE_MOISTURE_SQL}) c
LEFT JOIN ({clean_sheet_sql("soil_samples")}) s ON c.unique_ID = s.unique_ID
LEFT JOIN ({LOOSE_SOIL_MOISTURE_SQL}) l ON l.pedon_ID = s.pedon_ID AND l.horizon = s.horizon
LEFT JOIN (SELECT unique_ID, count(HWC) AS n_beakers, avg(HWC) AS beaker_HWC
           FROM (SELECT unique_ID, (beaker_airdry_g - beaker_oven_dry_g) / NULLIF(beaker_oven_dry_g - beaker_weight_g, 0) AS HWC
                 FROM ({clean_sheet_sql("beaker_moisture", distinct=True)})) GROUP BY unique_ID) b ON b.unique_ID = c.unique_ID
"""
