"""Particle-size fractionation.

Soil is wet-sieved into a coarse (sand + particulate organic matter) and a fine
(silt + clay) fraction, each dried in weighed pans.  Masses give the recovery
of the procedure and the relative size of each fraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.clean import clamp_negative_col, safe_div
from loam.sources.sheets import clean_sheet_sql, read_sheet

# Tolerance (g) between a hand-entered pan total and the recomputed one.
PAN_TOTAL_TOLERANCE_G = 1e-6

FRACTION_LEVELS = ("sand_pom", "silt_clay")
FRACTION_MEASURES = ("C", "N", "delta15N", "delta13C")


def size_fraction_masses(fractions: DataFrame) -> DataFrame:
    """Coarse and fine fraction masses, recovery (%) and relative fractions per distinct row.

    Blank pan totals stay NULL here (see ``pan_totals`` to recompute them).
    """
    coarse = F.col("sand_and_POM_and_pan_weight_g") - F.col("sand_pom_pan_weight_g")
    fine = F.col("total_sc_and_pan_g") - F.col("total_sc_pan_g")
    soil = F.col("soil_weight_g")
    return (
        fractions.distinct()
        .select("unique_ID", "pedon_ID", "horizon", "rep", "soil_weight_g",
                coarse.alias("coarse_fraction_g"), fine.alias("fine_fraction_g"))
        .withColumns({
            "recovery_percent": safe_div(F.col("coarse_fraction_g") + F.col("fine_fraction_g"), soil) * F.lit(100.0),
            "relative_coarse_fraction": safe_div("coarse_fraction_g", soil),
            "relative_fine_fraction": safe_div("fine_fraction_g", soil),
        })
        .withColumn("fine_coarse_ratio", safe_div("relative_fine_fraction", "relative_coarse_fraction"))
    )


def pan_totals(fractions: DataFrame, tolerance: float = PAN_TOTAL_TOLERANCE_G) -> DataFrame:
    """Recompute silt-clay pan totals from one or two pans; a missing second pan counts as 0."""
    pan = F.col("pan_SC1_weight_g") + F.coalesce(F.col("pan_SC2_weight_g"), F.lit(0.0))
    pan_soil = F.col("pan_and_SC1_weight_g") + F.coalesce(F.col("pan_and_SC2_weight_g"), F.lit(0.0))
    out = fractions.distinct().select(
        "unique_ID", "rep", "total_sc_pan_g", "total_sc_and_pan_g",
        pan.alias("total_sc_pan_calc"), pan_soil.alias("total_sc_and_pan_calc"),
    )

    def off(stored: str, calc: str):
        return F.coalesce(
            F.col(stored).isNotNull() & (F.abs(F.col(stored) - F.col(calc)) > F.lit(tolerance)), F.lit(False)
        )

    return out.withColumn(
        "mismatch", off("total_sc_pan_g", "total_sc_pan_calc") | off("total_sc_and_pan_g", "total_sc_and_pan_calc")
    )


def fraction_chemistry(elements: DataFrame) -> DataFrame:
    """Spread fraction chemistry wide: one row per (pedon_ID, horizon).

    ``elements`` holds ``soil`` (the pedon), ``horizon``, ``fraction`` (``sand_pom`` or ``silt_clay``, case and outer
    spaces aside) and ``C, N, delta15N, delta13C``.  Negative carbon counts as 0, repeated rows count once, and a fraction
    measured several times is averaged.  Columns are named ``<measure>_<fraction>``.
    """
    e = elements.distinct().withColumns({"C": clamp_negative_col("C"), "fraction": F.lower(F.trim("fraction"))})
    aggs = [
        F.avg(F.when(F.col("fraction") == F.lit(fr), F.col(m))).alias(f"{m}_{fr}")
        for fr in FRACTION_LEVELS
        for m in FRACTION_MEASURES
    ]
    known = e.withColumnRenamed("soil", "pedon_ID").filter(F.col("fraction").isin(list(FRACTION_LEVELS)))
    return known.groupBy("pedon_ID", "horizon").agg(*aggs)


def soil_carbon_fractions(samples: DataFrame, masses: DataFrame, chemistry: DataFrame, bulk: DataFrame) -> DataFrame:
    """How much of each sample's carbon is particulate and how much is bound to minerals, in percent of the whole soil.

    ``masses`` is ``size_fraction_masses`` output, ``chemistry`` that of ``fraction_chemistry``; samples of one pedon and
    horizon share the latter.  Recovery compares both fractions with the carbon of the unfractionated sample.
    """
    shares = masses.groupBy("unique_ID").agg(
        F.avg("relative_coarse_fraction").alias("coarse"), F.avg("relative_fine_fraction").alias("fine"))
    whole = bulk.distinct().groupBy("unique_ID").agg(F.avg("percent_C").alias("percent_C"))
    rows = (
        samples.select("unique_ID", "pedon_ID", "horizon").filter(F.col("horizon").isin("a", "c"))
        .join(chemistry, ["pedon_ID", "horizon"]).join(shares, "unique_ID", "left").join(whole, "unique_ID", "left")
        .withColumns({"sand_pom_C": F.col("C_sand_pom") * F.col("coarse"), "silt_clay_C": F.col("C_silt_clay") * F.col("fine")})
    )
    both = F.col("sand_pom_C") + F.col("silt_clay_C")
    return rows.select(
        "unique_ID", "pedon_ID", "horizon", "sand_pom_C", "silt_clay_C", safe_div("silt_clay_C", both).alias("mineral_share"),
        "percent_C", (safe_div(both, "percent_C") * F.lit(100.0)).alias("carbon_recovery_percent"))


def particle_size(texture: DataFrame, samples: DataFrame) -> DataFrame:
    """Texture rows keyed by (pedon_ID, horizon) with the sample id attached from the registry.

    The lab's row number (``sample_num``) is dropped; texture class and the
    sand, silt and clay percentages pass through.  Every registry sample with
    the same pedon and horizon gives a row; no match keeps the row with a NULL id.
    """
    reg = samples.select("pedon_ID", "horizon", "unique_ID")
    rows = texture.drop("sample_num").join(reg, ["pedon_ID", "horizon"], "left")
    return rows.select("unique_ID", *[c for c in rows.columns if c != "unique_ID"])


def size_fraction_masses_job(spark: SparkSession, base: str) -> DataFrame:
    return size_fraction_masses(read_sheet(spark, base, "size_fractions"))


def fraction_chemistry_job(spark: SparkSession, base: str) -> DataFrame:
    return fraction_chemistry(read_sheet(spark, base, "fraction_chemistry"))


def soil_carbon_fractions_job(spark: SparkSession, base: str) -> DataFrame:
    return soil_carbon_fractions(
        read_sheet(spark, base, "soil_samples"), size_fraction_masses_job(spark, base), fraction_chemistry_job(spark, base),
        read_sheet(spark, base, "bulk_cn"))


def pan_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return pan_totals(read_sheet(spark, base, "size_fractions"))


SIZE_FRACTION_MASSES_SQL = f"""
SELECT unique_ID, pedon_ID, horizon, rep, soil_weight_g, coarse_fraction_g, fine_fraction_g,
       (coarse_fraction_g + fine_fraction_g) / NULLIF(soil_weight_g, 0) * 100.0 AS recovery_percent,
       coarse_fraction_g / NULLIF(soil_weight_g, 0) AS relative_coarse_fraction,
       fine_fraction_g / NULLIF(soil_weight_g, 0) AS relative_fine_fraction,
       (fine_fraction_g / NULLIF(soil_weight_g, 0)) / NULLIF(coarse_fraction_g / NULLIF(soil_weight_g, 0), 0)
         AS fine_coarse_ratio
FROM (SELECT *, sand_and_POM_and_pan_weight_g - sand_pom_pan_weight_g AS coarse_fraction_g,
             total_sc_and_pan_g - total_sc_pan_g AS fine_fraction_g
      FROM ({clean_sheet_sql("size_fractions", distinct=True)}))
"""

PAN_TOTALS_SQL = f"""
SELECT unique_ID, rep, total_sc_pan_g, total_sc_and_pan_g, total_sc_pan_calc, total_sc_and_pan_calc,
       coalesce(total_sc_pan_g IS NOT NULL AND abs(total_sc_pan_g - total_sc_pan_calc) > {PAN_TOTAL_TOLERANCE_G}, false)
       OR coalesce(total_sc_and_pan_g IS NOT NULL
                   AND abs(total_sc_and_pan_g - total_sc_and_pan_calc) > {PAN_TOTAL_TOLERANCE_G}, false) AS mismatch
FROM (SELECT *, pan_SC1_weight_g + coalesce(pan_SC2_weight_g, 0) AS total_sc_pan_calc,
             pan_and_SC1_weight_g + coalesce(pan_and_SC2_weight_g, 0) AS total_sc_and_pan_calc
      FROM ({clean_sheet_sql("size_fractions", distinct=True)}))
"""

_SPREAD_SQL = ", ".join(
    f"avg({m}) FILTER (WHERE fraction = '{fr}') AS {m}_{fr}" for fr in FRACTION_LEVELS for m in FRACTION_MEASURES
)
FRACTION_CHEMISTRY_SQL = f"""
SELECT soil AS pedon_ID, horizon, {_SPREAD_SQL}
FROM (SELECT * REPLACE (lower(trim(fraction)) AS fraction, CASE WHEN C < 0 THEN 0 ELSE C END AS C)
      FROM ({clean_sheet_sql("fraction_chemistry", distinct=True)}))
WHERE fraction IN ('sand_pom', 'silt_clay') GROUP BY soil, horizon
"""

SOIL_CARBON_FRACTIONS_SQL = f"""
SELECT unique_ID, pedon_ID, horizon, sand_pom_C, silt_clay_C, silt_clay_C / NULLIF(sand_pom_C + silt_clay_C, 0) AS mineral_share,
       percent_C, (sand_pom_C + silt_clay_C) / NULLIF(percent_C, 0) * 100 AS carbon_recovery_percent
FROM (SELECT s.unique_ID, s.pedon_ID, s.horizon, f.C_sand_pom * m.coarse AS sand_pom_C, f.C_silt_clay * m.fine AS silt_clay_C, b.percent_C
      FROM ({clean_sheet_sql("soil_samples")}) s
      JOIN ({FRACTION_CHEMISTRY_SQL}) f ON f.pedon_ID = s.pedon_ID AND f.horizon = s.horizon
      LEFT JOIN (SELECT unique_ID, avg(relative_coarse_fraction) AS coarse, avg(relative_fine_fraction) AS fine
                 FROM ({SIZE_FRACTION_MASSES_SQL}) GROUP BY unique_ID) m ON m.unique_ID = s.unique_ID
      LEFT JOIN (SELECT unique_ID, avg(percent_C) AS percent_C
                 FROM ({clean_sheet_sql("bulk_cn", distinct=True)}) GROUP BY unique_ID) b ON b.unique_ID = s.unique_ID
      WHERE s.horizon IN ('a', 'c'))
"""
