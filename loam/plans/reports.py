"""Reports over the sample table and the assay stages: box plots, fits, scatter panels and summaries.

Each report returns the numbers a plot or table of the soil survey shows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.assays.biomass import FUMIGATED_EXTRACT_SQL, fumigated_extract
from loam.assays.carbon import CARBONATE_PERCENT_SQL, ORGANIC_CARBON_SQL, carbonate_percent, organic_carbon_from
from loam.assays.exchange import normalise_extract
from loam.assays.moisture import (
    COMPLETE_MOISTURE_SQL,
    CORE_MOISTURE_SQL,
    LOOSE_SOIL_MOISTURE_SQL,
    complete_moisture_from,
    core_moisture,
    loose_soil_moisture,
)
from loam.functions.clean import safe_div
from loam.operators.frames import exclude_ids, keep_horizons, relabel
from loam.operators.stats import approx_quantiles, box_outliers, box_stats, fit_band, linear_fit, scatter_data
from loam.plans.sample_table import (
    PER_SAMPLE_SQL,
    SAMPLE_TABLE_SQL,
    assay_stages,
    joined_sample_table,
    sample_table_from,
)
from loam.sources.sheets import SAMPLE_SHEETS, clean_sheet_sql, read_sheet, read_sheets

# Samples left out of the extractable-carbon share (outliers found in the survey's exploration).
SHARE_EXCLUDED_IDS = (127, 98)
HORIZON_LABELS = {"a": "A horizon", "c": "C horizon"}


def extractable_carbon_share(joined: DataFrame, exclude: tuple[int, ...] = SHARE_EXCLUDED_IDS) -> DataFrame:
    """Extractable carbon as % of organic carbon on uncorrected values, horizons a and c."""
    rows = exclude_ids(keep_horizons(joined, ("a", "c")), "unique_ID", list(exclude))
    rows = relabel(rows, "horizon", HORIZON_LABELS, to="horizon_label")
    return rows.select(
        "unique_ID", "horizon", "horizon_label", "pH", "HH_DOC_mg_g", "SOC",
        (safe_div(F.col("HH_DOC_mg_g"), F.col("SOC")) * F.lit(10.0)).alias("hh_soc"),
    )


def order_summary(table: DataFrame) -> DataFrame:
    """Mean corrected carbon, nitrogen and normalised biomass and extractable carbon per (soil_order, horizon)."""
    return table.groupBy("soil_order", "horizon").agg(
        F.count(F.lit(1)).alias("n_samples"),
        *[F.avg(c).alias(f"mean_{c}") for c in ("SOC", "TN", "MBC_C", "DOC_C", "HH_DOC_C")],
    )


def pedon_profile_contrast(table: DataFrame) -> DataFrame:
    """Topsoil (a) against subsoil (c) per pedon: means and a/c ratios of SOC and TN, biomass C."""
    rows = table.filter(F.col("pedon_ID").isNotNull() & F.col("horizon").isin("a", "c"))
    is_a, is_c = F.col("horizon") == "a", F.col("horizon") == "c"
    agg = rows.groupBy("pedon_ID").agg(
        F.sum(is_a.cast("long")).alias("__na"),
        F.sum(is_c.cast("long")).alias("__nc"),
        *[F.avg(F.when(h, F.col(c))).alias(f"{c}_{s}") for c in ("SOC", "TN", "MBC") for h, s in ((is_a, "a"), (is_c, "c"))],
    )
    return agg.filter((F.col("__na") > 0) & (F.col("__nc") > 0)).select(
        "pedon_ID", "SOC_a", "SOC_c", "TN_a", "TN_c", "MBC_a", "MBC_c",
        safe_div(F.col("SOC_a"), F.col("SOC_c")).alias("SOC_ratio"),
        safe_div(F.col("TN_a"), F.col("TN_c")).alias("TN_ratio"),
    )


MISSING_ASSAYS = [
    ("moisture", ["mean_GWC"]),
    ("carbonate", ["pH"]),
    ("carbon", ["SOC"]),
    ("extraction", ["HH_DOC"]),
    ("fractions", ["relative_fine_fraction"]),
    ("biomass", ["MBC"]),
    ("exchange", ["CEC_ammonium_chloride", "CEC_ammonium_acetate"]),
]


def missing_measurements(table: DataFrame) -> DataFrame:
    """Worklist: one row per (sample, assay) whose value is still missing (a narrow transform, no shuffle)."""
    flags = [
        F.when(reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols]), F.lit(name))
        for name, cols in MISSING_ASSAYS
    ]
    listed = table.select("unique_ID", "pedon_ID", "horizon", F.explode(F.array_compact(F.array(*flags))).alias("assay"))
    return listed.select("unique_ID", "assay", "pedon_ID", "horizon")


def moisture_fill_sources(core: DataFrame, loose: DataFrame, samples: DataFrame) -> DataFrame:
    """Per horizon: samples whose GWC and HWC come from cores, from the loose-soil fallback, or nowhere.

    Follows the sample table: only samples with core rows get moisture, and the
    fallback is the loose-soil mean of the sample's pedon and horizon.
    """
    reg = samples.select("unique_ID", "pedon_ID", "horizon")
    fb = loose.select("pedon_ID", "horizon", F.col("mean_GWC").alias("loose_GWC"), F.col("mean_HWC").alias("loose_HWC"))
    j = reg.join(core.select("unique_ID", "n_rows", "mean_GWC", "mean_HWC"), "unique_ID", "left").join(
        fb, ["pedon_ID", "horizon"], "left"
    )
    has_core = F.col("n_rows").isNotNull()

    def source(c: str):
        return (F.when(has_core & F.col(f"mean_{c}").isNotNull(), F.lit("core"))
                .when(has_core & F.col(f"loose_{c}").isNotNull(), F.lit("loose")).otherwise(F.lit("none")))

    j = j.select("horizon", source("GWC").alias("gwc"), source("HWC").alias("hwc"))
    counts = [F.sum((F.col(m) == F.lit(v)).cast("long")).alias(f"n_{m}_{v}") for m in ("gwc", "hwc")
              for v in ("core", "loose", "none")]
    return j.groupBy("horizon").agg(F.count(F.lit(1)).alias("n_samples"), *counts)


def site_assay_completeness(table: DataFrame) -> DataFrame:
    """Per pedon: registered samples and samples with every assay value present."""
    missing = reduce(
        lambda a, b: a | b,
        [reduce(lambda x, y: x & y, [F.col(c).isNull() for c in cols]) for _, cols in MISSING_ASSAYS],
    )
    agg = table.filter(F.col("pedon_ID").isNotNull()).groupBy("pedon_ID").agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.sum((~missing).cast("long")).alias("n_complete"),
    )
    return agg.withColumn("complete_share", F.col("n_complete") / F.col("n_samples"))


# ---------------------------------------------------------------- jobs


def box_stats_tn_by_horizon_job(spark: SparkSession, base: str) -> DataFrame:
    return box_stats(organic_carbon_from(spark, base), ["horizon"], "TN")


def box_outliers_tn_by_horizon_job(spark: SparkSession, base: str) -> DataFrame:
    rows = organic_carbon_from(spark, base).select("unique_ID", "horizon", "rep", "TN")
    return box_outliers(rows, ["horizon"], "TN")


def box_stats_ca_by_horizon_extract_job(spark: SparkSession, base: str) -> DataFrame:
    return box_stats(normalise_extract(read_sheet(spark, base, "exchange_cations")), ["horizon", "extract"], "Ca")


def box_stats_hh_doc_c_by_order_job(spark: SparkSession, base: str) -> DataFrame:
    return box_stats(sample_table_from(spark, base), ["soil_order"], "HH_DOC_C")


def linear_fit_tn_on_mbc_job(spark: SparkSession, base: str) -> DataFrame:
    return linear_fit(sample_table_from(spark, base), ["horizon"], "MBC", "TN")


def fit_band_tn_on_mbc_job(spark: SparkSession, base: str) -> DataFrame:
    return fit_band(sample_table_from(spark, base), ["horizon"], "MBC", "TN")


def climate_gradient_fit_job(spark: SparkSession, base: str) -> DataFrame:
    return linear_fit(sample_table_from(spark, base), ["biome", "horizon"], "MAT_C", "SOC")


def approx_quartiles_soc_by_order_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_quantiles(sample_table_from(spark, base), ["soil_order"], "SOC", [0.25, 0.5, 0.75], ["q1", "median", "q3"])


def scatter_carbonate_ph_job(spark: SparkSession, base: str) -> DataFrame:
    return scatter_data(carbonate_percent(read_sheet(spark, base, "carbonate_ph")), "percent_carbonate", "pH",
                        ["unique_ID", "horizon"])


def scatter_db_gwc_job(spark: SparkSession, base: str) -> DataFrame:
    return scatter_data(complete_moisture_from(spark, base), "mean_db", "mean_GWC", ["unique_ID", "horizon"])


def scatter_mbc_mbn_job(spark: SparkSession, base: str) -> DataFrame:
    return scatter_data(fumigated_extract(read_sheet(spark, base, "toc_extracts")), "mean_MBC_wet", "mean_MBN_wet",
                        ["unique_ID", "pedon_ID", "horizon"])


def extractable_carbon_share_job(spark: SparkSession, base: str) -> DataFrame:
    sheets = read_sheets(spark, base, SAMPLE_SHEETS)
    return extractable_carbon_share(joined_sample_table(sheets["soil_samples"], assay_stages(sheets)))


def order_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return order_summary(sample_table_from(spark, base))


def pedon_profile_contrast_job(spark: SparkSession, base: str) -> DataFrame:
    return pedon_profile_contrast(sample_table_from(spark, base))


def missing_measurements_job(spark: SparkSession, base: str) -> DataFrame:
    return missing_measurements(sample_table_from(spark, base))


def moisture_fill_sources_job(spark: SparkSession, base: str) -> DataFrame:
    return moisture_fill_sources(
        core_moisture(read_sheet(spark, base, "moisture_cores")),
        loose_soil_moisture(read_sheet(spark, base, "loose_moisture")),
        read_sheet(spark, base, "soil_samples"),
    )


def site_assay_completeness_job(spark: SparkSession, base: str) -> DataFrame:
    return site_assay_completeness(sample_table_from(spark, base))


# ---------------------------------------------------------------- SQL statements of the results


def _box_sql(source: str, keys: list[str], col: str) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"v.{c} IS NOT DISTINCT FROM q.{c}" for c in keys)
    return f"""
WITH v AS (SELECT {k}, {col} AS x FROM ({source}) WHERE {col} IS NOT NULL),
q AS (SELECT {k}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY {k})
SELECT {", ".join(f"q.{c}" for c in keys)}, any_value(q.n) AS n, any_value(q.q1) AS q1,
       any_value(q.median) AS median, any_value(q.q3) AS q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM v JOIN q ON {on}
GROUP BY {", ".join(f"q.{c}" for c in keys)}
"""


def _fit_sql(source: str, keys: list[str], x: str, y: str) -> str:
    k = ", ".join(keys)
    return f"""
SELECT {k}, n,
       CASE WHEN n >= 2 AND sxx <> 0 THEN sxy / sxx END AS slope,
       avgy - CASE WHEN n >= 2 AND sxx <> 0 THEN sxy / sxx END * avgx AS intercept,
       CASE WHEN n >= 2 AND sxx <> 0 THEN sxy * sxy / NULLIF(sxx * syy, 0) END AS r2
FROM (SELECT {k}, regr_count({y}, {x}) AS n, regr_sxx({y}, {x}) AS sxx, regr_syy({y}, {x}) AS syy,
             regr_sxy({y}, {x}) AS sxy, regr_avgx({y}, {x}) AS avgx, regr_avgy({y}, {x}) AS avgy
      FROM ({source}) GROUP BY {k})
"""


def _scatter_sql(source: str, carry: list[str], x: str, y: str) -> str:
    c = ", ".join(carry)
    return f"""
SELECT {c}, {x} AS x, {y} AS y, min({x}) OVER () AS x_min, max({x}) OVER () AS x_max,
       min({y}) OVER () AS y_min, max({y}) OVER () AS y_max
FROM ({source}) WHERE {x} IS NOT NULL AND {y} IS NOT NULL
"""


_EXCHANGE = f"SELECT * REPLACE (lower(extract) AS extract) FROM ({clean_sheet_sql('exchange_cations')})"

BOX_STATS_TN_BY_HORIZON_SQL = _box_sql(ORGANIC_CARBON_SQL, ["horizon"], "TN")
BOX_STATS_CA_BY_HORIZON_EXTRACT_SQL = _box_sql(_EXCHANGE, ["horizon", "extract"], "Ca")
BOX_STATS_HH_DOC_C_BY_ORDER_SQL = _box_sql(SAMPLE_TABLE_SQL, ["soil_order"], "HH_DOC_C")

BOX_OUTLIERS_TN_BY_HORIZON_SQL = f"""
SELECT o.unique_ID, o.horizon, o.rep, o.TN
FROM ({ORGANIC_CARBON_SQL}) o JOIN ({BOX_STATS_TN_BY_HORIZON_SQL}) b ON o.horizon IS NOT DISTINCT FROM b.horizon
WHERE o.TN < b.lower_whisker OR o.TN > b.upper_whisker
"""

LINEAR_FIT_TN_ON_MBC_SQL = _fit_sql(SAMPLE_TABLE_SQL, ["horizon"], "MBC", "TN")
CLIMATE_GRADIENT_FIT_SQL = _fit_sql(SAMPLE_TABLE_SQL, ["biome", "horizon"], "MAT_C", "SOC")

SCATTER_CARBONATE_PH_SQL = _scatter_sql(CARBONATE_PERCENT_SQL, ["unique_ID", "horizon"], "percent_carbonate", "pH")
SCATTER_DB_GWC_SQL = _scatter_sql(COMPLETE_MOISTURE_SQL, ["unique_ID", "horizon"], "mean_db", "mean_GWC")
SCATTER_MBC_MBN_SQL = _scatter_sql(FUMIGATED_EXTRACT_SQL, ["unique_ID", "pedon_ID", "horizon"], "mean_MBC_wet", "mean_MBN_wet")

ORDER_SUMMARY_SQL = f"""
SELECT soil_order, horizon, count(*) AS n_samples, avg(SOC) AS mean_SOC, avg(TN) AS mean_TN,
       avg(MBC_C) AS mean_MBC_C, avg(DOC_C) AS mean_DOC_C, avg(HH_DOC_C) AS mean_HH_DOC_C
FROM ({SAMPLE_TABLE_SQL}) GROUP BY soil_order, horizon
"""

PEDON_PROFILE_CONTRAST_SQL = f"""
SELECT pedon_ID, SOC_a, SOC_c, TN_a, TN_c, MBC_a, MBC_c, SOC_a / NULLIF(SOC_c, 0) AS SOC_ratio,
       TN_a / NULLIF(TN_c, 0) AS TN_ratio
FROM (SELECT pedon_ID,
             avg(SOC) FILTER (WHERE horizon = 'a') AS SOC_a, avg(SOC) FILTER (WHERE horizon = 'c') AS SOC_c,
             avg(TN) FILTER (WHERE horizon = 'a') AS TN_a, avg(TN) FILTER (WHERE horizon = 'c') AS TN_c,
             avg(MBC) FILTER (WHERE horizon = 'a') AS MBC_a, avg(MBC) FILTER (WHERE horizon = 'c') AS MBC_c,
             count(*) FILTER (WHERE horizon = 'a') AS na, count(*) FILTER (WHERE horizon = 'c') AS nc
      FROM ({SAMPLE_TABLE_SQL}) WHERE pedon_ID IS NOT NULL AND horizon IN ('a', 'c') GROUP BY pedon_ID)
WHERE na > 0 AND nc > 0
"""

MISSING_MEASUREMENTS_SQL = " UNION ALL ".join(
    f"SELECT unique_ID, '{name}' AS assay, pedon_ID, horizon FROM ({SAMPLE_TABLE_SQL}) "
    f"WHERE {' AND '.join(f'{c} IS NULL' for c in cols)}"
    for name, cols in MISSING_ASSAYS
)

EXTRACTABLE_CARBON_SHARE_SQL = f"""
SELECT r.unique_ID, r.horizon, CASE r.horizon WHEN 'a' THEN 'A horizon' WHEN 'c' THEN 'C horizon' END AS horizon_label,
       s.pH, s.HH_DOC_mg_g, s.SOC, s.HH_DOC_mg_g / NULLIF(s.SOC, 0) * 10 AS hh_soc
FROM ({clean_sheet_sql("soil_samples")}) r LEFT JOIN ({PER_SAMPLE_SQL}) s ON s.unique_ID = r.unique_ID
WHERE (r.location <> 'Stagebarn' OR r.horizon <> 'c') AND r.horizon IN ('a', 'c')
  AND r.unique_ID NOT IN ({", ".join(str(i) for i in SHARE_EXCLUDED_IDS)})
"""

MOISTURE_FILL_SOURCES_SQL = f"""
WITH j AS (
  SELECT r.horizon, c.n_rows IS NOT NULL AS has_core, c.mean_GWC, c.mean_HWC, l.mean_GWC AS loose_GWC,
         l.mean_HWC AS loose_HWC
  FROM ({clean_sheet_sql("soil_samples")}) r
  LEFT JOIN ({CORE_MOISTURE_SQL}) c ON c.unique_ID = r.unique_ID
  LEFT JOIN ({LOOSE_SOIL_MOISTURE_SQL}) l ON l.pedon_ID = r.pedon_ID AND l.horizon = r.horizon
), s AS (
  SELECT horizon,
         CASE WHEN has_core AND mean_GWC IS NOT NULL THEN 'core' WHEN has_core AND loose_GWC IS NOT NULL THEN 'loose'
              ELSE 'none' END AS gwc,
         CASE WHEN has_core AND mean_HWC IS NOT NULL THEN 'core' WHEN has_core AND loose_HWC IS NOT NULL THEN 'loose'
              ELSE 'none' END AS hwc
  FROM j
)
SELECT horizon, count(*) AS n_samples,
       count(*) FILTER (WHERE gwc = 'core') AS n_gwc_core, count(*) FILTER (WHERE gwc = 'loose') AS n_gwc_loose,
       count(*) FILTER (WHERE gwc = 'none') AS n_gwc_none, count(*) FILTER (WHERE hwc = 'core') AS n_hwc_core,
       count(*) FILTER (WHERE hwc = 'loose') AS n_hwc_loose, count(*) FILTER (WHERE hwc = 'none') AS n_hwc_none
FROM s GROUP BY horizon
"""

SITE_ASSAY_COMPLETENESS_SQL = f"""
SELECT pedon_ID, count(*) AS n_samples, count(*) FILTER (WHERE NOT ({" OR ".join(
    "(" + " AND ".join(f"{c} IS NULL" for c in cols) + ")" for _, cols in MISSING_ASSAYS)})) AS n_complete,
       (count(*) FILTER (WHERE NOT ({" OR ".join(
    "(" + " AND ".join(f"{c} IS NULL" for c in cols) + ")" for _, cols in MISSING_ASSAYS)})))::DOUBLE / count(*)
         AS complete_share
FROM ({SAMPLE_TABLE_SQL}) WHERE pedon_ID IS NOT NULL GROUP BY pedon_ID
"""
