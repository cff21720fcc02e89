"""The sample table: one moisture-corrected, carbon- and nitrogen-normalised row per sample.

Plan
----
1. Each assay sheet is reduced to its own stage table (moisture, carbonate,
   carbon, extraction, fractions, exchange, biomass).
2. Stages keyed by sample are stacked (``unionByName``) and averaged in **one**
   aggregate on ``unique_ID``; stages keyed by ``(pedon_ID, horizon)`` likewise
   in one aggregate on that pair.  Two shuffles replace a chain of seven joins,
   and partial aggregation keeps a hot key from overloading one task.
3. The registry (the spine) is left-joined to both, then corrected to an
   oven-dry basis: extract values times ``mean_GWC + 1``, air-dry values times
   ``mean_HWC + 1``; finally biomass, dissolved and extractable carbon are
   expressed per unit of organic carbon and nitrogen.

The job version writes every stage and the final table to the output folder,
replacing earlier versions whole, and returns the stored table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.assays.biomass import FUMIGATED_EXTRACT_SQL, MICROBIAL_BIOMASS_SQL, fumigated_extract, microbial_biomass
from loam.assays.carbon import CARBONATE_PERCENT_SQL, ORGANIC_CARBON_SQL, carbonate_percent, organic_carbon
from loam.assays.exchange import CEC_BY_EXTRACT_SQL, cec_by_extract
from loam.assays.extraction import HH_EXTRACTION_PER_GRAM_SQL, hh_extraction_per_gram
from loam.assays.fractions import SIZE_FRACTION_MASSES_SQL, size_fraction_masses
from loam.assays.moisture import COMPLETE_MOISTURE_SQL, CORE_MOISTURE_SQL, complete_moisture, core_moisture, loose_soil_moisture
from loam.functions.clean import safe_div
from loam.operators.frames import exclude_sample, keep_identified
from loam.operators.joins import join_prefer_left
from loam.sources.csv_export import export_csv
from loam.sources.sheets import SAMPLE_SHEETS, clean_sheet_sql, read_sheets
from loam.sources.storage import output_path, store

REGISTRY_COLUMNS = [
    "unique_ID", "pedon_ID", "horizon", "location", "state", "latitude", "longitude", "sampled_depth",
    "soil_order", "elevation_m", "eco_region", "biome", "MAT_C", "MAP_mm", "aridity_index",
    "bare_ground_pct", "litter_cover_pct", "plant_cover_pct", "seq_id", "collected_at",
]

# Stage columns averaged per sample (unique_ID) and per (pedon_ID, horizon).
PER_SAMPLE = {
    "moisture": ["mean_GWC", "mean_HWC", "mean_VWC", "mean_db"],
    "carbonate": ["pH", "percent_carbonate"],
    "carbon": ["SOC", "TN", "delta13C_bulk", "delta15N_bulk"],
    "extraction": ["HH_DOC_mg_g", "Fe_mg_g", "Al_mg_g", "Fe_plus_Al"],
    "fractions": ["relative_coarse_fraction", "relative_fine_fraction", "fine_coarse_ratio"],
}
PER_PAIR = {
    "exchange": ["CEC_ammonium_chloride", "CEC_ammonium_acetate"],
    "biomass": ["mean_DOC_wet", "mean_DN_wet", "mean_MBC_mg_g_wet", "mean_MBN_mg_g_wet"],
}
STAGES = tuple(PER_SAMPLE) + tuple(PER_PAIR)

FINAL_COLUMNS = REGISTRY_COLUMNS + [
    "mean_GWC", "mean_HWC", "mean_VWC", "mean_db", "pH", "delta13C_bulk", "delta15N_bulk",
    "SOC", "TN", "IC", "HH_DOC", "Fe", "Al", "Fe_Al",
    "relative_coarse_fraction", "relative_fine_fraction", "fine_coarse_ratio",
    "CEC_ammonium_chloride", "CEC_ammonium_acetate",
    "DOC", "DN", "MBC", "MBN", "MBC_C", "MBN_N", "DOC_C", "DN_N", "HH_DOC_C",
]


def assay_stages(sheets: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven stage tables derived from the cleaned sheets."""
    carbonate = carbonate_percent(sheets["carbonate_ph"])
    return {
        "moisture": complete_moisture(
            core_moisture(sheets["moisture_cores"]),
            loose_soil_moisture(sheets["loose_moisture"]),
            sheets["soil_samples"],
        ),
        "carbonate": carbonate,
        "carbon": organic_carbon(sheets["bulk_cn"], carbonate),
        "extraction": hh_extraction_per_gram(sheets["hh_extraction"]),
        "fractions": size_fraction_masses(sheets["size_fractions"]),
        "exchange": cec_by_extract(sheets["exchange_cations"]),
        "biomass": microbial_biomass(sheets["toc_extracts"]),
    }


def _stacked_means(stages: dict[str, DataFrame], spec: dict[str, list[str]], keys: list[str]) -> DataFrame:
    """Stack the stages of ``spec`` and average each column per key, in one aggregate.

    A stage contributes only its own columns (the others are NULL in its rows),
    and ``avg`` skips NULLs, so each column is the mean over its own stage's rows.
    """
    parts = [stages[name].select(*keys, *cols) for name, cols in spec.items()]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    cols = [c for cs in spec.values() for c in cs]
    return stacked.filter(not_null).groupBy(*keys).agg(*[F.avg(c).alias(c) for c in cols])


def joined_sample_table(samples: DataFrame, stages: dict[str, DataFrame], exclude_site: bool = True) -> DataFrame:
    """Registry rows with the per-sample and per-pair assay means, before moisture correction."""
    spine = samples.select(*REGISTRY_COLUMNS)
    if exclude_site:
        spine = exclude_sample(spine)
    per_sample = _stacked_means(stages, PER_SAMPLE, ["unique_ID"])
    per_pair = _stacked_means(stages, PER_PAIR, ["pedon_ID", "horizon"])
    return spine.join(per_sample, "unique_ID", "left").join(per_pair, ["pedon_ID", "horizon"], "left")


def correct_and_normalise(joined: DataFrame) -> DataFrame:
    """Oven-dry correction and per-carbon / per-nitrogen ratios on the joined table."""
    gwc = F.col("mean_GWC") + F.lit(1.0)
    hwc = F.col("mean_HWC") + F.lit(1.0)
    out = joined.withColumns({
        "DOC": F.col("mean_DOC_wet") * gwc,
        "DN": F.col("mean_DN_wet") * gwc,
        "MBC": F.col("mean_MBC_mg_g_wet") * gwc,
        "MBN": F.col("mean_MBN_mg_g_wet") * gwc,
        "SOC": F.col("SOC") * hwc,
        "TN": F.col("TN") * hwc,
        "IC": F.col("percent_carbonate") * hwc,
        "HH_DOC": F.col("HH_DOC_mg_g") * hwc,
        "Fe": F.col("Fe_mg_g") * hwc,
        "Al": F.col("Al_mg_g") * hwc,
        "Fe_Al": F.col("Fe_plus_Al") * hwc,
    })
    soc = F.col("SOC") / F.lit(100.0)
    tn = F.col("TN") / F.lit(100.0)
    out = out.withColumns({
        "MBC_C": safe_div(F.col("MBC"), soc),
        "MBN_N": safe_div(F.col("MBN"), tn),
        "DOC_C": safe_div(F.col("DOC"), soc),
        "DN_N": safe_div(F.col("DN"), tn),
        "HH_DOC_C": safe_div(F.col("HH_DOC"), soc),
    })
    return out.select(*FINAL_COLUMNS)


def attach_cover(samples: DataFrame, cover: DataFrame) -> DataFrame:
    """Repeat pedon-level ground cover columns on every horizon of the pedon."""
    return join_prefer_left(samples, cover, "pedon_ID")


def attach_sequencing(table: DataFrame, omics: DataFrame, seq_col: str = "seqID") -> DataFrame:
    """Attach sequencing ids from a separate sheet by (pedon_ID, horizon); the id column goes first.

    The sheet's ``pedon_ID`` may be text; it is read as a number (non-numbers find no match).
    Site columns repeated on the sheet are dropped in favour of the table's.
    """
    o = omics.select(
        F.col("pedon_ID").cast("string").try_cast("long").alias("pedon_ID"),
        F.trim(F.col("horizon")).alias("horizon"), F.col(seq_col),
    )
    out = table.join(o, ["pedon_ID", "horizon"], "left")
    return out.select(seq_col, *[c for c in out.columns if c != seq_col])


def sample_table(sheets: dict[str, DataFrame], exclude_site: bool = True) -> DataFrame:
    """The sample table as one lazy plan over the cleaned sheets."""
    return correct_and_normalise(joined_sample_table(sheets["soil_samples"], assay_stages(sheets), exclude_site))


def sample_table_from(spark: SparkSession, base: str, exclude_site: bool = True) -> DataFrame:
    """The sample table over the sheets under ``base`` (lazy, nothing written)."""
    return sample_table(read_sheets(spark, base, SAMPLE_SHEETS), exclude_site)


def omics_table(table: DataFrame) -> DataFrame:
    """Sample-table rows of sequenced samples (``seq_id`` neither NULL nor ``NA``), ``seq_id`` kept in place."""
    return keep_identified(table, "seq_id")


def pedon_keyed_table(sheets: dict[str, DataFrame]) -> DataFrame:
    """One row per (pedon_ID, horizon) of the registry, without the site exclusion.

    Registry text and cover columns are minima over the pair's rows; assay
    columns are means of the per-sample corrected values, skipping NULLs.
    """
    rows = sample_table(sheets, exclude_site=False).filter(
        F.col("pedon_ID").isNotNull() & F.col("horizon").isNotNull()
    )
    means = ["mean_GWC", "mean_HWC", "pH", "SOC", "TN", "HH_DOC", "MBC", "DOC"]
    mins = ["location", "soil_order", "bare_ground_pct", "litter_cover_pct", "plant_cover_pct"]
    return rows.groupBy("pedon_ID", "horizon").agg(
        F.count(F.lit(1)).alias("n_samples"),
        *[F.min(c).alias(c) for c in mins],
        *[F.avg(c).alias(c) for c in means],
    )


def exploration_table(sheets: dict[str, DataFrame]) -> DataFrame:
    """Exploratory variant: samples with core moisture, horizons a and c, no moisture backfill.

    Biomass comes from strict fumigated-extract means, nothing subtracted.
    """
    stages = assay_stages(sheets)
    core = core_moisture(sheets["moisture_cores"]).select("unique_ID", "mean_GWC", "mean_HWC")
    spine = (
        sheets["soil_samples"].select("unique_ID", "pedon_ID", "horizon", "soil_order")
        .filter(F.col("horizon").isin("a", "c"))
        .join(core, "unique_ID", "inner")
    )
    per_sample = _stacked_means(
        stages,
        {"carbonate": ["percent_carbonate"], "carbon": ["SOC", "TN"], "extraction": ["HH_DOC_mg_g"]},
        ["unique_ID"],
    )
    fum = fumigated_extract(sheets["toc_extracts"])
    j = spine.join(per_sample, "unique_ID", "left").join(fum, ["unique_ID", "pedon_ID", "horizon"], "left")
    gwc = F.col("mean_GWC") + F.lit(1.0)
    hwc = F.col("mean_HWC") + F.lit(1.0)
    j = j.withColumns({
        "SOC": F.col("SOC") * hwc,
        "TN": F.col("TN") * hwc,
        "IC": F.col("percent_carbonate") * hwc,
        "HH_DOC": F.col("HH_DOC_mg_g") * hwc,
        "MBC": F.col("mean_MBC_wet") * gwc,
        "MBN": F.col("mean_MBN_wet") * gwc,
        "DOC": F.col("mean_DOC_wet") * gwc,
        "DN": F.col("mean_DN_wet") * gwc,
    })
    soc = F.col("SOC") / F.lit(100.0)
    tn = F.col("TN") / F.lit(100.0)
    j = j.withColumns({
        "MBC_C": safe_div(F.col("MBC"), soc),
        "MBN_N": safe_div(F.col("MBN"), tn),
        "DOC_C": safe_div(F.col("DOC"), soc),
        "DN_N": safe_div(F.col("DN"), tn),
        "HH_DOC_C": safe_div(F.col("HH_DOC"), soc),
    })
    return j.select(
        "unique_ID", "pedon_ID", "horizon", "soil_order", "mean_GWC", "mean_HWC", "SOC", "TN", "IC", "HH_DOC",
        "MBC", "MBN", "DOC", "DN", "MBC_C", "MBN_N", "DOC_C", "DN_N", "HH_DOC_C",
    )


# ---------------------------------------------------------------- jobs


def sample_table_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Build and store the sample table.

    Reads every sheet with its declared schema, writes each stage table to
    ``<out>/stages/<stage>`` and the final table to ``<out>/sample_table``
    (each replaced whole), and returns the stored final table.
    """
    sheets = read_sheets(spark, base, SAMPLE_SHEETS)
    stages = {name: store(df, output_path(spark, f"stages/{name}", out)) for name, df in assay_stages(sheets).items()}
    final = correct_and_normalise(joined_sample_table(sheets["soil_samples"], stages))
    return store(final, output_path(spark, "sample_table", out))


def omics_table_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Sequenced samples of the sample table; writes Parquet and a header CSV with ``NA`` for NULL."""
    omics = store(omics_table(sample_table_from(spark, base)), output_path(spark, "omics_table", out))
    export_csv(omics, output_path(spark, "omics_table_csv", out))
    return omics


def pedon_keyed_table_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    df = pedon_keyed_table(read_sheets(spark, base, SAMPLE_SHEETS))
    return store(df, output_path(spark, "pedon_keyed_table", out))


def exploration_table_job(spark: SparkSession, base: str) -> DataFrame:
    return exploration_table(read_sheets(spark, base, SAMPLE_SHEETS))


# ---------------------------------------------------------------- SQL statements of the results


def _stacked_sql(spec: dict[str, tuple[str, list[str]]], keys: list[str]) -> str:
    all_cols = [c for _, cs in spec.values() for c in cs]
    parts = []
    for sql, cols in spec.values():
        sel = ", ".join(keys + [c if c in cols else f"NULL::DOUBLE AS {c}" for c in all_cols])
        parts.append(f"SELECT {sel} FROM ({sql})")
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (
        f"SELECT {', '.join(keys)}, {', '.join(f'avg({c}) AS {c}' for c in all_cols)} "
        f"FROM ({' UNION ALL '.join(parts)}) WHERE {not_null} GROUP BY {', '.join(keys)}"
    )


PER_SAMPLE_SQL = _stacked_sql({
    "moisture": (COMPLETE_MOISTURE_SQL, PER_SAMPLE["moisture"]),
    "carbonate": (CARBONATE_PERCENT_SQL, PER_SAMPLE["carbonate"]),
    "carbon": (ORGANIC_CARBON_SQL, PER_SAMPLE["carbon"]),
    "extraction": (HH_EXTRACTION_PER_GRAM_SQL, PER_SAMPLE["extraction"]),
    "fractions": (SIZE_FRACTION_MASSES_SQL, PER_SAMPLE["fractions"]),
}, ["unique_ID"])

PER_PAIR_SQL = _stacked_sql({
    "exchange": (CEC_BY_EXTRACT_SQL, PER_PAIR["exchange"]),
    "biomass": (MICROBIAL_BIOMASS_SQL, PER_PAIR["biomass"]),
}, ["pedon_ID", "horizon"])


def _sample_table_sql(exclude_site: bool) -> str:
    where = "WHERE (r.location <> 'Stagebarn' OR r.horizon <> 'c')" if exclude_site else ""
    reg = ", ".join(f"r.{c}" for c in REGISTRY_COLUMNS)
    return f"""
SELECT {', '.join(FINAL_COLUMNS)} FROM (
  SELECT *, MBC / NULLIF(SOC / 100.0, 0) AS MBC_C, MBN / NULLIF(TN / 100.0, 0) AS MBN_N,
         DOC / NULLIF(SOC / 100.0, 0) AS DOC_C, DN / NULLIF(TN / 100.0, 0) AS DN_N,
         HH_DOC / NULLIF(SOC / 100.0, 0) AS HH_DOC_C
  FROM (
    SELECT {reg}, s.mean_GWC, s.mean_HWC, s.mean_VWC, s.mean_db, s.pH, s.delta13C_bulk, s.delta15N_bulk,
           s.SOC * (s.mean_HWC + 1) AS SOC, s.TN * (s.mean_HWC + 1) AS TN,
           s.percent_carbonate * (s.mean_HWC + 1) AS IC, s.HH_DOC_mg_g * (s.mean_HWC + 1) AS HH_DOC,
           s.Fe_mg_g * (s.mean_HWC + 1) AS Fe, s.Al_mg_g * (s.mean_HWC + 1) AS Al,
           s.Fe_plus_Al * (s.mean_HWC + 1) AS Fe_Al,
           s.relative_coarse_fraction, s.relative_fine_fraction, s.fine_coarse_ratio,
           p.CEC_ammonium_chloride, p.CEC_ammonium_acetate,
           p.mean_DOC_wet * (s.mean_GWC + 1) AS DOC, p.mean_DN_wet * (s.mean_GWC + 1) AS DN,
           p.mean_MBC_mg_g_wet * (s.mean_GWC + 1) AS MBC, p.mean_MBN_mg_g_wet * (s.mean_GWC + 1) AS MBN
    FROM ({clean_sheet_sql("soil_samples")}) r
    LEFT JOIN ({PER_SAMPLE_SQL}) s ON s.unique_ID = r.unique_ID
    LEFT JOIN ({PER_PAIR_SQL}) p ON p.pedon_ID = r.pedon_ID AND p.horizon = r.horizon
    {where}
  )
)"""


SAMPLE_TABLE_SQL = _sample_table_sql(exclude_site=True)
SAMPLE_TABLE_ALL_SITES_SQL = _sample_table_sql(exclude_site=False)

OMICS_TABLE_SQL = f"""
SELECT * FROM ({SAMPLE_TABLE_SQL}) WHERE trim(seq_id) IS NOT NULL AND trim(seq_id) <> 'NA'
"""

PEDON_KEYED_TABLE_SQL = f"""
SELECT pedon_ID, horizon, count(*) AS n_samples, min(location) AS location, min(soil_order) AS soil_order,
       min(bare_ground_pct) AS bare_ground_pct, min(litter_cover_pct) AS litter_cover_pct,
       min(plant_cover_pct) AS plant_cover_pct, avg(mean_GWC) AS mean_GWC, avg(mean_HWC) AS mean_HWC,
       avg(pH) AS pH, avg(SOC) AS SOC, avg(TN) AS TN, avg(HH_DOC) AS HH_DOC, avg(MBC) AS MBC, avg(DOC) AS DOC
FROM ({SAMPLE_TABLE_ALL_SITES_SQL})
WHERE pedon_ID IS NOT NULL AND horizon IS NOT NULL
GROUP BY pedon_ID, horizon
"""

EXPLORATION_TABLE_SQL = f"""
SELECT unique_ID, pedon_ID, horizon, soil_order, mean_GWC, mean_HWC, SOC, TN, IC, HH_DOC, MBC, MBN, DOC, DN,
       MBC / NULLIF(SOC / 100.0, 0) AS MBC_C, MBN / NULLIF(TN / 100.0, 0) AS MBN_N,
       DOC / NULLIF(SOC / 100.0, 0) AS DOC_C, DN / NULLIF(TN / 100.0, 0) AS DN_N,
       HH_DOC / NULLIF(SOC / 100.0, 0) AS HH_DOC_C
FROM (
  SELECT r.unique_ID, r.pedon_ID, r.horizon, r.soil_order, c.mean_GWC, c.mean_HWC,
         s.SOC * (c.mean_HWC + 1) AS SOC, s.TN * (c.mean_HWC + 1) AS TN,
         s.percent_carbonate * (c.mean_HWC + 1) AS IC, s.HH_DOC_mg_g * (c.mean_HWC + 1) AS HH_DOC,
         f.mean_MBC_wet * (c.mean_GWC + 1) AS MBC, f.mean_MBN_wet * (c.mean_GWC + 1) AS MBN,
         f.mean_DOC_wet * (c.mean_GWC + 1) AS DOC, f.mean_DN_wet * (c.mean_GWC + 1) AS DN
  FROM ({clean_sheet_sql("soil_samples")}) r
  JOIN ({CORE_MOISTURE_SQL}) c ON c.unique_ID = r.unique_ID
  LEFT JOIN ({PER_SAMPLE_SQL}) s ON s.unique_ID = r.unique_ID
  LEFT JOIN ({FUMIGATED_EXTRACT_SQL}) f
    ON f.unique_ID = r.unique_ID AND f.pedon_ID = r.pedon_ID AND f.horizon = r.horizon
  WHERE r.horizon IN ('a', 'c')
)"""


def omics_csv_export_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the omics table as header CSV (NULL as ``NA``) to ``<out>/omics_export/csv``; return its rows."""
    omics = store(omics_table(sample_table_from(spark, base)), output_path(spark, "omics_export/rows", out))
    export_csv(omics, output_path(spark, "omics_export/csv", out))
    return omics
