"""Declared schemas for the soil lab sheets and a reader that applies the cleaning rules.

Each sheet is stored as Parquet (one folder or file per sheet).  Reading always
goes through a declared schema, so a file whose columns drift fails loudly
instead of silently changing types, and Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loam.functions.clean import (
    ALL_HORIZONS,
    BULK_CN_HORIZONS,
    CARBONATE_HORIZONS,
    FRACTION_HORIZONS,
    clean_horizon,
    clean_text,
    null_nan,
)

D = T.DoubleType()
L = T.LongType()
I = T.IntegerType()
S = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "soil_samples": _schema(
        ("unique_ID", L), ("pedon_ID", L), ("horizon", S), ("location", S), ("state", S),
        ("latitude", D), ("longitude", D), ("sampled_depth", D), ("soil_order", S),
        ("elevation_m", D), ("eco_region", S), ("biome", S), ("MAT_C", D), ("MAP_mm", D),
        ("aridity_index", D), ("bare_ground_pct", D), ("litter_cover_pct", D),
        ("plant_cover_pct", D), ("seq_id", S), ("collected_at", T.TimestampNTZType()),
    ),
    "moisture_cores": _schema(
        ("unique_ID", L), ("pedon_ID", L), ("horizon", S), ("location", S), ("rep", I),
        ("bag_weight", D), ("bag_wet_soil", D), ("tin_weight", D),
        ("tin_airdry_weight", D), ("tin_ovendry_weight", D),
    ),
    "loose_moisture": _schema(
        ("pedon_ID", L), ("horizon", S), ("location", S), ("soil_weight_wet", D),
        ("soil_airdry_weight", D), ("soil_ovendry_weight", D),
    ),
    "carbonate_ph": _schema(
        ("unique_ID", L), ("pedon_ID", L), ("horizon", S), ("mg_IC_g_soil", D),
        ("mg_IC_g_soil_zero", D), ("pH", D), ("rep", I),
    ),
    "bulk_cn": _schema(
        ("unique_ID", L), ("pedon_ID", L), ("horizon", S), ("soil_weight_mg", D),
        ("delta13C_vs_VPDB", D), ("delta15N_vs_at_air_air", D), ("percent_C", D),
        ("percent_N", D), ("rep", I),
    ),
    "size_fractions": _schema(
        ("unique_ID", L), ("pedon_ID", L), ("horizon", S), ("rep", I), ("soil_weight_g", D),
        ("sand_pom_pan_weight_g", D), ("sand_and_POM_and_pan_weight_g", D),
        ("pan_SC1_weight_g", D), ("pan_SC2_weight_g", D), ("pan_and_SC1_weight_g", D),
        ("pan_and_SC2_weight_g", D), ("total_sc_pan_g", D), ("total_sc_and_pan_g", D),
    ),
    "hh_extraction": _schema(
        ("lab_id", L), ("unique_ID", L), ("Ca_ppm", D), ("Mg_ppm", D), ("K_ppm", D),
        ("Na_ppm", D), ("Fe_ppm", D), ("Mn_ppm", D), ("Al_ppm", D), ("soil_weight_g", D),
        ("toc_dilution", D), ("npoc_ppm", D), ("rep", I),
    ),
    "toc_extracts": _schema(
        ("unique_ID", L), ("pedon_ID", L), ("horizon", S), ("rep", I), ("NPOC", D),
        ("TN", D), ("unfum_weight", D), ("fum_NPOC", D), ("fum_TN", D), ("fum_weight", D),
    ),
    "exchange_cations": _schema(
        ("sample_num", L), ("pedon_ID", L), ("horizon", S), ("extract", S), ("Ca", D),
        ("Mg", D), ("Na", D), ("K", D), ("Sum", D),
    ),
    "incubation_jars": _schema(
        ("incubation_group", S), ("jar_ID", L), ("unique_ID", L), ("pedon_id", L),
        ("horizon", S), ("rep", I), ("soil_c", D), ("soil_g", D), ("qorpak_g", D),
        ("qorpak_soil_g", D), ("WHC", D), ("water_g", D),
    ),
    "jar_readings": _schema(
        ("incubation_group", S), ("jar_ID", L), ("day_0_5", D), ("day_1_5", D), ("day_3", D),
        ("day_5", D), ("day_7", D), ("day_10", D), ("day_14", D), ("day_16_9", D),
        ("day_21", D), ("day_28", D), ("day_35", D), ("day_42", D),
    ),
    "analyzer_injections": _schema(
        ("run_file", S), ("line_no", I), ("sample_type", S), ("analysis", S),
        ("sample_name", S), ("sample_id", S), ("origin", S), ("dilution", D), ("notes", S),
        ("analysed_at", T.TimestampNTZType()), ("spl_no", I), ("inj_no", I), ("area", D),
        ("conc", D), ("unit", S), ("excluded", I), ("inj_vol", D),
    ),
    "beaker_moisture": _schema(
        ("unique_ID", L), ("pedon_ID", L), ("horizon", S), ("beaker_weight_g", D),
        ("beaker_airdry_g", D), ("beaker_oven_dry_g", D),
    ),
    "fraction_chemistry": _schema(
        ("sample_ID", L), ("soil", L), ("horizon", S), ("fraction", S), ("C", D), ("N", D),
        ("delta15N", D), ("delta13C", D),
    ),
    "texture_reports": _schema(
        ("report_file", S), ("lab_id", L), ("unique_ID", L), ("date_received", S), ("test_code", S),
        ("texture_class", S), ("sand", S), ("silt", S), ("clay", S),
    ),
}

# Horizon level list of each sheet that carries a horizon column.
HORIZON_LEVELS: dict[str, tuple[str, ...]] = {
    "soil_samples": ALL_HORIZONS,
    "moisture_cores": ALL_HORIZONS,
    "loose_moisture": ALL_HORIZONS,
    "carbonate_ph": CARBONATE_HORIZONS,
    "bulk_cn": BULK_CN_HORIZONS,
    "size_fractions": FRACTION_HORIZONS,
    "toc_extracts": ALL_HORIZONS,
    "exchange_cations": ALL_HORIZONS,
    "incubation_jars": ALL_HORIZONS,
    "beaker_moisture": ALL_HORIZONS,
    "fraction_chemistry": FRACTION_HORIZONS,
}

# Sheets whose text is kept exactly as written (instrument names are matched case- and
# space-sensitively by the analyser jobs).
RAW_TEXT_SHEETS = frozenset({"analyzer_injections"})


def sheet_path(base: str, name: str) -> str:
    """Location of sheet ``name`` under ``base``: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


@lru_cache(maxsize=1024)
def stored_columns(spark: SparkSession, path: str) -> frozenset[str]:
    """Columns of a stored sheet in lower case, read once per session."""
    return frozenset(c.lower() for c in spark.read.parquet(path).columns)


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Sheet ``name`` with its declared schema and no cleaning; a missing column is an error, not NULL."""
    path = sheet_path(base, name)
    there = stored_columns(spark, path)
    missing = [c for c in SCHEMAS[name].fieldNames() if c.lower() not in there]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def clean_sheet(df: DataFrame, name: str) -> DataFrame:
    """Apply the cleaning rules to a raw sheet: trim text, NaN to NULL, horizon levels.

    Rows are never dropped: a horizon outside the level list becomes NULL in place.
    """
    levels = HORIZON_LEVELS.get(name)
    keep_text = name in RAW_TEXT_SHEETS
    cols = []
    for f in df.schema.fields:
        c = f.name
        if c == "horizon" and levels is not None:
            cols.append(clean_horizon(c, levels).alias(c))
        elif isinstance(f.dataType, T.DoubleType):
            cols.append(null_nan(c).alias(c))
        elif isinstance(f.dataType, T.StringType) and not keep_text:
            cols.append(clean_text(c).alias(c))
        else:
            cols.append(df[c])
    return df.select(*cols)


def read_sheet(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Sheet ``name`` under ``base``, read with its declared schema and cleaned."""
    return clean_sheet(read_raw(spark, base, name), name)


def read_sheets(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Several cleaned sheets, keyed by name."""
    return {n: read_sheet(spark, base, n) for n in names}


SAMPLE_SHEETS = (
    "soil_samples", "moisture_cores", "loose_moisture", "carbonate_ph", "bulk_cn",
    "hh_extraction", "size_fractions", "exchange_cations", "toc_extracts",
)


def clean_sheet_sql(name: str, distinct: bool = False) -> str:
    """DuckDB ``SELECT`` applying the same cleaning rules to table ``name``.

    Used by the SQL statements that state what a job returns, so that a query
    and its statement start from identical rows.
    """
    levels = HORIZON_LEVELS.get(name)
    keep_text = name in RAW_TEXT_SHEETS
    parts = []
    for f in SCHEMAS[name].fields:
        c = f'"{f.name}"'
        if f.name == "horizon" and levels is not None:
            lv = ", ".join(f"'{x}'" for x in levels)
            parts.append(f"CASE WHEN trim({c}) IN ({lv}) THEN trim({c}) END AS {c}")
        elif isinstance(f.dataType, T.DoubleType):
            parts.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}")
        elif isinstance(f.dataType, T.StringType) and not keep_text:
            parts.append(f"trim({c}) AS {c}")
        else:
            parts.append(c)
    head = "SELECT DISTINCT" if distinct else "SELECT"
    return f"{head} {', '.join(parts)} FROM {name}"
