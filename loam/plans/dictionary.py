"""A data dictionary of the sample table: what each column means, its unit, how many samples have it and its range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.plans.sample_table import SAMPLE_TABLE_SQL, sample_table_from

#: What each column of the sample table holds, and its unit (None where it has none).
SAMPLE_TABLE_COLUMNS: dict[str, tuple[str, str | None]] = {
    "unique_ID": ("number of the sample", None),
    "pedon_ID": ("number of the soil profile that the sample was taken from", None),
    "horizon": ("soil horizon: o, a, b, e, c or litter", None),
    "location": ("name of the site", None),
    "state": ("state that the site lies in", None),
    "latitude": ("latitude of the profile, north positive", "degrees"),
    "longitude": ("longitude of the profile, east positive", "degrees"),
    "sampled_depth": ("depth that the sample was taken at", "cm"),
    "soil_order": ("order of the profile in soil taxonomy", None),
    "elevation_m": ("elevation above sea level", "m"),
    "eco_region": ("ecological region of the site", None),
    "biome": ("biome of the site", None),
    "MAT_C": ("mean annual air temperature", "degrees Celsius"),
    "MAP_mm": ("mean annual precipitation", "mm"),
    "aridity_index": ("aridity index of the site's climate", None),
    "bare_ground_pct": ("bare share of the ground around the profile", "percent"),
    "litter_cover_pct": ("share of the ground that litter covers", "percent"),
    "plant_cover_pct": ("share of the ground that plants cover", "percent"),
    "seq_id": ("id of the sample in DNA sequencing; NA or empty if it was not sequenced", None),
    "collected_at": ("when the sample was taken", None),
    "mean_GWC": ("water in field-moist soil by mass: mean over the sample's cores, else from loose soil of the same profile and horizon", "g per g of dry soil"),
    "mean_HWC": ("water left in air-dry soil by mass: mean over the sample's cores, else from loose soil of the same profile and horizon", "g per g of dry soil"),
    "mean_VWC": ("water in field-moist soil by volume: mean over the sample's cores of water by mass times bulk density", "cm3 per cm3 of soil"),
    "mean_db": ("bulk density: mean over the sample's cores of dry mass by core volume", "g per cm3"),
    "pH": ("acidity, mean of repeat measurements", None),
    "delta13C_bulk": ("ratio of carbon-13 to carbon-12 in the whole soil, against the VPDB standard", "per mil"),
    "delta15N_bulk": ("ratio of nitrogen-15 to nitrogen-14 in the whole soil, against air", "per mil"),
    "SOC": ("organic carbon: total less inorganic carbon, corrected from air-dry to dry soil by mean_HWC", "percent"),
    "TN": ("total nitrogen, corrected from air-dry to dry soil by mean_HWC", "percent"),
    "IC": ("calcium carbonate, not carbon: computed from inorganic carbon and corrected to dry soil by mean_HWC", "percent calcium carbonate"),
    "HH_DOC": ("carbon released by the HH extraction (the one for iron, aluminium and the carbon bound to them), corrected to dry soil by mean_HWC", "mg per g of dry soil"),
    "Fe": ("iron released by the HH extraction, corrected to dry soil by mean_HWC", "mg per g of dry soil"),
    "Al": ("aluminium released by the HH extraction, corrected to dry soil by mean_HWC", "mg per g of dry soil"),
    "Fe_Al": ("iron and aluminium together, released by the HH extraction, corrected to dry soil by mean_HWC", "mg per g of dry soil"),
    "relative_coarse_fraction": ("coarse fraction's mass divided by that of the soil fractionated by size", None),
    "relative_fine_fraction": ("fine fraction's mass divided by that of the soil fractionated by size", None),
    "fine_coarse_ratio": ("fine fraction's mass divided by the coarse fraction's", None),
    "CEC_ammonium_chloride": ("cation exchange capacity of the profile's horizon, extracted with ammonium chloride", "cmol per kg"),
    "CEC_ammonium_acetate": ("cation exchange capacity of the profile's horizon, extracted with ammonium acetate", "cmol per kg"),
    "DOC": ("dissolved organic carbon: mean of the profile's horizon in extracts of unfumigated soil, corrected to dry soil by mean_GWC", "mg per g of dry soil"),
    "DN": ("dissolved nitrogen: mean of the profile's horizon in extracts of unfumigated soil, corrected to dry soil by mean_GWC", "mg per g of dry soil"),
    "MBC": ("microbial biomass carbon: carbon extracted after fumigation less that before, corrected to dry soil by mean_GWC", "mg per g of dry soil"),
    "MBN": ("microbial biomass nitrogen: nitrogen extracted after fumigation less that before, corrected to dry soil by mean_GWC", "mg per g of dry soil"),
    "MBC_C": ("MBC per unit of organic carbon: MBC divided by SOC / 100", "mg per g of organic carbon"),
    "MBN_N": ("MBN per unit of nitrogen: MBN divided by TN / 100", "mg per g of nitrogen"),
    "DOC_C": ("DOC per unit of organic carbon: DOC divided by SOC / 100", "mg per g of organic carbon"),
    "DN_N": ("DN per unit of nitrogen: DN divided by TN / 100", "mg per g of nitrogen"),
    "HH_DOC_C": ("HH_DOC per unit of organic carbon: HH_DOC divided by SOC / 100", "mg per g of organic carbon"),
}


def data_dictionary(table: DataFrame, columns: dict[str, tuple[str, str | None]]) -> DataFrame:
    """One row per column of ``table``: variable, description, unit, n_samples, n_filled, min_value, max_value.

    NULL, ``NaN``, blank text and the text ``NA`` count as not filled.  Only columns of type double have a range.  A column that
    ``columns`` doesn't describe is an error.
    """
    undescribed = [c for c in table.columns if c not in columns]
    if undescribed:
        raise ValueError(f"No description of {', '.join(undescribed)}")
    found = []
    for field in table.schema.fields:
        value, number = F.col(field.name), F.lit(None).cast("double")
        if isinstance(field.dataType, T.DoubleType):
            value = number = F.when(~F.isnan(value), value)
        elif isinstance(field.dataType, T.StringType):
            value = F.when(~F.trim(value).isin("", "NA"), value)
        description, unit = columns[field.name]
        found.append(F.struct(
            F.lit(field.name).alias("variable"), F.lit(description).alias("description"), F.lit(unit).cast("string").alias("unit"),
            F.count(F.lit(1)).alias("n_samples"), F.count(value).alias("n_filled"), F.min(number).alias("min_value"), F.max(number).alias("max_value")))
    return table.agg(F.array(*found).alias("found")).select(F.inline("found"))


def data_dictionary_job(spark: SparkSession, base: str) -> DataFrame:
    return data_dictionary(sample_table_from(spark, base), SAMPLE_TABLE_COLUMNS)


TEXT_COLUMNS = ("horizon", "location", "state", "soil_order", "eco_region", "biome", "seq_id")
OTHER_COLUMNS = ("unique_ID", "pedon_ID", "collected_at")


def _column_sql(name: str, description: str, unit: str | None) -> str:
    filled = f"nullif(nullif(trim({name}), ''), 'NA')" if name in TEXT_COLUMNS else name
    bounds = "NULL::DOUBLE, NULL::DOUBLE" if name in TEXT_COLUMNS + OTHER_COLUMNS else f"min({name}), max({name})"
    quoted = lambda text: "NULL" if text is None else "'" + text.replace("'", "''") + "'"
    return f"SELECT '{name}', {quoted(description)}, {quoted(unit)}, count(*), count({filled}), {bounds} FROM t"


DATA_DICTIONARY_SQL = f"""
WITH t AS MATERIALIZED ({SAMPLE_TABLE_SQL}),
d(variable, description, unit, n_samples, n_filled, min_value, max_value) AS (
{" UNION ALL ".join(_column_sql(name, *about) for name, about in SAMPLE_TABLE_COLUMNS.items())})
SELECT * FROM d
"""
