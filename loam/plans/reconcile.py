"""Extract concentrations in the lab's hand-kept sheets against the analyser's own rows.

Both sources are stacked as (sample, kind, analysis, value), tagged with where the value comes from, and
compared in one aggregate, so no join has to find out what is missing on either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.analyzer.measurements import ANALYZER_CONCENTRATIONS_SQL, analyzer_concentrations, measurements
from loam.sources.sheets import clean_sheet_sql, read_sheets

#: Sheet columns by the kind of extract and the analysis that they hold.
EXTRACT_COLUMNS = {"NPOC": ("control", "NPOC"), "TN": ("control", "TN"), "fum_NPOC": ("fumigated", "NPOC"), "fum_TN": ("fumigated", "TN")}
HH_COLUMNS = {"npoc_ppm": ("hh", "NPOC")}


def sheet_values(rows: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per value of ``columns``: unique_ID, kind, analysis, value."""
    cells = [F.struct(F.lit(kind).alias("kind"), F.lit(analysis).alias("analysis"), F.col(c).alias("value")) for c, (kind, analysis) in columns.items()]
    return rows.distinct().select("unique_ID", F.inline(F.array(*cells)))


def extract_reconciliation(concentrations: DataFrame, extracts: DataFrame, hh_extraction: DataFrame, samples: DataFrame) -> DataFrame:
    """Mean concentration per registered sample, kind and analysis in both sources, and their difference.

    ``found_in`` is ``both``, ``instrument`` or ``sheet``.  Analyses that no sheet column holds are left out, and no dilution is applied.
    """
    known = [F.struct(F.lit(kind), F.lit(analysis)) for kind, analysis in [*EXTRACT_COLUMNS.values(), *HH_COLUMNS.values()]]
    instrument = concentrations.filter(F.struct("kind", "analysis").isin(*known)).select(
        "unique_ID", "kind", "analysis", F.col("mean_conc").alias("value"))
    sheets = sheet_values(extracts, EXTRACT_COLUMNS).unionByName(sheet_values(hh_extraction, HH_COLUMNS))
    tagged = instrument.withColumn("source", F.lit("instrument")).unionByName(sheets.withColumn("source", F.lit("sheet")))
    mean_of = lambda source: F.avg(F.when(F.col("source") == source, F.col("value")))
    compared = tagged.filter(F.col("value").isNotNull()).groupBy("unique_ID", "kind", "analysis").agg(
        mean_of("instrument").alias("instrument_conc"), mean_of("sheet").alias("sheet_conc"))
    found = (F.when(F.col("instrument_conc").isNull(), "sheet").when(F.col("sheet_conc").isNull(), "instrument").otherwise("both"))
    return compared.join(samples.select("unique_ID"), "unique_ID", "left_semi").select(
        "*", (F.col("instrument_conc") - F.col("sheet_conc")).alias("difference"), found.alias("found_in"))


def extract_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    sheets = read_sheets(spark, base, ("analyzer_injections", "soil_samples", "toc_extracts", "hh_extraction"))
    concentrations, _ = analyzer_concentrations(measurements(sheets["analyzer_injections"]), sheets["soil_samples"])
    return extract_reconciliation(concentrations, sheets["toc_extracts"], sheets["hh_extraction"], sheets["soil_samples"])


_SHEET_VALUES_SQL = " UNION ALL ".join(
    f"SELECT unique_ID, '{kind}' AS kind, '{analysis}' AS analysis, {c} AS value FROM ({clean_sheet_sql(table, distinct=True)})"
    for table, columns in (("toc_extracts", EXTRACT_COLUMNS), ("hh_extraction", HH_COLUMNS)) for c, (kind, analysis) in columns.items()
)
EXTRACT_RECONCILIATION_SQL = f"""
SELECT unique_ID, kind, analysis, i.conc AS instrument_conc, s.conc AS sheet_conc, i.conc - s.conc AS difference,
       CASE WHEN i.conc IS NULL THEN 'sheet' WHEN s.conc IS NULL THEN 'instrument' ELSE 'both' END AS found_in
FROM (SELECT unique_ID, kind, analysis, avg(mean_conc) AS conc FROM ({ANALYZER_CONCENTRATIONS_SQL})
      WHERE mean_conc IS NOT NULL AND (kind <> 'hh' OR analysis = 'NPOC') AND analysis IN ('NPOC', 'TN') GROUP BY ALL) i
FULL JOIN (SELECT unique_ID, kind, analysis, avg(value) AS conc FROM ({_SHEET_VALUES_SQL}) WHERE value IS NOT NULL GROUP BY ALL) s
  USING (unique_ID, kind, analysis)
WHERE unique_ID IN (SELECT unique_ID FROM soil_samples)
"""
