"""Carbon/nitrogen analyser exports: injections to measurements and per-run quality checks.

The analyser injects each vial several times.  A new measurement starts at
every row with injection number 1 (counted before any rejection); its
concentration is the mean of the injections the instrument kept.  Runs carry
blanks, calibration standards and a 25 ppm check standard, which show drift
and contamination.  Unknown samples are named by sample id, with ``F``
appended for fumigated extracts and ``HH-`` in front for extraction samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.clean import month_of
from loam.operators.prefix import blocked_running
from loam.sources.sheets import clean_sheet_sql, read_sheet
from loam.sources.storage import output_path, store

# Nominal concentration (mg/L) of the check standard run in every analyser run.
CHECK_STANDARD_PPM = 25.0
BLANK_NAME = "blank"
CHECK_NAME = "check 25 ppm"
HH_PREFIX = "HH-"
FUMIGATED_SUFFIX = "F"
# Columns of injection rows that measurements are made from.
MEASURED = ["run_file", "line_no", "inj_no", "sample_name", "sample_type", "analysis", "analysed_at", "excluded", "conc"]


def measurement_rows(injections: DataFrame) -> DataFrame:
    """Distinct injection rows with their ``measurement_no`` within the file."""
    d = injections.withColumn("__start", (F.col("inj_no") == 1).cast("long"))
    return blocked_running(d, "run_file", "line_no", "__start", "sum", "measurement_no", distinct=True).drop("__start")


def measurements(injections: DataFrame) -> DataFrame:
    """One row per (run_file, measurement_no), with the time of its first row as ``analysed_at``."""
    kept = (F.col("excluded") == 0) & F.col("conc").isNotNull()
    # The other columns only tell rows apart, for which a hash of their values and gaps is enough.
    others = [c for c in injections.columns if c not in MEASURED]
    told = F.xxhash64(F.lit(0), *others, *[F.col(c).isNull() for c in others]).alias("others")
    return (
        measurement_rows(injections.select(*MEASURED, told))
        .groupBy("run_file", "measurement_no")
        .agg(
            F.min(F.struct("line_no", "sample_name", "sample_type", "analysis", "analysed_at")).alias("first"),
            F.count(F.lit(1)).alias("n_injections"),
            F.sum(kept.cast("long")).alias("n_kept"),
            F.avg(F.when(kept, F.col("conc"))).alias("mean_conc"),
        )
        .select(
            "run_file", "measurement_no",
            F.col("first.sample_name").alias("sample_name"),
            F.col("first.sample_type").alias("sample_type"),
            F.col("first.analysis").alias("analysis"),
            "n_injections", "n_kept", "mean_conc",
            F.col("first.analysed_at").alias("analysed_at"),
        )
    )


def injection_mean(injections: DataFrame) -> DataFrame:
    """Mean kept concentration per measurement."""
    return measurements(injections).drop("analysed_at")


def _named(m: DataFrame, name: str) -> DataFrame:
    return m.filter(F.lower(F.trim(F.col("sample_name"))) == F.lit(name))


def run_blank_levels(m: DataFrame) -> DataFrame:
    """Blank level per (run_file, analysis) from the blank measurements."""
    return _named(m, BLANK_NAME).groupBy("run_file", "analysis").agg(
        F.count(F.lit(1)).alias("n_blanks"),
        F.avg("mean_conc").alias("mean_blank_conc"),
        F.max("mean_conc").alias("max_blank_conc"),
    )


def check_standard_recovery(m: DataFrame, nominal: float = CHECK_STANDARD_PPM) -> DataFrame:
    """Recovery (%) of the check standard per (run_file, analysis)."""
    rec = F.col("mean_conc") / F.lit(nominal) * F.lit(100.0)
    return _named(m, CHECK_NAME).groupBy("run_file", "analysis").agg(
        F.count(F.lit(1)).alias("n_checks"),
        F.avg(rec).alias("mean_recovery_percent"),
        F.min(rec).alias("min_recovery_percent"),
        F.max(rec).alias("max_recovery_percent"),
    )


def monthly_analyzer_throughput(m: DataFrame) -> DataFrame:
    """Measurements, unknowns and distinct names per (month, analysis)."""
    return m.groupBy(month_of("analysed_at").alias("month"), "analysis").agg(
        F.count(F.lit(1)).alias("n_measurements"),
        F.sum((F.col("sample_type") == F.lit("Unknown")).cast("long")).alias("n_unknown"),
        F.count_distinct("sample_name").alias("n_distinct_names"),
    )


def standard_drift_by_month(m: DataFrame) -> DataFrame:
    """Monthly mean of each standard, check standard and blank, per analysis."""
    ref = F.col("sample_type").isin("Standard", "Control") | (F.lower(F.trim(F.col("sample_name"))) == F.lit(BLANK_NAME))
    return m.filter(ref).groupBy("sample_name", "analysis", month_of("analysed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_measurements"),
        F.avg("mean_conc").alias("mean_conc"),
    )


def parse_sample_names(m: DataFrame) -> DataFrame:
    """Unknown measurements with ``sample_ref``, ``kind``, ``unique_ID`` and a ``reason`` when unparseable."""
    ref = F.trim(F.col("sample_name"))
    kind = (
        F.when(ref.startswith(HH_PREFIX), F.lit("hh"))
        .when(ref.endswith(FUMIGATED_SUFFIX), F.lit("fumigated"))
        .otherwise(F.lit("control"))
    )
    core = (
        F.when(kind == "hh", F.expr(f"substring(trim(sample_name), {len(HH_PREFIX) + 1})"))
        .when(kind == "fumigated", F.expr(f"left(trim(sample_name), length(trim(sample_name)) - {len(FUMIGATED_SUFFIX)})"))
        .otherwise(ref)
    )
    digits = core.rlike("^[0-9]+$")
    uid = F.when(digits, core.try_cast("long"))
    reason = (
        F.when(~digits, F.lit("name is not a sample number"))
        .when(uid.isNull(), F.lit("sample number out of range"))
    )
    return m.filter(F.col("sample_type") == F.lit("Unknown")).select(
        "*", ref.alias("sample_ref"), kind.alias("kind"), uid.alias("parsed_ID"), reason.alias("reason")
    )


def analyzer_concentrations(m: DataFrame, samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Concentration per (sample_ref, analysis) linked to the registry, and the quarantined rows.

    Returns ``(concentrations, quarantine)``.
    """
    parsed = parse_sample_names(m)
    quarantine = parsed.filter(F.col("reason").isNotNull()).select(
        "run_file", "measurement_no", "sample_name", "analysis", "reason"
    )
    good = parsed.filter(F.col("reason").isNull())
    conc = good.groupBy("sample_ref", "analysis").agg(
        F.first("kind").alias("kind"),
        F.first("parsed_ID").alias("parsed_ID"),
        F.count("mean_conc").alias("n_measurements"),
        F.avg("mean_conc").alias("mean_conc"),
    )
    reg = samples.select(F.col("unique_ID").alias("parsed_ID"), F.col("unique_ID")).distinct()
    linked = conc.join(reg, "parsed_ID", "left")
    return (
        linked.select("sample_ref", "analysis", "kind", "unique_ID", "n_measurements", "mean_conc"),
        quarantine,
    )


# ---------------------------------------------------------------- jobs


def _injections(spark: SparkSession, base: str) -> DataFrame:
    return read_sheet(spark, base, "analyzer_injections")


def injection_mean_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per-measurement concentrations; writes the measurement table."""
    stored = store(measurements(_injections(spark, base)), output_path(spark, "analyzer_measurements", out))
    return stored.drop("analysed_at")


def run_blank_levels_job(spark: SparkSession, base: str) -> DataFrame:
    return run_blank_levels(measurements(_injections(spark, base)))


def check_standard_recovery_job(spark: SparkSession, base: str) -> DataFrame:
    return check_standard_recovery(measurements(_injections(spark, base)))


def monthly_analyzer_throughput_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_analyzer_throughput(measurements(_injections(spark, base)))


def standard_drift_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    return standard_drift_by_month(measurements(_injections(spark, base)))


def analyzer_concentrations_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Concentrations per sample; writes the concentrations table and the quarantine with reasons."""
    measured = store(measurements(_injections(spark, base)), output_path(spark, "stages/run_measurements", out))
    conc, quarantine = analyzer_concentrations(measured, read_sheet(spark, base, "soil_samples"))
    store(quarantine, output_path(spark, "reports/analyzer_quarantine", out))
    return store(conc, output_path(spark, "analyzer_concentrations", out))


# ---------------------------------------------------------------- SQL statements of the results

_INJ = clean_sheet_sql("analyzer_injections", distinct=True)

MEASUREMENTS_SQL = f"""
SELECT run_file, measurement_no,
       arg_min_null(sample_name, (line_no, sample_name, sample_type, analysis, analysed_at)) AS sample_name,
       arg_min_null(sample_type, (line_no, sample_name, sample_type, analysis, analysed_at)) AS sample_type,
       arg_min_null(analysis, (line_no, sample_name, sample_type, analysis, analysed_at)) AS analysis,
       count(*) AS n_injections,
       count(*) FILTER (WHERE excluded = 0 AND conc IS NOT NULL) AS n_kept,
       avg(conc) FILTER (WHERE excluded = 0 AND conc IS NOT NULL) AS mean_conc,
       arg_min_null(analysed_at, (line_no, sample_name, sample_type, analysis, analysed_at)) AS analysed_at
FROM (SELECT *, sum(CASE WHEN inj_no = 1 THEN 1 ELSE 0 END) OVER (
                  PARTITION BY run_file ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
                ) AS measurement_no
      FROM ({_INJ}))
GROUP BY run_file, measurement_no
"""

INJECTION_MEAN_SQL = f"""
SELECT run_file, measurement_no, sample_name, sample_type, analysis, n_injections, n_kept, mean_conc
FROM ({MEASUREMENTS_SQL})
"""

RUN_BLANK_LEVELS_SQL = f"""
SELECT run_file, analysis, count(*) AS n_blanks, avg(mean_conc) AS mean_blank_conc, max(mean_conc) AS max_blank_conc
FROM ({MEASUREMENTS_SQL}) WHERE lower(trim(sample_name)) = '{BLANK_NAME}'
GROUP BY run_file, analysis
"""

CHECK_STANDARD_RECOVERY_SQL = f"""
SELECT run_file, analysis, count(*) AS n_checks,
       avg(mean_conc / {CHECK_STANDARD_PPM} * 100) AS mean_recovery_percent,
       min(mean_conc / {CHECK_STANDARD_PPM} * 100) AS min_recovery_percent,
       max(mean_conc / {CHECK_STANDARD_PPM} * 100) AS max_recovery_percent
FROM ({MEASUREMENTS_SQL}) WHERE lower(trim(sample_name)) = '{CHECK_NAME}'
GROUP BY run_file, analysis
"""

MONTHLY_ANALYZER_THROUGHPUT_SQL = f"""
SELECT date_trunc('month', analysed_at)::DATE AS month, analysis, count(*) AS n_measurements,
       count(*) FILTER (WHERE sample_type = 'Unknown') AS n_unknown, count(DISTINCT sample_name) AS n_distinct_names
FROM ({MEASUREMENTS_SQL}) GROUP BY ALL
"""

STANDARD_DRIFT_BY_MONTH_SQL = f"""
SELECT sample_name, analysis, date_trunc('month', analysed_at)::DATE AS month, count(*) AS n_measurements,
       avg(mean_conc) AS mean_conc
FROM ({MEASUREMENTS_SQL})
WHERE sample_type IN ('Standard', 'Control') OR lower(trim(sample_name)) = '{BLANK_NAME}'
GROUP BY ALL
"""

ANALYZER_CONCENTRATIONS_SQL = f"""
WITH u AS (
  SELECT *, trim(sample_name) AS sample_ref,
         CASE WHEN starts_with(trim(sample_name), '{HH_PREFIX}') THEN 'hh'
              WHEN ends_with(trim(sample_name), '{FUMIGATED_SUFFIX}') THEN 'fumigated' ELSE 'control' END AS kind
  FROM ({MEASUREMENTS_SQL}) WHERE sample_type = 'Unknown'
), c AS (
  SELECT *, CASE kind WHEN 'hh' THEN substr(sample_ref, {len(HH_PREFIX) + 1})
                      WHEN 'fumigated' THEN left(sample_ref, length(sample_ref) - 1) ELSE sample_ref END AS core
  FROM u
), g AS (
  SELECT sample_ref, analysis, any_value(kind) AS kind, any_value(TRY_CAST(core AS BIGINT)) AS parsed_ID,
         count(mean_conc) AS n_measurements, avg(mean_conc) AS mean_conc
  FROM c WHERE regexp_full_match(core, '[0-9]+') AND TRY_CAST(core AS BIGINT) IS NOT NULL
  GROUP BY sample_ref, analysis
)
SELECT g.sample_ref, g.analysis, g.kind, s.unique_ID, g.n_measurements, g.mean_conc
FROM g LEFT JOIN (SELECT DISTINCT unique_ID FROM soil_samples) s ON s.unique_ID = g.parsed_ID
"""
