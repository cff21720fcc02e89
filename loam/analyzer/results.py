"""Concentrations as the analyser reports them in its injection-layout exports.

That layout has no unit column: its ``Result`` cell holds the analysis, the measurement's concentration
and the unit in one piece of text, as in ``NPOC:0.9081mg/L``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.analyzer.measurements import MEASUREMENTS_SQL, measurement_rows
from loam.sources.analyzer_export import injection_rows
from loam.sources.sheets import clean_sheet_sql

#: A reported result: everything up to the first colon, a number, and the unit attached to it.
RESULT = r"(?s)^[^:]*:([-+]?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(.*)$"


def reported_results(cells: DataFrame) -> DataFrame:
    """One row per measurement of the exports in ``cells``: its reported concentration and unit, NULL where ``Result`` is blank.

    Measurements are numbered within a file as in ``measurements``, and described by their first row.
    """
    told = ["line_no", "sample_name", "sample_type", "analysis", "result"]
    rows = measurement_rows(injection_rows(cells).select("run_file", "inj_no", *told))
    first = rows.groupBy("run_file", "measurement_no").agg(F.min(F.struct(*told)).alias("first"))
    part = lambda i: F.nullif(F.regexp_extract("first.result", RESULT, i), F.lit(""))
    return first.select(
        "run_file", "measurement_no", "first.sample_name", "first.sample_type", "first.analysis",
        part(1).cast("double").alias("result_conc"), part(2).alias("unit"))


REPORTED_RESULTS_SQL = f"""
SELECT m.run_file, m.measurement_no, m.sample_name, m.sample_type, m.analysis,
       CASE WHEN m.sample_type <> 'Standard' THEN m.mean_conc END AS result_conc,
       CASE WHEN m.sample_type <> 'Standard' AND m.mean_conc IS NOT NULL THEN u.unit END AS unit
FROM ({MEASUREMENTS_SQL}) m
JOIN (SELECT run_file, measurement_no, arg_min_null(unit, line_no) AS unit
      FROM (SELECT *, sum(CASE WHEN inj_no = 1 THEN 1 ELSE 0 END) OVER (
                        PARTITION BY run_file ORDER BY line_no RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS measurement_no
            FROM ({clean_sheet_sql("analyzer_injections", distinct=True)}))
      GROUP BY run_file, measurement_no) u
  ON u.run_file = m.run_file AND u.measurement_no = m.measurement_no
"""
