"""Soil texture from the lab's reports, which may be sent more than once.

A report is a file of rows with a units row first and a blank row last.  The same report can arrive again under a new
file name.  It is recognised by a fingerprint of its rows, which is added up row by row, so reports of any size are
compared without moving their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.sources.csv_export import DATE_FORMATS
from loam.sources.sheets import clean_sheet_sql, read_sheet

PERCENTS = ("sand", "silt", "clay")


def texture_report(reports: DataFrame) -> DataFrame:
    """One row per measurement of every distinct report, percentages as numbers, with ``silt_clay``.

    Units and blank rows, which name neither a lab id nor a sample, are dropped, and so are repeated rows.  Of reports with
    the same rows, the one with the first file name stays, and ``n_sent`` counts all.  A percentage that isn't a number is NULL.
    """
    content = [c for c in reports.columns if c != "report_file"]
    rows = reports.distinct().filter(F.col("lab_id").isNotNull() | F.col("unique_ID").isNotNull())
    row_hash = F.xxhash64(*content).cast("decimal(38,0)")
    files = rows.groupBy("report_file").agg(F.count("*").alias("n"), F.sum(row_hash).alias("sum"), F.bit_xor(F.xxhash64(*content, F.lit(1))).alias("xor"))
    first = files.groupBy("n", "sum", "xor").agg(F.min("report_file").alias("report_file"), F.count("*").alias("n_sent"))
    received = F.coalesce(*[F.try_to_date(F.col("date_received"), f) for f in DATE_FORMATS])
    return rows.join(first.select("report_file", "n_sent"), "report_file").select(
        "report_file", "lab_id", "unique_ID", received.alias("date_received"), "test_code", "texture_class",
        *[F.col(c).try_cast("double").alias(c) for c in PERCENTS],
        (F.col("silt").try_cast("double") + F.col("clay").try_cast("double")).alias("silt_clay"), "n_sent")


def texture_report_job(spark: SparkSession, base: str) -> DataFrame:
    return texture_report(read_sheet(spark, base, "texture_reports"))


TEXTURE_REPORT_SQL = f"""
WITH given AS (SELECT * FROM ({clean_sheet_sql("texture_reports", distinct=True)}) WHERE lab_id IS NOT NULL OR unique_ID IS NOT NULL),
files AS (SELECT report_file, list_sort(list((lab_id, unique_ID, date_received, test_code, texture_class, sand, silt, clay)::VARCHAR)) AS content
          FROM given GROUP BY report_file),
first_sent AS (SELECT min(report_file) AS report_file, count(*) AS n_sent FROM files GROUP BY content)
SELECT report_file, lab_id, unique_ID, strptime(date_received, '%m/%d/%Y')::DATE AS date_received, test_code, texture_class,
       TRY_CAST(sand AS DOUBLE) AS sand, TRY_CAST(silt AS DOUBLE) AS silt, TRY_CAST(clay AS DOUBLE) AS clay,
       TRY_CAST(silt AS DOUBLE) + TRY_CAST(clay AS DOUBLE) AS silt_clay, n_sent
FROM given JOIN first_sent USING (report_file)
"""
