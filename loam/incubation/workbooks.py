"""Incubation workbooks: one workbook per incubation group, with a jar sheet and a CO2 sheet.

The jar sheet (second sheet, columns A:K by default) lists the jars; the CO2
sheet (fourth sheet by default) has ``jar_ID`` and one column per elapsed day,
headed by the day as a number.  Spreadsheets sometimes store such a header
with float noise (``16.899999999999999`` for 16.9), so a header is matched to
a day column by value within a small tolerance rather than by text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.sources.sheets import SCHEMAS
from loam.sources.workbooks import read_workbook_cells, sheet_table

JAR_SHEET, JAR_RANGE = 2, "A:K"
CO2_SHEET = 4
# Largest difference between a header's number and a reading day for them to match.
DAY_TOLERANCE = 1e-6

_JAR_FIELDS = [f for f in SCHEMAS["incubation_jars"].fields if f.name != "incubation_group"]
_READING_FIELDS = [f for f in SCHEMAS["jar_readings"].fields if f.name != "incubation_group"]
DAYS = [(f.name, float(f.name[len("day_"):].replace("_", "."))) for f in _READING_FIELDS if f.name.startswith("day_")]


def day_header(text: Column) -> Column:
    """Header text to column name: a number within tolerance of a reading day gives its ``day_`` column.

    Any other number is a reading day that the table has no column for; it stops the job, since its
    readings would be lost.
    """
    x = text.try_cast("double")
    named = reduce(
        lambda acc, nd: acc.when(F.abs(x - F.lit(nd[1])) <= F.lit(DAY_TOLERANCE), F.lit(nd[0])),
        DAYS[1:],
        F.when(F.abs(x - F.lit(DAYS[0][1])) <= F.lit(DAY_TOLERANCE), F.lit(DAYS[0][0])),
    )
    unknown = F.raise_error(F.concat(F.lit("CO2 sheet: no column for readings of day "), text)).cast("string")
    return F.when(named.isNotNull(), named).when(x.isNotNull(), unknown).otherwise(text)


def _group_of_file() -> Column:
    return F.regexp_extract(F.col("file"), r"([^/]*?)(\.xlsx)?$", 1)


def read_incubation_workbooks(
    spark: SparkSession, path: str,
    jar_sheet: str | int = JAR_SHEET, jar_range: str | None = JAR_RANGE,
    co2_sheet: str | int = CO2_SHEET, co2_range: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """``(jars, readings)`` from every workbook under ``path``, in the jar and CO2 sheet schemas.

    The incubation group is the workbook's file name without ``.xlsx``.
    """
    jar_cells = read_workbook_cells(spark, path, jar_sheet, jar_range)
    jars = sheet_table(jar_cells, T.StructType(_JAR_FIELDS)).select(
        _group_of_file().alias("incubation_group"), *[f.name for f in _JAR_FIELDS]
    )
    co2_cells = read_workbook_cells(spark, path, co2_sheet, co2_range)
    readings = sheet_table(co2_cells, T.StructType(_READING_FIELDS), day_header).select(
        _group_of_file().alias("incubation_group"), *[f.name for f in _READING_FIELDS]
    )
    return jars, readings
