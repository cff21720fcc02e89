"""Respiration curves kept current while CO2 sheet rows arrive.

Rows of the wide CO2 sheet arrive as Parquet files; the jar sheet is static.
A group's curves depend only on its own rows, so each micro-batch recomputes
the curves in the buckets of the groups it touched (see ``loam.streaming.refresh``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loam.incubation.respiration import respiration_curves
from loam.streaming.refresh import read_result, start_refresh

CURVE_COLUMNS = [
    "incubation_group", "unique_ID", "Days", "emission", "min", "min_c", "se_emission", "se_min", "se_min_c",
]


def start_respiration_stream(
    spark: SparkSession, source_dir: str, jars: DataFrame, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining curves under ``out_dir`` from reading files arriving in ``source_dir``.

    ``jars`` is the cleaned jar sheet.
    """
    def compute(rows: DataFrame) -> DataFrame:
        return respiration_curves(rows, jars).select(*CURVE_COLUMNS)

    return start_refresh(
        spark, source_dir, "jar_readings", "incubation_group", compute,
        out_dir, checkpoint_dir, max_files_per_trigger,
    )


def respiration_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_result(spark, out_dir).select(*CURVE_COLUMNS)
