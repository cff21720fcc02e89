"""Per-measurement analyser concentrations kept current while export rows arrive.

Rows may arrive in any order and batching, late-stamped or twice.  Each
measurement depends only on the rows of its export file, so a micro-batch
recomputes the buckets of the files it touched.  No row is dropped for its time stamp: the
result does not depend on event time, so there is no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loam.analyzer.measurements import injection_mean
from loam.streaming.refresh import read_result, start_refresh

MEASUREMENT_COLUMNS = ["run_file", "measurement_no", "sample_name", "n_injections", "n_kept", "mean_conc"]


def start_injection_stream(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start maintaining measurements under ``out_dir`` from export rows arriving in ``source_dir``."""
    def compute(rows: DataFrame) -> DataFrame:
        return injection_mean(rows).select(*MEASUREMENT_COLUMNS)

    return start_refresh(
        spark, source_dir, "analyzer_injections", "run_file", compute, out_dir, checkpoint_dir,
        max_files_per_trigger,
    )


def injection_stream_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_result(spark, out_dir).select(*MEASUREMENT_COLUMNS)
