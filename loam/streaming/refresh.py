"""Keep a derived table current while source rows arrive as files, exactly once.

Pattern
-------
``readStream`` picks up new Parquet files in a source folder.  The rows received so far and the result are both
tables in buckets (``loam.sources.buckets``), spread by the same key: the smallest unit on
which results depend, such as an incubation group or an export file.  For each micro-batch, ``foreachBatch``:

1. cleans the batch's rows and adds them to those received, of which nothing is rewritten;
2. computes the result of the buckets that they fell into, with the function that also serves the whole table;
3. replaces these buckets of the result.  A key left without a result disappears.

A small batch reads and writes only the buckets of its own keys.  The query's checkpoint lets a stopped stream restart where it left off.
A batch that is processed again may add its rows again, as a source may deliver rows twice; ``compute`` counts repeated rows once.
So the final table equals the batch job over all rows, whatever the arrival order and batching.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loam.sources.buckets import add_rows, current_files, make_table, read_files, read_table, replace_buckets
from loam.sources.sheets import SCHEMAS, clean_sheet

#: Buckets of a maintained table.  More of them make small batches cheaper and large ones write more files.
STREAM_BUCKETS = 64


def start_refresh(
    spark: SparkSession,
    source_dir: str,
    sheet: str,
    key: str,
    compute: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    buckets: int = STREAM_BUCKETS,
) -> StreamingQuery:
    """Start the stream of rows of ``sheet``; ``compute`` gets them cleaned.

    ``key`` is a column of both the sheet and what ``compute`` returns, where it keeps its values.
    """
    received, result = f"{out_dir}/received", f"{out_dir}/result"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        make_table(session, received, SCHEMAS[sheet], key, buckets)
        reached = add_rows(received, clean_sheet(batch, sheet))
        if not reached:
            return
        found = compute(read_files(session, current_files(session, received), reached))
        make_table(session, result, found.schema, key, buckets)
        replace_buckets(result, reached, found)

    reader = spark.readStream.schema(SCHEMAS[sheet])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(per_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained table."""
    return read_table(spark, f"{out_dir}/result")
