"""Hand-made corrections to a stored table, from collaborators.

* A **sheet** holds the key column and any of the table's columns; a non-NULL cell replaces the
  stored one, a NULL one leaves it.  It is merged once (``apply_corrections``).
* A **log** is kept apart from the table and applied again whenever that is rebuilt
  (``corrected_table_job``).  An entry sets one cell, and the latest entry of a cell wins.  Entries that
  contradict each other change nothing and are reported.

Rows are never added or removed.  Corrected lab measurements belong in the lab sheets if derived columns
are to follow them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.operators.joins import apply_patch
from loam.sources.storage import output_path, store

#: A log entry: the table's key, the column that it sets, its revision (higher is later) and the new value.
ENTRY = ("unique_ID", "column_name", "revision", "value")


def apply_corrections(table: DataFrame, corrections: DataFrame, key: str = "unique_ID") -> DataFrame:
    return apply_patch(table, corrections, key)


def log_corrections(entries: DataFrame, log: str) -> None:
    """Add entries to the log at ``log``.  Adding an entry twice changes nothing."""
    entries.select(*ENTRY).write.mode("append").parquet(log)


def latest_entries(entries: DataFrame) -> DataFrame:
    """Per cell that has an entry: its highest revision, how many different values that one gives, and the smallest of them.

    NULL and ``NaN`` values and entries without a sample make no entry; a NULL revision is older than any other.
    """
    real = entries.filter(F.col("value").isNotNull() & ~F.isnan("value") & F.col("unique_ID").isNotNull() & F.col("column_name").isNotNull())
    values = real.select(*ENTRY).distinct().groupBy("unique_ID", "column_name", "revision").agg(
        F.count("*").alias("n_values"), F.min("value").alias("value"))
    latest = F.max(F.struct("revision", "n_values", "value")).alias("latest")
    return values.groupBy("unique_ID", "column_name").agg(latest).select("unique_ID", "column_name", "latest.*")


def corrections_report(table: DataFrame, latest: DataFrame) -> DataFrame:
    """What each entry of ``latest`` does to ``table``: status, and the cell before and after.

    ``status`` is ``applied``, ``clash`` (different values in one revision: the cell stays), ``no sample`` or, for an entry that names
    no column of type double, ``no column``.
    """
    numbers = [f.name for f in table.schema.fields if isinstance(f.dataType, T.DoubleType)]
    cells = table.select("unique_ID", F.struct(*numbers).alias("cells"))
    found = latest.join(cells, "unique_ID", "left")
    old = F.coalesce(*[F.when(F.col("column_name") == c, F.col(f"cells.{c}")) for c in numbers])
    status = (F.when(F.col("cells").isNull(), "no sample").when(~F.col("column_name").isin(numbers), "no column")
              .when(F.col("n_values") > 1, "clash").otherwise("applied"))
    return found.withColumns({"status": status, "old_value": old}).select(
        "unique_ID", "column_name", "revision", "n_values", "status", "old_value",
        F.when(F.col("status") == "applied", F.col("value")).otherwise(F.col("old_value")).alias("new_value"))


def corrected(table: DataFrame, report: DataFrame) -> DataFrame:
    """``table`` with the applied cells of ``report`` set."""
    numbers = [f.name for f in table.schema.fields if isinstance(f.dataType, T.DoubleType)]
    cells = [F.max(F.when(F.col("column_name") == c, F.col("new_value"))).alias(c) for c in numbers]
    return apply_patch(table, report.filter("status = 'applied'").groupBy("unique_ID").agg(*cells), "unique_ID")


def corrected_table_job(spark: SparkSession, table: DataFrame, log: str, name: str, out: str | None = None) -> DataFrame:
    """Apply the log at ``log`` to a freshly built ``table``; writes the corrected table as ``name`` and returns the stored report."""
    table = store(table, output_path(spark, f"stages/{name}", out))
    report = corrections_report(table, latest_entries(spark.read.parquet(log)))
    report = store(report, output_path(spark, f"reports/{name}_corrections", out))
    store(corrected(table, report), output_path(spark, name, out))
    return report
