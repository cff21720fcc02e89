"""Header CSV in and out.

``export_csv`` writes a folder of header CSV parts for collaborators: fields are
quoted when they hold the separator, quotes or line breaks, quotes are doubled,
NULL is written as a token (``NA`` by default) and timestamps keep their
microseconds, so ``read_csv_export`` gives back the same rows.

``read_lab_csv`` reads hand-made lab sheets: headers and cells are trimmed,
blank, ``NA`` and ``NaN`` cells are NULL, and values are cast to a declared
schema by header name (text that is not a number becomes NULL).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
NULL_TOKENS = ("", "NA", "NaN")


def export_csv(df: DataFrame, path: str, na: str = "NA") -> None:
    """Write ``df`` as header CSV parts under ``path`` (replaced whole)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", na)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, na: str = "NA") -> DataFrame:
    """Read a folder written by ``export_csv`` back with its schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", na)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_lab_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read header CSV lab sheets with trimmed headers and cells, NULL tokens, and a declared schema.

    Columns are bound to the schema by (trimmed) header name.  Within one call
    all files must share the first file's column order (Spark reads later
    files by position); read each layout in its own call and combine the
    results with ``unionByName``.  Numbers may carry thousands
    separators; text that is not a number becomes NULL.  Without a schema all
    columns stay text.
    """
    raw = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("inferSchema", False)
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    raw = raw.toDF(*[c.strip() for c in raw.columns])
    tokens = list(null_tokens)

    def cell(c: str):
        t = F.trim(F.col(f"`{c}`"))
        return F.when(~t.isin(tokens), t)

    cleaned = raw.select(*[cell(c).alias(c) for c in raw.columns])
    if schema is None:
        return cleaned
    out = []
    for f in schema.fields:
        if f.name not in cleaned.columns:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.regexp_replace(F.col(f"`{f.name}`"), ",", "").try_cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(F.col(f"`{f.name}`").alias(f.name))
        else:
            out.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
    return cleaned.select(*out)


# Texture report columns: the lab's header text and the column each loads into.
TEXTURE_COLUMNS = [
    ("Lab ID", "lab_id", T.LongType()),
    ("Sample", "sample", T.LongType()),
    ("Date Received", "date_received", T.StringType()),
    ("TestCode", "test_code", T.StringType()),
    ("Texture", "texture_class", T.StringType()),
    ("Sand", "sand", T.DoubleType()),
    ("Silt", "silt", T.DoubleType()),
    ("Clay", "clay", T.DoubleType()),
]
# Date spellings seen on texture reports.
DATE_FORMATS = ("M/d/yyyy", "yyyy-MM-dd", "M/d/yy")


def read_texture_report(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Particle-size texture reports: a header, a units row, data rows and a blank last row.

    Rows without a sample number (the units row, blank rows) are dropped;
    ``silt_clay = silt + clay`` is added (percent).
    """
    text = read_lab_csv(spark, paths)
    cols = []
    for src, dst, typ in TEXTURE_COLUMNS:
        c = F.col(f"`{src}`") if src in text.columns else F.lit(None).cast("string")
        if isinstance(typ, T.StringType):
            cols.append(c.alias(dst))
        else:
            cols.append(F.regexp_replace(c, ",", "").try_cast(typ).alias(dst))
    rows = text.select(*cols).filter(F.col("sample").isNotNull())
    received = F.coalesce(*[F.try_to_date(F.col("date_received"), f) for f in DATE_FORMATS])
    return rows.withColumn("date_received", received).withColumn("silt_clay", F.col("silt") + F.col("clay"))
