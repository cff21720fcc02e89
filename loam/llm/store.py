"""Tables that one step of an operator hands to the next.

Each is written as Parquet to a new folder inside the shared folder that the
cluster names in ``spark.checkpoint.dir``.  A lost executor then costs a re-read,
not a recomputation, and a rerun never touches what an earlier result still reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loam.sources.storage import shared_dir


def new_path(spark: SparkSession, name: str) -> str:
    """A folder name in the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


#: Compression of wide tables (texts, token ids), which takes far less disk than Parquet's usual one.
DENSE = {"compression": "zstd"}


def kept(df: DataFrame, name: str, dense: bool = False) -> DataFrame:
    """Write ``df`` and return the written copy; ``dense`` is for wide tables."""
    path = new_path(df.sparkSession, name)
    df.write.options(**DENSE if dense else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_by(df: DataFrame, name: str, key: str, more: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write ``df`` in buckets of ``key`` and return the written copy: joins on ``key`` don't shuffle it.

    ``more`` adds columns after the shuffle, so they aren't part of it.  There are as many buckets as shuffle
    partitions.  Rows whose key is NULL would all share one, so leave them out.  Spark knows buckets from its
    catalog alone; the entry made for that goes at once, the files stay.
    """
    spark = df.sparkSession
    path, table = new_path(spark, name), f"kept_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    more(df.repartition(buckets, key)).write.bucketBy(buckets, key).options(path=path, **DENSE).format("parquet").saveAsTable(table)
    copy = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return copy


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case aside)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
