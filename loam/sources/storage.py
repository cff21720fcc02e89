"""Where jobs keep their stage tables, and how they write them.

Outputs go under a root folder that every executor can reach.  The root is, in
order: an explicit argument, the session setting ``loam.output.dir``, or a
``loam`` folder inside the cluster's ``spark.checkpoint.dir``.  Each write
makes a new version of its table, so a rerun leaves results alone that still
read an earlier one, and a job that fails midway leaves the last good version
in place.  Old versions stay until whoever runs the jobs removes them.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster the setting is required.  Only on a local master, where every
    task runs on this machine, is a new temporary folder taken when it is unset.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir (or loam.output.dir) to a "
                "location every executor can read and write"
            )
        d = tempfile.mkdtemp(prefix="loam-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """Root folder for job outputs."""
    if root:
        return root.rstrip("/")
    conf = spark.conf.get("loam.output.dir", None)
    if conf:
        return conf.rstrip("/")
    return shared_dir(spark) + "/loam"


def output_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{output_root(spark, root)}/{name}"


def cluster_for_write(df: DataFrame, partition_by: list[str], writers: int | None = None) -> DataFrame:
    """Gather each output partition value's rows into few tasks before a partitioned write.

    Without this every task writes one file per value it holds, so file count
    and commit time grow with tasks times values.  By default the ``rebalance``
    hint lets adaptive execution size the tasks from the shuffled data: small
    values share a task, a large value is split over several, so a value
    holding a large share of the rows never lands in one task.  With
    ``writers``, each value is spread over that many tasks by a hash of the row.
    """
    cols = [F.col(c) for c in partition_by]
    if writers is None:
        return df.hint("rebalance", *cols)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(writers))
    return df.repartition(*cols, spread)


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Store a derived table as Parquet in a new version folder under ``path``, and return that folder."""
    version = f"{path}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        cluster_for_write(df, partition_by).write.partitionBy(*partition_by).parquet(version)
    else:
        df.write.parquet(version)
    return version


def latest_version(spark: SparkSession, path: str) -> str:
    """Folder of the newest version under ``path`` whose write was completed."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/v*/_SUCCESS")
    done = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    if not done:
        raise FileNotFoundError(f"No stored table under {path}")
    return max(str(s.getPath().getParent().toString()) for s in done)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Load the newest complete version of a stored table."""
    return spark.read.parquet(latest_version(spark, path))


def store(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the stored copy, which cuts the lineage at that point."""
    version = write_stage(df, path, partition_by)
    # Read back with the written schema, so partition columns keep their type (a group named
    # "007" stays text) and no file footers need to be inferred.
    stored = df.sparkSession.read.schema(df.schema).parquet(version)
    return stored.select(*df.columns)
