"""A local SparkSession configured the way the jobs expect, for command-line runs and tests.

On a cluster, use the cluster's session instead; the jobs only read settings
from it (``spark.checkpoint.dir`` or ``loam.output.dir`` for outputs).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def local_session(
    cores: str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "loam",
    driver_memory: str = "8g",
) -> SparkSession:
    """Local session with adaptive execution on and the web UI off.

    ``checkpoint_dir`` defaults to a new temporary folder, which is only
    suitable on a single machine.
    """
    ckpt = checkpoint_dir or tempfile.mkdtemp(prefix="loam-")
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .config("spark.checkpoint.dir", ckpt)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(ckpt)
    return spark
