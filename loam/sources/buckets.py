"""Stored tables that can be brought up to date in place, a few files at a time.

Rows are spread over buckets by a hash of their key.  Each bucket's files lie in a folder that is never changed
once it is written, and a small list says which folders make up the table.  An update writes new folders for the buckets it touches,
then publishes a new list in one step, by renaming a finished file.  Until then, and if the update fails,
readers see the table as it was; afterwards, untouched buckets are still the same files.  If two updates start
from the same list, the second to publish stops with an error.  Earlier lists and folders stay until whoever runs the jobs removes them.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loam.sources.storage import cluster_for_write

BUCKET = "bucket"
#: Rows per bucket when a table is made; the number of buckets stays the same afterwards.
BUCKET_ROWS = 250_000
LEAST_BUCKETS = 8
#: Folders of added rows that a bucket gathers before they are merged.
MOST_FOLDERS = 16


class FileList(NamedTuple):
    """A published state of a table: its number, key, bucket count, schema, and the buckets' folders.

    A folder is listed under its bucket's number; one that ``add_rows`` wrote under that, a dot and the number of the list that brought it.
    """

    version: int
    key: str
    buckets: int
    schema: str
    folders: dict[str, str]


def _files(spark: SparkSession, path: str):
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    return hadoop, folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def current_files(spark: SparkSession, path: str) -> FileList:
    """The newest published list of the table at ``path``."""
    hadoop, _, fs = _files(spark, path)
    lists = fs.globStatus(hadoop.Path(f"{path}/files/v*.json"))
    if not lists:
        raise FileNotFoundError(f"No stored table at {path}")
    newest = max((s.getPath() for s in lists), key=lambda p: p.getName())
    stream = fs.open(newest)
    try:
        return FileList(**json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    finally:
        stream.close()


def bucket_number(name: str) -> int:
    return int(name.split(".")[0])


def publish(spark: SparkSession, path: str, files: FileList) -> None:
    """Make ``files`` the table's current list; an error if its number is taken."""
    hadoop, _, fs = _files(spark, path)
    draft = hadoop.Path(f"{path}/files/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(files._asdict()).encode()))
    stream.close()
    context = hadoop.FileContext.getFileContext(draft.toUri(), spark._jsc.hadoopConfiguration())
    # Unlike a plain rename, this one refuses to replace a list that someone else has published.
    keep = spark.sparkContext._gateway.new_array(getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    context.rename(context.makeQualified(draft), context.makeQualified(hadoop.Path(f"{path}/files/v{files.version:012d}.json")), keep)


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> dict[str, str]:
    """Write ``df`` to new folders, one per bucket that has rows."""
    folder = f"{path}/data/{uuid.uuid4().hex}"
    rows = df.withColumn(BUCKET, bucket_of(key, buckets))
    cluster_for_write(rows, [BUCKET]).write.partitionBy(BUCKET).parquet(folder)
    hadoop, _, fs = _files(df.sparkSession, path)
    written = [s.getPath().getName() for s in fs.globStatus(hadoop.Path(f"{folder}/{BUCKET}=*")) or []]
    return {name.split("=")[1]: f"{folder}/{name}" for name in written}


def make_table(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int) -> None:
    """An empty table at ``path``, unless there is one already."""
    hadoop, _, fs = _files(spark, path)
    if not fs.globStatus(hadoop.Path(f"{path}/files/v*.json")):
        publish(spark, path, FileList(0, key, buckets, schema.json(), {}))


def create_table(df: DataFrame, path: str, key: str) -> DataFrame:
    """Store ``df`` as a new table at ``path`` and return the stored rows."""
    buckets = max(LEAST_BUCKETS, df.count() // BUCKET_ROWS + 1)
    publish(df.sparkSession, path, FileList(1, key, buckets, df.schema.json(), write_buckets(df, path, key, buckets)))
    return read_table(df.sparkSession, path)


def read_files(spark: SparkSession, files: FileList, only: set[int] | None = None) -> DataFrame:
    schema = StructType.fromJson(json.loads(files.schema))
    folders = [f for b, f in files.folders.items() if only is None or bucket_number(b) in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The table as it was last published."""
    return read_files(spark, current_files(spark, path))


def read_keys(path: str, keys: DataFrame) -> DataFrame:
    """The table's rows for ``keys`` (its key column, one row each); only their buckets are read."""
    files = current_files(keys.sparkSession, path)
    reached = {r[0] for r in keys.select(bucket_of(files.key, files.buckets)).distinct().collect()}
    return read_files(keys.sparkSession, files, reached).join(keys, files.key, "left_semi")


def replace_rows(path: str, keys: DataFrame, rows: DataFrame) -> int:
    """Replace what the table at ``path`` holds for ``keys`` by ``rows``; return how many buckets were rewritten.

    ``keys`` has the table's key column, one row each, ``rows`` the table's columns and only such keys; a key without rows is removed.
    Both are read several times, so they should be stored.  Only buckets where a key's rows differ are written; without a difference nothing is.
    """
    spark = rows.sparkSession
    files = current_files(spark, path)
    key, bucket = files.key, bucket_of(files.key, files.buckets)
    columns = [f["name"] for f in json.loads(files.schema)["fields"]]
    # A key's rows are compared by their number and the sum of their hashes.
    told = F.struct(F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), F.sum(F.xxhash64(F.lit(1), *columns).cast("decimal(38,0)")))
    before = read_keys(path, keys).groupBy(key).agg(told.alias("before"))
    after = rows.groupBy(key).agg(told.alias("after"))
    differ = before.join(after, key, "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))
    # At most one number per bucket comes back.
    changed = {r[0] for r in differ.select(bucket).distinct().collect()}
    if not changed:
        return 0
    kept = read_files(spark, files, changed).join(keys, key, "left_anti")
    merged = kept.unionByName(rows.select(*columns).where(bucket.isin(sorted(changed))))
    folders = {b: f for b, f in files.folders.items() if bucket_number(b) not in changed}
    folders |= write_buckets(merged, path, key, files.buckets)
    publish(spark, path, files._replace(version=files.version + 1, folders=folders))
    return len(changed)


def add_rows(path: str, rows: DataFrame) -> set[int]:
    """Add ``rows`` to the table at ``path`` without reading or rewriting what it holds; return the buckets that they fell into.

    A bucket that has gathered many folders this way is merged into one, where repeated rows are kept once.
    """
    spark = rows.sparkSession
    files = current_files(spark, path)
    version = files.version + 1
    written = write_buckets(rows, path, files.key, files.buckets)
    folders = files.folders | {f"{b}.{version}": f for b, f in written.items()}
    counts = Counter(map(bucket_number, folders))
    full = {int(b) for b in written if counts[int(b)] > MOST_FOLDERS}
    if full:
        merged = read_files(spark, files._replace(folders=folders), full).distinct()
        folders = {b: f for b, f in folders.items() if bucket_number(b) not in full} | write_buckets(merged, path, files.key, files.buckets)
    publish(spark, path, files._replace(version=version, folders=folders))
    return {int(b) for b in written}


def replace_buckets(path: str, buckets: set[int], rows: DataFrame) -> None:
    """Replace all that the table at ``path`` holds in ``buckets`` by ``rows``, whose keys all belong there."""
    spark = rows.sparkSession
    files = current_files(spark, path)
    folders = {b: f for b, f in files.folders.items() if bucket_number(b) not in buckets}
    columns = [f["name"] for f in json.loads(files.schema)["fields"]]
    written = write_buckets(rows.select(*columns), path, files.key, files.buckets)
    if not {int(b) for b in written} <= buckets:
        raise ValueError(f"Rows for {path} have keys outside the buckets that they replace")
    publish(spark, path, files._replace(version=files.version + 1, folders=folders | written))
