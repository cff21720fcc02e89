"""Updates of stored tables in place: bucketed tables, and the sample table brought up to date."""

from __future__ import annotations

import tempfile

import pytest
from conftest import rows_match
from pyspark.sql import functions as F

from loam.plans.refresh import PAIR_KEYED, SAMPLE_KEYED, create_sample_table, update_sample_table
from loam.plans.sample_table import sample_table
from loam.sources import buckets
from loam.sources.sheets import SAMPLE_SHEETS, read_sheets

SCHEMA = "id long, value string"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def table(spark):
    path = tempfile.mkdtemp() + "/table"
    buckets.create_table(spark.createDataFrame([(i, f"v{i}") for i in range(40)], SCHEMA), path, "id")
    return path


def ids(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "id long")


def test_only_changed_buckets_are_rewritten(spark, table):
    before = buckets.current_files(spark, table)
    # Row 1 changes, 2 is delivered as it was, 3 goes, 100 is new.
    new = spark.createDataFrame([(1, "changed"), (2, "v2"), (100, None)], SCHEMA)
    written = buckets.replace_rows(table, ids(spark, 1, 2, 3, 100), new)
    want = {i: f"v{i}" for i in range(40)} | {1: "changed", 100: None}
    del want[3]
    assert rows_of(buckets.read_table(spark, table)) == sorted(want.items(), key=repr)
    after = buckets.current_files(spark, table)
    same = [b for b, folder in before.folders.items() if after.folders.get(b) == folder]
    assert written <= 3 and len(same) >= len(before.folders) - 3 and after.version == 2


def test_a_second_delivery_changes_nothing(spark, table):
    new = spark.createDataFrame([(5, "late")], SCHEMA)
    assert buckets.replace_rows(table, ids(spark, 5), new) == 1
    files = buckets.current_files(spark, table)
    assert buckets.replace_rows(table, ids(spark, 5), new) == 0
    assert buckets.current_files(spark, table) == files


def test_a_failed_update_leaves_the_table_readable(spark, table):
    before = rows_of(buckets.read_table(spark, table))
    broken = spark.createDataFrame([(5, "late")], SCHEMA).withColumn("value", F.when(F.col("id") == 5, F.raise_error("made to fail")))
    with pytest.raises(Exception, match="made to fail"):
        buckets.replace_rows(table, ids(spark, 5), broken)
    assert rows_of(buckets.read_table(spark, table)) == before


def test_two_updates_from_one_state_cannot_both_publish(spark, table):
    files = buckets.current_files(spark, table)
    buckets.publish(spark, table, files._replace(version=2))
    with pytest.raises(Exception, match="(?i)exist"):
        buckets.publish(spark, table, files._replace(version=2, folders={}))
    assert buckets.current_files(spark, table).folders == files.folders


def test_updated_sample_table_equals_a_full_build(spark, odd):
    sheets = read_sheets(spark, odd, SAMPLE_SHEETS)

    def wave(df, name):
        key = "unique_ID" if name in SAMPLE_KEYED else "pedon_ID"
        return F.coalesce(F.pmod(F.xxhash64(key, *[F.col("rep")] if "rep" in df.columns else []), F.lit(3)), F.lit(0))

    part = lambda n: {name: df.filter(wave(df, name) == n) for name, df in sheets.items() if name in SAMPLE_KEYED + PAIR_KEYED}
    so_far, path = part(0), tempfile.mkdtemp() + "/samples"
    create_sample_table(so_far, path)
    for n in (2, 1, 1):
        late = part(n)
        so_far = {name: df.unionByName(late[name]) for name, df in so_far.items()}
        written = update_sample_table(so_far, late, path)
    got = [tuple(r) for r in buckets.read_table(spark, path).collect()]
    assert rows_match(got, [tuple(r) for r in sample_table(sheets).collect()]) is None
    assert written == 0


def test_added_rows_are_merged_when_a_bucket_has_many_folders(spark, monkeypatch):
    monkeypatch.setattr(buckets, "MOST_FOLDERS", 2)
    path = f"{tempfile.mkdtemp()}/t"
    rows = spark.createDataFrame([(1, "a")], "k long, v string")
    buckets.make_table(spark, path, rows.schema, "k", 4)
    folders = []
    for _ in range(4):
        assert len(buckets.add_rows(path, rows)) == 1
        folders.append(len(buckets.current_files(spark, path).folders))
    assert folders == [1, 2, 1, 2]
    assert {tuple(r) for r in buckets.read_table(spark, path).collect()} == {(1, "a")}
