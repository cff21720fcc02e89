"""Stored tables survive reruns and failed writes; readers keep files apart and refuse what they can't place."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loam.incubation.workbooks import day_header
from loam.sources.analyzer_export import read_analyzer_exports
from loam.sources.sheets import SCHEMAS, read_sheet
from loam.sources.storage import read_stage, store


def test_a_rerun_leaves_earlier_results_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    first = store(spark.range(3), path)
    store(spark.range(5), path)
    assert first.count() == 3
    assert read_stage(spark, path).count() == 5


def test_a_failed_write_leaves_the_last_table(spark, tmp_path):
    path = str(tmp_path / "table")
    store(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        store(spark.range(2).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert read_stage(spark, path).count() == 3


def test_exports_of_one_name_stay_apart(spark, tmp_path):
    # Made-up instrument rows.
    for site, area in (("a", "1.5"), ("b", "2.5")):
        (tmp_path / site).mkdir()
        (tmp_path / site / "run.txt").write_text(f"[Data]\nSample Name\tInj. No.\tArea\nmade-up\t1\t{area}\n")
    got = read_analyzer_exports(spark, str(tmp_path)).select("run_file", "line_no", "area").collect()
    assert sorted(map(tuple, got)) == [("run.txt", 1, 1.5), ("run.txt", 1, 2.5)]


def test_a_missing_column_is_an_error(spark, tmp_path):
    sheet = spark.createDataFrame([], SCHEMAS["bulk_cn"]).withColumnRenamed("percent_C", "carbon")
    sheet.write.parquet(str(tmp_path / "bulk_cn.parquet"))
    with pytest.raises(ValueError, match="percent_C"):
        read_sheet(spark, str(tmp_path), "bulk_cn")


def test_a_reading_day_without_a_column_is_an_error(spark):
    headers = spark.createDataFrame([("jar_ID",), ("16.899999999999999",)], "h string")
    assert [r[0] for r in headers.select(day_header(F.col("h"))).collect()] == ["jar_ID", "day_16_9"]
    with pytest.raises(Exception, match="day 4"):
        spark.createDataFrame([("4",)], "h string").select(day_header(F.col("h"))).collect()
