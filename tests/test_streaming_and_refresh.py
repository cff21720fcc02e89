"""Streaming refresh with restarts and repeated delivery."""

from __future__ import annotations

import tempfile

from conftest import rows_match, sheet
from pyspark.sql import functions as F

from loam.analyzer.measurements import injection_mean
from loam.sources.buckets import current_files
from loam.sources.sheets import clean_sheet, read_raw
from loam.streaming.injections import MEASUREMENT_COLUMNS, injection_stream_result, start_injection_stream
from loam.streaming.respiration import respiration_stream_result, start_respiration_stream


def test_injection_stream_equals_batch_with_late_and_repeated_rows(spark, odd):
    root = tempfile.mkdtemp()
    raw = read_raw(spark, odd, "analyzer_injections")
    part = F.pmod(F.xxhash64("run_file", "line_no"), F.lit(2))
    for wave in (1, 0, 0):
        raw.filter(part == wave).write.mode("append").parquet(f"{root}/src")
        start_injection_stream(spark, f"{root}/src", f"{root}/out", f"{root}/ckpt").awaitTermination()
    got = [tuple(r) for r in injection_stream_result(spark, f"{root}/out").collect()]
    want = [tuple(r) for r in injection_mean(clean_sheet(raw, "analyzer_injections")).select(*MEASUREMENT_COLUMNS).collect()]
    assert rows_match(got, want) is None


def test_a_group_that_loses_its_only_jar_disappears(spark):
    root = tempfile.mkdtemp()
    jars = sheet(spark, "incubation_jars", [dict(incubation_group=g, jar_ID=1, unique_ID=7, soil_g=10.0, soil_c=0.5) for g in "ab"])
    files = []
    # The last delivery gives the jar of group a a second reading for the same day, so neither counts.
    for group, value in (("a", 1.0), ("b", 2.0), ("a", 3.0)):
        sheet(spark, "jar_readings", [dict(incubation_group=group, jar_ID=1, day_3=value)]).write.mode("append").parquet(f"{root}/src")
        start_respiration_stream(spark, f"{root}/src", jars, f"{root}/out", f"{root}/ckpt").awaitTermination()
        files.append(current_files(spark, f"{root}/out/result").folders)
    assert [r.incubation_group for r in respiration_stream_result(spark, f"{root}/out").collect()] == ["b"]
    assert len(files[1]) == 2 and len(files[2]) == 1 and set(files[2].values()) < set(files[1].values())


def test_later_rows_are_added_without_rewriting_earlier_ones(spark):
    root = tempfile.mkdtemp()
    received = []
    for line in (1, 2):
        row = dict(run_file="r.txt", line_no=line, inj_no=line, sample_name="7", sample_type="Unknown", excluded=0, conc=float(line))
        sheet(spark, "analyzer_injections", [row]).write.mode("append").parquet(f"{root}/src")
        start_injection_stream(spark, f"{root}/src", f"{root}/out", f"{root}/ckpt").awaitTermination()
        received.append(set(current_files(spark, f"{root}/out/received").folders.values()))
    assert len(received[0]) == 1 and received[0] < received[1]
    assert [tuple(r) for r in injection_stream_result(spark, f"{root}/out").collect()] == [("r.txt", 1, "7", 2, 2, 1.5)]
