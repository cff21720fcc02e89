"""Concentrations reported in exports, and the comparison of hand-kept sheets with the analyser."""

from __future__ import annotations

from conftest import assert_same_as_sql, sheet

from loam.analyzer.results import reported_results
from loam.plans.reconcile import EXTRACT_RECONCILIATION_SQL, extract_reconciliation, extract_reconciliation_job
from loam.sources.analyzer_export import read_export_cells


def test_results_split_from_their_units(spark, tmp_path):
    # A made-up export: one cell holds analysis, value and unit; names hold quotes, tabs and line breaks.
    names = ["plain", 'a ""quoted"" name', " tab\tand\r\nline "]
    results = ["NPOC:0.9081mg/L", "TN:1.5E-4ug per L", " "]
    lines = ['="[Data]"\t', "\t".join(f'="{c}"' for c in ("Type", "Anal.", "Sample Name", "Inj. No.", "Result")) + "\t"]
    for name, result in zip(names, results):
        lines += [f'="Unknown"\t="{result.split(":")[0]}"\t="{name}"\t="{i}"\t="{result}"\t' for i in (1, 2)]
    (tmp_path / "run.txt").write_bytes("\r\n".join(lines).encode())
    got = sorted(reported_results(read_export_cells(spark, str(tmp_path))).collect(), key=lambda r: r.measurement_no)
    assert [(r.measurement_no, r.sample_name, r.result_conc, r.unit) for r in got] == [
        (1, "plain", 0.9081, "mg/L"), (2, 'a "quoted" name', 1.5e-4, "ug per L"), (3, " tab\tand\r\nline ", None, None)]


def test_reconciliation_tells_where_values_are(spark):
    samples = sheet(spark, "soil_samples", [dict(unique_ID=i) for i in (1, 2, 3)])
    instrument = spark.createDataFrame(
        [(1, "control", "NPOC", 4.0), (1, "control", "NPOC", 6.0), (2, "fumigated", "TN", 1.0), (2, "hh", "TN", 9.0), (1, "hh", "NPOC", None), (None, "control", "TN", 1.0)],
        "unique_ID long, kind string, analysis string, mean_conc double")
    extracts = sheet(spark, "toc_extracts", [dict(unique_ID=1, rep=1, NPOC=3.0), dict(unique_ID=1, rep=1, NPOC=3.0), dict(unique_ID=9, NPOC=1.0)])
    hh = sheet(spark, "hh_extraction", [dict(lab_id=1, unique_ID=3, npoc_ppm=2.5)])
    got = sorted(map(tuple, extract_reconciliation(instrument, extracts, hh, samples).collect()))
    assert got == [(1, "control", "NPOC", 5.0, 3.0, 2.0, "both"), (2, "fumigated", "TN", 1.0, None, None, "instrument"),
                   (3, "hh", "NPOC", None, 2.5, None, "sheet")]


def test_reconciliation_matches_sql(spark, odd):
    assert_same_as_sql(extract_reconciliation_job(spark, odd), EXTRACT_RECONCILIATION_SQL, odd)
