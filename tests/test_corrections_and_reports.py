"""The corrections log, biomass from the analyser's rows, rank correlations and the data dictionary, on rows worked out by hand."""

from __future__ import annotations

import math
import random
from itertools import combinations

import pytest
from conftest import assert_same_as_sql, sheet

from loam.analyzer.run_biomass import BIOMASS_FROM_RUNS_SQL, biomass_from_runs, biomass_from_runs_job
from loam.operators.ranks import rank_correlations
from loam.plans.correlations import PROPERTY_CORRELATIONS_SQL, property_correlations_job
from loam.plans.corrections import corrected_table_job, log_corrections
from loam.plans.dictionary import DATA_DICTIONARY_SQL, data_dictionary, data_dictionary_job
from loam.sources.storage import read_stage

ENTRY = "unique_ID long, column_name string, revision int, value double"


def test_latest_correction_wins_and_clashes_are_reported(spark, tmp_path):
    table = spark.createDataFrame([(1, "x", 5.0, None), (2, "y", 6.0, 1.0)], "unique_ID long, site string, pH double, SOC double")
    entries = [
        (1, "pH", 1, 5.5), (1, "pH", 2, 5.8), (1, "pH", 2, 5.8), (1, "pH", 3, None), (1, "SOC", None, 2.0),
        (2, "pH", 1, 6.1), (2, "pH", 1, 6.2), (2, "SOC", 1, math.nan), (2, "site", 1, 1.0), (9, "pH", 1, 7.0), (None, "pH", 1, 7.0),
    ]
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    random.Random(1).shuffle(entries)
    for half in (entries[::2], entries[1::2]):
        log_corrections(spark.createDataFrame(half, ENTRY), log)
    want = {
        (1, "pH", 2, 1, "applied", 5.0, 5.8), (1, "SOC", None, 1, "applied", None, 2.0), (2, "pH", 1, 2, "clash", 6.0, 6.0),
        (2, "site", 1, 1, "no column", None, None), (9, "pH", 1, 1, "no sample", None, None),
    }
    assert set(map(tuple, corrected_table_job(spark, table, log, "fixed", out).collect())) == want
    fixed = read_stage(spark, f"{out}/fixed")
    assert sorted(map(tuple, fixed.collect())) == [(1, "x", 5.8, 2.0), (2, "y", 6.0, 1.0)]
    again = corrected_table_job(spark, fixed, log, "fixed_again", out)
    assert again.filter("NOT old_value <=> new_value").count() == 0


def test_biomass_from_runs_by_hand(spark):
    conc = spark.createDataFrame(
        [(1, "control", "NPOC", 10.0), (1, "control", "NPOC", 20.0), (1, "control", "TN", 2.0), (1, "fumigated", "NPOC", 40.0), (1, "hh", "NPOC", 9.0),
         (2, "fumigated", "TN", 3.0), (3, "hh", "NPOC", 1.0), (4, "control", "TN", None), (None, "control", "TN", 1.0)],
        "unique_ID long, kind string, analysis string, mean_conc double")
    extracts = sheet(spark, "toc_extracts", [
        dict(unique_ID=1, rep=1, unfum_weight=5.0, fum_weight=4.0), dict(unique_ID=1, rep=1, unfum_weight=5.0, fum_weight=4.0),
        dict(unique_ID=2, unfum_weight=0.0), dict(unique_ID=8, unfum_weight=1.0)])
    moisture = spark.createDataFrame([(1, 0.5), (7, 0.1)], "unique_ID long, mean_GWC double")
    got = {r.unique_ID: tuple(r)[1:] for r in biomass_from_runs(conc, extracts, moisture).collect()}
    assert got.keys() == {1, 2} and got[2] == (None,) * 4
    assert got[1][:3] == pytest.approx((15 * 0.05 / 5 * 1.5, 2 * 0.05 / 5 * 1.5, (40 * 0.05 / 4 - 15 * 0.05 / 5) * 1.5)) and got[1][3] is None


def mean_ranks(values):
    return [sum(v < x for v in values) + (sum(v == x for v in values) + 1) / 2 for x in values]


@pytest.mark.parametrize("slice_rows", [7, 1_000_000])
def test_rank_correlations_match_plain_computation(spark, slice_rows):
    rnd = random.Random(5)
    some = lambda: rnd.choice([None, float("nan"), *map(float, range(6)), rnd.random()])
    rows = [(i, rnd.choice(["a", "b", None]), some(), some(), some(), 1.0) for i in range(120)] + [(200, "lone", 1.0, 2.0, None, None), (201, "empty", None, None, None, None)]
    columns = ["p", "q", "r", "constant"]
    df = spark.createDataFrame(rows, "id long, h string, p double, q double, r double, constant double")
    clean = df.selectExpr("id", "h", *[f"nanvl({c}, NULL) AS {c}" for c in columns])
    got = {(r.h, r.x, r.y): (r.n, r.rho) for r in rank_correlations(clean, "id", "h", columns, slice_rows=slice_rows).collect()}
    groups = {r[1] for r in rows}
    assert len(got) == 6 * len(groups)
    for h in groups:
        for i, j in combinations(range(4), 2):
            there = [(r[2 + i], r[2 + j]) for r in rows if r[1] == h and None not in (r[2 + i], r[2 + j]) and not math.isnan(r[2 + i] + r[2 + j])]
            x, y = (mean_ranks([round(v[k], 6) for v in there]) for k in (0, 1))
            n, rho = got[h, columns[i], columns[j]]
            assert n == len(there)
            if n < 2 or len(set(x)) == 1 or len(set(y)) == 1:
                assert rho is None
                continue
            mean = (n + 1) / 2
            product = lambda a, b: sum((s - mean) * (t - mean) for s, t in zip(a, b))
            assert rho == pytest.approx(product(x, y) / math.sqrt(product(x, x) * product(y, y)))


def test_dictionary_counts_values_that_mean_nothing_as_missing(spark):
    df = spark.createDataFrame([("NA", 1.5, 3), (" ", math.nan, None), ("here", -2.0, 4), (None, None, 5)], "seq string, x double, k int")
    about = {"seq": ("an id", None), "x": ("a length", "cm"), "k": ("a count", None)}
    assert list(map(tuple, data_dictionary(df, about).collect())) == [
        ("seq", "an id", None, 4, 1, None, None), ("x", "a length", "cm", 4, 2, -2.0, 1.5), ("k", "a count", None, 4, 3, None, None)]
    with pytest.raises(ValueError, match="k"):
        data_dictionary(df, {"seq": ("an id", None), "x": ("a length", "cm")})


@pytest.mark.parametrize("job, sql", [
    (biomass_from_runs_job, BIOMASS_FROM_RUNS_SQL), (property_correlations_job, PROPERTY_CORRELATIONS_SQL), (data_dictionary_job, DATA_DICTIONARY_SQL),
], ids=["biomass_from_runs", "property_correlations", "data_dictionary"])
def test_matches_sql(spark, odd, job, sql):
    assert_same_as_sql(job(spark, odd), sql, odd)
