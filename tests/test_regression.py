"""Multiple regression against a direct least-squares fit."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import assert_same_as_sql

from loam.operators.regression import multiple_regression
from loam.plans import drivers


def standardised(cases):
    z = (cases - cases.mean(0)) / cases.std(0, ddof=1)
    coefficients = np.linalg.lstsq(z[:, :-1], z[:, -1], rcond=None)[0]
    left = z[:, -1] - z[:, :-1] @ coefficients
    return coefficients, 1 - left @ left / (z[:, -1] @ z[:, -1])


def test_regression_per_group(spark):
    r = np.random.default_rng(5)
    a = r.normal(1e6, 1, (60, 4))
    a[:, 3] = 2 * a[:, 0] - a[:, 1] + r.normal(0, 0.5, 60)
    dependent = r.normal(0, 1, (20, 4))
    dependent[:, 2] = dependent[:, 0] - 3 * dependent[:, 1]
    constant = r.normal(0, 1, (20, 4))
    constant[:, 1] = 0.1
    groups = {"a": a, None: a[:5], "dependent": dependent, "constant": constant, "few": a[:4]}
    rows = [(k, *map(float, x)) for k, cases in groups.items() for x in cases] + [("a", None, 1.0, 1.0, 1.0), ("none", 1.0, 1.0, 1.0, None)]
    df = spark.createDataFrame(rows, "k string, x double, y double, z double, out double").repartition(5)
    found = {(f.k, f.term): f for f in multiple_regression(df, ["k"], "out", ["x", "y", "z"]).collect()}
    assert {k for k, _ in found} == set(groups) and len(found) == 15
    for k, cases in groups.items():
        fits = [found[k, t] for t in ("x", "y", "z")]
        assert {f.n for f in fits} == {len(cases)}
        if k in ("a", None):
            coefficients, r2 = standardised(cases)
            assert [f.coefficient for f in fits] == pytest.approx(coefficients.tolist(), rel=1e-6, abs=1e-6)
            assert fits[0].r2 == pytest.approx(r2, rel=1e-6)
        else:
            assert all(f.coefficient is None and f.r2 is None for f in fits)


def test_drivers_of_respiration_use_the_last_day(spark):
    r = np.random.default_rng(6)
    last, soil = r.uniform(1, 9, (12, 2)), r.uniform(1, 9, (12, 4))
    curves = [(f"g{i % 2}", i, d, m) for i in range(12) for d, m in ((0.5, 99.0), (10 + last[i, 0], last[i, 1]))]
    curves = spark.createDataFrame([(g, u, float(d), float(m)) for g, u, d, m in curves], "incubation_group string, unique_ID long, Days double, min_c double")
    samples = spark.createDataFrame([(i, "a", *map(float, soil[i, :3])) for i in range(12)], "unique_ID long, horizon string, pH double, SOC double, MAT_C double")
    texture = spark.createDataFrame([(i, float(soil[i, 3])) for i in range(12)], "unique_ID long, silt_clay double")
    found = {f.term: f for f in drivers.respiration_drivers(curves, samples, texture).collect()}
    order = np.column_stack([last[:, 0], soil[:, 0], soil[:, 1], soil[:, 3], soil[:, 2], last[:, 1]])
    coefficients, r2 = standardised(order)
    assert [found[t].coefficient for t in drivers.DRIVERS] == pytest.approx(coefficients.tolist(), rel=1e-6)
    assert found["pH"].r2 == pytest.approx(r2) and found["pH"].n == 12


def test_texture_fits_match_sql(spark, odd):
    assert_same_as_sql(drivers.texture_fits_job(spark, odd), drivers.TEXTURE_FITS_SQL, odd, rel=1e-6)
