"""Generic operators: joins, reshaping, running aggregates, quantiles and fits, against plain computations."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest
from conftest import sheet
from pyspark.sql import Window
from pyspark.sql import functions as F

from loam.analyzer.measurements import measurement_rows
from loam.functions.distributions import t_quantile
from loam.operators.frames import constrain_levels, first_per_key, stack_groups, pivot_longer, pivot_wider, replicate_spread, strict_mean
from loam.operators.joins import apply_patch, backfill, join_small, natural_left_join
from loam.operators.prefix import PIECES, blocked_running
from loam.operators.stats import box_stats, exact_quantiles, fit_band, linear_fit, scatter_data


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v if v is not None else 0) for v in r))


def type7(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def test_join_small_with_and_without_broadcast(spark):
    big = spark.createDataFrame([(k % 3 if k % 7 else None, k) for k in range(200)], "g int, v int")
    small = spark.createDataFrame([(0, "zero"), (1, "one"), (2, "two")], "g int, name string")
    plain = rows(big.join(small, "g", "left"))
    assert rows(join_small(big, small, "g", "left")) == plain
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows(join_small(big, small, "g", "left")) == plain
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_backfill_keeps_left_and_adds_no_keys(spark):
    left = spark.createDataFrame([(1, 0.1), (2, None), (3, None)], "k int, x double")
    right = spark.createDataFrame([(2, 0.5), (3, None), (4, 9.0)], "k int, x double")
    assert rows(backfill(left, right, "k", ["x"])) == [(1, 0.1), (2, 0.5), (3, None)]


def test_natural_join_and_patch(spark):
    a = spark.createDataFrame([(1, "a", 1.0), (2, "b", None)], "id int, h string, v double")
    b = spark.createDataFrame([(1, "a", 5)], "id int, h string, w int")
    assert rows(natural_left_join(a, b)) == [(1, "a", 1.0, 5), (2, "b", None, None)]
    patch = spark.createDataFrame([(2, 7.0), (3, 1.0)], "id int, v double")
    assert rows(apply_patch(a, patch, "id")) == [(1, "a", 1.0), (2, "b", 7.0)]


def test_pivot_round_trip_and_first_per_key(spark):
    long = spark.createDataFrame([(1, "x", 1.0), (1, "y", 2.0), (2, "x", None)], "id int, k string, v double")
    wide = pivot_wider(long, ["id"], "k", ["v"], ["x", "y"])
    back = pivot_longer(wide, ["id"], ["v_x", "v_y"], "k", "v").filter(F.col("v").isNotNull())
    assert rows(back) == [(1, "v_x", 1.0), (1, "v_y", 2.0)]
    f = first_per_key(spark.createDataFrame([(1, 3, "c"), (1, 2, "b"), (2, 5, "e")], "k int, o int, s string"), ["k"], "o")
    assert rows(f) == [(1, 2, "b"), (2, 5, "e")]


def test_strict_mean_and_spread(spark):
    df = spark.createDataFrame([(1, 1.0), (1, None), (2, 2.0), (2, 4.0)], "k int, x double")
    assert rows(strict_mean(df, ["k"], ["x"])) == [(1, None), (2, 3.0)]
    s = {r.k: r for r in replicate_spread(df, ["k"], ["x"], n=None).collect()}
    assert s[1].sd_x is None and math.isclose(s[2].se_x, math.sqrt(2.0) / math.sqrt(2.0))


@pytest.mark.parametrize("inclusive", [True, False])
def test_blocked_running_equals_one_window(spark, inclusive):
    rnd = random.Random(7)
    data = [(f"f{rnd.randint(0, 3)}", rnd.randint(0, 60), rnd.choice([0, 1, None]), rnd.choice([None, 1.5, 2.5, 9.0]))
            for _ in range(400)]
    df = spark.createDataFrame(data, "f string, line int, s int, t double")
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy("f").orderBy("line").rangeBetween(Window.unboundedPreceding, end)
    want = df.withColumn("a", F.coalesce(F.sum("s").over(w), F.lit(0))).withColumn("b", F.max("t").over(w))
    got = blocked_running(df, "f", "line", "s", "sum", "a", inclusive=inclusive, block=8)
    got = blocked_running(got, "f", "line", "t", "max", "b", inclusive=inclusive, block=8)
    assert rows(got.select(*want.columns)) == rows(want)


def test_exact_quantiles_match_type7_with_ties_and_null_groups(spark):
    rnd = random.Random(3)
    data = [(rnd.choice(["a", "b", None]), float(rnd.choice(range(20)))) for _ in range(500)]
    data += [("c", 5.0)] * 30 + [("d", 1.0)]
    df = spark.createDataFrame(data, "g string, x double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], slice_rows=4).collect()}
    groups: dict = {}
    for g, x in data:
        groups.setdefault(g, []).append(x)
    for g, vals in groups.items():
        assert got[g].n == len(vals)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            assert math.isclose(getattr(got[g], name), type7(vals, p), abs_tol=1e-12)


def test_box_stats_vector(spark):
    df = spark.createDataFrame([("h", v) for v in (1.0, 2.0, 4.0, 8.0)], "h string, x double")
    r = box_stats(df, ["h"], "x").collect()[0]
    assert (r.q1, r.median, r.q3, r.lower_whisker, r.upper_whisker, r.n_outliers) == (1.75, 3.0, 5.0, 1.0, 8.0, 0)


def test_linear_fit_vector_and_degenerate_groups(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 2.0, 4.5), ("a", 3.0, 5.0), ("a", 4.0, None),
                                ("b", 1.0, 1.0), ("b", 1.0, 2.0), ("c", 2.0, 3.0)], "g string, x double, y double")
    r = {x.g: x for x in linear_fit(df, ["g"], "x", "y").collect()}
    assert r["a"].n == 3 and math.isclose(r["a"].slope, 1.5) and math.isclose(r["a"].intercept, 0.8333333333333333)
    assert math.isclose(r["a"].r2, 0.8709677419354839)
    assert r["b"].slope is None and r["c"].slope is None and r["c"].r2 is None


@pytest.mark.parametrize("df,want", [(1, 12.706204736174707), (2, 4.302652729749464), (10, 2.2281388519862744),
                                     (30, 2.0422724563012373), (1000, 1.9623390808264078)])
def test_t_quantile(df, want):
    assert math.isclose(t_quantile(0.975, df), want, rel_tol=1e-10)


def test_fit_band_against_numpy(spark):
    rnd = random.Random(5)
    pts = [(rnd.uniform(0, 10), None) for _ in range(12)]
    pts = [(x, 2.0 + 0.5 * x + rnd.gauss(0, 1)) for x, _ in pts]
    df = spark.createDataFrame([("g", x, y) for x, y in pts], "g string, x double, y double")
    got = sorted(fit_band(df, ["g"], "x", "y", points=5).collect(), key=lambda r: r.point)
    x = np.array([p[0] for p in pts])
    y = np.array([p[1] for p in pts])
    n = len(x)
    sxx = ((x - x.mean()) ** 2).sum()
    slope = ((x - x.mean()) * (y - y.mean())).sum() / sxx
    icpt = y.mean() - slope * x.mean()
    s = math.sqrt(((y - icpt - slope * x) ** 2).sum() / (n - 2))
    t = t_quantile(0.975, n - 2)
    for i, r in enumerate(got):
        gx = x.min() + i * (x.max() - x.min()) / 4
        se = s * math.sqrt(1 / n + (gx - x.mean()) ** 2 / sxx)
        assert math.isclose(r.x, gx) and math.isclose(r.fit, icpt + slope * gx, rel_tol=1e-9)
        assert math.isclose(r.se_fit, se, rel_tol=1e-9) and math.isclose(r.upper, icpt + slope * gx + t * se, rel_tol=1e-9)


def test_scatter_ranges_on_every_row(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 3.0, None), (3, 2.0, 4.0)], "id int, a double, b double")
    got = rows(scatter_data(df, "a", "b", ["id"]))
    assert got == [(1, 1.0, 5.0, 1.0, 2.0, 4.0, 5.0), (3, 2.0, 4.0, 1.0, 2.0, 4.0, 5.0)]


def test_constrain_levels_and_stack_groups(spark):
    df = spark.createDataFrame([(" a",), ("B",), (None,)], "h string")
    assert [r.h for r in constrain_levels(df, "h", ["a", "b"]).collect()] == ["a", None, None]
    g1 = spark.createDataFrame([(1, 2.0)], "jar_ID long, day_3 double")
    g2 = spark.createDataFrame([(1, 5.0)], "jar_ID long, day_5 double")
    got = sorted(tuple(r) for r in stack_groups({"g1": g1, "g2": g2}).collect())
    assert got == [("g1", 1, 2.0, None), ("g2", 1, None, 5.0)]


def test_scatter_ranges_per_facet(spark):
    df = spark.createDataFrame([(1, "a", 1.0, 5.0), (2, "a", 3.0, 1.0), (3, "b", 2.0, 4.0)],
                               "id int, f string, a double, b double")
    got = rows(scatter_data(df, "a", "b", ["id"], facet=["f"]))
    assert got == [(1, 1.0, 5.0, 1.0, 3.0, 1.0, 5.0), (2, 3.0, 1.0, 1.0, 3.0, 1.0, 5.0), (3, 2.0, 4.0, 2.0, 2.0, 4.0, 4.0)]


def test_measurement_rows_are_dealt_by_file_and_lines_into_many_pieces(spark):
    rows = measurement_rows(sheet(spark, "analyzer_injections", [dict(run_file="r", line_no=1, inj_no=1)] * 2))
    dealt = re.findall(r"Exchange hashpartitioning\((.*)\), ", rows._jdf.queryExecution().executedPlan().toString())
    assert any(x.endswith(f" {PIECES}") for x in dealt)
    assert not any("sample_id" in x for x in dealt)
    assert rows.count() == 1
