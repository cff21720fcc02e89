"""Statistics behind the exploratory plots: box plots, least-squares lines, confidence bands,
scatter panels and sketched quantiles.

Exact quartiles
---------------
Spark's exact ``percentile`` keeps every distinct value of a group in one
task's memory, which fails when one group holds a large share of the rows.
``exact_quantiles`` instead counts the distinct values of each group, finds
each one's ranks with running sums over slices of bounded size
(``operators.ranks``), and picks the values at the ranks that type-7
interpolation needs by an ordinary aggregate.  The counts are written once, so
the source is read once.

Groups are carried as one struct column, so a NULL group key is a group of
its own and still matches in joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loam.functions.clean import safe_div
from loam.functions.distributions import t_quantile_975
from loam.operators.joins import join_small
from loam.operators.ranks import SLICE_ROWS, running_sums, written

# Accuracy of sketched quantiles reported as such: rank error at most n / accuracy.
APPROX_ACCURACY = 10_000
# Whisker reach in interquartile ranges (the usual box-plot convention).
WHISKER_COEF = 1.5

G = "__group"


def _with_group(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn(G, F.struct(*[F.col(k) for k in keys]))


def _ungroup(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(f"{G}.{k}").alias(k) for k in keys], *[c for c in df.columns if c != G])


def _ranked_values(df: DataFrame, keys: Sequence[str], col: str, slice_rows: int) -> DataFrame:
    """Distinct non-NULL values per group with their count ``c``, how many are smaller (``c_before``) and how many there are (``c_total``)."""
    v = _with_group(df.select(*keys, F.col(col).alias("__x")).filter(F.col("__x").isNotNull()), keys)
    return running_sums(v.groupBy(G, "__x").agg(F.count(F.lit(1)).alias("c")), G, "__x", ["c"], slice_rows)


def _quantiles(ranked: DataFrame, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Type-7 quantiles per group of ``_ranked_values``."""
    n = F.col("c_total")

    def covers(rank: Column) -> Column:
        return (F.col("c_before") < rank) & (rank <= F.col("c_before") + F.col("c"))

    picks, finals = [], []
    for p, name in zip(probs, names):
        h = F.lit(1.0) + (n - F.lit(1)).cast("double") * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        picks += [
            F.max(F.when(covers(lo), F.col("__x"))).alias(f"__lo_{name}"),
            F.max(F.when(covers(hi), F.col("__x"))).alias(f"__hi_{name}"),
            F.first(h - lo).alias(f"__f_{name}"),
        ]
        finals.append(
            (F.col(f"__lo_{name}") + F.col(f"__f_{name}") * (F.col(f"__hi_{name}") - F.col(f"__lo_{name}"))).alias(name)
        )
    return ranked.groupBy(G).agg(F.first(n).alias("n"), *picks).select(G, "n", *finals)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float], names: Sequence[str], slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Type-7 quantiles (linear interpolation between order statistics at ``1 + (n-1)p``) per group.

    Returns ``keys``, ``n`` and one column per name in ``names``.  NULL values
    are ignored; groups without values are absent.
    """
    return _ungroup(_quantiles(_ranked_values(df, keys, col, slice_rows), probs, names), keys)


def box_stats(df: DataFrame, keys: Sequence[str], col: str, coef: float = WHISKER_COEF) -> DataFrame:
    """Box-plot numbers per group: n, quartiles (type 7), whiskers and outlier count.

    Whiskers are the most extreme values within ``coef`` interquartile ranges
    of the box; values beyond them are outliers.
    """
    ranked = _ranked_values(df, keys, col, SLICE_ROWS)
    reach = F.lit(coef) * (F.col("q3") - F.col("q1"))
    fences = _quantiles(ranked, [0.25, 0.5, 0.75], ["q1", "median", "q3"]).select(
        "*", (F.col("q1") - reach).alias("__lf"), (F.col("q3") + reach).alias("__uf"))
    x = F.col("__x")
    agg = join_small(ranked.select(G, "__x", "c"), fences, G, "inner").groupBy(G).agg(
        F.first("n").alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(x >= F.col("__lf"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("__uf"), x)).alias("upper_whisker"),
        F.sum(F.when((x < F.col("__lf")) | (x > F.col("__uf")), F.col("c")).otherwise(F.lit(0))).alias("n_outliers"),
    )
    return _ungroup(agg, keys)


def box_outliers(df: DataFrame, keys: Sequence[str], col: str, coef: float = WHISKER_COEF) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``col`` lies outside its group's whiskers."""
    df = written(df)
    stats = _with_group(box_stats(df, keys, col, coef), keys).select(G, "lower_whisker", "upper_whisker")
    rows = join_small(_with_group(df.filter(F.col(col).isNotNull()), keys), stats, G, "inner")
    out = rows.filter((F.col(col) < F.col("lower_whisker")) | (F.col(col) > F.col("upper_whisker")))
    return out.select(*df.columns)


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float], names: Sequence[str],
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Sketched quantiles per group (mergeable, constant memory per group), with the exact count ``n``."""
    v = df.filter(F.col(col).isNotNull())
    agg = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(col, list(probs), accuracy).alias("__q")
    )
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])


def _fit_aggregates(x: Column, y: Column) -> list[Column]:
    return [
        F.regr_count(y, x).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("avgx"),
        F.regr_avgy(y, x).alias("avgy"),
    ]


def linear_fit(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Ordinary least-squares line of ``y`` on ``x`` per group over complete pairs.

    ``slope`` and ``intercept`` are NULL when fewer than two pairs or a
    constant ``x``; ``r2 = Sxy^2 / (Sxx Syy)`` is NULL also for a constant ``y``.
    """
    agg = df.groupBy(*keys).agg(*_fit_aggregates(F.col(x), F.col(y)))
    ok = (F.col("n") >= 2) & (F.col("sxx") != 0)
    slope = F.when(ok, safe_div(F.col("sxy"), F.col("sxx")))
    return agg.select(
        *keys, "n",
        slope.alias("slope"),
        (F.col("avgy") - slope * F.col("avgx")).alias("intercept"),
        F.when(ok, safe_div(F.col("sxy") * F.col("sxy"), F.col("sxx") * F.col("syy"))).alias("r2"),
    )


def fit_band(df: DataFrame, keys: Sequence[str], x: str, y: str, points: int = 80) -> DataFrame:
    """Fitted line and 95 % confidence band on an even grid of ``points`` over each group's x range.

    Groups with fewer than three pairs or a constant ``x`` give no rows.
    """
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.groupBy(*keys).agg(
        *_fit_aggregates(F.col(x), F.col(y)), F.min(x).alias("xmin"), F.max(x).alias("xmax")
    )
    g = agg.filter((F.col("n") >= 3) & (F.col("sxx") != 0))
    g = g.withColumns({
        "slope": F.col("sxy") / F.col("sxx"),
        "t": t_quantile_975(F.col("n") - F.lit(2)),
    })
    g = g.withColumns({
        "intercept": F.col("avgy") - F.col("slope") * F.col("avgx"),
        "s": F.sqrt(F.greatest((F.col("syy") - F.col("slope") * F.col("sxy")) / (F.col("n") - F.lit(2)), F.lit(0.0))),
    })
    grid = g.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(points))))
    xv = F.col("xmin") + (F.col("point") - F.lit(1)).cast("double") * (F.col("xmax") - F.col("xmin")) / F.lit(float(points - 1))
    grid = grid.withColumn("x", xv).withColumn("fit", F.col("intercept") + F.col("slope") * F.col("x"))
    grid = grid.withColumn(
        "se_fit",
        F.col("s") * F.sqrt(F.lit(1.0) / F.col("n") + (F.col("x") - F.col("avgx")) ** 2 / F.col("sxx")),
    )
    return grid.select(
        *keys, F.col("point").cast("int").alias("point"), "x", "fit", "se_fit",
        (F.col("fit") - F.col("t") * F.col("se_fit")).alias("lower"),
        (F.col("fit") + F.col("t") * F.col("se_fit")).alias("upper"),
    )


def scatter_data(df: DataFrame, x: str, y: str, carry: Sequence[str], facet: Sequence[str] = ()) -> DataFrame:
    """Complete (x, y) points with carried columns and each panel's axis ranges on every row.

    Without ``facet`` all points share one panel: its four extremes come from one
    partial aggregate and are attached as constants (no join).  With ``facet``
    the per-panel ranges are joined back on the panel key.
    """
    pts = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *carry, *[f for f in facet if f not in carry], F.col(x).alias("x"), F.col(y).alias("y")
    )
    extremes = [F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.min("y").alias("y_min"), F.max("y").alias("y_max")]
    if not facet:
        r = pts.agg(*extremes).first()
        out = pts.withColumns({k: F.lit(r[k]).cast("double") for k in ("x_min", "x_max", "y_min", "y_max")})
        return out.select(*carry, "x", "y", "x_min", "x_max", "y_min", "y_max")
    pts = pts.withColumn("__panel", F.struct(*[F.col(f) for f in facet]))
    ranges = pts.groupBy("__panel").agg(*extremes)
    out = join_small(pts, ranges, "__panel", "inner")
    return out.select(*carry, "x", "y", "x_min", "x_max", "y_min", "y_max")
