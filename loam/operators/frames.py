"""Table-shaping operators: column selection, filters, replicate summaries, reshaping.

Each takes a DataFrame and returns a DataFrame without running anything, so
they chain with ``df.transform`` and Catalyst sees one plan.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loam.functions.clean import clamp_negative_col, strict_avg

# ---------------------------------------------------------------- projections


def keep_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def move_first(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in set(cols)]
    return df.select(*cols, *rest)


def derive(df: DataFrame, exprs: Sequence[tuple[str, Column | Callable[[DataFrame], Column]]]) -> DataFrame:
    """Add computed columns in order; later ones see (and may overwrite) earlier ones."""
    for name, e in exprs:
        df = df.withColumn(name, e(df) if callable(e) else e)
    return df


def clamp_negative(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Negative values to 0 in ``cols`` or in every numeric column; NULL stays NULL."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.withColumns({c: clamp_negative_col(c).cast(df.schema[c].dataType) for c in cols})


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.fillna(dict(values))


def drop_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how="any", subset=list(cols) if cols else None)


def constrain_levels(df: DataFrame, col: str, levels: Sequence[str]) -> DataFrame:
    """Categorical load: a value (trimmed) outside ``levels`` becomes NULL; the row stays."""
    t = F.trim(F.col(col))
    return df.withColumn(col, F.when(t.isin(list(levels)), t))


def stack_groups(groups: Mapping[str, DataFrame], tag: str = "incubation_group") -> DataFrame:
    """Stack per-group tables (for example one per incubation group) into one, tagged by group name.

    Columns missing from some tables are NULL there; jar ids that repeat across
    groups stay distinct through the tag.
    """
    parts = [df.withColumn(tag, F.lit(name)) for name, df in groups.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return move_first(out, [tag])


# ---------------------------------------------------------------- filters


def exclude_sample(df: DataFrame, location: str = "Stagebarn", horizon: str = "c") -> DataFrame:
    """Drop one site-horizon combination; rows whose test is NULL drop too (SQL semantics)."""
    return df.filter((F.col("location") != F.lit(location)) | (F.col("horizon") != F.lit(horizon)))


def keep_horizons(df: DataFrame, horizons: Sequence[str] = ("a", "c")) -> DataFrame:
    return df.filter(F.col("horizon").isin(list(horizons)))


def exclude_ids(df: DataFrame, col: str, ids: Sequence[int]) -> DataFrame:
    """Drop listed ids; NULL ids drop as well."""
    return df.filter(~F.col(col).isin(list(ids)))


def below_threshold(df: DataFrame, col: str, limit: float) -> DataFrame:
    return df.filter(F.col(col) < F.lit(limit))


def keep_identified(df: DataFrame, col: str = "seq_id") -> DataFrame:
    """Keep rows with an identifier: not NULL and not the literal text ``NA``."""
    c = F.trim(F.col(col))
    return df.filter(c.isNotNull() & (c != F.lit("NA")))


# ---------------------------------------------------------------- replicate summaries


def replicate_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """Grouped mean skipping NULLs, column by column (partial + final aggregate)."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"{prefix}{c}") for c in cols])


def strict_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str], prefix: str = "mean_") -> DataFrame:
    """Grouped mean that is NULL if any value of the group is NULL."""
    return df.groupBy(*keys).agg(*[strict_avg(c).alias(f"{prefix}{c}") for c in cols])


def replicate_spread(
    df: DataFrame, keys: Sequence[str], cols: Sequence[str], n: int | None = 3, skip_nulls: bool = True
) -> DataFrame:
    """Sample sd and standard error per group; se divides by ``sqrt(n)``, or the real count if ``n`` is None."""
    aggs = []
    for c in cols:
        sd = F.stddev_samp(c) if skip_nulls else F.when(F.count(c) == F.count(F.lit(1)), F.stddev_samp(c))
        cnt = F.lit(float(n)) if n is not None else F.count(c).cast("double")
        aggs += [sd.alias(f"sd_{c}"), (sd / F.sqrt(cnt)).alias(f"se_{c}")]
    return df.groupBy(*keys).agg(*aggs)


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """The whole row with the smallest ``order`` per key (deterministic, mergeable aggregate)."""
    rest = [c for c in df.columns if c not in set(keys)]
    packed = F.min(F.struct(F.col(order).alias("__o"), *[F.col(c) for c in rest])).alias("__first")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"__first.{c}").alias(c) for c in rest]).select(*df.columns)


def pivot_wider(
    df: DataFrame, ids: Sequence[str], names_from: str, values: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    """Long to wide: one column ``<value>_<level>`` per value column and level (mean of matches)."""
    aggs = [
        F.avg(F.when(F.col(names_from) == F.lit(lv), F.col(v))).alias(f"{v}_{lv.replace(' ', '_')}")
        for lv in levels
        for v in values
    ]
    return df.groupBy(*ids).agg(*aggs)


def pivot_longer(
    df: DataFrame, ids: Sequence[str], cols: Sequence[str], names_to: str = "name", values_to: str = "value"
) -> DataFrame:
    """Wide to long, keeping NULL cells."""
    return df.unpivot(list(ids), list(cols), names_to, values_to)


# ---------------------------------------------------------------- windows and scalars


def running_total(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], prefix: str = "cumu_") -> DataFrame:
    """Cumulative sum per key in ``order``, NULLs counting as 0.

    Use only where each key holds a bounded number of rows (for example the
    readings of one jar); unbounded groups need a blocked prefix sum instead.
    """
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({f"{prefix}{c}": F.sum(F.coalesce(F.col(c), F.lit(0.0))).over(w) for c in cols})


def to_number(df: DataFrame, cols: Sequence[str], to: str = "double") -> DataFrame:
    """Text to number; text that is not a number becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(to) for c in cols})


def relabel(df: DataFrame, col: str, mapping: Mapping[str, str], to: str | None = None) -> DataFrame:
    """Replace codes by labels (``a`` to ``A horizon``); unknown codes give NULL."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(to or col, F.try_element_at(m, F.col(col)))
