"""Joins used by the jobs.

Lab sheets are joined on sample keys (``unique_ID`` or ``(pedon_ID, horizon)``).
Large-to-large joins are plain equi-joins and left to Catalyst and adaptive
execution (sort-merge, with skew splitting).  Joins to a *lookup* table (one
row per incubation group, per panel, per box-plot group) use ``join_small``:
the lookup side is written once to the shared folder, and Spark chooses the
join by its size in bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.sources.storage import shared_dir


def _keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join ``big`` to a lookup table ``small`` that is computed once.

    ``small`` is written to the shared folder, so Spark knows its size in bytes: it is broadcast
    within ``spark.sql.autoBroadcastJoinThreshold``, and joined by a shuffle with skewed keys split beyond it.
    """
    spark = small.sparkSession
    path = f"{shared_dir(spark)}/lookups/{uuid.uuid4().hex}"
    small.write.parquet(path)
    return big.join(spark.read.schema(small.schema).parquet(path), _keys(on), how)


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left join on one or several keys; repeated right keys multiply left rows.

    With ``null_safe`` a NULL key matches a NULL key (``<=>``), which fans out
    on every NULL, so it is off by default.
    """
    keys = _keys(on)
    if not null_safe:
        return left.join(right, keys, "left")
    r = right.select(*[right[c].alias(f"__r_{c}") if c in keys else right[c] for c in right.columns])
    cond = None
    for k in keys:
        e = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, "left").drop(*[f"__r_{k}" for k in keys])


def natural_left_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on every column name the two tables share."""
    keys = [c for c in left.columns if c in set(right.columns)]
    if not keys:
        raise ValueError("natural_left_join: the tables share no column")
    return left.join(right, keys, "left")


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    return left.join(right, _keys(on), "inner")


def join_prefer_left(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left") -> DataFrame:
    """Join that keeps the left column on a name clash, even where it is NULL."""
    keys = _keys(on)
    clash = [c for c in right.columns if c in set(left.columns) and c not in keys]
    return left.join(right.drop(*clash), keys, how)


def backfill(left: DataFrame, right: DataFrame, on: str | Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Fill NULLs in ``cols`` of ``left`` from ``right`` matched on ``on``; left wins.

    ``right`` must hold at most one row per key; it adds no rows and no keys.
    """
    keys = _keys(on)
    r = right.select(*keys, *[F.col(c).alias(f"__fill_{c}") for c in cols])
    out = left.join(r, keys, "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"__fill_{c}")) for c in cols})
    return out.drop(*[f"__fill_{c}" for c in cols]).select(*left.columns)


def attach_sample_id(df: DataFrame, samples: DataFrame, on: Sequence[str] = ("pedon_ID", "horizon")) -> DataFrame:
    """Look up ``unique_ID`` from ``(pedon_ID, horizon)``; every matching sample gives a row."""
    keys = list(on)
    return df.join(samples.select(*keys, "unique_ID"), keys, "left")


def join_assays(spine: DataFrame, assays: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Left-join several assay tables onto a spine, each on its own keys, in order."""
    out = spine
    for table, keys in assays:
        out = out.join(table, list(keys), "left")
    return out


def apply_patch(df: DataFrame, patch: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Merge corrections: a non-NULL patch cell replaces the base cell; rows are not added.

    ``patch`` holds the key columns and any subset of the other columns; a key
    appearing several times in ``patch`` is reduced to its largest non-NULL
    value per column, so corrections should carry one row per key.
    """
    keys = _keys(on)
    cols = [c for c in patch.columns if c not in keys and c in set(df.columns)]
    p = patch.groupBy(*keys).agg(*[F.max(c).alias(f"__patch_{c}") for c in cols])
    out = df.join(p, keys, "left")
    out = out.withColumns({c: F.coalesce(F.col(f"__patch_{c}").cast(df.schema[c].dataType), F.col(c)) for c in cols})
    return out.select(*df.columns)
