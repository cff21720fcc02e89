"""Running sums over sorted values of groups of any size, and rank correlations built on them.

A window over a whole group would sort it in one task.  Here the distinct values of all groups are counted and written once,
then cut by Spark's range partitioning into slices of about ``SLICE_ROWS`` values.  Each slice is summed by itself and starts
from the sums of the slices before it.  More data gives more slices, not larger ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loam.sources.storage import shared_dir

#: Distinct values that one task sorts.
SLICE_ROWS = 1_000_000


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, so that whatever reads it more than once doesn't compute it again."""
    path = f"{shared_dir(df.sparkSession)}/lookups/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_sums(values: DataFrame, group: str, value: str, sums: Sequence[str], slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Add, for each column ``c`` of ``sums``, ``c_before`` (its sum over smaller values of the group) and ``c_total``.

    ``values`` holds one row per ``group``, a struct, and ``value``.  It is written before use, so its source is read once.
    """
    values = written(values)
    slices = -(-values.count() // slice_rows)
    if slices > 1:
        values = written(values.repartitionByRange(slices, group, value).withColumn("slice", F.spark_partition_id()))
    else:
        values = values.withColumn("slice", F.lit(0))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    smaller = Window.partitionBy(group, "slice").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    so_far = lambda c, rows: F.coalesce(F.sum(c).over(rows), F.lit(0))
    starts = values.groupBy(group, "slice").agg(*[F.sum(c).alias(c) for c in sums]).select(
        group, "slice", *[so_far(c, earlier).alias(f"{c}_start") for c in sums], *[F.sum(c).over(whole).alias(f"{c}_total") for c in sums])
    placed = values.withColumns({f"{c}_inside": so_far(c, smaller) for c in sums}).join(starts, [group, "slice"])
    return placed.select(
        group, value, *sums, *[(F.col(f"{c}_start") + F.col(f"{c}_inside")).alias(f"{c}_before") for c in sums], *[f"{c}_total" for c in sums])


def rank_correlations(
    df: DataFrame, key: str, group: str, columns: Sequence[str], digits: int = 6, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Spearman's rank correlation of every pair of ``columns`` per ``group``: group, x, y, n, rho.

    ``key`` tells rows apart.  A pair counts and ranks only the rows that have both values, rounded to ``digits``; equal values share their
    mean rank.  Every pair has a row.  ``rho`` is NULL with fewer than two such rows or if one of the two is constant in them.

    Each column is sorted once, not once per partner: a value's place among the rows that also have partner ``j`` follows from
    counting those rows value by value.
    """
    rows = written(df.select(key, F.struct(group).alias("g"), *[F.round(c, digits).alias(c) for c in columns]))
    there = [f"n{j}" for j in range(len(columns))]
    cells = rows.select(
        key, "g", F.posexplode(F.array(*columns)).alias("i", "value"), *[F.col(c).isNotNull().cast("long").alias(n) for c, n in zip(columns, there)]
    ).filter("value IS NOT NULL").withColumn("of", F.struct("g", "i"))
    counts = cells.groupBy("of", "value").agg(*[F.sum(n).alias(n) for n in there])
    ranks = running_sums(counts, "of", "value", there, slice_rows).select(
        "of", "value", F.array(*[F.col(f"{n}_before") + (F.col(n) + 1) / 2 for n in there]).alias("ranks"))
    ranked = cells.select(key, "g", "i", "of", "value").join(ranks, ["of", "value"])
    by_row = ranked.groupBy(key, "g").agg(F.map_from_entries(F.collect_list(F.struct("i", "ranks"))).alias("ranks"))

    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i, j in combinations(range(len(columns)), 2)])
    among = lambda i, j: F.col("ranks")[i][j]
    met = lambda p: F.col("ranks")[p.i].isNotNull() & F.col("ranks")[p.j].isNotNull()
    with_ranks = lambda p: F.struct(p.i.alias("i"), p.j.alias("j"), among(p.i, p.j).alias("a"), among(p.j, p.i).alias("b"))
    both = by_row.select("g", F.inline(F.transform(F.filter(pairs, met), with_ranks)))
    none = F.lit(None).cast("double")
    every = rows.select("g").distinct().select("g", F.inline(pairs)).select("*", none.alias("a"), none.alias("b"))
    rho = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    found = both.union(every).groupBy("g", "i", "j").agg(F.count("a").alias("n"), rho.alias("rho"))
    names = F.array(*map(F.lit, columns))
    return found.select(F.col(f"g.{group}").alias(group), names[F.col("i")].alias("x"), names[F.col("j")].alias("y"), "n", "rho")
