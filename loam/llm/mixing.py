"""Mixing sources: take each source's documents so that their words add up to a target.

A target of twice a source's words takes every document twice.  What is left after whole passes
is a budget to be filled by single documents, which is a subset-sum problem.  Only the number
of documents of each length matters to it.  Most of the budget is spread over all lengths in
proportion, so the choice looks like its source; a bounded knapsack over the documents left then
finds the sum closest to the rest.  Documents of one length are drawn in a seeded order.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.llm.store import kept

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words of each source's budget that are left to the exact fit.
FITTED_WORDS = 1 << 16
#: Documents that one task ranks within a length at a time, on average.
DRAWN_AT_ONCE = 10_000
#: Weights of the sources in order, repeating; the mix as a share of all words; most passes over a source.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
PASSES = 2


def spread(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each size, the same share of all; what rounding leaves is carried to the next shorter size."""
    total, carry = int(sizes @ counts), 0
    taken = np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes):
        size, n = int(sizes[i]), int(counts[i])
        # Exact: in words times ``total``.
        carry += size * n * budget
        taken[i] = min(n, carry // (size * total))
        carry -= int(taken[i]) * size * total
    return taken


def closest_subset(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each size so that their sum is as close to ``budget`` as any subset's (the lower of two)."""
    taken, left = np.zeros(len(sizes), np.int64), counts.copy()
    if budget <= 0 or not left.any():
        return taken
    # No document at all misses the budget by itself, so the closest sum is below twice that.
    top = min(2 * budget, budget + int(sizes[left > 0].max()))
    reached, by = np.zeros(top + 1, bool), np.full(top + 1, -1, np.int32)
    reached[0] = True
    steps, several, longest_first = [], 1, np.argsort(-sizes)
    np.minimum(left, top // sizes, out=left)
    # One document of each size first, then two more, four more and so on: few are alike in the sum found.
    while left.any() and not reached[budget]:
        for i in longest_first[left[longest_first] > 0]:
            n = min(several, int(left[i]))
            weight = n * int(sizes[i])
            new = np.flatnonzero(reached[:-weight] & ~reached[weight:]) + weight
            reached[new], by[new] = True, len(steps)
            steps.append((i, n, weight))
            left[i] -= n
            if reached[budget]:
                break
        several *= 2
    sums = np.flatnonzero(reached)
    at = int(sums[np.argmin(np.abs(sums - budget))])
    while at:
        i, n, weight = steps[by[at]]
        taken[i] += n
        at -= weight
    return taken


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each size (all above 0), ``counts`` at most, for ``budget`` words in all."""
    held = min(budget, FITTED_WORDS)
    taken = spread(sizes, counts, budget - held) if len(sizes) else counts
    return taken + closest_subset(sizes, counts - taken, budget - int(sizes @ taken))


def plan_source(lengths: pa.Table) -> pa.Table:
    """Passes over all documents of a source, and how many of each size are taken once more."""
    size, n = lengths["size"].to_numpy(), lengths["n"].to_numpy()
    total, target = lengths["source_size"][0].as_py(), lengths["target"][0].as_py()
    passes = int(target // total) if total else 0
    more = np.zeros(len(size), np.int64)
    some = size > 0
    more[some] = fill_budget(size[some], n[some], round(target - passes * total))
    return lengths.append_column("passes", pa.array(np.full(len(size), passes, np.int64))).append_column("more", pa.array(more))


def text_key(column: str) -> Column:
    """Text that is never NULL and differs wherever ``column`` does, NULL included."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def document_sizes(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """``doc_id``, ``source`` and the number of words of every row, a NULL text having none."""
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), words.alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = PASSES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of every source.

    Sources in the order of their names, NULL last, take turns at the weights.  The targets add up to ``share`` of all words
    and are in proportion to the weights, except that none is above ``passes`` times its source's size.
    """
    ordered = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.asc_nulls_last("source"))
    # Rows are numbered within each part of the sorted table; the parts before are added from a list of one row per part.
    numbered = kept(ordered.withColumn("at", F.monotonically_increasing_id()), "sources")
    part = F.shiftright("at", 33).alias("part")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = numbered.groupBy(part).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    turn = (F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))
    sources = kept(numbered.withColumn("part", part).join(F.broadcast(parts), "part").select("source", "source_size", weight.alias("weight")), "weights")

    most = F.col("source_size") * passes
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    full, rate = -1, 0.0
    while True:
        # A full source keeps its limit; the others share what it leaves, which may fill more of them.
        is_full = F.lit(rate) * F.col("weight") >= most
        now, fixed, weight = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, most)), F.sum(F.when(~is_full, F.col("weight")))).first()
        rate = (share * total - (fixed or 0)) / weight if weight else float("inf")
        if now == full:
            break
        full = now
    return sources.select("source", "source_size", F.least(most.cast("double"), F.lit(rate) * F.col("weight")).alias("target"))


def mixed(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken``: the words that the mix takes of each row, repeats counted.

    Every row is taken as often as its whole source fits into the target, and some once more.  Which ones depends on
    ``seed``, their ids and lengths only.
    """
    rows = sizes.withColumns({"key": text_key("source"), "draw": F.xxhash64("doc_id", F.lit(seed))})
    by_source = targets.select(text_key("source").alias("key"), "source_size", "target")
    lengths = rows.groupBy("key", "size").agg(F.count("*").alias("n")).join(by_source, "key")
    schema = "key string, size long, n long, source_size long, target double, passes long, more long"
    # A source has fewer lengths than the square root of twice its words, so its plan fits one task.
    plans = kept(lengths.groupBy("key").applyInArrow(plan_source, schema), "mix-plan")

    # Documents of one length are split by their draw; earlier parts are counted, the own part is ranked.
    total = plans.agg(F.sum("n")).first()[0] or 0
    rows = rows.withColumn("part", F.pmod(F.shiftright("draw", 32), F.lit(total // DRAWN_AT_ONCE + 1)))
    before = Window.partitionBy("key", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("key", "size", "part").count()
    parts = parts.select("key", "size", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    slots = parts.join(plans.drop("n"), ["key", "size"])
    rank = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy("draw", "doc_id"))
    taken = F.col("size") * (F.col("passes") + (F.col("before") + rank <= F.col("more")).cast("long"))
    joined = rows.join(slots, ["key", "size", "part"]).withColumn("taken", taken)
    return joined.select("doc_id", "source", "size", "source_size", "target", "taken")


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that a weighted mix of one and a half times the corpus takes of every document."""
    sizes = kept(document_sizes(spark.read.parquet(f"{sf_dir}/documents.parquet")), "sizes")
    return mixed(sizes, source_targets(sizes)).select("doc_id", "size", "source_size", "target", "taken")
