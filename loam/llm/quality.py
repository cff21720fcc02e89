"""Text quality by regularised quadratic discriminant analysis.

A document is described by a few statistics of its characters and words, transformed towards
bell curves.  Each class gets a mean and a covariance, shrunk towards its diagonal, from sums over
all labelled documents.  A score is the posterior from the difference of the two log densities:
Mahalanobis distances by Cholesky factors that are worked out once.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.llm.sampling import in_fold
from loam.llm.words import Rules, blocks, byte_rules

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How far a class covariance moves towards its diagonal.
SHRINKAGE = 0.1
#: Spread added to every statistic, so that a constant one can't rule.
FLOOR = 1e-3
THRESHOLD = 0.3
STATISTICS = ("capitals", "marks", "sentence_marks", "digits", "word_length", "distinct", "commonest", "line_length")


class Density(NamedTuple):
    """A class: log prior and log determinant together, mean, inverse Cholesky factor of the covariance."""

    constant: float
    mean: np.ndarray
    whiten: np.ndarray


def statistics(texts: pa.Array) -> np.ndarray:
    """One row per text in the order of ``STATISTICS``; texts without words are all zero."""
    rules: Rules = byte_rules(fold_case=True)
    codes = np.arange(256)
    capital, digit = (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57)
    letter = capital | ((codes >= 97) & (codes <= 122)) | (codes >= 128)
    ends = np.isin(codes, [33, 44, 46, 58, 59, 63])
    marks = rules.inside & ~letter & ~digit & ~ends
    kinds = np.stack([capital, marks, ends, digit, letter, codes == 10])
    share = lambda part, whole: np.log((part + 0.5) / (whole - np.minimum(part, whole) + 0.5))
    out = np.zeros((len(texts), len(STATISTICS)))
    for lo, hi, found in blocks(texts, rules):
        n = np.diff(found.first)
        has = np.flatnonzero(n)
        if not len(has):
            continue
        first = found.first[:-1][has]
        n = n[has]
        begin, end = found.start[first], found.end[first + n - 1]
        sums = []
        for kind in kinds:
            total = np.append(0, np.cumsum(kind[found.data]))
            sums.append(total[end] - total[begin])
        capitals, others, sentence, digits, letters, lines = sums
        size = end - begin
        order = np.lexsort((found.hash, found.text_of()))
        new = np.append(True, np.diff(found.hash[order]) != 0)
        new[first] = True
        runs = np.diff(np.append(np.flatnonzero(new), len(order)))
        kinds_of_word = np.add.reduceat(new, first)
        most = np.maximum.reduceat(runs, np.append(0, np.cumsum(kinds_of_word)[:-1]))
        out[lo + has] = np.stack([
            share(capitals, letters), share(others, size), share(sentence, size), share(digits, size),
            np.log(letters / n + 0.5), share(kinds_of_word, n), share(most, n), np.log(size / (lines + 1)),
        ], axis=1)
    return out


def text_statistics(text: str) -> Column:
    def run(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in statistics(texts).T.copy()], list(STATISTICS))

    return F.arrow_udf(run, "struct<" + ",".join(f"{x}:double" for x in STATISTICS) + ">")(F.col(text))


def learn_quality(labelled: DataFrame) -> list[Density]:
    """Densities of low and high quality from a table of ``STATISTICS`` and ``label``; none if a class is missing.

    Means and covariances are plain aggregates over all rows, so one row per class reaches the driver.
    """
    k = len(STATISTICS)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = labelled.groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*[F.avg(x) for x in STATISTICS]).alias("mean"),
        F.array(*[F.covar_pop(STATISTICS[i], STATISTICS[j]) for i, j in pairs]).alias("cov"),
    ).collect()
    total, classes = sum(r["n"] for r in found), {r["label"]: r for r in found}
    if set(classes) != {0, 1}:
        return []
    out = []
    for label in (0, 1):
        row, cov = classes[label], np.zeros((k, k))
        for (i, j), value in zip(pairs, row["cov"]):
            cov[i, j] = cov[j, i] = value
        cov = (1 - SHRINKAGE) * cov + np.diag(SHRINKAGE * np.diag(cov) + FLOOR)
        lower = np.linalg.cholesky(cov)
        out.append(Density(float(np.log(row["n"] / total) - np.log(np.diag(lower)).sum()), np.array(row["mean"]), np.linalg.inv(lower)))
    return out


def quality_score(densities: list[Density], statistics: Column) -> Column:
    """Probability of high quality from 0 to 1; 0.5 if nothing was learned."""

    def run(rows: pa.Array) -> pa.Array:
        if not densities:
            return pa.array(np.full(len(rows), 0.5))
        x = np.stack([f.to_numpy(zero_copy_only=False) for f in rows.flatten()], axis=1)
        low, high = (d.constant - (((x - d.mean) @ d.whiten.T) ** 2).sum(axis=1) / 2 for d in densities)
        return pa.array(1 / (1 + np.exp(np.clip(low - high, -500, 500))))

    return F.arrow_udf(run, "double")(statistics)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score and verdict, learned from all labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    known = labels.where(F.col("quality").isNotNull() & ~held_out).groupBy("doc_id").agg(F.min("quality").alias("label"))
    rows = docs.select("doc_id", text_statistics("text").alias("s"))
    densities = learn_quality(rows.join(known, "doc_id").select("label", "s.*"))
    scored = rows.select("doc_id", held_out.alias("held_out"), quality_score(densities, F.col("s")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
