"""Multiple linear regression per group.

One aggregate per group holds all that a fit needs: the covariance of every pair of variables, which Spark merges
from part to part, so a group of any size is read once and combined before the shuffle.  The small system of equations is then
solved per group.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Terms count as dependent if a combination of them, each scaled to variance 1, varies less than this.
LEAST_VARIANCE = 1e-10


def solve(covariances: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Standardised coefficients and share of variance explained, from covariances with the response last; None if terms are dependent."""
    scale = np.sqrt(np.diag(covariances))
    r = covariances / np.outer(scale, scale)
    among, with_response = r[:-1, :-1], r[:-1, -1]
    if np.linalg.eigvalsh(among)[0] < LEAST_VARIANCE:
        return None
    coefficients = np.linalg.solve(among, with_response)
    return coefficients, float(min(1.0, coefficients @ with_response))


def solve_groups(variables: int) -> Callable[[pa.Array], pa.Array]:
    """Function from lists of covariances (upper triangle, by rows) to fits; a NULL list gives NULL."""
    at = np.triu_indices(variables)

    def run(covariances: pa.Array) -> pa.Array:
        fits = []
        for values in covariances.to_pylist():
            fit = None
            if values is not None:
                square = np.zeros((variables, variables))
                square[at] = values
                fit = solve(np.triu(square) + np.triu(square, 1).T)
            fits.append(None if fit is None else {"coefficients": fit[0].tolist(), "r2": fit[1]})
        return pa.array(fits, pa.struct([("coefficients", pa.list_(pa.float64())), ("r2", pa.float64())]))

    return run


def multiple_regression(df: DataFrame, keys: Sequence[str], response: str, terms: Sequence[str]) -> DataFrame:
    """Ordinary least squares of ``response`` on ``terms`` per group, all variables scaled to mean 0 and standard deviation 1.

    Columns: ``keys``, ``term``, its ``coefficient``, and ``n`` (complete cases) and ``r2`` alike on all rows of a group.  Cases that
    lack a value drop.  ``coefficient`` and ``r2`` are NULL with too few cases to leave a degree of freedom, with a constant
    variable, and with terms that depend on each other.
    """
    variables = [*terms, response]
    cases = df.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in variables]))
    pairs = [F.covar_samp(a, b) for i, a in enumerate(variables) for b in variables[i:]]
    varies = reduce(lambda a, b: a & b, [F.min(c) < F.max(c) for c in variables])
    sums = cases.groupBy(*keys).agg(F.count("*").alias("n"), varies.alias("varies"), F.array(*pairs).alias("covariances"))
    usable = F.when(F.col("varies") & (F.col("n") >= len(terms) + 2), F.col("covariances"))
    fit = F.arrow_udf(solve_groups(len(variables)), "struct<coefficients:array<double>,r2:double>")
    fitted = sums.select(*keys, "n", fit(usable).alias("fit"))
    rows = [F.struct(F.lit(t).alias("term"), F.get("fit.coefficients", F.lit(i)).alias("coefficient")) for i, t in enumerate(terms)]
    return fitted.select(*keys, F.inline(F.array(*rows)), "n", F.col("fit.r2").alias("r2"))
