"""Whitening of vectors: principal components by repeated shifted Cholesky QR.

The centred vectors form a tall matrix X that no machine holds. One pass over the rows
gives its Gram matrix, whose Cholesky factor R makes X R^-1 nearly orthogonal; the next
pass takes the Gram matrix of those solved rows, and so on. The product of the factors is
the R of X = QR to full precision, even where the Gram matrix of X alone would have lost
the small components. The singular values and vectors of R are those of X.

Only matrices of one row and column for each dimension leave the tasks; Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PASSES = 3
#: Components whose deviation is smaller than this part of the largest are rounding noise.
FAINTEST = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learned; empty arrays when the vectors do not differ."""

    n: int                   # vectors learned from
    sums: np.ndarray         # by dimension
    mean: np.ndarray
    rest: np.ndarray         # what rounding took from the mean
    directions: np.ndarray   # one unit vector a row, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float    # largest entry of the whitened vectors' covariance minus the identity

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.mean - self.rest) @ self.directions.T / np.sqrt(self.variances)


def usable(vector: Column) -> Column:
    """True for vectors with entries, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float)


def _gram(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Gram matrix and column sums of all rows after ``change``."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((width + 1, width))
        for pdf in batches:
            if len(pdf):
                rows = change(_matrix(pdf["vector"]))
                gram[:width] += rows.T @ rows
                gram[width] += rows.sum(0)
        yield pd.DataFrame({"cell": np.arange(gram.size), "value": gram.ravel()})

    cells = vectors.select("vector").mapInPandas(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((width + 1) * width)
    out[cells["cell"]] = cells["value"]
    out = out.reshape(width + 1, width)
    return out[:width], out[width]


def _factor(gram: np.ndarray, n: int, shifted: bool) -> np.ndarray:
    """Upper triangular R with RᵀR = ``gram``, which is shifted off singularity when asked for or needed."""
    d = len(gram)
    shift = 11 * (n * d + d * (d + 1)) * np.finfo(float).eps / 2 * max(np.trace(gram), np.finfo(float).tiny)
    if not shifted:
        try:
            return np.linalg.cholesky(gram).T
        except np.linalg.LinAlgError:  # some directions hold nothing but rounding
            pass
    return np.linalg.cholesky(gram + shift * np.eye(d)).T


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums by dimension, for vectors of each length."""
    totals: dict[int, tuple[int, np.ndarray]] = {}
    for pdf in batches:
        for size, part in pdf.groupby(pdf["vector"].map(len))["vector"]:
            n, total = totals.get(size, (0, 0))
            totals[size] = n + len(part), total + _matrix(part).sum(0)
    for size, (n, total) in totals.items():
        yield pd.DataFrame({"size": size, "at": np.arange(size), "n": n, "total": total})


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn the first ``components`` principal components of ``vectors`` (column ``vector``).

    Vectors that are null, empty or hold null or non-finite entries take no part, nor do
    those whose length is not the commonest (of equally common ones, the longest).
    Repeated rows count as often as they stand. Without two different vectors there are
    no components.
    """
    vectors = vectors.select("vector").where(usable(F.col("vector")))
    sums = (vectors.mapInPandas(_sums, "size int, at int, n long, total double")
            .groupBy("size", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toPandas())
    if sums.empty:
        nothing = np.zeros(0)
        return Whitening(0, nothing, nothing, nothing, np.zeros((0, 0)), nothing, 0.0, 0.0)
    d = int(sums.sort_values(["n", "size"])["size"].iloc[-1])
    sums = sums[sums["size"] == d].sort_values("at")
    n, total = int(sums["n"].iloc[0]), sums["total"].to_numpy()
    mean, rest, vectors = total / n, np.zeros(d), vectors.where(F.size("vector") == d)
    upper = np.eye(d)
    for i in range(PASSES):
        gram, left = _gram(vectors, lambda x: np.linalg.solve(upper.T, (x - mean - rest).T).T, d)
        if i == 0:
            rest = left / n
            gram = gram - n * np.outer(rest, rest)
            if not np.trace(gram) > 0:
                return Whitening(n, total, mean, rest, np.zeros((0, d)), np.zeros(0), 0.0, 0.0)
        upper = _factor(gram, n, shifted=i == 0) @ upper
    _, deviations, directions = np.linalg.svd(upper)
    kept = min(components, int((deviations > FAINTEST * deviations[0]).sum()))
    variances = deviations ** 2 / n
    model = Whitening(n, total, mean, rest, directions[:kept], variances[:kept], float(variances.sum()), 0.0)
    covariance = _gram(vectors, model.apply, kept)[0] / n
    return Whitening(**(vars(model) | {"identity_error": float(np.abs(covariance - np.eye(kept)).max())}))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each usable vector's row as ``record``, with ``whitened``, its value on every component of ``model``."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.apply(_matrix(rows))) if len(rows) else [], dtype=object)

    fitting = vectors.where(usable(F.col("vector")) & (F.size("vector") == len(model.sums)))
    project = project.asNondeterministic()  # or filters on the result would run it again
    if not len(model.variances):
        return fitting.select(F.struct("*").alias("record"), F.array().cast("array<double>").alias("whitened"))
    return fitting.select(F.struct("*").alias("record"), project("vector").alias("whitened"))
