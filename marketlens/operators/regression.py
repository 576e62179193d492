"""Linear least squares over a table of any size, from sums that tasks add up."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """``intercept`` plus the sum of ``coefficients`` times features; both None without training rows."""

    coefficients: dict[str, float]
    intercept: float | None
    n_rows: int

    def predict(self) -> Column:
        """The model's value; NULL if a feature is."""
        out = F.lit(self.intercept).cast("double")
        for name, weight in self.coefficients.items():
            out = out + F.col(name) * weight
        return out


def fit_least_squares(rows: DataFrame, features: list[str], target: str) -> LinearModel:
    """Fit ``target`` on ``features`` with an intercept, unweighted and without penalty.

    Means and covariances are ordinary aggregates, which tasks reduce to one row each before
    anything is shuffled; only they reach the driver, which solves for the coefficients.
    Covariances rather than sums of products keep the digits of features that vary little
    around a large mean.  A constant feature gets coefficient 0; of features that depend on each
    other, the solution with the smallest standardised coefficients is taken.  Rows with a NULL in any column are
    left out.
    """
    names = [*features, target]
    complete = rows.dropna(subset=names).select(*names)
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    found = complete.agg(F.count("*"), *[F.avg(c) for c in names], *[F.covar_pop(names[i], names[j]) for i, j in pairs]).first()
    if not found[0]:
        return LinearModel(dict.fromkeys(features, 0.0), None, 0)
    means = np.array(found[1:len(names) + 1])
    covariance = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, found[len(names) + 1:]):
        covariance[i, j] = covariance[j, i] = value
    spread = np.sqrt(np.diag(covariance)[:-1])
    varies = spread > 1e-12 * np.abs(means[:-1])
    scale = spread[varies]
    weights = np.zeros(len(features))
    inner = covariance[:-1, :-1][np.ix_(varies, varies)] / np.outer(scale, scale)
    weights[varies] = np.linalg.lstsq(inner, covariance[:-1, -1][varies] / scale, rcond=1e-12)[0] / scale
    return LinearModel(dict(zip(features, weights.tolist())), float(means[-1] - weights @ means[:-1]), found[0])
