"""Least absolute deviations (LAD) regression for demand, which MLlib does not provide.

Uses the ellipsoid method. MAE is convex in the coefficients, so its tangent plane at any point is
a global lower bound. Each pass over the data computes these cutting planes for about a hundred
candidates and shrinks an ellipsoid containing all coefficients that improve the MAE by more than
the tolerance. Once it is empty, the best candidate is provably near-optimal. This takes three to
five passes, whereas iteratively reweighted least squares needs dozens for the same guarantee.
"""

import itertools
import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.common.storage import cached
from shelfcast.forecasting import splits
from shelfcast.forecasting.errors import mean_absolute_error
from shelfcast.forecasting.features import LAG_FEATURES
from shelfcast.forecasting.models import InsufficientHistoryError

COEFFICIENTS = ("intercept", "weight_1", "weight_2")

# The fitted MAE is at most optimal_mae * (1 + RELATIVE_TOLERANCE) + ABSOLUTE_TOLERANCE.
RELATIVE_TOLERANCE = 0.002
ABSOLUTE_TOLERANCE = 1e-7

_DIMENSIONS = len(COEFFICIENTS)
# Place candidates at several relative radii, since the distance to the optimum is unknown.
_TRIAL_RADII = (0.3, 0.1, 0.03, 0.003)
# Cuts shallower than this barely shrink the ellipsoid.
_MIN_CUT_DEPTH = -0.25


def least_absolute_error_fit(split_df: DataFrame) -> DataFrame:
    """Fit on the training split and return one row with the coefficients and per-split metrics."""
    points_df = splits.get_train_rows(split_df).groupBy(*LAG_FEATURES, "sales").count()
    with cached(points_df):
        coefficients = _minimise(points_df).tolist()

    prediction = sum(
        weight * term for weight, term in zip(coefficients, _design_columns())
    )
    split_filters = {split: F.col("split") == split for split in ("train", "test")}
    return split_df.agg(
        *[F.lit(value).alias(name) for name, value in zip(COEFFICIENTS, coefficients)],
        *[
            F.count_if(in_split).alias(f"{split}_rows")
            for split, in_split in split_filters.items()
        ],
        *[
            mean_absolute_error(F.when(in_split, prediction)).alias(f"{split}_mae")
            for split, in_split in split_filters.items()
        ],
    )


@dataclass(frozen=True)
class _Ellipsoid:
    """The set of points ``centre + axes @ u`` where ``norm(u) <= 1``."""

    centre: np.ndarray
    axes: np.ndarray

    def trial_points(self) -> np.ndarray:
        steps = np.array(
            [s for s in itertools.product((-1, 0, 1), repeat=_DIMENSIONS) if any(s)]
        )
        directions = steps / np.linalg.norm(steps, axis=1, keepdims=True) @ self.axes.T
        return np.vstack(
            [
                self.centre,
                *[self.centre + radius * directions for radius in _TRIAL_RADII],
            ]
        )

    def below(self, slopes: np.ndarray, limits: np.ndarray) -> "_Ellipsoid | None":
        """Shrink the ellipsoid around its points with ``slopes @ x < limits``; None if empty."""
        n = _DIMENSIONS
        centre = self.centre
        axes = self.axes
        while True:
            excess = slopes @ centre - limits
            norms = np.linalg.norm(slopes @ axes, axis=1)
            if not np.all(excess < norms):
                return None
            depths = np.divide(
                excess, norms, out=np.full_like(excess, -1.0), where=norms > 0
            )
            cut_index, depth = depths.argmax(), depths.max()
            if depth < _MIN_CUT_DEPTH:
                return _Ellipsoid(centre, axes)
            normal = slopes[cut_index] @ axes / norms[cut_index]
            normal_scale = n * (1 - depth) / (n + 1)
            perp_scale = n * np.sqrt((1 - depth**2) / (n**2 - 1))
            centre = centre - (1 + n * depth) / (n + 1) * axes @ normal
            axes = perp_scale * axes + (normal_scale - perp_scale) * np.outer(
                axes @ normal, normal
            )


def _minimise(points_df: DataFrame) -> np.ndarray:
    region = _initial_ellipsoid(points_df)
    best_coefficients = region.centre
    min_error = np.inf
    while region is not None:
        candidates = region.trial_points()
        offsets, slopes = _compute_tangent_planes(points_df, candidates)
        errors = offsets + (slopes * candidates).sum(axis=1)
        if errors.min() < min_error:
            best_coefficients = candidates[errors.argmin()]
            min_error = errors.min()
        target_error = (min_error - ABSOLUTE_TOLERANCE) / (1 + RELATIVE_TOLERANCE)
        region = (
            region.below(slopes, target_error - offsets) if target_error > 0 else None
        )
    return best_coefficients


def _initial_ellipsoid(points_df: DataFrame) -> _Ellipsoid:
    """Return an ellipsoid guaranteed to contain an optimal solution.

    An optimal fit is no worse than predicting 0, so its absolute predictions sum to at most twice
    the absolute sales. Directions that do not affect the predictions get zero-length axes.
    """
    products = [
        _weighted_mean(left * right)
        for left in _design_columns()
        for right in _design_columns()
    ]
    summary_df = points_df.agg(
        F.sum("count"), _weighted_mean(F.abs("sales")), *products
    )
    row_count, mean_sales, *moments = summary_df.first()
    if not row_count:
        raise InsufficientHistoryError("a linear fit needs at least two feature rows")
    gram = np.reshape(moments, (_DIMENSIONS, _DIMENSIONS))
    scale = np.where(gram.diagonal() > 0, np.sqrt(gram.diagonal()), 1.0)
    eigvals, eigvecs = np.linalg.eigh(gram / np.outer(scale, scale))
    radii = [
        2 * mean_sales * np.sqrt(row_count / eigval) if eigval > 1e-13 else 0.0
        for eigval in eigvals
    ]
    return _Ellipsoid(np.zeros(_DIMENSIONS), eigvecs * radii / scale[:, np.newaxis])


def _compute_tangent_planes(
    points_df: DataFrame, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the MAE's tangent plane ``offset + slopes @ x`` at each candidate in one pass."""
    candidate_array = F.from_json(
        F.lit(json.dumps(candidates.tolist())), "array<array<double>>"
    )
    prediction = sum(
        F.col("weights")[index] * term for index, term in enumerate(_design_columns())
    )
    sign = F.signum(prediction - F.col("sales"))
    planes_df = (
        points_df.select("*", F.posexplode(candidate_array).alias("trial", "weights"))
        .groupBy("trial")
        .agg(
            _weighted_mean(-sign * F.col("sales")),
            *[_weighted_mean(sign * term) for term in _design_columns()],
        )
    )
    planes = np.array(sorted(planes_df.collect()))
    return planes[:, 1], planes[:, 2:]


def _design_columns() -> list[Column]:
    return [F.lit(1.0), *map(F.col, LAG_FEATURES)]


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * F.col("count")) / F.sum("count")
