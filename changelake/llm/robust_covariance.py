"""Minimum covariance determinant (MCD) estimation with mergeable moments (Rousseeuw and Van Driessen, 1999).

Every covariance matrix is regularized by adding the identity. This keeps it invertible when a feature
is nearly constant and enforces a minimum standard deviation of one in every direction.
"""

import math
from statistics import NormalDist

import numpy as np

_RANDOM_STARTS = 12
_FIRST_STEPS, _FINALISTS, _MAX_STEPS = 2, 3, 100
_INLIER_FRACTION = 0.975


def find_mcd_subset(points: np.ndarray) -> np.ndarray:
    """Return the row indices of the half-sample with the smallest covariance determinant found.

    Concentration steps never increase the determinant. They start from single random points, some of which
    are inliers even under heavy contamination, and from random simplices, which provide an initial covariance.
    """
    num_points, num_features = points.shape
    subset_size = min(num_points, (num_points + num_features + 1) // 2)
    rng = np.random.default_rng(0)
    initial_subsets = [
        *rng.integers(num_points, size=(_RANDOM_STARTS, 1)),
        *rng.integers(num_points, size=(_RANDOM_STARTS, num_features + 1)),
    ]

    def log_det(subset: np.ndarray) -> float:
        return np.linalg.slogdet(
            _estimate_mean_and_covariance(_compute_moments(points[subset]))[1]
        ).logabsdet

    candidates = sorted(
        (
            _run_concentration_steps(points, subset, subset_size, _FIRST_STEPS)
            for subset in initial_subsets
        ),
        key=log_det,
    )[:_FINALISTS]
    return min(
        (
            _run_concentration_steps(points, subset, subset_size, _MAX_STEPS)
            for subset in candidates
        ),
        key=log_det,
    )


def inlier_moments(points: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross products of the MCD inliers as a single matrix.

    Summing these matrices across random blocks of a population gives the estimate for the whole population.
    """
    subset = find_mcd_subset(points)
    center, covariance = _estimate_mean_and_covariance(
        _compute_moments(points[subset]), share=len(subset) / len(points)
    )
    threshold = _chi_squared_quantile(_INLIER_FRACTION, points.shape[1])
    return _compute_moments(
        points[_squared_mahalanobis_distances(points, center, covariance) <= threshold]
    )


def whitening(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a center and lower triangular matrix where ``|matrix @ (point - center)|`` is the Mahalanobis distance."""
    center, covariance = _estimate_mean_and_covariance(moments, _INLIER_FRACTION)
    return center, np.linalg.inv(np.linalg.cholesky(covariance))


def robust_stddev(values: np.ndarray, counts: np.ndarray) -> float:
    """Estimate a histogram's standard deviation from its median absolute deviation. Constant data gives zero.

    Values equal to the median are excluded because they may be the majority. The median of the remaining
    deviations is then a higher quantile of all deviations, so it is scaled by the matching normal quantile.
    """
    if len(values) < 2:
        return 0.0
    deviations = np.abs(values - _weighted_median(values, counts))
    is_nonzero = deviations > 0
    nonzero_fraction = counts[is_nonzero].sum() / counts.sum()
    return _weighted_median(
        deviations[is_nonzero], counts[is_nonzero]
    ) / NormalDist().inv_cdf(1 - nonzero_fraction / 4)


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=counts, method="inverted_cdf"))


def _run_concentration_steps(
    points: np.ndarray, subset: np.ndarray, subset_size: int, max_steps: int
) -> np.ndarray:
    for _ in range(max_steps):
        distances = _squared_mahalanobis_distances(
            points, *_estimate_mean_and_covariance(_compute_moments(points[subset]))
        )
        previous_subset = subset
        subset = np.sort(np.argpartition(distances, subset_size - 1)[:subset_size])
        if np.array_equal(previous_subset, subset):
            break
    return subset


def _compute_moments(points: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(points)), points])
    return augmented.T @ augmented


def _estimate_mean_and_covariance(
    moments: np.ndarray, share: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate a normal population's mean and covariance from the moments of its central fraction ``share``."""
    center = moments[0, 1:] / moments[0, 0]
    covariance = moments[1:, 1:] / moments[0, 0] - np.outer(center, center)
    if share < 1:
        covariance *= share / _chi_squared_cdf(
            _chi_squared_quantile(share, len(center)), len(center) + 2
        )
    return center, covariance + np.eye(len(center))


def _squared_mahalanobis_distances(
    points: np.ndarray, center: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    centered = points - center
    return np.einsum("ij,ij->i", centered @ np.linalg.inv(covariance), centered)


def _wilson_hilferty_normal(dof: int) -> NormalDist:
    """Return the Wilson-Hilferty normal approximation to the cube root of (chi-squared / degrees of freedom)."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _chi_squared_quantile(share: float, dof: int) -> float:
    return dof * _wilson_hilferty_normal(dof).inv_cdf(share) ** 3


def _chi_squared_cdf(value: float, dof: int) -> float:
    return _wilson_hilferty_normal(dof).cdf(math.cbrt(value / dof))
