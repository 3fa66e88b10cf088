"""Vectorised coordinate descent for batches of small elastic nets, using their covariance matrices.

This module runs inside Spark tasks and imports nothing else from the library, so it can be shipped
to executors that don't have the library installed.
"""

import math

import numpy as np
import pyarrow as pa

MAX_SWEEPS = 20_000
TOLERANCE = 1e-12

SOLUTION_TYPE = "struct<stds: array<double>, weights: array<double>, rmse: double>"


def solve_elastic_net(
    covariance: np.ndarray, l1: np.ndarray, l2: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise ``MSE/2 + l1 * sum|w| + l2 * sum(w^2)/2`` for each problem.

    ``covariance`` has one matrix per problem, with the features first and the target last.
    """
    n_problems = len(covariance)
    n_features = covariance.shape[1] - 1
    weights = np.zeros((n_problems, n_features))
    unconverged = np.arange(n_problems)
    for _ in range(MAX_SWEEPS):
        cov = covariance[unconverged]
        new_weights = weights[unconverged]
        for j in range(n_features):
            new_weights[:, j] = 0
            residual_cov = cov[:, j, n_features] - np.einsum(
                "pk,pk->p", cov[:, j, :n_features], new_weights
            )
            soft_thresholded = np.sign(residual_cov) * np.maximum(
                np.abs(residual_cov) - l1[unconverged], 0
            )
            curvature = cov[:, j, j] + l2[unconverged]
            np.divide(
                soft_thresholded,
                curvature,
                out=new_weights[:, j],
                where=(curvature > 0) & (soft_thresholded != 0),
            )
        max_delta = np.abs(new_weights - weights[unconverged]).max(axis=1)
        weights[unconverged] = new_weights
        unconverged = unconverged[
            max_delta > TOLERANCE * np.sqrt(cov[:, n_features, n_features])
        ]
        if len(unconverged) == 0:
            return weights
    raise RuntimeError(
        f"{len(unconverged)} of {n_problems} fits did not settle within {MAX_SWEEPS} sweeps"
    )


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1, values, out=np.zeros_like(values), where=values > 0)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def solve_batch(
    covariance: pa.Array, readings: pa.Array, penalty: pa.Array, l1_share: pa.Array
) -> pa.Array:
    """Standardise an Arrow batch of problems, run `solve_elastic_net` and return `SOLUTION_TYPE` structs.

    ``covariance`` holds each problem's population covariance matrix, flattened in row-major order.
    """
    n_variables = math.isqrt(len(covariance[0]))
    raw_cov = covariance.flatten().to_numpy().reshape(-1, n_variables, n_variables)
    population_stds = np.sqrt(np.diagonal(raw_cov, axis1=1, axis2=2))
    counts = readings.to_numpy()
    sample_stds = (
        population_stds[:, :-1] * np.sqrt(counts / np.maximum(counts - 1, 1))[:, None]
    )
    scales = np.column_stack([_safe_reciprocal(sample_stds), np.ones(len(sample_stds))])
    scaled_cov = raw_cov * scales[:, :, None] * scales[:, None, :]

    l1 = penalty.to_numpy() * l1_share.to_numpy()
    weights = solve_elastic_net(
        scaled_cov,
        l1,
        (penalty.to_numpy() - l1) * _safe_reciprocal(population_stds[:, -1]),
    )
    residual_coefs = np.column_stack([weights, -np.ones(len(weights))])
    rmse = np.sqrt(
        np.maximum(
            np.einsum("pi,pij,pj->p", residual_coefs, scaled_cov, residual_coefs), 0
        )
    )
    return pa.StructArray.from_arrays(
        [_to_list_array(sample_stds), _to_list_array(weights), rmse],
        ["stds", "weights", "rmse"],
    )
