"""Brute-force, in-memory reference implementations used to verify the models."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd

from loadlens.columns import FEATURES
from loadlens.plans.inputs_sql import SHARED_CTES
from tests.compare import run_query


def query_shared_input(data_dir: str, cte_name: str) -> pd.DataFrame:
    """Query one of the CTEs in `SHARED_CTES` with DuckDB."""
    return run_query(data_dir, f"{SHARED_CTES} SELECT * FROM {cte_name}").to_pandas()


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def metrics(actual, predicted) -> dict[str, float]:
    errors = np.asarray(actual) - np.asarray(predicted)
    return {
        "rmse": rmse(errors),
        "r2": 1 - np.mean(errors**2) / np.var(np.asarray(actual)),
        "mae": np.abs(errors).mean(),
    }


def scaled(df: pd.DataFrame, reference_df: pd.DataFrame) -> np.ndarray:
    """Standardise the features of ``df`` using the mean and standard deviation of ``reference_df``."""
    features_df = reference_df[list(FEATURES)]
    std = features_df.std().fillna(0).replace(0, np.inf)
    return ((df[list(FEATURES)] - features_df.mean()) / std).to_numpy()


def add_intercept(inputs) -> np.ndarray:
    return np.column_stack([np.ones(len(inputs)), inputs])


@dataclass
class ElasticNetProblem:
    """Elastic net regression solved by enumerating every sign pattern of the coefficients."""

    train: pd.DataFrame
    penalty: float = 0.1
    l1_share: float = 0.5

    def __post_init__(self) -> None:
        self.inputs = scaled(self.train, self.train)
        self.intercept = self.train.power.mean()
        self.target = self.train.power.to_numpy() - self.intercept
        self.l1 = self.penalty * self.l1_share
        self.l2 = (self.penalty - self.l1) / (self.target.std() or 1.0)
        sign_patterns = map(np.array, product((0, 1, -1), repeat=len(FEATURES)))
        self.weights = min(
            map(self._stationary_point, sign_patterns), key=self.objective
        )

    def _stationary_point(self, signs: np.ndarray) -> np.ndarray:
        active_inputs = self.inputs[:, signs != 0]
        weights = np.zeros(len(signs))
        hessian = active_inputs.T @ active_inputs / len(
            active_inputs
        ) + self.l2 * np.eye(active_inputs.shape[1])
        rhs = (
            active_inputs.T @ self.target / len(active_inputs)
            - self.l1 * signs[signs != 0]
        )
        weights[signs != 0] = np.linalg.lstsq(hessian, rhs)[0]
        return weights

    def objective(self, weights: np.ndarray) -> float:
        mse = np.mean((self.target - self.inputs @ weights) ** 2)
        return (
            mse / 2 + self.l1 * np.abs(weights).sum() + self.l2 * weights @ weights / 2
        )

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return self.intercept + scaled(df, self.train) @ self.weights


def huber_loss(residuals: np.ndarray) -> float:
    abs_residuals = np.abs(residuals)
    return np.where(
        abs_residuals <= 1, np.minimum(abs_residuals, 1) ** 2 / 2, abs_residuals - 0.5
    ).mean()


def fit_huber_coefficients(inputs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Fit Huber regression by iteratively reweighted least squares, running well past convergence."""
    coefficients = np.zeros(inputs.shape[1])
    for _ in range(3000):
        weights = 1 / np.maximum(np.abs(target - inputs @ coefficients), 1)
        weighted_inputs = inputs.T * weights
        coefficients = np.linalg.lstsq(
            weighted_inputs @ inputs, weighted_inputs @ target
        )[0]
    return coefficients


def min_clustering_cost(points: np.ndarray, num_clusters: int) -> float:
    """Return the minimum within-cluster sum of squares over all cluster assignments. For small inputs only."""
    labels = np.array(list(product(range(num_clusters), repeat=len(points) - 1)))
    labels = np.column_stack([np.zeros(len(labels), int), labels])
    gram = points @ points.T
    cost = np.full(len(labels), np.trace(gram))
    for cluster in range(num_clusters):
        membership = (labels == cluster).astype(float)
        cost -= ((membership @ gram) * membership).sum(axis=1) / np.maximum(
            membership.sum(axis=1), 1
        )
    return cost.min()
