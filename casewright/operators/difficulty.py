"""Jointly rate cases and models using a Rasch model with standard normal priors.

An outcome fails with probability ``sigmoid(strength + weakness)``. Given the models' weaknesses,
each case's strength is a one-dimensional problem solved on the executors. Newton's method then
optimizes the weaknesses in a few passes. Only the gradient and Hessian, whose sizes depend on the
number of models, are collected to the driver.

A case affects the fit only through its *profile*: the models it was graded on and how many of them
failed. Each pass therefore runs over the distinct profiles and their counts.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from casewright.functions.expressions import map_values
from casewright.operators.grouping import sum_counts, aggregate_by

_STRENGTH_TOLERANCE = 1e-12
_MAX_STRENGTH_STEPS = 200


@dataclass(frozen=True)
class FitResult:
    """The fitted weakness of each model, with the iteration count and convergence status."""

    models: list[str]
    weaknesses: np.ndarray
    iterations: int
    converged: bool

    def weakness(self, model_col: str) -> Column:
        """Look up the fitted weakness of the model named in ``model_col``."""
        return map_values(
            model_col, dict(zip(self.models, self.weaknesses.tolist())), "double"
        )

    def strength(self, models_col: str, n_failed_col: str) -> Column:
        """Compute each case's strength from its two profile columns."""
        fitted_params = (self.models, self.weaknesses)

        def solve(graded_models: pa.Array, n_failed: pa.Array) -> pa.Array:
            return pa.array(
                _solve_strengths(graded_models, n_failed, *fitted_params)[0]
            )

        return arrow_udf(solve, DoubleType())(models_col, n_failed_col)


def build_case_profiles(graded_df: DataFrame) -> DataFrame:
    """Return each case's profile: the sorted ``models`` it was graded on and ``n_failed``."""
    return aggregate_by(
        graded_df,
        ["case_id"],
        models="sort_array(collect_list(model))",
        n_failed="count_if(failed)",
    )


def _solve_strengths(
    graded_models: pa.Array,
    n_failed: pa.Array,
    models: list[str],
    weaknesses: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each case's MAP strength and its failure probability per model (0 if not graded)."""
    case_idx = pc.list_parent_indices(graded_models).to_numpy()
    model_idx = pc.index_in(
        graded_models.flatten(), pa.array(models, pa.string())
    ).to_numpy()
    failures = n_failed.to_numpy()
    strengths = np.zeros(len(graded_models))
    for _ in range(_MAX_STRENGTH_STEPS):
        p = 1 / (1 + np.exp(-strengths[case_idx] - weaknesses[model_idx]))
        step = (failures - np.bincount(case_idx, p) - strengths) / (
            np.bincount(case_idx, p * (1 - p)) + 1
        )
        if np.abs(step).max(initial=0) < _STRENGTH_TOLERANCE:
            break
        # Damp large steps with log1p to keep Newton's method stable on a logistic likelihood.
        strengths += np.sign(step) * np.log1p(np.abs(step))
    else:
        raise ArithmeticError(
            f"a case's strength did not settle in {_MAX_STRENGTH_STEPS} steps"
        )
    failure_probs = np.zeros((len(graded_models), len(models)))
    failure_probs[case_idx, model_idx] = p
    return strengths, failure_probs


def _compute_derivatives(
    profile_counts: DataFrame, models: list[str], weaknesses: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each model's expected failures and the Hessian with case strengths profiled out."""
    n_models = len(models)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(n_models)
        hessian = np.zeros((n_models, n_models))
        for batch in batches:
            _, p = _solve_strengths(
                batch["models"], batch["n_failed"], models, weaknesses
            )
            n, variance = batch["n"].to_numpy(), p * (1 - p)
            expected += n @ p
            correction_weights = n / (variance.sum(axis=1) + 1)
            hessian += (
                np.diag(n @ variance) - (variance.T * correction_weights) @ variance
            )
        values = np.append(expected, hessian)
        yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    partial_sums = profile_counts.mapInArrow(
        aggregate_partition, "cell bigint, value double"
    )
    cells = sorted(sum_counts(partial_sums, ["cell"], "value").collect())
    totals = np.array([value for _, value in cells])
    return totals[:n_models], totals[n_models:].reshape(n_models, n_models)


def fit_weaknesses(
    profile_counts: DataFrame,
    failures_by_model: Mapping[str, int],
    tolerance: float = 1e-5,
    max_iterations: int = 50,
) -> FitResult:
    """Fit model weaknesses from failure counts and the distinct profiles with their counts ``n``.

    Iteration stops after a step smaller than ``tolerance``. Convergence is quadratic, so the
    remaining error is roughly ``tolerance`` squared.
    """
    models = list(failures_by_model)
    observed = np.array(list(failures_by_model.values()))
    weaknesses = np.zeros(len(models))
    iterations = 0
    converged = not models
    while not converged and iterations < max_iterations:
        expected, hessian = _compute_derivatives(profile_counts, models, weaknesses)
        step = np.linalg.solve(
            hessian + np.eye(len(models)), observed - expected - weaknesses
        )
        step_norm = float(np.abs(step).max())
        weaknesses = weaknesses + step / max(1.0, step_norm)
        iterations = iterations + 1
        converged = step_norm < tolerance
    return FitResult(models, weaknesses, iterations, converged)
