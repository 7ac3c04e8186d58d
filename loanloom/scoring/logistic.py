"""Ridge logistic regression using Newton's method, with each iteration's aggregations computed in Spark.

It converges in five or six passes over the data. On the scorecard's collinear indicator terms, MLlib's L-BFGS needs
over a hundred to reach four-digit accuracy. Models with disjoint terms are fitted in the same passes.

Only the Hessian's leading block and remaining diagonal are collected, so its size is linear in the number of terms. If
there are terms beyond that block, extra passes compute full Hessian-vector products until the Newton step converges.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.operators.lineage import persisted

# Convergence is quadratic, so the error after a step this small is roughly the step size squared.
_STEP_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100
_LEADING_TERMS = 1024

_LinearOperator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Derivatives:
    """The loss, gradient and collected Hessian entries (in COO format) at one point."""

    loss: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvature: np.ndarray

    def solve(self, target: np.ndarray) -> np.ndarray:
        """Solve `H @ x = target`, where `H` consists of the collected Hessian entries."""
        diagonal = np.bincount(
            self.rows, self.curvature * (self.rows == self.columns), len(target)
        )

        def matvec(vector: np.ndarray) -> np.ndarray:
            return np.bincount(
                self.rows, self.curvature * vector[self.columns], len(vector)
            )

        return _conjugate_gradients(
            matvec, lambda vector: vector / diagonal, target, tolerance=1e-20
        )


def fit_logistic(
    examples: DataFrame, penalties: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the coefficients that minimize the total log loss plus an L2 penalty weighted by `penalties`.

    Each example has a 0/1 `label` and two arrays whose length is the same across examples: `terms` (coefficient
    indices) and their `values`. The most frequent terms should have the lowest indices.
    """
    with persisted(examples):
        return _minimize_newton(examples, penalties, start)


def _minimize_newton(
    examples: DataFrame, penalties: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Run Newton's method with backtracking, halving any step that increases the loss."""
    best_coefficients = start
    best_loss = np.inf
    step = np.zeros_like(start)
    for _ in range(_MAX_ITERATIONS):
        trial = _compute_derivatives(examples, best_coefficients + step, penalties)
        if trial.loss > best_loss:
            step = step / 2
        else:
            best_coefficients = best_coefficients + step
            best_loss = trial.loss
            step = _newton_step(examples, best_coefficients, penalties, trial)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return best_coefficients + step
    raise RuntimeError(
        f"logistic regression did not converge in {_MAX_ITERATIONS} steps"
    )


def _compute_derivatives(
    examples: DataFrame, coefficients: np.ndarray, penalties: np.ndarray
) -> _Derivatives:
    num_terms = len(coefficients)
    indices, entries = _sum_sparse_entries(
        examples, partial(_bordered_hessian, coefficients, _LEADING_TERMS)
    )
    rows, columns = np.divmod(indices, num_terms + 1)
    in_hessian = columns < num_terms
    in_gradient = (columns == num_terms) & (rows < num_terms)
    diagonal = np.arange(num_terms)
    return _Derivatives(
        loss=entries[rows == num_terms].sum() + penalties @ coefficients**2,
        gradient=np.bincount(rows[in_gradient], entries[in_gradient], num_terms)
        + 2 * penalties * coefficients,
        rows=np.concatenate([rows[in_hessian], diagonal]),
        columns=np.concatenate([columns[in_hessian], diagonal]),
        curvature=np.concatenate([entries[in_hessian], 2 * penalties]),
    )


def _newton_step(
    examples: DataFrame,
    coefficients: np.ndarray,
    penalties: np.ndarray,
    at: _Derivatives,
) -> np.ndarray:
    """Solve Hessian * step = -gradient."""
    if len(coefficients) <= _LEADING_TERMS:
        return at.solve(-at.gradient)

    def matvec(vector: np.ndarray) -> np.ndarray:
        indices, entries = _sum_sparse_entries(
            examples, partial(_hessian_vector_product, coefficients, vector)
        )
        return np.bincount(indices, entries, len(vector)) + 2 * penalties * vector

    return _conjugate_gradients(matvec, at.solve, -at.gradient, tolerance=1e-6)


def _conjugate_gradients(
    times: _LinearOperator,
    preconditioner: _LinearOperator,
    target: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    solution, residual = np.zeros(len(target)), target
    direction = preconditioner(residual)
    error = initial_error = residual @ direction
    for _ in range(10 * len(target)):
        if error <= tolerance * initial_error:
            break
        product = times(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned_residual = preconditioner(residual)
        previous_error = error
        error = residual @ preconditioned_residual
        direction = preconditioned_residual + error / previous_error * direction
    return solution


def _sum_sparse_entries(
    examples: DataFrame, compute_entries: Callable[[pa.RecordBatch], tuple]
) -> list[np.ndarray]:
    """Apply `compute_entries` to each batch and sum the entries by index. Return the distinct indices and sums."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(
                list(compute_entries(batch)), ["cell", "amount"]
            ).group_by("cell", use_threads=False)
            yield from grouped.aggregate([("amount", "sum")]).rename_columns(
                {"amount_sum": "amount"}
            ).to_batches()

    totals = (
        examples.mapInArrow(compute_partial_sums, "cell long, amount double")
        .groupBy("cell")
        .sum("amount")
    )
    return [column.to_numpy() for column in totals.toArrow().columns]


def _bordered_hessian(
    coefficients: np.ndarray, leading: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's sparse Hessian entries, with the gradient as an extra column and the loss at bottom right."""
    num_terms = len(coefficients)
    labels = batch["label"].to_numpy()
    terms, values, log_odds, probabilities = _predict(coefficients, batch)
    rows = terms[:, :, None]
    columns = np.column_stack([terms, np.full(len(labels), num_terms)])[:, None, :]
    factors = np.column_stack(
        [
            values * (probabilities * (1 - probabilities))[:, None],
            probabilities - labels,
        ]
    )
    collect_mask = (
        (np.maximum(rows, columns) < leading)
        | (rows == columns)
        | (columns == num_terms)
    )
    indices = (rows * (num_terms + 1) + columns)[collect_mask]
    entries = (values[:, :, None] * factors[:, None, :])[collect_mask]
    loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
    return np.append(indices, num_terms * (num_terms + 1) + num_terms), np.append(
        entries, loss
    )


def _hessian_vector_product(
    coefficients: np.ndarray, vector: np.ndarray, batch: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    terms, values, _, probabilities = _predict(coefficients, batch)
    weighted_projection = (
        probabilities * (1 - probabilities) * (vector[terms] * values).sum(axis=1)
    )
    return terms.ravel(), (values * weighted_projection[:, None]).ravel()


def _predict(coefficients: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return term indices, values, log odds and predicted probabilities, with one row per example."""
    terms = batch["terms"].flatten().to_numpy().reshape(len(batch), -1).astype(np.int64)
    values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
    log_odds = (coefficients[terms] * values).sum(axis=1)
    return terms, values, log_odds, np.exp(-np.logaddexp(0, -log_odds))
