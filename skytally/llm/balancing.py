"""Entropy balancing: find the sampling rates closest to uniform that satisfy word count targets.

Following Hainmueller, "Entropy Balancing for Causal Effects" (2012), the rates that minimise the
relative entropy to the corpus are `exp` of a sum of Lagrange multipliers, one for each constraint
that applies to a document; here they are also capped. The multipliers minimise a convex dual.
Spark aggregates its value, gradient and Hessian, and the driver takes a damped Newton step.
"""

import json
import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    explode,
    from_json,
    greatest,
    least,
    lit,
    size,
    when,
)

_MAX_ITERATIONS = 80
_TOLERANCE = 1e-9
_MIN_DAMPING = 1e-6
# A multiplier low enough that its sampling rates underflow to exactly 0.
_EXCLUDED = -1e12


class _DualTerms(NamedTuple):
    """The dual objective's data term, the words sampled per constraint, and the sparse Hessian."""

    potential: float
    taken: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvature: np.ndarray


def _sum_multipliers(multipliers: np.ndarray) -> Column:
    values = from_json(lit(json.dumps(multipliers.tolist())), "array<double>")
    return aggregate("constraints", lit(0.0), lambda acc, index: acc + values[index])


def _sampling_rate(log_rate: Column, max_rate: float) -> Column:
    return exp(least(log_rate, lit(math.log(max_rate))))


def _compute_dual_terms(
    cells: DataFrame, multipliers: np.ndarray, max_rate: float
) -> _DualTerms:
    excess = greatest(col("tilt") - math.log(max_rate), lit(0.0))
    sampled = col("words") * _sampling_rate(col("tilt"), max_rate)
    entries = (
        cells.withColumn("tilt", _sum_multipliers(multipliers))
        .withColumn("row", explode("constraints"))
        .withColumn("column", explode("constraints"))
        .groupBy("row", "column")
        .agg(
            F.sum(sampled * (1 + excess) / size("constraints") ** 2),
            F.sum(when(col("row") == col("column"), sampled).otherwise(0)),
            F.sum(when(excess == 0, sampled).otherwise(0)),
        )
    )
    rows, columns, potential, sampled, hessian = np.reshape(
        sorted(entries.collect()), (-1, 5)
    ).T
    rows = rows.astype(int)
    columns = columns.astype(int)
    totals = np.bincount(rows, sampled, len(multipliers))
    return _DualTerms(potential.sum(), totals, rows, columns, hessian)


def _newton_step(terms: _DualTerms, targets: np.ndarray, damping: float) -> np.ndarray:
    """Solve the damped Newton system by conjugate gradients, so that the Hessian stays sparse.

    Residuals are measured on a log scale. This matches the gradient near the solution, and far from
    it avoids the overshoot of stepping along an exponential.
    """
    num_targets = len(targets)
    is_active = targets > 0
    scale = np.where(is_active, terms.taken, 1.0)
    residual = scale * np.log(np.where(is_active, targets, 1.0) / scale)
    diagonal = damping * scale + np.bincount(
        terms.rows, terms.curvature * (terms.rows == terms.columns), num_targets
    )
    step = np.zeros(num_targets)
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(2 * num_targets):
        if norm_sq <= 1e-24 * initial_norm_sq:
            break
        matvec = np.bincount(
            terms.rows, terms.curvature * direction[terms.columns], num_targets
        )
        matvec += damping * scale * direction
        step_size = norm_sq / (direction @ matvec)
        step = step + step_size * direction
        residual = residual - step_size * matvec
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return step


def fit_sampling_rates(
    cells: DataFrame, targets: np.ndarray, max_rate: float
) -> DataFrame:
    """Add a sampling `rate` to each cell, so that constraint n receives `targets[n]` words.

    Each cell has a `words` count and the indices of the `constraints` that apply to it.
    Unconstrained cells get rate 1. Raises ValueError if the targets are infeasible with rates up to
    `max_rate`.
    """
    multipliers = np.where(targets > 0, 0.0, _EXCLUDED)
    terms = _compute_dual_terms(cells, multipliers, max_rate)
    damping = 0.01
    if np.any(terms.taken * max(max_rate, 1) < targets * (1 - _TOLERANCE)):
        raise ValueError(
            f"A target is more than {max_rate} times the words that count towards it"
        )
    for _ in range(_MAX_ITERATIONS):
        if np.all(np.abs(terms.taken - targets) <= _TOLERANCE * targets):
            return cells.withColumn(
                "rate",
                F.round(_sampling_rate(_sum_multipliers(multipliers), max_rate), 9),
            )
        step = _newton_step(terms, targets, damping)
        trial_terms = _compute_dual_terms(cells, multipliers + step, max_rate)
        improvement = terms.potential - trial_terms.potential + step @ targets
        if improvement >= -1e-10 * terms.potential and np.all(
            trial_terms.taken[targets > 0] > 0
        ):
            multipliers = multipliers + step
            terms = trial_terms
            damping = max(damping / 100, _MIN_DAMPING)
        else:
            damping = max(damping * 10, 0.01)
    raise ValueError(
        f"The targets contradict each other, or need rates above {max_rate}"
    )
