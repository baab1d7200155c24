"""A linear support vector machine on unscaled features, trained to a target duality gap.

The hinge loss max(0, z) is smoothed to (z + sqrt(z^2 + t^2)) / 2 and minimized by Newton's method,
decreasing t until the gap is within tolerance (following Chapelle, 2007). Each step takes one pass
over the data.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.param import TypeConverters
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.learning.base import PatternLearner, PatternModel
from tabstack.learning.blocks import Block
from tabstack.learning.counts import (
    MISSING,
    NEGATIVES,
    POSITIVES,
    PatternCounts,
    finite_or_null,
)
from tabstack.learning.passes import Passes, Scorer, count_labels
from tabstack.params import Stage, param

_SMOOTHING_LEVELS = [4.0**-level for level in range(20)]
_STEP_LENGTHS = [2.0**-exponent for exponent in range(40)]
_MAX_STEPS_PER_LEVEL = 100
_MISSING_FEATURE_MESSAGE = (
    "a linear SVM cannot weigh a missing feature: fill it, or set missingValue"
)


class _SolverState(NamedTuple):
    """The coefficients (weights, then intercept) and the smoothed problem evaluated at them."""

    coefficients: np.ndarray
    objective: float
    duality_gap: float
    gradient: np.ndarray
    hessian: np.ndarray


def _fill_missing(values: np.ndarray, missing_value: float | None) -> np.ndarray:
    if not (is_missing := values == MISSING).any():
        return values
    if missing_value is None:
        raise ValueError(_MISSING_FEATURE_MESSAGE)
    return np.where(is_missing, missing_value, values)


def _smoothed_hinge(
    coefficients: np.ndarray,
    smoothing: float,
    missing_value: float | None,
    block: Block,
) -> np.ndarray:
    """Return a block's loss, duality gap, gradient and flattened Hessian as one array."""
    inputs = np.vstack(
        [_fill_missing(block.values, missing_value), np.ones(block.values.shape[1])]
    )
    signs = np.array([[-1.0], [1.0]])
    violation = 1 - signs * (coefficients @ inputs)
    smooth_abs = np.hypot(violation, smoothing)
    smoothing_error = smoothing**2 / (smooth_abs + abs(violation)) / 2
    loss = block.counts * (np.maximum(violation, 0) + smoothing_error)
    gap = block.counts * abs(violation) * smoothing_error / smooth_abs
    gradient = inputs @ (-signs * loss / smooth_abs).sum(axis=0)
    hessian = (
        inputs * (block.counts * smoothing**2 / (2 * smooth_abs**3)).sum(axis=0)
    ) @ inputs.T
    return np.concatenate([[loss.sum(), gap.sum()], gradient, hessian.ravel()])


@dataclass(frozen=True)
class _SvmTrainer:
    model_schema = pa.schema(
        {"weights": pa.list_(pa.float64()), "intercept": pa.float64()}
    )
    n_parts = 1

    cost: float
    tolerance: float
    missing_value: float | None

    def train(self, passes: Passes, part: int) -> pa.Table:
        negatives, positives = count_labels(passes)
        coefficients = np.zeros(passes.n_features + 1)
        if negatives and positives:
            coefficients = self._minimize(passes, coefficients)
        else:
            coefficients[-1] = np.sign(positives - negatives)
        return pa.table(
            [[coefficients[:-1]], [coefficients[-1]]], schema=self.model_schema
        )

    def _minimize(self, passes: Passes, coefficients: np.ndarray) -> np.ndarray:
        for smoothing in _SMOOTHING_LEVELS:
            state = self._descend(
                partial(self._evaluate, passes, smoothing), coefficients
            )
            coefficients = state.coefficients
            if state.duality_gap <= self.tolerance * state.objective:
                return coefficients
        raise ArithmeticError(
            f"the duality gap did not fall to a relative {self.tolerance}"
        )

    def _descend(self, evaluate, initial_coefficients: np.ndarray) -> _SolverState:
        """Take Newton steps with backtracking until the predicted decrease is negligible."""
        state = evaluate(initial_coefficients)
        for _ in range(_MAX_STEPS_PER_LEVEL):
            scale = np.sqrt(np.diag(state.hessian))
            scaled_hessian = state.hessian / np.outer(scale, scale)
            step = (
                np.linalg.lstsq(scaled_hessian, -state.gradient / scale, rcond=None)[0]
                / scale
            )
            decrease = -state.gradient @ step
            if decrease <= self.tolerance * state.objective / 1000:
                break
            for step_length in _STEP_LENGTHS:
                trial = evaluate(state.coefficients + step_length * step)
                if trial.objective <= state.objective - step_length * decrease / 4:
                    break
            state = trial
        return state

    def _evaluate(
        self, passes: Passes, smoothing: float, coefficients: np.ndarray
    ) -> _SolverState:
        n = len(coefficients)
        map_fn = partial(_smoothed_hinge, coefficients, smoothing, self.missing_value)
        sums = self.cost * passes.total(map_fn)
        (loss, gap), gradient, hessian = np.split(sums, [2, 2 + n])
        is_weight = np.arange(n) < n - 1
        weights = coefficients * is_weight
        return _SolverState(
            coefficients,
            objective=loss + weights @ weights / 2,
            duality_gap=gap,
            gradient=gradient + weights,
            hessian=hessian.reshape(n, n) + np.diag(is_weight),
        )


class _SvmParams(Stage):
    cost = param(
        "cost", "C, the weight of the summed hinge loss", TypeConverters.toFloat
    )
    missingValue = param(
        "missingValue", "what a missing feature counts as; None refuses it"
    )
    defaults = {"cost": 1.0, "missingValue": None}


class LinearSvmModel(_SvmParams, PatternModel):
    """Scores rows as the intercept plus the weighted features, using a native column expression."""

    def coefficients(self) -> tuple[list[float], float]:
        """Return the weights and intercept, or zeros if the training data was empty."""
        for row in self.rows.to_pylist():
            return row["weights"], row["intercept"]
        return [0.0] * len(self.get("inputCols")), 0.0

    def scorer(self) -> Scorer:
        coefficients = self.coefficients()
        missing_value = self.get("missingValue")
        return lambda values: _linear_score(
            *coefficients, _fill_missing(values, missing_value)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(self.outputs(self._score()))

    def summarize(self, counts: PatternCounts) -> DataFrame:
        """Evaluate the model on pattern counts.

        Returns one row with ``n_rows``, ``weights``, ``intercept``, ``objective`` and ``accuracy``,
        or an empty DataFrame if either class is absent.
        """
        weights, intercept = self.coefficients()
        score = self._score()
        negatives = F.col(NEGATIVES)
        positives = F.col(POSITIVES)
        zero = F.lit(0.0)
        n_rows = F.sum(negatives + positives)
        hinge = negatives * F.greatest(zero, 1 + score) + positives * F.greatest(
            zero, 1 - score
        )
        penalty = sum(weight**2 for weight in weights) / 2
        summary_df = counts.table.agg(
            n_rows.alias("n_rows"),
            F.lit(weights).alias("weights"),
            F.lit(intercept).alias("intercept"),
            (penalty + self.get("cost") * F.sum(hinge)).alias("objective"),
            (F.sum(F.when(score > 0, positives).otherwise(negatives)) / n_rows).alias(
                "accuracy"
            ),
            (F.least(F.sum(negatives), F.sum(positives)) > 0).alias("has_both_labels"),
        )
        return summary_df.where("has_both_labels").drop("has_both_labels")

    def _score(self) -> Column:
        missing_value = self.get("missingValue")
        fallback = (
            F.raise_error(_MISSING_FEATURE_MESSAGE)
            if missing_value is None
            else F.lit(missing_value)
        )
        values = [
            F.coalesce(finite_or_null(name), fallback) for name in self.get("inputCols")
        ]
        return _linear_score(*self.coefficients(), values)


def _linear_score(weights: list[float], intercept: float, features):
    """Compute the linear score from Spark columns or array rows, with identical rounding."""
    return sum(
        (weight * feature for weight, feature in zip(weights, features)), intercept
    )


class LinearSvm(_SvmParams, PatternLearner):
    """Minimizes half the squared L2 norm of the weights plus ``cost`` times total hinge loss."""

    model_type = LinearSvmModel

    tolerance = param(
        "tolerance", "the relative duality gap to reach", TypeConverters.toFloat
    )
    defaults = {"tolerance": 1e-5}

    def trainer(self) -> _SvmTrainer:
        return _SvmTrainer(
            self.get("cost"), self.get("tolerance"), self.get("missingValue")
        )
