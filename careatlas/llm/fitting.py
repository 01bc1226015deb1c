"""Shared utilities for model fitting: bounded stratified sampling and score calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    pmod,
    row_number,
    try_divide,
    xxhash64,
)

from careatlas.sources.tables import create_literal_table

MAX_STRATA = 1000
_OVERSAMPLING_FACTOR = 3
_MIN_SAMPLE_ROWS = 32
_HASH_RANGE = 1 << 52

_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 100


def bounded_stratified_sample(
    df: DataFrame,
    stratum_col: str,
    key_col: str,
    budget: int,
    row_size: Column | None = None,
) -> DataFrame:
    """Sample distinct rows from each non-null stratum, up to a per-stratum ``budget``.

    In each stratum, the total ``row_size`` of all sampled rows except the last is below ``budget``. Without
    ``row_size``, the budget is a row count. Rows are selected in order of the hash of ``key_col``, so the sample
    does not depend on partitioning. Adds ``draw`` (1-based rank in the sample) and ``stratum_rows`` (input row count
    of the stratum). A hash pre-filter reduces each stratum to a few times its budget, which bounds the sort per task.
    """
    row_size = lit(1) if row_size is None else row_size
    row_count = count("*")
    sampling_rate = greatest(
        try_divide(lit(float(_OVERSAMPLING_FACTOR * budget)), F.sum(row_size)),
        _MIN_SAMPLE_ROWS / row_count,
    )
    stats_df = (
        df.dropna(subset=stratum_col)
        .groupBy(stratum_col)
        .agg(row_count.alias("stratum_rows"), sampling_rate.alias("_rate"))
    )
    strata = stats_df.take(MAX_STRATA + 1)
    if len(strata) > MAX_STRATA:
        raise ValueError(f"{stratum_col} has more than {MAX_STRATA} different values")

    hash_fraction = (
        pmod(xxhash64(lit("sample"), key_col), lit(_HASH_RANGE)) / _HASH_RANGE
    )
    rates_df = broadcast(create_literal_table(df.sparkSession, strata, stats_df.schema))
    candidates_df = (
        df.join(rates_df, stratum_col)
        .filter(hash_fraction < col("_rate"))
        .drop("_rate")
        .distinct()
    )
    running_window = (
        Window.partitionBy(stratum_col)
        .orderBy(hash_fraction, *df.columns)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked_df = candidates_df.withColumns(
        {
            "draw": row_number().over(running_window),
            "_spent": F.sum(row_size).over(running_window) - row_size,
        }
    )
    return ranked_df.filter(col("_spent") < budget).drop("_spent")


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps raw scores to a probability (Platt scaling), with one slope per score."""

    intercept: float
    slopes: tuple[float, ...]

    def probability(self, scores: Sequence[np.ndarray]) -> np.ndarray:
        return _sigmoid(
            self.intercept
            + sum(
                slope * score for slope, score in zip(self.slopes, scores, strict=True)
            )
        )

    def refitted(
        self,
        scores: Sequence[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray | int = 1,
    ) -> Calibration:
        """Fit a new calibration to ``labels``, with weak L2 regularization towards the current parameters.

        Regularization keeps the slopes finite on separable data and leaves the parameters unchanged on empty input.
        """
        features = np.column_stack([np.ones(len(labels)), *scores])
        prior = np.array([self.intercept, *self.slopes])

        def compute_loss(parameters: np.ndarray) -> float:
            logits = features @ parameters
            log_loss = np.sum(weights * (np.logaddexp(0, logits) - labels * logits))
            return log_loss + _PRIOR_STRENGTH / 2 * np.sum((parameters - prior) ** 2)

        coefficients = prior
        for _ in range(_NEWTON_STEPS):
            predicted = _sigmoid(features @ coefficients)
            gradient = features.T @ (
                weights * (predicted - labels)
            ) + _PRIOR_STRENGTH * (coefficients - prior)
            hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
            step = np.linalg.solve(
                hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient
            )
            while compute_loss(coefficients - step) > compute_loss(coefficients):
                step /= 2
            coefficients = coefficients - step
            if np.abs(step).max() < 1e-9:
                break
        intercept, *slopes = coefficients.tolist()
        return Calibration(intercept, tuple(slopes))
