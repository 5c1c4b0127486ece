"""Shared training utilities: label sampling, the Adam optimiser and logistic regression."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from cratebook.llm.ragged import as_row_view

Weights = dict[str, np.ndarray]


def resolve_labels(labels_df: DataFrame) -> DataFrame:
    """Return one `label` per `doc_id`, ignoring non-binary labels and resolving conflicts to 1."""
    valid_df = labels_df.filter(
        isnotnull("doc_id") & col("label").cast("int").isin(0, 1)
    )
    return valid_df.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )


def sample_labels(
    docs: DataFrame, labels_df: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to `max_per_label` IDs from `docs` for each label.

    IDs are selected in order of their hash (`draw`), and the result has a broadcast hint.
    """
    matched_df = resolve_labels(labels_df).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    hashed_df = matched_df.withColumn("draw", xxhash64("doc_id"))
    negative_df, positive_df = (
        hashed_df.filter(col("label") == label).orderBy("draw").limit(max_per_label)
        for label in (0, 1)
    )
    return broadcast(negative_df.union(positive_df))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float = 1.0
) -> np.ndarray:
    """Fit an L2-regularised logistic regression using damped Newton steps.

    Returns the coefficients followed by the intercept.
    """
    design = np.column_stack([features, np.ones(len(labels))])
    signs = 2.0 * labels - 1

    def compute_loss(coefs: np.ndarray) -> float:
        return (
            weights @ np.logaddexp(0, -signs * (design @ coefs))
            + penalty * coefs @ coefs / 2
        )

    coefs = np.zeros(design.shape[1])
    for _ in range(30):
        probs = sigmoid(design @ coefs)
        gradient = design.T @ (weights * (probs - labels)) + penalty * coefs
        weighted_design = design * np.sqrt(weights * probs * (1 - probs))[:, None]
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + penalty * np.eye(len(coefs)), gradient
        )
        if gradient @ step < 1e-3:
            break
        while compute_loss(coefs - step) > compute_loss(coefs):
            step /= 2
        coefs -= step
    return coefs


def predict_logits(coefs: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the logit for each row, using coefficients from `fit_logistic`."""
    return features @ coefs[:-1] + coefs[-1]


class RowGradient(NamedTuple):
    """A sparse gradient of a large table, holding only the distinct rows used by a batch."""

    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(cls, rows: np.ndarray, values: np.ndarray) -> "RowGradient":
        """Build a sparse gradient, summing the values of duplicate row indices."""
        row_mask = np.zeros(int(rows.max(initial=0)) + 1, bool)
        row_mask[rows] = True
        unique_rows = np.flatnonzero(row_mask)
        inverse_indices = np.empty(len(row_mask), np.intp)
        inverse_indices[unique_rows] = np.arange(len(unique_rows))
        inverse_indices = inverse_indices.take(rows)
        n_cols = values.shape[1]
        # View the values as complex numbers to accumulate two columns at a time.
        padded = np.pad(values, ((0, 0), (0, 1))) if n_cols % 2 else values
        packed = np.ascontiguousarray(padded, np.float64).view(np.complex128)
        totals = np.zeros((len(unique_rows), packed.shape[1]), packed.dtype)
        flat_indices = (
            np.arange(totals.size).reshape(totals.shape).take(inverse_indices, axis=0)
        )
        np.add.at(totals.reshape(-1), flat_indices.ravel(), packed.ravel())
        return cls(
            unique_rows, totals.view(np.float64)[:, :n_cols].astype(values.dtype)
        )


Gradients = dict[str, np.ndarray | RowGradient]


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Sparse gradients update only their own rows."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {
            name: np.zeros(array.shape, array.dtype) for name, array in weights.items()
        }
        self._squares = {
            name: np.zeros(array.shape, array.dtype) for name, array in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Gradients, lr: float) -> None:
        """Apply one optimisation step, updating the weights in place."""
        self._steps += 1
        lr *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            arrays = self._weights[name], self._means[name], self._squares[name]
            if isinstance(gradient, RowGradient):
                gathered_rows = [array.take(gradient.rows, axis=0) for array in arrays]
                _apply_adam_update(*gathered_rows, gradient.values, lr)
                for array, rows in zip(arrays, gathered_rows, strict=True):
                    as_row_view(array)[gradient.rows] = as_row_view(rows)
            else:
                _apply_adam_update(*arrays, gradient, lr)


def _apply_adam_update(
    weights: np.ndarray,
    exp_avg: np.ndarray,
    exp_avg_sq: np.ndarray,
    gradient: np.ndarray,
    lr: float,
) -> None:
    exp_avg *= 0.9
    exp_avg += 0.1 * gradient
    exp_avg_sq *= 0.99
    exp_avg_sq += 0.01 * gradient * gradient
    weights -= lr * exp_avg / (np.sqrt(exp_avg_sq) + 1e-4)
