"""Bounded sampling of labelled documents, and the optimiser used to fit the classifiers."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tallyhound.llm.documents import DOCUMENT_KEY, bodies
from tallyhound.storage import checkpoint
from tallyhound.tables import require_columns

# Selects a fifth of all ids as a holdout set. Exclude their labels from training to use them for evaluation.
IS_HELD_OUT_SQL = "coalesce(crc32(binary(string(doc_id))) % 5 = 0, false)"
_MAX_CLASSES = 1000


@dataclass(frozen=True)
class LabelledSample:
    """Full texts with their labels. The sample weights average 1 and restore the original class distribution."""

    bodies: list[bytes]
    labels: np.ndarray
    weights: np.ndarray


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    max_bytes: int,
) -> LabelledSample:
    """Return a deterministic stratified sample of at most ``max_rows`` labelled texts and ``max_bytes`` bytes.

    Classes are sampled about equally until they run out of rows, so rare classes are well represented. Null
    labels and labels with no matching document are ignored. A document with several labels takes the highest,
    and duplicate rows count once.
    """
    require_columns(labels, ["doc_id", label_column], "the labels")
    valid_labels = labels.select(
        col("doc_id").cast("bigint"), col(label_column).cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    valid_labels = checkpoint(
        valid_labels.join(
            bodies(documents).select("doc_id").distinct().hint("merge"),
            "doc_id",
            "left_semi",
        )
    )
    class_sizes = dict(valid_labels.groupBy("label").count().take(_MAX_CLASSES + 1))
    if len(class_sizes) > _MAX_CLASSES:
        raise ValueError(
            f"{label_column} has over {_MAX_CLASSES} values, so it is a measurement and not a class or grade"
        )
    if not class_sizes:
        return LabelledSample([], np.zeros(0, np.int32), np.zeros(0))

    class_size_sql = f"map({', '.join(f'{label}, {size}D' for label, size in class_sizes.items())})[label]"
    sampled_labels = valid_labels.selectExpr(
        "*", f"shiftrightunsigned(xxhash64(doc_id), 1) * {class_size_sql} AS turn"
    )
    sampled_labels = sampled_labels.orderBy("turn", "doc_id").limit(max_rows)
    texts = (
        bodies(documents)
        .filter(f"length(body) <= {max_bytes}")
        .join(broadcast(sampled_labels), "doc_id")
    )
    texts = checkpoint(texts.dropDuplicates(list(DOCUMENT_KEY)))
    lengths = (
        texts.selectExpr(*DOCUMENT_KEY, "turn", "length(body) AS bytes")
        .orderBy("turn", *DOCUMENT_KEY)
        .limit(max_rows)
    )
    running_totals = lengths.selectExpr(
        *DOCUMENT_KEY, "sum(bytes) OVER (ORDER BY turn, doc_id, edition) AS total"
    )
    sampled_texts = texts.join(
        broadcast(running_totals.filter(f"total <= {max_bytes}")),
        list(DOCUMENT_KEY),
        "left_semi",
    )

    sample_table = sampled_texts.toArrow().sort_by(
        [(name, "ascending") for name in ("turn", *DOCUMENT_KEY)]
    )
    label_values = sample_table["label"].to_numpy()
    classes, class_indices, sample_counts = np.unique(
        label_values, return_inverse=True, return_counts=True
    )
    weights = (np.array([class_sizes[label] for label in classes]) / sample_counts)[
        class_indices
    ]
    return LabelledSample(
        sample_table["body"].to_pylist(),
        label_values,
        weights * len(weights) / max(weights.sum(), 1),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    steps: int = 300,
) -> np.ndarray:
    """Minimise a smooth function with L-BFGS (Liu and Nocedal 1989). ``loss_fn`` returns the loss and its gradient."""
    loss, gradient = loss_fn(params)
    history = deque(maxlen=10)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(40):
            trial_params = params + step_size * direction
            trial_loss, trial_gradient = loss_fn(trial_params)
            if trial_loss <= loss + 1e-4 * step_size * (gradient @ direction):
                break
        if not loss - trial_loss > 1e-8 * (1 + abs(loss)):
            break
        param_delta = trial_params - params
        grad_delta = trial_gradient - gradient
        if param_delta @ grad_delta > 0:
            history.append((param_delta, grad_delta))
        params = trial_params
        loss = trial_loss
        gradient = trial_gradient
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ vector / (param_delta @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    vector = vector * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        vector = (
            vector
            + (alpha - grad_delta @ vector / (param_delta @ grad_delta)) * param_delta
        )
    return vector
