"""Grade document quality using ordinal regression on hashed text features.

The model is a cumulative-link (proportional odds) model (McCullagh 1980). A single weight vector maps a text
to a latent score (``merit``), and ordered thresholds convert that score to a probability for each grade:

    P(grade >= g) = sigmoid(merit - threshold[g])

Because the weights are shared, every rating informs every threshold and the cumulative probabilities cannot cross.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, exp, expr, lit

from tallyhound.llm.documents import TEXT_BYTES_SQL
from tallyhound.llm.training import sample_labelled_documents, minimise, sigmoid
from tallyhound.llm.words import hashes_of

# Word shapes preserve punctuation and length: "Hello," is "UXXXX,". Uppercase distinguishes shapes from words.
_LOWERCASE_BYTES = string.ascii_lowercase.encode() + bytes(range(128, 256))
_WORD_SHAPE_TABLE = bytes.maketrans(
    _LOWERCASE_BYTES + (string.ascii_uppercase + string.digits).encode(),
    b"X" * len(_LOWERCASE_BYTES) + b"U" * 26 + b"D" * 10,
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: ascending grades, a threshold for each grade but the lowest, and hashed feature weights."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def merit(self) -> Column:
        """Return the linear score of each row's full ``text``. Null text is treated as empty."""
        weights = self.weights

        @arrow_udf("double")
        def merit(texts: pa.Array) -> pa.Array:
            features = (
                extract_hashed_features(text.as_py(), len(weights)) for text in texts
            )
            return pa.array(
                [weights[indices] @ values for indices, values in features],
                pa.float64(),
            )

        # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
        return merit.asNondeterministic()(expr(TEXT_BYTES_SQL))

    def tail_probability(self, score: Column, grade: int) -> Column:
        """Return the probability of ``grade`` or higher."""
        for model_grade, threshold in zip(self.grades, (None, *self.thresholds)):
            if model_grade >= grade:
                return (
                    lit(1.0) if threshold is None else 1 / (1 + exp(threshold - score))
                )
        return lit(0.0 if self.grades else None).cast("double")

    def expected_grade(self, score: Column) -> Column:
        """Return the probability-weighted mean grade."""
        adjacent_grades = zip(self.grades, self.grades[1:])
        lowest = lit(self.grades[0] if self.grades else None).cast("double")
        return sum(
            (
                (upper - lower) * self.tail_probability(score, upper)
                for lower, upper in adjacent_grades
            ),
            lowest,
        )


def extract_hashed_features(
    body: bytes, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature indices and values for a text's words, word shapes, length and type-token ratio."""
    words = Counter(body.lower().split())
    shapes = Counter(body.translate(_WORD_SHAPE_TABLE).split())
    counts = np.fromiter([*words.values(), *shapes.values()], np.float64)
    n_words = int(counts.sum()) // 2
    doc_features = [
        b"length %d" % n_words.bit_length(),
        b"variety %d" % (10 * len(words) // max(n_words, 1)),
    ]
    values = np.concatenate(
        [np.sqrt(counts / max(n_words, 1)), np.ones(len(doc_features))]
    )
    return (hashes_of([*words, *shapes, *doc_features]) % np.uint64(n_features)).astype(
        np.int32
    ), values


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    label_column: str = "grade",
    *,
    n_features: int = 1 << 17,
    ridge: float = 0.3,
    max_rows: int = 6_000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Fit the model to integer ratings (higher is better) by penalised maximum likelihood.

    Training uses at most ``max_rows`` documents and ``max_bytes`` bytes from ``sample_labelled_documents``. Grades
    need not be evenly spaced. A sample with one grade always predicts that grade; an empty sample predicts null.
    """
    sample = sample_labelled_documents(
        documents, ratings, label_column, max_rows, max_bytes
    )
    grades, levels = np.unique(sample.labels, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            tuple(grades.tolist()), (), np.zeros(n_features, np.float32)
        )
    features = [extract_hashed_features(body, n_features) for body in sample.bodies]
    loss_fn = OrdinalLoss.of(features, levels, sample.weights, n_features, ridge)
    params = minimise(loss_fn, np.zeros(n_features + len(grades) - 1), steps=150)
    thresholds = _to_ordered_thresholds(params[n_features:])
    return QualityModel(
        tuple(grades.tolist()),
        tuple(thresholds.tolist()),
        params[:n_features].astype(np.float32),
    )


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Convert unconstrained parameters (the first threshold, then log gaps) to increasing thresholds."""
    return np.cumsum(np.concatenate([raw_thresholds[:1], np.exp(raw_thresholds[1:])]))


@dataclass(frozen=True)
class OrdinalLoss:
    """The penalised negative log-likelihood of sparse rows, as a function of weights and unconstrained thresholds."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray
    levels: np.ndarray
    row_weights: np.ndarray
    slots: int
    ridge: float

    @classmethod
    def of(
        cls,
        features: list,
        levels: np.ndarray,
        row_weights: np.ndarray,
        n_features: int,
        ridge: float,
    ) -> OrdinalLoss:
        """Build the loss from ``extract_hashed_features`` rows and their zero-based grade indices in ``levels``."""
        columns, values = zip(*features)
        lengths = np.fromiter(map(len, columns), np.int64)
        return cls(
            np.concatenate(columns),
            np.concatenate(values),
            lengths,
            levels,
            row_weights,
            n_features,
            ridge,
        )

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[: self.slots]
        raw_thresholds = params[self.slots :]
        scores = np.add.reduceat(
            weights[self.columns] * self.values, np.cumsum(self.lengths) - self.lengths
        )
        bounds = np.concatenate(
            [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
        )
        lower = bounds[self.levels] - scores
        upper = bounds[self.levels + 1] - scores
        # Compute sigmoid(upper) - sigmoid(lower) as a product for numerical stability in the tails.
        gap_factor = -np.expm1(lower - upper)
        log_probs = (
            np.log(gap_factor) - np.logaddexp(0, -upper) - np.logaddexp(0, lower)
        )
        grad_upper = -self.row_weights * (sigmoid(-upper) + 1 / gap_factor - 1)
        grad_lower = self.row_weights * (sigmoid(lower) + 1 / gap_factor - 1)

        grad_scores = np.repeat(-grad_upper - grad_lower, self.lengths)
        grad_weights = (
            np.bincount(self.columns, self.values * grad_scores, self.slots)
            + self.ridge * weights
        )
        grad_bounds = np.bincount(self.levels, grad_lower, len(bounds)) + np.bincount(
            self.levels + 1, grad_upper, len(bounds)
        )
        grad_raw_thresholds = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.concatenate(
            [[1], np.exp(raw_thresholds[1:])]
        )
        loss = self.ridge / 2 * weights @ weights - self.row_weights @ log_probs
        return loss, np.concatenate([grad_weights, grad_raw_thresholds])


def grade_documents(
    documents: DataFrame, model: QualityModel, min_grade: int, confidence: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, expected_grade, tail_probability, kept)`` for every row, including duplicates.

    ``tail_probability`` is the probability of ``min_grade`` or higher. A row is kept unless that is below
    ``confidence``, so a model fitted on no ratings keeps every row. Null texts count as empty, and other columns are
    ignored. Long texts are graded in full, using memory proportional to word count. Empty input returns no rows.
    """
    score = col("merit")
    tail_prob = model.tail_probability(score, min_grade)
    return documents.select("doc_id", model.merit().alias("merit")).select(
        "doc_id",
        model.expected_grade(score).alias("expected_grade"),
        tail_prob.alias("tail_probability"),
        coalesce(tail_prob >= confidence, lit(True)).alias("kept"),
    )


def filter_by_grade(
    documents: DataFrame, model: QualityModel, min_grade: int, confidence: float = 0.5
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``kept``, unchanged and without a shuffle."""
    return documents.filter(
        coalesce(
            model.tail_probability(model.merit(), min_grade) >= confidence, lit(True)
        )
    )
