"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on ordinary text. A window's *gain* is the number
of bytes saved by compressing it with the toxic dictionary instead of the ordinary one. A document is scored
on how many windows reach each gain threshold in its most toxic segment, so surrounding ordinary text cannot
dilute a toxic passage. The threshold weights are calibrated on labelled documents.

Toxic documents consist mostly of ordinary words, so a dictionary trained on their full text would mainly learn
general vocabulary. The toxic dictionary is therefore trained only on windows that distinguish toxic documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from tallyhound.llm.documents import TEXT_BYTES_SQL
from tallyhound.llm.training import (
    LabelledSample,
    sample_labelled_documents,
    minimise,
    sigmoid,
)
from tallyhound.llm.words import split_words, iter_shingles

GAIN_THRESHOLDS = np.arange(1, 8)
_WINDOWS_PER_SEGMENT = 200
_FRAGMENT_BYTES = 6
# A fragment indicates toxicity if its odds of occurring in toxic text are at least this multiple of the baseline ...
_MIN_TOXIC_ODDS = 20
# ... and its log-likelihood ratio reaches this value, as about one fragment in 400,000 does by chance.
_MIN_TOXIC_EVIDENCE = 11
# Compressible padding. Without it zstandard stores short windows uncompressed, which hides small gains.
_TAIL_PADDING = bytes(32)
_WINDOW_CACHE_SIZE = 400_000
_MIN_TRAINING_SIZE = 128
_RIDGE_PENALTY = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, the window length in words, and the calibrated weights of the gain thresholds."""

    toxic: bytes
    ordinary: bytes
    window_words: int
    weights: np.ndarray

    def score(self) -> Column:
        """Return the probability that a row's ``text`` is toxic, using all its windows. Text with no words scores 0."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            gain_scorer = make_gain_scorer(self.toxic, self.ordinary)
            for texts in batches:
                scores = np.zeros(len(texts))
                for i, text in enumerate(texts):
                    if windows := _extract_windows(text.as_py(), self.window_words):
                        scores[i] = sigmoid(
                            _extract_gain_features(windows, gain_scorer) @ self.weights
                        )
                yield pa.array(scores)

        # Mark the UDF nondeterministic so Spark does not evaluate it again when filtering on the score.
        return toxicity.asNondeterministic()(expr(TEXT_BYTES_SQL))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    *,
    window_words: int = 1,
    toxic_bytes: int = 1 << 16,
    ordinary_bytes: int = 1 << 18,
    max_rows: int = 5_000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train dictionaries of the given sizes and calibrate the model on documents labelled 1 (toxic) or 0.

    Training uses at most ``max_rows`` documents and ``max_bytes`` bytes from ``sample_labelled_documents``.
    Short windows work best, because every ordinary word in a window adds noise to its gain. If the labels
    contain only one class, all texts with words are biased towards it. With no labelled text, all scores are near 0.
    """
    sample = sample_labelled_documents(
        documents, labels, label_column, max_rows, max_bytes
    )
    toxic, ordinary = _build_training_texts(sample, window_words)
    toxic = _train_dictionary(toxic, toxic_bytes)
    ordinary = _train_dictionary(ordinary, ordinary_bytes)
    return ToxicityModel(
        toxic,
        ordinary,
        window_words,
        _calibrate(sample, make_gain_scorer(toxic, ordinary), window_words),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` for every row, including duplicates. Scores depend only on the text.

    Null and empty texts score 0. Long texts are scored in full, using memory proportional to their word count.
    Empty input gives empty output.
    """
    scored = documents.select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return rows scoring below the threshold, unchanged and without a shuffle. Null and empty texts are kept."""
    return documents.filter(model.score() < threshold)


def make_gain_scorer(
    toxic_dictionary: bytes, ordinary_dictionary: bytes
) -> Callable[[bytes], int]:
    """Return a function that computes a window's gain in bytes. It uses an LRU cache, since most windows recur."""
    compress_toxic = _make_compressor(toxic_dictionary)
    compress_ordinary = _make_compressor(ordinary_dictionary)

    @lru_cache(_WINDOW_CACHE_SIZE)
    def compute_gain(window: bytes) -> int:
        padded = b" %b %b" % (window, _TAIL_PADDING)
        return len(compress_ordinary(padded)) - len(compress_toxic(padded))

    return compute_gain


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    # Load both dictionaries as raw content, because differing entropy tables would bias every window's gain.
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(64), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters(
        window_log=max(len(content).bit_length(), 19),
        hash_log=17,
        chain_log=17,
        search_log=5,
        min_match=5,
        strategy=zstandard.STRATEGY_LAZY2,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary).compress


def _extract_windows(body: bytes, window_words: int) -> list[bytes]:
    """Return all of a text's windows in order, including duplicates."""
    return list(iter_shingles(split_words(body), window_words))


def _extract_distinct_windows(body: bytes, window_words: int) -> dict[bytes, None]:
    """Return a text's distinct windows in order of appearance. Duplicates add nothing to a compression dictionary."""
    return dict.fromkeys(_extract_windows(body, window_words))


def _extract_gain_features(
    windows: list[bytes], gain_scorer: Callable[[bytes], int]
) -> np.ndarray:
    """Build features from an intercept, the segment length, and the peak per-segment count of windows reaching each threshold."""
    gains = np.fromiter(map(gain_scorer, windows), np.int32, len(windows))
    segment_length = min(len(gains), _WINDOWS_PER_SEGMENT)
    cumulative_counts = np.zeros((len(GAIN_THRESHOLDS), len(gains) + 1), np.int32)
    np.cumsum(gains >= GAIN_THRESHOLDS[:, None], axis=1, out=cumulative_counts[:, 1:])
    max_counts = (
        cumulative_counts[:, segment_length:] - cumulative_counts[:, :-segment_length]
    ).max(axis=1)
    return np.concatenate(
        [
            [1, math.log(segment_length)],
            np.log1p(max_counts),
            10 * np.sqrt(max_counts / segment_length),
        ]
    )


def _build_training_texts(
    sample: LabelledSample, window_words: int
) -> tuple[list[bytes], list[bytes]]:
    """Return the toxic windows of each distinct toxic text, and all windows of each distinct ordinary text."""
    toxic_texts, ordinary_texts = (
        dict.fromkeys(
            body
            for body, label in zip(sample.bodies, sample.labels)
            if (label > 0) == is_toxic
        )
        for is_toxic in (True, False)
    )
    toxic_counts = Counter()
    ordinary_counts = Counter()
    for counts, texts in (
        (toxic_counts, toxic_texts),
        (ordinary_counts, ordinary_texts),
    ):
        for body in texts:
            counts.update(_extract_distinct_windows(body, window_words).keys())
    toxic_windows = _find_toxic_windows(toxic_counts, ordinary_counts)
    return (
        [
            b" %b "
            % b" ".join(
                filter(
                    toxic_windows.__contains__,
                    _extract_distinct_windows(body, window_words),
                )
            )
            for body in toxic_texts
        ],
        [
            b" %b " % b" ".join(_extract_distinct_windows(body, window_words))
            for body in ordinary_texts
        ],
    )


def _find_toxic_windows(toxic_counts: Counter, ordinary_counts: Counter) -> set[bytes]:
    """Return windows that are rare outside toxic text and contain a fragment significantly associated with it.

    Fragments let a word seen only once share the statistics of its stem. If the sample is too small for any
    significant result, fall back to all windows that are rare outside toxic text.
    """
    baseline_odds = (toxic_counts.total() + 1) / (ordinary_counts.total() + 1)

    def meets_odds_threshold(toxic_count: int, ordinary_count: int) -> bool:
        return toxic_count >= _MIN_TOXIC_ODDS * baseline_odds * ordinary_count

    def log_likelihood_ratio(toxic_count: int, ordinary_count: int) -> float:
        expected_ordinary = (toxic_count + ordinary_count) / (1 + baseline_odds)
        pairs = (
            (toxic_count, expected_ordinary * baseline_odds),
            (ordinary_count, expected_ordinary),
        )
        return sum(
            observed * math.log(observed / expected)
            for observed, expected in pairs
            if observed
        )

    toxic_fragment_counts = _count_fragments(toxic_counts)
    ordinary_fragment_counts = _count_fragments(ordinary_counts)
    significant_fragments = {
        fragment
        for fragment, count in toxic_fragment_counts.items()
        if meets_odds_threshold(count, ordinary_fragment_counts[fragment])
        and log_likelihood_ratio(count, ordinary_fragment_counts[fragment])
        >= _MIN_TOXIC_EVIDENCE
    }
    candidates = {
        window
        for window, count in toxic_counts.items()
        if meets_odds_threshold(count, ordinary_counts[window])
    }
    return {
        window
        for window in candidates
        if not significant_fragments.isdisjoint(_extract_fragments(window))
    } or candidates


def _extract_fragments(window: bytes) -> set[bytes]:
    padded = b" %b " % window
    return {
        padded,
        *(
            padded[end - _FRAGMENT_BYTES : end]
            for end in range(_FRAGMENT_BYTES, len(padded) + 1)
        ),
    }


def _count_fragments(window_counts: Counter) -> Counter:
    counts = Counter()
    for window, count in window_counts.items():
        for fragment in _extract_fragments(window):
            counts[fragment] = counts.get(fragment, 0) + count
    return counts


def _train_dictionary(texts: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary of at most ``max_bytes`` bytes. Input too small for the trainer is used as the dictionary."""
    corpus = b"".join(texts)
    if len(corpus) < _MIN_TRAINING_SIZE:
        return corpus
    # Chunk the corpus, because the trainer needs many samples even when there are only a few long texts.
    chunk_size = min(max_bytes // 16, len(corpus) // 16, 2048)
    samples = [
        corpus[start : start + chunk_size]
        for start in range(0, len(corpus), chunk_size)
    ]
    return zstandard.train_dictionary(
        max_bytes, samples, k=64, d=8, split_point=1.0, dict_id=1
    ).as_bytes()


def _calibrate(
    sample: LabelledSample, gain_scorer: Callable[[bytes], int], window_words: int
) -> np.ndarray:
    """Fit logistic regression weights for ``_extract_gain_features``, lightly regularised towards a non-toxic prior."""
    prior = np.concatenate([[-5.0], np.zeros(1 + 2 * len(GAIN_THRESHOLDS))])
    features = np.zeros((len(sample.bodies), len(prior)))
    for i, body in enumerate(sample.bodies):
        if windows := _extract_windows(body, window_words):
            features[i] = _extract_gain_features(windows, gain_scorer)
    is_toxic = sample.labels > 0

    def compute_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        deviation = weights - prior
        loss = (
            sample.weights @ (np.logaddexp(0, logits) - is_toxic * logits)
            + _RIDGE_PENALTY / 2 * deviation @ deviation
        )
        return (
            loss,
            (sample.weights * (sigmoid(logits) - is_toxic)) @ features
            + _RIDGE_PENALTY * deviation,
        )

    return minimise(compute_loss, prior)
