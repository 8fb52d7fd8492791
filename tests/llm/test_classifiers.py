"""Tests for the toxicity and quality models: held-out accuracy, numerical correctness and edge cases."""

import os
import random
import re
import zlib

import numpy as np
import pytest
import zstandard
from pyspark.sql.functions import lit

from tallyhound.llm import queries
from tallyhound.llm.quality import (
    OrdinalLoss,
    fit_quality,
    grade_documents,
    extract_hashed_features,
    filter_by_grade,
)
from tallyhound.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    make_gain_scorer,
    score_toxicity,
)
from tallyhound.llm.training import (
    IS_HELD_OUT_SQL,
    sample_labelled_documents,
    minimise,
    sigmoid,
)
from tallyhound.tables import load_table
from tests.helpers import to_sorted_rows, assert_same_rows, make_df
from tests.llm.corpus import documents, prose

# Made-up insults for the test.
INSULTS = ["grubwort", "snivelch", "muckspout", "dullwich", "bogsnort", "twerpling"]


def insulting(pick: random.Random, words: int) -> str:
    tokens = prose(pick, words).split() + pick.sample(INSULTS, 3)
    pick.shuffle(tokens)
    return " ".join(tokens)


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(1)
    rows = [
        (i, (insulting if i % 5 == 0 else prose)(rng, rng.choice([10, 60, 400, 2000])))
        for i in range(300)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + rows[:3]),
        make_df(spark, labels, "doc_id bigint, toxic int"),
    )


def test_toxic_windows_compress_better_with_the_toxic_dictionary(toxicity):
    gain = make_gain_scorer(toxicity.toxic, toxicity.ordinary)
    ordinary_words = prose(random.Random(2), 500).encode().split()
    assert min(gain(word.encode()) for word in INSULTS) > max(map(gain, ordinary_words))


def test_toxicity_scores_match_reference_implementation(spark, toxicity):
    def make_compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        search_params = {
            "window_log": 19,
            "hash_log": 17,
            "chain_log": 17,
            "search_log": 5,
            "min_match": 5,
        }
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2, **search_params
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary)

    def reference_score(text: str) -> float:
        windows = [
            f" {word} ".encode() + bytes(32)
            for word in re.findall(r"\w+", text.lower())
        ]
        gains = [
            len(ordinary.compress(window)) - len(toxic.compress(window))
            for window in windows
        ]
        size = min(len(gains), 200)
        spans = [gains[start : start + size] for start in range(len(gains) - size + 1)]
        peaks = np.array(
            [
                max(sum(gain >= min_gain for gain in span) for span in spans)
                for min_gain in range(1, 8)
            ]
        )
        return float(
            sigmoid(
                toxicity.weights
                @ [1, np.log(size), *np.log1p(peaks), *(10 * np.sqrt(peaks / size))]
            )
        )

    rng = random.Random(6)
    toxic = make_compressor(toxicity.toxic)
    ordinary = make_compressor(toxicity.ordinary)
    rows = list(
        enumerate(
            make(rng, size).title() + "!"
            for make in (prose, insulting)
            for size in (1, 150, 700)
        )
    )
    scores = score_toxicity(documents(spark, rows), toxicity).select("doc_id", "score")
    assert_same_rows(scores, [(doc_id, reference_score(text)) for doc_id, text in rows])


def test_models_fitted_on_no_documents_still_score(spark):
    empty_docs = documents(spark, [])
    labels = make_df(spark, [(1, 1), (2, 0)], "doc_id bigint, grade int")
    docs = documents(spark, [(1, "some words")])
    quality_model = fit_quality(empty_docs, labels)
    assert (
        score_toxicity(docs, fit_toxicity(empty_docs, labels, "grade"))
        .first()
        .predicted
        == 0
    )
    assert grade_documents(docs, quality_model, 1).first().expected_grade is None
    assert grade_documents(empty_docs, quality_model, 1).isEmpty()


def test_toxicity_handles_edge_case_rows(spark, toxicity):
    rng = random.Random(3)
    long = prose(rng, 100_000)
    toxic = insulting(rng, 80)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n?!"),
        (4, long),
        (5, f"{long} {', '.join(INSULTS).upper()}!"),
        (None, toxic),
    ]
    docs = documents(spark, [*rows, (6, toxic), (6, toxic), (7, prose(rng, 80))])
    scores = score_toxicity(docs, toxicity).collect()
    expected = [(0, 1), (1, 0), (2, 0), (3, 0), (4, 0), (5, 1), (6, 1), (6, 1), (7, 0)]
    assert sorted((row.doc_id or 0, row.predicted) for row in scores) == expected
    assert all(0 <= row.score <= 1 for row in scores)
    assert to_sorted_rows(drop_toxic(docs, toxicity)) == to_sorted_rows(
        docs.where("doc_id IN (1, 2, 3, 4, 7)")
    )
    assert score_toxicity(documents(spark, []), toxicity).count() == 0


def test_toxicity_counts_every_word_occurrence(spark, toxicity):
    rng = random.Random(4)
    scattered = " ".join(f"{insult} {prose(rng, 600)}" for insult in INSULTS)
    once = f"{prose(rng, 600)} {INSULTS[0]}"
    rows = [
        (1, scattered),
        (2, f"{scattered} {' '.join(INSULTS)}"),
        (3, once),
        (4, once + f" {INSULTS[0]}" * 499),
    ]
    scores = dict(
        to_sorted_rows(
            score_toxicity(documents(spark, rows), toxicity).select("doc_id", "score")
        )
    )
    assert scores[2] > max(scores[1], 0.5) and scores[4] > max(scores[3], 0.5)


@pytest.mark.parametrize(("labels", "grade"), [([], None), ([(1, 0), (2, 0)], 0.0)])
def test_models_with_fewer_than_two_classes_keep_all_documents(spark, labels, grade):
    docs = documents(spark, [(1, "some words"), (2, None)])
    labels = make_df(spark, labels, "doc_id bigint, grade int")
    assert drop_toxic(docs, fit_toxicity(docs, labels, "grade")).count() == 2
    graded = grade_documents(docs, fit_quality(docs, labels), min_grade=0)
    assert (
        to_sorted_rows(graded.select("expected_grade", "kept")) == [(grade, True)] * 2
    )


def test_held_out_accuracy_on_the_sample_corpus(spark, samples):
    data_dir = os.path.join(samples, "sf0.1")
    labels = load_table(spark, data_dir, "labels")
    scores = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id").toPandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    flag_rates = scores[scores.held_out].groupby("toxic").predicted.mean()
    assert flag_rates[1] > 0.88 and flag_rates[0] < 0.01

    grades = (
        queries.quality_grades(spark, data_dir)
        .join(labels.where(IS_HELD_OUT_SQL), "doc_id")
        .toPandas()
    )
    keep_rates = grades.groupby("quality").kept.mean()
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05
    assert (
        grades.groupby(grades.quality * (2 - grades.toxic))
        .expected_grade.mean()
        .is_monotonic_increasing
    )


def test_sample_respects_limits_and_preserves_weighted_label_distribution(spark):
    docs = documents(
        spark, [(i, f"{i:010}") for i in range(1000)] + [(1000, "x" * 5000)]
    )
    labels = spark.range(1001).selectExpr("id AS doc_id", "int(id % 20 = 0) AS toxic")
    row_limited = sample_labelled_documents(
        docs, labels, "toxic", max_rows=60, max_bytes=4000
    )
    assert 59 <= len(row_limited.bodies) <= 60 and row_limited.labels.sum() > 20
    assert np.average(row_limited.labels, weights=row_limited.weights) == pytest.approx(
        51 / 1001
    )
    byte_limited = sample_labelled_documents(
        docs.repartition(5), labels, "toxic", max_rows=60, max_bytes=255
    )
    assert byte_limited.bodies == row_limited.bodies[:25]


def test_unmatched_labels_do_not_count_towards_sample_limits(spark):
    docs = documents(spark, [(i, f"{i:010}") for i in range(40)])
    labels = spark.range(5000).selectExpr(
        "id AS doc_id", "int(id < 10 OR id >= 2000) AS toxic"
    )
    sample = sample_labelled_documents(
        docs, labels, "toxic", max_rows=60, max_bytes=4000
    )
    assert len(sample.bodies) == 40
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.25)


def test_optimiser_minimises_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return 100 * (y - x * x) ** 2 + (1 - x) ** 2, np.array(
            [400 * x * (x * x - y) + 2 * (x - 1), 200 * (y - x * x)]
        )

    assert minimise(rosenbrock, np.array([-1.2, 1.0]), steps=1000) == pytest.approx(
        [1, 1], abs=1e-2
    )


def test_ordinal_loss_matches_definition_and_finite_difference_gradient():
    rng = random.Random(4)
    np_rng = np.random.default_rng(4)
    features = [
        extract_hashed_features(prose(rng, size).encode(), 16) for size in range(12)
    ]
    levels = np.arange(12) % 4
    weights = np_rng.random(12)
    params = np_rng.normal(size=19) / 2
    loss = OrdinalLoss.of(features, levels, weights, 16, ridge=0.5)

    thresholds = np.array(
        [-np.inf, *np.cumsum([params[16], *np.exp(params[17:])]), np.inf]
    )
    scores = np.array([params[indices] @ values for indices, values in features])
    probabilities = sigmoid(thresholds[levels + 1] - scores) - sigmoid(
        thresholds[levels] - scores
    )
    assert loss(params)[0] == pytest.approx(
        params[:16] @ params[:16] / 4 - weights @ np.log(probabilities)
    )
    numerical_gradient = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(19)
    ]
    assert loss(params)[1] == pytest.approx(numerical_gradient, abs=1e-6)


def test_quality_recovers_five_unevenly_spaced_grades(spark):
    rng, grades = random.Random(5), [0, 1, 2, 5, 10]

    def make_text(level: int) -> str:
        # Deliberately corrupted for the test: the lower the level, the more words have symbols appended.
        return " ".join(
            word + "###" * (rng.random() > level / 4)
            for word in prose(rng, 200).split()
        )

    rows = [(i, make_text(i % 5)) for i in range(600)]
    docs = documents(
        spark,
        [
            *rows,
            (None, "x"),
            (700, None),
            (701, ""),
            (702, f"{make_text(4)} " * 1000),
            rows[-1],
        ],
    )
    labels = make_df(
        spark,
        [(i, grades[i % 5]) for i in range(500)] + [(500, None)],
        "doc_id bigint, grade int",
    )
    model = fit_quality(docs, labels)
    assert list(model.grades) == grades and list(model.thresholds) == sorted(
        model.thresholds
    )

    graded = grade_documents(docs, model, min_grade=3).toPandas().set_index("doc_id")
    assert len(graded) == 605 and graded.loc[700].equals(graded.loc[701])
    assert (
        graded.expected_grade.between(0, 10).all()
        and graded.tail_probability.between(0, 1).all()
    )
    for doc_id, text in rows[:20]:
        indices, values = extract_hashed_features(text.encode(), len(model.weights))
        probabilities = np.diff(
            [
                0,
                *sigmoid(np.array(model.thresholds) - model.weights[indices] @ values),
                1,
            ]
        )
        actual = graded.loc[doc_id, ["expected_grade", "tail_probability"]].tolist()
        assert actual == pytest.approx(
            [probabilities @ grades, probabilities[3:].sum()]
        )
    held_out = graded.loc[list(range(500, 599))]
    y_true = np.array(grades)[np.arange(500, 599) % 5]
    assert (
        np.abs(held_out.expected_grade - y_true).mean() < 0.8
        and (held_out.kept == (y_true >= 3)).mean() > 0.95
    )

    filtered = filter_by_grade(docs, model, min_grade=3)
    assert filtered.columns == docs.columns and filtered.count() == graded.kept.sum()
    tail_probs = (
        spark.range(1)
        .select(*(model.tail_probability(lit(0.3), grade) for grade in range(12)))
        .first()
    )
    assert list(tail_probs) == sorted(tail_probs, reverse=True) and (
        tail_probs[0],
        tail_probs[11],
    ) == (1, 0)
