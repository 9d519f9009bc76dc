import random
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest

from cardmill.llm import quality
from cardmill.llm.text_statistics import STATISTICS, measure
from tests.llm.support import (
    COLLIDING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_text,
    words,
)
from tests.support import make_df, collect_sorted_rows


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality long", rows)


def sample_text(seed):
    """Generate sentences for even seeds and synthetic low-quality text for odd seeds."""
    rng = random.Random(seed)
    if seed % 2 == 0:
        sentences = [
            generate_text(rng.randrange(5, 15), (seed, n))
            for n in range(rng.randrange(2, 30))
        ]
        return " ".join(f"{sentence.capitalize()}." for sentence in sentences)
    random_words = words(rng.randrange(20, 200), seed)
    return rng.choice(
        [
            " | ".join(random_words),
            " ".join(random_words[:2] * len(random_words)),
            "!! ".join(random_words).upper(),
        ]
    )


@pytest.fixture(scope="module")
def statistics(spark):
    return quality.document_statistics(
        make_corpus(spark, [(n, sample_text(n)) for n in range(300)])
    )


@pytest.fixture(scope="module")
def model(spark, statistics):
    ignored_labels = [(None, 1), (200, None), (201, 7), (5_000, 0)]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(150)]
    return quality.fit_quality_model(
        statistics, make_labels_df(spark, labels + labels[:9] + ignored_labels)
    )


def test_classifies_held_out_documents_accurately(statistics, model):
    scores = collect_sorted_rows(
        statistics.filter("doc_id >= 150").select("doc_id", model.score("statistics"))
    )
    assert (
        np.mean([(score >= 0.5) == (doc_id % 2 == 0) for doc_id, score in scores])
        >= 0.98
    )


def test_normal_equations_summed_across_tasks_give_ridge_solution(
    spark, statistics, monkeypatch
):
    monkeypatch.setattr(quality, "_ROWS_PER_TASK", 10)
    y = np.array([doc_id % 3 > 0 for doc_id in range(300)], int)
    fitted_model = quality.fit_quality_model(
        statistics, make_labels_df(spark, enumerate(y)), features=32, ridge=2
    )
    z = fitted_model.features(
        np.array([row for _, row in collect_sorted_rows(statistics)])
    )
    assert z.T @ (y - y.mean() - z @ fitted_model.weights) == pytest.approx(
        2 * fitted_model.weights
    )


def test_edge_case_rows_are_scored_and_preserve_columns(spark, model):
    good_text = sample_text(1_000)
    rows = [
        (None, good_text),
        (1, good_text),
        (1, good_text),
        (2, sample_text(1_001)),
        (3, generate_text(200_000, 0)),
    ]
    docs_df = make_corpus(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 100)])
    scores = collect_sorted_rows(
        quality.document_statistics(docs_df).select("doc_id", model.score("statistics"))
    )
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[100] == dict(scores)[101]

    filtered_df = quality.filter_by_quality(docs_df, model)
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.5
    ]
    assert (
        collect_sorted_rows(
            filtered_df.filter("coalesce(doc_id, 0) < 3"), "doc_id", "text"
        )
        == rows[:3]
    )
    assert collect_sorted_rows(filtered_df.drop("doc_id", "text").distinct()) == [
        tuple(COLLIDING_COLUMNS)
    ]


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_too_few_labels_give_a_constant_score(spark, statistics, labels, score):
    fitted_model = quality.fit_quality_model(
        statistics, make_labels_df(spark, labels), features=8
    )
    assert collect_sorted_rows(
        statistics.select(fitted_model.score("statistics")).distinct()
    ) == [(score,)]


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus(spark, [])
    fitted_model = quality.fit_quality_model(
        quality.document_statistics(docs_df), make_labels_df(spark, [(1, 1)])
    )
    assert collect_sorted_rows(quality.filter_by_quality(docs_df, fitted_model)) == []


def test_fourier_features_approximate_a_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 4))
    z = quality.FourierFeatures.draw(np.zeros(4), np.full(4, 2.0), 20_000, seed=0)(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert z @ z.T == pytest.approx(np.exp(-squared_distances / 8), abs=0.03)


def test_isotonic_regression_pools_violators_by_weight():
    knots, probabilities = quality.fit_isotonic_regression(
        [(3, 0.0, 3), (1, 0.0, 1), (2, 1.0, 1), (4, 1.0, 2)]
    )
    assert (knots.tolist(), probabilities.tolist()) == ([1, 2.75, 4], [0, 0.25, 1])


def test_statistics_of_a_small_text():
    blank_stats, text_stats = measure(pa.array([" \n", "Go go go.\n\n42 #\n42 #"]))
    assert not blank_stats.any()
    assert dict(zip(STATISTICS, text_stats)) == pytest.approx(
        {
            "log_words": np.log(8),
            "log_word_length": np.log1p(13 / 7),
            "log_words_per_line": np.log1p(7 / 3),
            "upper_case_characters": 1 / 13,
            "digit_characters": 4 / 13,
            "symbol_characters": 2 / 13,
            "short_words": 1,
            "words_without_letters": 4 / 7,
            "words_ending_sentences": 1 / 7,
            "words_ending_clauses": 0,
            "distinct_words": 5 / 7,
            "commonest_word": 1 / 7,
            "words_equal_to_previous": 0,
            "repeated_word_pairs": 1 / 7,
            "repeated_lines": 1 / 3,
            "lines_ending_sentences": 1 / 3,
        }
    )


def test_scores_match_naive_leave_one_out_with_isotonic_calibration(spark, statistics):
    rng = random.Random(9)
    y = np.array([(doc_id + (rng.random() < 0.8)) % 2 for doc_id in range(120)])
    model = quality.fit_quality_model(
        statistics, make_labels_df(spark, enumerate(y.tolist()))
    )
    scored_rows = collect_sorted_rows(
        statistics.select("doc_id", "statistics", model.score("statistics"))
    )
    doc_stats = np.array([row[1] for row in scored_rows], float)
    std = doc_stats[: len(y)].std(axis=0)
    bandwidths = 5 * np.where(std > 1e-6, std, 1)
    z = quality.FourierFeatures.draw(
        doc_stats[: len(y)].mean(axis=0), bandwidths, 512, 0
    )(doc_stats)

    def predict_kernel_ridge(train_rows):
        kernel = z[train_rows] @ z[train_rows].T + 0.3 * np.eye(len(train_rows))
        return (
            y.mean()
            + z @ z[train_rows].T @ np.linalg.lstsq(kernel, y[train_rows] - y.mean())[0]
        )

    rows = np.arange(len(y))
    loo_scores = np.array(
        [predict_kernel_ridge(np.delete(rows, row))[row] for row in rows]
    ).round(3)
    unique_scores = np.unique(loo_scores)
    interval_means = {
        (low, high): y[(loo_scores >= low) & (loo_scores <= high)].mean()
        for low, high in combinations_with_replacement(unique_scores, 2)
    }

    def predict_isotonic(score):
        lows = unique_scores[unique_scores <= score]
        highs = unique_scores[unique_scores >= score]
        return max(min(interval_means[low, high] for high in highs) for low in lows)

    calibrated = np.array([predict_isotonic(score) for score in loo_scores])
    probabilities = np.unique(calibrated)
    knots = [
        loo_scores[calibrated == probability].mean() for probability in probabilities
    ]
    expected = np.interp(predict_kernel_ridge(rows), knots, probabilities)
    assert len(probabilities) > 2 and [row[2] for row in scored_rows] == pytest.approx(
        expected
    )
