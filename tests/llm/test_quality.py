"""Tests for the pairwise quality ranker and its classification threshold."""

import numpy as np
import pytest

from roomtide.llm import quality, queries
from tests.builders import make_df, values
from tests.llm.corpus import make_documents, prose, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    """Generate deliberately corrupted, low-quality text."""
    words = prose(seed).split()
    return [
        " | ".join(words),
        "$$$ ".join(words),
        " ".join(words).upper(),
        f"{words[0]} " * 60,
    ][seed // 3 % 4]


@pytest.fixture(scope="module")
def weights() -> np.ndarray:
    docs = make_documents(
        junk(seed) if seed % 3 == 0 else prose(seed) for seed in range(90)
    )
    labels = make_df(
        LABEL_SCHEMA,
        [
            *((seed, int(seed % 3 > 0)) for seed in range(90)),
            (1, 1),
            (2, None),
            (None, 0),
            (999, 0),
        ],
    )
    return quality.fit_ranker(docs, quality.preferences_from_labels(labels))


def test_bradley_terry_recovers_weights_from_noisy_comparisons():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-feature_diffs @ true_weights))
    fitted_weights = quality.fit_bradley_terry(
        np.where(first_wins[:, None], feature_diffs, -feature_diffs), 1e-6
    )
    np.testing.assert_allclose(fitted_weights, true_weights, atol=0.08)


def test_unseen_low_quality_texts_score_below_quantile_threshold(weights):
    docs = make_documents([*map(junk, range(200, 212)), *map(prose, range(300, 336))])
    assert (
        values(quality.score_quality(docs, weights, 0.25), "predicted", by="doc_id")
        == [0] * 12 + [1] * 36
    )
    assert sum(
        values(quality.score_quality(docs, weights, 0.5), "predicted")
    ) == pytest.approx(24, abs=1)


def test_scores_edge_case_texts_and_gives_ties_equal_scores(weights):
    docs = make_documents([None, "", prose(1, 100_000), *[prose(2)] * 3])
    scores = values(
        quality.score_quality(
            with_conflicting_columns(docs, "score", "strength"), weights, 0.6
        ),
        "score",
        by="doc_id",
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and len(set(scores[3:])) == 1


@pytest.mark.parametrize(
    ("labelled", "predicted"), [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)]
)
def test_predicts_constant_class_without_preference_pairs(labelled, predicted):
    docs = make_documents([prose(1), junk(1)])
    labels = make_df(LABEL_SCHEMA, labelled)
    untrained_weights = quality.fit_ranker(
        docs, quality.preferences_from_labels(labels)
    )
    assert (
        values(quality.score_quality(docs, untrained_weights, labels), "predicted")
        == [predicted] * 2
    )


def test_empty_input_returns_no_scores(weights):
    assert quality.score_quality(
        make_documents([]), weights, make_df(LABEL_SCHEMA, [])
    ).isEmpty()


def test_accuracy_on_held_out_documents(spark, fleet_dir):
    predictions = queries.document_quality(spark, fleet_dir).filter("held_out")
    labelled_predictions = predictions.join(
        queries.read_table(spark, fleet_dir, "labels"), "doc_id"
    )
    assert (
        labelled_predictions.selectExpr("avg(int(predicted = quality))").first()[0]
        > 0.97
    )
