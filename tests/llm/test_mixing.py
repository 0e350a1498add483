"""Tests for mixture sampling by raking (iterative proportional fitting) against a NumPy reference."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomtide.llm.mixing import keyword_topic, sample_mixture, word_count
from tests.builders import make_df, values
from tests.llm.corpus import make_documents, with_conflicting_columns

PROFILE_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"


def sum_tokens_by(df, group_col: str, weight_col: str = "probability") -> dict:
    return dict(
        df.groupBy(group_col)
        .agg(F.sum(F.col("n_tokens") * F.col(weight_col).cast("double")))
        .collect()
    )


def test_probabilities_and_sample_match_iterative_proportional_fitting():
    rng = random.Random(4)
    token_counts = np.zeros((3, 2, 2))
    rows = []
    for doc_id in range(20_000):
        source = rng.choice([0, 0, 0, 1, 2])
        cell = (source, int(rng.random() < 0.2 + 0.2 * source), rng.randrange(2))
        n_tokens = rng.randint(1, 99)
        token_counts[cell] += n_tokens
        rows.append((doc_id, "abc"[source], "xy"[cell[1]], cell[2], n_tokens))
    targets = [np.array([2, 1, 1]), np.ones(2), token_counts.sum(axis=(0, 1)) ** 0.5]
    fitted = token_counts.copy()
    for axis in [0, 1, 2] * 50:
        marginal = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            0.25
            * token_counts.sum()
            * (targets[axis] / targets[axis].sum()).reshape(marginal.shape)
            / marginal
        )

    result = sample_mixture(
        make_df(PROFILE_SCHEMA, rows),
        {"source": {"a": 2, "b": 1, "c": 1}, "lang": 0, "topic": 0.5},
        0.25,
    )
    probabilities = [
        row[-1]
        for row in values(
            result.select("source", "lang", "topic", "probability").distinct()
        )
    ]
    np.testing.assert_allclose(
        probabilities, (fitted / token_counts).ravel(), rtol=2e-3
    )
    assert sum_tokens_by(result, "lang", "selected") == pytest.approx(
        dict.fromkeys("xy", token_counts.sum() / 8), rel=0.06
    )


def test_handles_edge_case_rows():
    rows = [
        (1, "rare", None, None, 1),
        *[(2, None, None, None, 10**12)] * 2,
        (None, "rare", None, None, None),
    ]
    docs = with_conflicting_columns(
        make_df(PROFILE_SCHEMA, [*rows, (3, "unwanted", None, None, 9)]),
        "cell",
        "tokens",
        "Probability",
    )
    result = sample_mixture(docs, {"source": {"rare": 1, None: 1, "absent": 5}})
    assert values(result, "probability", by="doc_id") == pytest.approx(
        [1, 1, 0.25, 0.25, 0]
    )
    selected = values(result, "selected", by="doc_id")
    assert selected == [True, True, selected[3], selected[2], False]


def test_empty_input_returns_no_rows():
    assert sample_mixture(
        make_df(PROFILE_SCHEMA, []), {"source": 0.5, "lang": 0.5}
    ).isEmpty()


def test_topic_is_derived_from_most_frequent_long_word():
    texts = [
        "Gardens",
        "zebras gardens the the the, gardens",
        "zebras gardens",
        "a b\n c",
        "",
        None,
    ]
    docs = make_documents([*texts, "gardens " * 99_999])
    actual = values(
        docs.withColumns({"t": keyword_topic("text", 99), "n": word_count("text")}),
        "t",
        "n",
        by="doc_id",
    )
    topic = actual[0][0]
    assert actual == [
        (topic, 1),
        (topic, 6),
        (topic, 2),
        (None, 3),
        (None, 0),
        (None, 0),
        (topic, 99_999),
    ]
