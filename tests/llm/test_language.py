"""Tests for language identification on held-out texts."""

import pytest

from roomtide.llm import queries
from roomtide.llm.language import identify_language, train_dictionaries
from tests.builders import make_df, values
from tests.llm.corpus import SYLLABLES, make_documents, prose, with_conflicting_columns

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def dictionaries() -> dict[str, bytes]:
    rows = [
        (seed, prose(seed, 80, lang), lang)
        for seed, lang in enumerate([*SYLLABLES] * 20)
    ]
    return train_dictionaries(
        make_df(
            LABELLED_SCHEMA,
            [*rows, (70, None, "xx"), (71, "12", "xx"), (None, "ab", None)],
        )
    )


def test_identifies_short_long_and_uppercase_texts(dictionaries):
    cases = [
        (lang, prose(100 + n_words, n_words, lang))
        for lang in SYLLABLES
        for n_words in (5, 60, 50_000)
    ]
    cases += [
        (lang, prose(99, 40, lang).upper().replace(" ", "!! ")) for lang in SYLLABLES
    ]
    result = identify_language(make_documents(text for _, text in cases), dictionaries)
    assert values(result, "lang_pred", "rejected", by="doc_id") == [
        (lang, False) for lang, _ in cases
    ]
    assert all(0.5 < score <= 1 for score in values(result, "score"))


def test_prediction_uses_full_text(dictionaries):
    docs = make_documents([prose(1, 2000) + prose(2, 9000, "fi")])
    assert values(identify_language(docs, dictionaries), "lang_pred") == ["fi"]


def test_tie_is_broken_alphabetically_and_rejected(dictionaries):
    result = identify_language(
        make_documents([prose(1)]), {"b": dictionaries["en"], "a": dictionaries["en"]}
    )
    assert values(result, "lang_pred", "score", "margin", "rejected") == [
        ("a", 0.5, 0, True)
    ]


def test_texts_without_letters_are_undetermined(dictionaries):
    docs = make_documents([None, "", "12 ½ … 😀"])
    result = identify_language(
        with_conflicting_columns(docs.union(docs), "score", "Rejected"), dictionaries
    )
    assert values(result, "lang_pred", "score", "rejected") == [("und", 0, True)] * 6
    assert sorted(dictionaries) == sorted(SYLLABLES)


def test_handles_empty_input_and_no_dictionaries():
    assert train_dictionaries(make_df(LABELLED_SCHEMA, [])) == {}
    assert values(identify_language(make_documents(["text"]), {}), "lang_pred") == [
        "und"
    ]
    assert identify_language(make_documents([]), {}).isEmpty()


def test_accuracy_on_held_out_documents(spark, fleet_dir):
    predictions = queries.document_languages(spark, fleet_dir).filter("held_out")
    labelled_predictions = predictions.join(
        queries.read_table(spark, fleet_dir, "documents"), "doc_id"
    )
    assert (
        labelled_predictions.selectExpr(
            "avg(int(lang_pred = lang AND NOT rejected))"
        ).first()[0]
        > 0.98
    )
