"""Tests for which documents each stage of the corpus pipeline retains."""

import corpus_pipeline
from roomtide.session import materialize
from tests.builders import make_df, values
from tests.llm.corpus import DOCUMENT_SCHEMA, SYLLABLES, prose, with_conflicting_columns


def test_each_stage_removes_only_expected_documents(spark):
    clean_docs = [
        (prose(seed, 200, lang), lang) for seed, lang in enumerate([*SYLLABLES] * 20)
    ]
    first_text = clean_docs[0][0]
    edge_cases = [
        None,
        "",
        "1234",
        first_text,
        f"{first_text}\n{prose(70)}",
        f"Two more {first_text}",
        prose(71, 30_000),
    ]
    rows = [
        (
            doc_id,
            text,
            lang,
            "abc"[doc_id % 2] if lang else None,
            text and len(text) or None,
        )
        for doc_id, (text, lang) in enumerate(
            clean_docs + [(text, None) for text in edge_cases]
        )
    ]
    docs = with_conflicting_columns(
        make_df(DOCUMENT_SCHEMA, [*rows, rows[1]]), "score", "topic"
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, ""))
    ids_by_stage = {
        name: set(values(df, "doc_id")) for name, df in stage_outputs.items()
    }

    assert all(
        df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        for df in list(stage_outputs.values())[:-1]
    )
    assert set(range(67)) - ids_by_stage["language_id"] == {60, 61, 62}
    assert ids_by_stage["language_id"] - ids_by_stage["line_dedup"] == {63}
    assert values(stage_outputs["line_dedup"].filter("doc_id = 64")) == [
        (64, prose(70), "en", None, len(prose(70)))
    ]
    assert values(stage_outputs["near_duplicates"], "doc_id") == sorted(
        ids_by_stage["line_dedup"] - {65}
    )
    assert set() < ids_by_stage["source_mixing"] < ids_by_stage["near_duplicates"]
    assert values(docs.filter("round_trip AND n_tokens > 0"), "doc_id") == sorted(
        ids_by_stage["source_mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_df(DOCUMENT_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
