"""Tests for line deduplication against a brute-force reference that compares each line with all earlier lines."""

import random

import pytest

from roomtide.llm.lines import deduplicate_lines
from tests.builders import make_df, values
from tests.llm.corpus import make_documents, prose, with_conflicting_columns


def is_within_one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    first_mismatch = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a)
    )
    return a[first_mismatch + (len(a) == len(b)) :] == b[first_mismatch + 1 :]


def reference_deduplicate(
    texts: list[str], max_edits: int, min_length: int
) -> list[tuple[str, int]]:
    seen_lines, results = [], []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            fuzzy_matches = (
                min(len(stripped), len(other)) >= min_length
                and is_within_one_edit(stripped, other)
                for other in seen_lines
            )
            if not stripped or not (
                stripped in seen_lines or max_edits and any(fuzzy_matches)
            ):
                kept_lines.append(line)
            seen_lines.append(stripped)
        results.append(("\n".join(kept_lines), text.count("\n") + 1 - len(kept_lines)))
    return results


@pytest.mark.parametrize(("max_edits", "min_length"), [(1, 10), (1, 1), (0, 10)])
def test_removes_only_near_duplicates_of_earlier_lines(max_edits, min_length):
    rng = random.Random(3)
    base_lines = [
        "".join(rng.choices("abé😀 ", k=length))
        for length in (0, 1, 2, 3, 9, 10, 11, 16, 17, 40, 121, 300)
    ]

    def generate_line() -> str:
        text = rng.choice(base_lines)
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([0, len(text), rng.randint(0, len(text))])
            text = (
                text[:pos]
                + rng.choice(["", "a", "ü", "\r"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(150)
    ]
    result = deduplicate_lines(
        make_documents(texts).repartition(3), max_edits, min_length
    )
    assert values(
        result, "text", "n_removed_lines", by="doc_id"
    ) == reference_deduplicate(texts, max_edits, min_length)


def test_handles_edge_case_rows():
    long_text = prose(1, 40_000)
    one_edit, two_edits = (
        long_text[:150_000] + "#" + long_text[150_000:],
        "#" + long_text[1:-1] + "#",
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, one_edit),
        (5, two_edits),
        *[(6, "a\n\n a\n")] * 2,
        (None, "a"),
    ]
    docs = with_conflicting_columns(
        make_df("doc_id long, text string", rows), "id", "positions", "n_removed_lines"
    )
    result = deduplicate_lines(docs)
    duplicate_rows = [(6, "a\n\n", 1)] * 2
    expected = [
        (None, "a", 0),
        (1, None, 0),
        (2, "", 0),
        (3, long_text, 0),
        (4, "", 1),
        (5, two_edits, 0),
        *duplicate_rows,
    ]
    assert values(result, "doc_id", "text", "n_removed_lines") == expected
    assert set(values(result, "id", "positions")) == {("extra", "extra")}


def test_empty_input_returns_no_rows():
    assert deduplicate_lines(make_documents([])).isEmpty()
