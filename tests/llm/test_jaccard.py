"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import random
import re
from itertools import combinations

import duckdb
import pytest

from roomtide.llm import jaccard, queries, statements
from roomtide.llm.components import connected_components
from roomtide.llm.frames import Workspace
from roomtide.llm.jaccard import JaccardJoin
from tests.builders import make_df, values
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_documents, prose, with_conflicting_columns


def shingles(text: str | None, width: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_similar_pairs(
    sets: list[set], threshold_percent: int
) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def connected_component_labels(n_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(999)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    chain_words = prose(1, 400).split()
    shared_prefix = prose(2, 60)
    corpus = [
        *(
            apply_random_edits(
                prose(seed, rng.choice([8, 12, 40, 150])), rng.randint(0, 3), rng
            )
            for seed in [*range(9, 29)] * 5
        ),
        *(apply_random_edits(prose(3, 90), rng.randint(0, 5), rng) for _ in range(90)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{shared_prefix} {prose(seed, rng.randint(2, 40))}"
            for seed in range(100, 150)
        ),
        *[
            None,
            None,
            "",
            " \n\t",
            "One two",
            "ONE\x0btwo",
            "one two three",
            "É",
            "é",
            "a b",
            "a\xa0b",
        ],
        *[
            "a b c d e f g",
            "a b c d e f g h",
            "a b c d e f g h i j",
            "w " * 9,
            "w " * 5,
        ],
        *[prose(4, 30_000), prose(4, 23_000), prose(4, 11_000) + prose(5, 19_000)],
    ]
    rng.shuffle(corpus)
    return corpus


def test_groups_match_brute_force(texts):
    docs = make_documents(texts)
    docs = docs.union(docs.limit(20)).union(
        make_df("doc_id long, text string", [(None, texts[0])])
    )
    result = JaccardJoin().groups(
        with_conflicting_columns(
            docs, "id", "size", "digest", "component_id"
        ).repartition(3)
    )
    sets = [shingles(text, 5) for text in texts]
    expected = zip(
        range(len(sets)),
        map(len, sets),
        connected_component_labels(len(sets), brute_force_similar_pairs(sets, 75)),
        strict=True,
    )
    assert values(result, "doc_id", "n_shingles", "component_id") == list(expected)


@pytest.mark.parametrize(
    ("width", "percent", "boundary"), [(5, 75, 0), (5, 75, 95), (2, 60, 30)]
)
def test_links_match_brute_force_for_any_size_boundary(texts, width, percent, boundary):
    sets = [shingles(text, width) for text in texts]
    is_first = [sets.index(shingle_set) == i for i, shingle_set in enumerate(sets)]
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in brute_force_similar_pairs(sets, percent)
        if is_first[i] and (is_first[j] or sets[i] == sets[j])
    ]
    assert (
        values(JaccardJoin(width, percent, boundary).links(make_documents(texts)))
        == expected
    )


def test_large_groups_sharing_all_inverted_lists_avoid_pairwise_comparison(monkeypatch):
    parts = [prose(seed, 60) for seed in (6, 7, 8)]
    templates = [
        " ".join(subset) for count in (1, 2, 3) for subset in combinations(parts, count)
    ]
    texts = [
        f"{template} page{copy}of{i}"
        for copy in range(80)
        for i, template in enumerate(templates)
    ]
    original_compare = JaccardJoin._compared
    pair_counts = []

    def compare_spy(join, pairs, sets):
        pair_counts.append(pairs.count())
        return original_compare(join, pairs, sets)

    monkeypatch.setattr(JaccardJoin, "_compared", compare_spy)
    result = JaccardJoin().groups(make_documents(texts))
    assert values(result, "doc_id", "component_id") == [
        (i, i % len(templates)) for i in range(len(texts))
    ]
    assert sum(pair_counts) < 4 * len(texts)


def test_set_similar_to_a_single_outlier_joins_its_large_group():
    def make_span(start: int) -> str:
        return " ".join(f"w{i}" for i in range(start, start + 70))

    # Spans offset by ten words have a similarity of exactly 0.75; the last is offset by eleven, so it falls just short.
    texts = [
        make_span(0),
        *(f"{make_span(0)} page{copy}" for copy in range(80)),
        make_span(10),
        make_span(20),
        make_span(31),
    ]
    # Make the words at both ends frequent, so that all spans share the inverted lists of their middle words.
    end_words = " ".join(f"w{i}" for i in (*range(31), *range(70, 101)))
    texts += [f"{end_words} other{copy}" for copy in range(100)]
    expected = connected_component_labels(
        len(texts), brute_force_similar_pairs([shingles(text, 1) for text in texts], 75)
    )
    assert expected[81:84] == [0, 0, 83]
    assert values(
        JaccardJoin(width=1).groups(make_documents(texts)), "doc_id", "component_id"
    ) == list(enumerate(expected))


def test_near_duplicate_query_matches_duckdb(spark, fleet_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{fleet_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            statements.NEAR_DUPLICATE_DOCUMENTS_SQL
        ).to_arrow_table()
    assert_same_rows(queries.near_duplicate_documents(spark, fleet_dir), expected)


def test_size_boundary_covers_sets_with_long_dissimilar_inverted_lists():
    dissimilar_lists = [
        (size, size, n_candidates, i)
        for size, n_candidates in ((12, 500), (24, 500), (400, 2))
        for i in range(size // 4)
    ]
    similar_lists = [(40, 40, 500, 0)] * 10
    assert (
        jaccard._choose_size_boundary(
            make_df(
                "id long, size long, rivals long, witness long",
                dissimilar_lists + similar_lists,
            )
        )
        == 24
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((999, leaf) for leaf in range(300, 400)),
    ]
    with Workspace(spark) as workspace:
        actual = values(
            connected_components(make_df("a long, b long", edges), workspace)
        )
    assert actual == [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in (*range(301, 400), 999)
    ]


def test_empty_input_returns_no_groups():
    assert JaccardJoin().groups(make_documents([])).isEmpty()


def test_rejects_threshold_of_50_percent():
    with pytest.raises(ValueError, match="above 50"):
        JaccardJoin(percent=50)
