"""Test that near-duplicate groups match the connected components of a brute-force pairwise comparison."""

import random

import pytest

from roadmetrics.llm.near_duplicates import (
    Forest,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparing import rows_of
from tests.llm.corpora import (
    make_dataframe,
    generate_text,
    add_conflicting_columns,
    words,
)


def groups_by_brute_force(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in sorted(rows):
        tokens = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    component_ids = {}
    for doc_id, tokens in shingle_sets.items():
        candidates = (
            other_id
            for other_id in component_ids
            if tokens
            and threshold_pct
            <= 100 * len(shingle_sets[other_id]) / len(tokens)
            <= 1e4 / threshold_pct
        )
        overlaps = {
            other_id: len(tokens & shingle_sets[other_id]) for other_id in candidates
        }
        matched_roots = {
            component_ids[other_id]
            for other_id, overlap in overlaps.items()
            if 100 * overlap
            >= threshold_pct * (len(tokens) + len(shingle_sets[other_id]) - overlap)
        }
        root = min(matched_roots, default=doc_id)
        component_ids = {
            other_id: root if label in matched_roots else label
            for other_id, label in component_ids.items()
        } | {doc_id: root}
    return [
        (doc_id, len(tokens), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, tokens in shingle_sets.items()
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"edit{rng.randrange(10**6)}"
    return edited


def assign_random_ids(rng: random.Random, texts: list[list[str]]) -> list[tuple]:
    return list(zip(rng.sample(range(-999, 9999), len(texts)), map(" ".join, texts)))


def test_matches_brute_force_for_near_threshold_pairs_and_long_chains(spark):
    rng = random.Random(1)
    texts = [words(rng, rng.randint(60, 140)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, rng.randrange(5)) for text in texts]
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rows = assign_random_ids(rng, texts)
    assert rows_of(
        near_duplicate_groups(make_dataframe(spark, rows), 3, 0.85)
    ) == groups_by_brute_force(rows, 3, 85)


def test_splitting_skewed_group_preserves_outlier_edges(spark):
    rng = random.Random(2)
    original = words(rng, 200)
    outliers = [apply_random_edits(rng, original, 6) for _ in range(25)]
    texts = [original] * 100 + [
        apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(150)
    ]
    texts += (
        outliers
        + [apply_random_edits(rng, outlier, 4) for outlier in outliers]
        + [original[:120] + words(rng, 80) for _ in range(60)]
    )
    rows = assign_random_ids(rng, texts)
    result_df = near_duplicate_groups(
        make_dataframe(spark, rows), leaf_size=16, tile_shingles=12_000
    )
    assert rows_of(result_df) == groups_by_brute_force(rows, 5, 80)


def test_handles_edge_case_rows_threshold_ties_and_conflicting_columns(spark):
    long_text = generate_text(random.Random(3), 150_000)
    numeric_words = [str(number) for number in range(22)]
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two WORDS"),
        (6, "two\twords "),
        (7, "two"),
    ]
    rows += [
        (8, "É"),
        (9, "é"),
        (10, long_text),
        (11, f"{long_text} more"),
        (12, long_text[: len(long_text) // 2]),
    ]
    rows += [
        (13, " ".join(numeric_words)),
        (14, " ".join(numeric_words[:19])),
        (15, " ".join(numeric_words[4:])),
    ]
    documents_df = make_dataframe(
        spark, [*rows, (6, "two\twords "), (None, "two words")]
    )
    result = rows_of(
        near_duplicate_groups(
            add_conflicting_columns(documents_df, "node", "root", "pivot", "kept"),
            3,
            0.85,
        )
    )
    assert result == [
        (None, 1, None, True),
        *sorted([*groups_by_brute_force(rows, 3, 85), (6, 1, 5, False)]),
    ]
    assert result[-2:] == [(14, 17, 13, False), (15, 16, 15, True)]


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, None),
        (None, "a b"),
        (5, "c"),
    ]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(make_dataframe(spark, rows), "kept", "copies")
    )
    expected = [(None, "a b"), (1, "a b"), (3, None), (4, None), (5, "c")]
    assert rows_of(deduplicated_df) == [(*row, "extra", "extra") for row in expected]


def test_deduplication_keeps_distinct_texts_with_same_id(spark):
    rows = [(1, "a b"), (1, "a b"), (1, "something else"), (1, None), (2, "A B")]
    assert rows_of(drop_near_duplicates(make_dataframe(spark, rows))) == [
        (1, None),
        (1, "a b"),
        (1, "something else"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_dataframe(spark, [])).collect() == []


def test_higher_recall_requires_more_trees():
    assert Forest.for_recall(0.8, 0.9).trees < Forest.for_recall(0.8, 0.9999).trees
    assert Forest.for_recall(1, 0.9999).trees == 1
    with pytest.raises(ValueError, match="recall"):
        Forest.for_recall(0.8, 1)
