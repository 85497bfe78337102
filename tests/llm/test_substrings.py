"""Test that repeated passage removal matches a brute-force search over all sliding windows."""

import random
import re

import pytest

from roadmetrics.llm.substrings import longest_repeats, remove_repeated_passages
from roadmetrics.llm.words import Words
from tests.comparing import get_physical_plan, rows_of
from tests.llm.corpora import (
    make_dataframe,
    generate_text,
    add_conflicting_columns,
    words,
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def deduplicate_by_brute_force(
    rows: list[tuple], window_size: int
) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(rows):
        doc_words = split(text)
        windows = [
            tuple(doc_words[start : start + window_size])
            for start in range(len(doc_words) - window_size + 1)
        ]
        removed_indices = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        deduplicated[doc_id] = [
            word for index, word in enumerate(doc_words) if index not in removed_indices
        ]
        seen.update(windows)
    return deduplicated


def test_words_are_split_on_ascii_whitespace_and_hashed_without_truncation():
    long_prefix = "x" * 70
    texts = [
        "a\tb\vc\x1c d ",
        "",
        f"{long_prefix}1 {long_prefix}2 {long_prefix}1 abcdefgh1 abcdefgh2 a a\0",
    ]
    actual = Words([text.encode() for text in texts])
    expected = [word for text in texts for word in split(text)]
    assert actual.counts.tolist() == [3, 0, 7]
    assert (
        len(set(zip(expected, actual.hashes)))
        == len(set(expected))
        == len(set(actual.hashes))
    )


@pytest.mark.parametrize(("length", "first"), [(13, None), (5, 1), (3, 3)])
def test_matches_brute_force_across_many_blocks(spark, length, first):
    rng = random.Random(length)
    passages = [
        words(rng, count) for count in (length - 1, length, length + 1, 3 * length, 90)
    ]
    rows = []
    for doc_id in rng.sample(range(-500, 500), 150):
        parts = [
            rng.choice([words(rng, rng.randrange(9)), rng.choice(passages)])
            for _ in range(rng.randrange(4))
        ]
        rows.append(
            (
                doc_id,
                "".join(
                    word + rng.choice([" ", "\n", " \t"])
                    for part in parts
                    for word in part
                ),
            )
        )
    result = remove_repeated_passages(
        make_dataframe(spark, rows), length, first, block_bytes=3000
    ).collect()
    assert {
        row.doc_id: split(row.text) for row in result
    } == deduplicate_by_brute_force(rows, length)
    for row in result:
        assert row.n_words == len(split(dict(rows)[row.doc_id]))
        assert (
            row.n_removed
            == row.n_words - len(split(row.text))
            == sum(span.words for span in row.removed)
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b c  a b c"),
        (1, "a b c  a b c"),
        (2, " keep\n\na\tb c this\n"),
        (3, None),
        (4, ""),
        (5, "A b c"),
        (None, "x y z a b c"),
        (6, "x y z"),
    ]
    documents_df = add_conflicting_columns(
        make_dataframe(spark, rows), "block", "rest", "place", "n_words"
    )
    result_df = remove_repeated_passages(documents_df, 3)
    assert rows_of(result_df.select("doc_id", "text", "n_words", "removed")) == [
        (None, "", 6, [(0, 6)]),
        (1, "a b c  a b c", 6, []),
        (1, "a b c  a b c", 6, []),
        (2, " keep\n\nthis\n", 5, [(1, 3)]),
        (3, None, 0, []),
        (4, "", 0, []),
        (5, "A b c", 3, []),
        (6, "x y z", 3, []),
    ]
    assert set(rows_of(result_df.select("block", "rest", "place"))) == {("extra",) * 3}


def test_very_long_texts_are_fully_searched_and_never_shuffled(spark):
    rng = random.Random(1)
    shared_suffix = generate_text(rng, 60)
    rows = [
        (1, f"{generate_text(rng, 200_000)} 1 {shared_suffix}"),
        (2, f"{generate_text(rng, 200_000)} 2 {shared_suffix}"),
    ]
    tables_before = spark.catalog.listTables()
    result_df = remove_repeated_passages(make_dataframe(spark, rows))
    assert len(re.findall(r"\(\d+\) Exchange", get_physical_plan(result_df))) == 1
    assert rows_of(result_df.select("doc_id", "removed")) == [
        (1, []),
        (2, [(200_001, 60)]),
    ]
    assert spark.catalog.listTables() == tables_before


def test_window_doubling_stops_when_no_candidates_remain(spark):
    rng = random.Random(2)
    short_passage = generate_text(rng, 9)
    long_passage = generate_text(rng, 40)
    rows = [
        (1, f"{short_passage} 1 {long_passage}"),
        (2, f"2 {short_passage} 2"),
        (3, f"3 {long_passage} 3"),
        (4, generate_text(rng, 99)),
        (5, None),
    ]
    assert rows_of(longest_repeats(make_dataframe(spark, rows))) == [
        (1, 32),
        (2, 8),
        (3, 32),
    ]
    assert (
        rows_of(
            remove_repeated_passages(make_dataframe(spark, rows), 80, 8).select(
                "doc_id", "text"
            )
        )
        == rows
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_dataframe(spark, [])).collect() == []
