"""Test that bin completion is optimal on small inputs and that sequence packing preserves token IDs."""

import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadmetrics.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from roadmetrics.llm.packing import (
    pack_pieces,
    estimate_shard_count,
    tokenize_into_pieces,
)
from roadmetrics.llm.tables import tokenizer_file
from tests.comparing import rows_of
from tests.llm.corpora import make_dataframe, generate_text, add_conflicting_columns

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def min_bins_by_brute_force(lengths: list[int], capacity: int) -> int:
    best_by_mask = [(1, 0)]
    for mask in range(1, 2 ** len(lengths)):
        transitions = [
            (*best_by_mask[mask ^ 1 << index], length)
            for index, length in enumerate(lengths)
            if mask >> index & 1
        ]
        best_by_mask.append(
            min(
                (
                    (num_bins, used + size)
                    if used + size <= capacity
                    else (num_bins + 1, size)
                )
                for num_bins, used, size in transitions
            )
        )
    return best_by_mask[-1][0]


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == length_by_sequence[piece.sequence_id]
        length_by_sequence[piece.sequence_id] += piece.length
    assert max(length_by_sequence.values()) <= capacity
    return list(length_by_sequence.values())


def test_bin_completion_is_optimal_and_improves_on_best_fit():
    rng, num_improved = random.Random(1), 0
    for _ in range(600):
        capacity = rng.choice([20, 50, 100])
        lengths = [
            rng.randint(capacity // 8, rng.choice([capacity // 2, capacity * 2 // 3]))
            for _ in range(9)
        ]
        bins = complete_bins(lengths, capacity, 10**6)
        assert sorted(length for bin_items in bins for length in bin_items) == sorted(
            lengths
        )
        assert max(map(sum, bins)) <= capacity
        assert (
            bin_count_lower_bound(lengths, capacity)
            <= len(bins)
            == min_bins_by_brute_force(lengths, capacity)
        )
        num_improved += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert num_improved > 5


def test_zero_step_budget_returns_best_fit_solution():
    lengths = [51, 27, 26, 23, 23] * 6
    assert len(complete_bins(lengths, 100, 0)) == 11
    assert len(complete_bins(lengths, 100, 1000)) == 9


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_packed_pieces_match_tokenizer_ids(spark, name, word_by_word):
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n",
        "It's ΟΔΟΣ é ́x y\x1cz 12 🙂 <|endoftext|>",
        "a " * 63,
        "a " * 64,
    ]
    texts += [
        generate_text(rng, 40_000, "bb"),
        *(generate_text(rng, rng.randrange(30)) for _ in range(200)),
    ]
    documents_df = add_conflicting_columns(
        make_dataframe(spark, list(enumerate(texts))), "piece", "length", "ids"
    )
    pieces_df = tokenize_into_pieces(
        documents_df, tokenizer_file(name), 64, word_by_word=word_by_word
    )
    packed_pieces = (
        pack_pieces(pieces_df, estimate_shard_count(documents_df, 64, 500), 64)
        .orderBy("doc_id", "piece")
        .collect()
    )
    sequence_lengths(packed_pieces, 64)
    ids_by_doc = defaultdict(list)
    for piece in packed_pieces:
        assert (
            piece.start == 64 * piece.piece == len(ids_by_doc[piece.doc_id])
            and len(piece.ids) == 4 * piece.length
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    assert list(ids_by_doc.values()) == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_word_by_word_raises_for_incompatible_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            make_dataframe(spark, []),
            tokenizer_file("byte_bpe_50k.json"),
            word_by_word=True,
        )


def test_packing_edge_case_pieces_is_independent_of_input_order(spark):
    rows = [
        (doc_id, 0, length) for doc_id, length in enumerate([51, 27, 26, 23, 23] * 6)
    ]
    rows += [(None, 0, 50), (None, 0, 50), (40, 0, None), (41, 0, 0), (42, 0, 101)]
    packed_df = pack_pieces(
        add_conflicting_columns(
            make_dataframe(spark, rows, PIECES_SCHEMA), "shard", "row", "offset"
        ),
        1,
        100,
    )
    assert (
        sequence_lengths(packed_df.filter("offset >= 0").collect(), 100) == [100] * 10
    )
    unassigned_df = packed_df.filter("sequence_id IS NULL")
    assert rows_of(unassigned_df.select("doc_id", "shard")) == [
        (n, "extra") for n in (40, 41, 42)
    ]
    assert rows_of(
        pack_pieces(make_dataframe(spark, rows[::-1], PIECES_SCHEMA), 1, 100)
    ) == rows_of(packed_df.drop("shard", "row"))


def test_empty_input_returns_no_rows(spark):
    empty_df = make_dataframe(spark, [])
    assert (
        pack_pieces(
            tokenize_into_pieces(empty_df, tokenizer_file("word_bpe_49k.json")),
            estimate_shard_count(empty_df),
        ).collect()
        == []
    )
