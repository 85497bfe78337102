"""Test that tree-reduction BPE encoding matches tiktoken for any split points and that decoding round-trips."""

import random
import sys
import unicodedata

import pytest
import regex
import tiktoken

from roadmetrics.llm.bpe import (
    SPLIT_PATTERN,
    Encoder,
    decode_ids,
    encode_texts,
    load_ranks,
)
from roadmetrics.llm.merges import MAX_SCAN_BYTES, PairTable, merge
from roadmetrics.llm.tables import tokenizer_file
from tests.comparing import rows_of
from tests.llm.corpora import make_dataframe, generate_text, add_conflicting_columns


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return load_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("leaf_chars", [1, 3, 17, 1024])
def test_encoding_matches_tiktoken_for_any_leaf_size(ranks, leaf_chars):
    rng = random.Random(leaf_chars)
    encoder = Encoder(ranks, leaf_chars=leaf_chars)
    reference = make_tiktoken_encoding(ranks)
    parts = [
        *" \n\t\r\x1c\x85\xa0'.-aes0é́的🙂",
        "'ll",
        " the",
        "tion",
        "   ",
        "aaaaaaa",
        "<|endoftext|>",
        "привет",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    texts += ["a" * 1001, " " * 777, "ab" * 500, "-" * 999]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert ids.tolist() == reference.encode_ordinary(text), text


def test_batch_merge_matches_per_piece_merge(ranks):
    rng = random.Random(1)
    parts = [b"!", b"\0", b"\xff", b"a", b"aa", b"th", b"e", "й".encode()]
    pieces = [b"".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(3000)]
    expected = {
        index: merge(ranks, piece)
        for index, piece in enumerate(pieces)
        if 0 < len(piece) <= MAX_SCAN_BYTES
    }
    assert dict(PairTable(ranks).merge_all(pieces)) == expected


def test_splitting_matches_tiktoken_for_recent_unicode_letters_and_digits(ranks):
    unassigned = "".join(
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Cn"
    )
    text = "".join(
        f" a{char}'s 1{char}'ll" for char in regex.findall(r"[\p{L}\p{N}]", unassigned)
    )
    assert Encoder(ranks).encode([text])[0].tolist() == make_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)


def test_windows_expand_when_boundary_affects_distant_tokens():
    for seed in range(30):
        rng = random.Random(seed)
        tokens = [bytes([byte]) for byte in range(256)]
        tokens += [bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)]
        ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
        encoder = Encoder(ranks, leaf_chars=rng.randint(1, 9))
        reference = make_tiktoken_encoding(ranks)
        texts = [
            "".join(rng.choices(["a", "b", "a" * 30, "ab" * 20], k=rng.randint(1, 9)))
            for _ in range(30)
        ]
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert ids.tolist() == reference.encode_ordinary(text), (seed, text)


def test_round_trips_edge_case_and_very_long_texts(spark, ranks):
    rng = random.Random(1)
    rows = [
        (1, None),
        (2, ""),
        (3, generate_text(rng, 100_000, "cc")),
        (4, generate_text(rng, 40_000).replace(" ", "")),
    ]
    rows += [(None, "twice"), (None, "twice")]
    texts_df = add_conflicting_columns(
        make_dataframe(spark, rows), "ids", "decoded", "other"
    )
    encode = make_tiktoken_encoding(ranks).encode_ordinary
    expected = [
        (doc_id, encode(text or ""), (text or "").encode(), "extra")
        for doc_id, text in rows
    ]
    for result_df in (
        decode_ids(encode_texts(texts_df, ranks), ranks),
        encode_texts(texts_df, ranks, round_trip=True),
    ):
        assert (
            result_df.select("doc_id", "ids", "decoded", "other").collect() == expected
        )


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [(1, [ranks[b"\xe7"]]), (2, None), (3, [-1]), (4, [5, None]), (5, [])]
    decoded_df = decode_ids(
        make_dataframe(spark, rows, "doc_id bigint, ids array<int>"), ranks
    ).drop("ids")
    assert rows_of(decoded_df) == [
        (1, b"\xe7"),
        (2, None),
        (3, None),
        (4, None),
        (5, b""),
    ]


def test_batch_decode_handles_any_length_and_nulls_only_rows_with_invalid_ids(
    spark, ranks
):
    rng = random.Random(1)
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    id_lists = [
        rng.choices(range(5000), k=length)
        for length in [0, 1, 1023, 1024, 1025, 0, 5000, *[2] * 1600, 0]
    ]
    rows = [(-1, [5] * 3000 + [2**40]), *enumerate(id_lists)]
    decoded_df = decode_ids(
        make_dataframe(spark, rows, "doc_id bigint, ids array<bigint>"), ranks
    ).drop("ids")
    assert rows_of(decoded_df) == [
        (-1, None),
        *enumerate(b"".join(map(tokens_by_id.get, ids)) for ids in id_lists),
    ]


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        decode_ids(encode_texts(make_dataframe(spark, []), ranks), ranks).collect()
        == []
    )


def test_encoding_requires_only_text_column(spark, ranks):
    assert encode_texts(
        make_dataframe(spark, [("a",)], "text string"), ranks
    ).collect() == [([ranks[b"a"]],)]
