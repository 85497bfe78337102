"""Test the predefined queries on the sample tables against reference SQL or an independent computation."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from roadmetrics.llm import queries, sql
from roadmetrics.llm.bpe import load_ranks
from roadmetrics.llm.tables import CORPUS_TABLES, tokenizer_file
from tests.comparing import assert_tables_equal, rows_of
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_packing import sequence_lengths


@pytest.fixture(scope="module")
def documents(sample_dir) -> list[dict]:
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_components",
        "repeated_passage_removal",
        "url_verdicts",
        "top_inner_products",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES:
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(sql, name.upper())).to_arrow_table()
    assert_tables_equal(getattr(queries, name)(spark, sample_dir), expected)


def test_main_texts_match_article_elements(spark, sample_dir):
    expected = []
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]+>", article)
        )
        expected.append(
            (
                page["page_id"],
                page["url"],
                text := "\n".join(filter(None, blocks)),
                len(text),
            )
        )
    assert rows_of(queries.main_texts(spark, sample_dir)) == expected


def test_predicts_language_of_held_out_documents(spark, sample_dir, documents):
    predictions = (
        queries.predicted_languages(spark, sample_dir).orderBy("doc_id").collect()
    )
    assert [row.held_out for row in predictions] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2 for row in documents
    ]
    is_correct = [
        row.lang_pred == document["lang"]
        for row, document in zip(predictions, documents)
        if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_packing_preserves_all_tokens_with_near_optimal_sequence_count(
    spark, sample_dir, documents
):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    expected = []
    for document in documents:
        ids = [*tokenizer.encode(document["text"], add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            id_bytes = b"".join(
                token_id.to_bytes(4, "little") for token_id in ids[start : start + 2048]
            )
            expected.append(
                (
                    document["doc_id"],
                    piece,
                    start,
                    len(id_bytes) // 4,
                    zlib.crc32(id_bytes),
                )
            )
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == expected
    assert len(lengths := sequence_lengths(pieces, 2048)) <= sum(lengths) / 2048 + 2


def test_byte_pair_round_trip_matches_tiktoken(spark, sample_dir, documents):
    encoding = make_tiktoken_encoding(load_ranks(tokenizer_file(queries.BYTE_RANKS)))
    expected = []
    for document in documents:
        ids = encoding.encode_ordinary(document["text"])
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), document["text"])
        )
        expected.append((document["doc_id"], len(ids), *digests))
    assert rows_of(queries.byte_pair_round_trip(spark, sample_dir)) == expected
