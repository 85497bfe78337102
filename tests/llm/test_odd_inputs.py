"""Test operators on extra columns with unusual names and types, and on deliberately invalid UTF-8 text."""

import pytest
from pyspark.sql.functions import lit

from roadmetrics.llm import (
    bpe,
    captures,
    language,
    merkle,
    near_duplicates,
    packing,
    style_tree,
    substrings,
)
from roadmetrics.llm.tables import tokenizer_file
from roadmetrics.llm.url_filter import judge_urls

EXTRA_COLUMNS = {
    "`seen at`": "TIMESTAMP '2024-03-04 05:06:07'",
    "`a.b`": "map('key', array(1.50BD))",
    "`nested`": "named_struct('day', DATE '2024-03-04', 'text', X'00ff')",
}
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}

PASSTHROUGH_OPERATORS = {
    "passages": substrings.remove_repeated_passages,
    "near copies": near_duplicates.drop_near_duplicates,
    "language": lambda df: language.keep_known_languages(
        df, language.fit_language_model(df)
    ),
    "packing": lambda df: packing.pack_pieces(df, shards=2),
    "tokens": lambda df: bpe.decode_ids(
        bpe.encode_texts(df, SINGLE_BYTES), SINGLE_BYTES
    ),
    "urls": judge_urls,
    "captures": lambda df: captures.assemble_captures(df).select("response.*"),
}


@pytest.fixture
def rows(spark):
    text_exprs = [
        f"'some words ' || string(X'ff') AS {name}"
        for name in ("text", "html", "url", "record_id")
    ]
    numeric_exprs = [
        f"id + 1 AS {name}" for name in ("doc_id", "page_id", "piece", "length")
    ]
    metadata_exprs = [
        "'aa' AS lang",
        "'response' AS record_type",
        "array('other') AS concurrent_to",
    ]
    extra_exprs = [f"{value} AS {name}" for name, value in EXTRA_COLUMNS.items()]
    return spark.range(1).selectExpr(
        *text_exprs, *numeric_exprs, *metadata_exprs, *extra_exprs
    )


@pytest.mark.parametrize(
    "operator", PASSTHROUGH_OPERATORS.values(), ids=PASSTHROUGH_OPERATORS
)
def test_extra_columns_of_any_name_and_type_pass_through(rows, operator):
    assert (
        operator(rows).select(*EXTRA_COLUMNS).collect()
        == rows.select(*EXTRA_COLUMNS).collect()
    )


def test_invalid_utf8_bytes_are_treated_as_replacement_character(rows):
    sanitized_df = rows.withColumn("text", lit("some words �"))
    tokenizer_path = tokenizer_file("word_bpe_49k.json")
    assert (
        style_tree.extract_main_text(rows).select("text").collect()
        == sanitized_df.select("text").collect()
    )
    assert (
        rows.select(merkle.merkle_tree("text")).collect()
        == sanitized_df.select(merkle.merkle_tree("text")).collect()
    )
    assert (
        packing.tokenize_into_pieces(rows, tokenizer_path, word_by_word=True).collect()
        == packing.tokenize_into_pieces(sanitized_df, tokenizer_path).collect()
    )
