"""Test that each corpus pipeline stage removes the bad data it targets and leaves clean documents unchanged."""

import random

import corpus_pipeline
from roadmetrics.llm.tables import DOCUMENT_COLUMNS
from tests.comparing import rows_of
from tests.llm.corpora import make_dataframe, generate_text, add_conflicting_columns
from tests.llm.test_packing import sequence_lengths

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def make_document(
    doc_id: int | None, text: str | None, lang: str | None = "aa"
) -> tuple:
    return doc_id, text, lang, None, text and len(text) or 0


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        make_document(doc_id, generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 20)
    ]
    clean.append(make_document(40, generate_text(rng, 50_000), None))
    unique_text = generate_text(rng, 150)
    passage = " ".join(clean[2][1].split()[20:80])
    duplicates = [
        make_document(50, clean[0][1]),
        make_document(51, f"{clean[0][1]} kalo"),
    ]
    overlapping = [
        make_document(60, f"{passage} {unique_text}"),
        make_document(61, passage),
    ]
    unknown_language = [
        make_document(70, None),
        make_document(71, "123 !"),
        make_document(72, "未知的文字没有学过", None),
    ]
    documents_df = add_conflicting_columns(
        make_dataframe(
            spark, clean + duplicates + overlapping + unknown_language, DOCUMENTS_SCHEMA
        ),
        "kept",
        "language",
        "block",
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))

    pieces = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == DOCUMENT_COLUMNS for df in stage_dfs)
    assert list(map(rows_of, stage_dfs)) == [
        clean + duplicates + overlapping,
        clean + overlapping,
        [*clean, make_document(60, unique_text)],
    ]
    assert {piece.doc_id for piece in pieces} == {*range(41), 60}
    sequence_lengths(pieces, 2048)


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    rows = [
        make_document(1, "kalo mi"),
        make_document(1, "kalo mi"),
        make_document(2, None, None),
        make_document(3, ""),
        (None,) * 5,
    ]
    documents_df = add_conflicting_columns(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "n_words",
        "score",
        "length",
        "copies",
    )
    assert [
        len(stage(spark, documents_df, "").collect())
        for _, stage in corpus_pipeline.STAGES
    ] == [2, 4, 5, 5]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_dataframe(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
