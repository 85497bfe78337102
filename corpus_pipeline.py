"""Build training sequences from raw documents: language filtering, near and substring deduplication, and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return only the columns of the ``documents`` table. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from roadmetrics import storage
from roadmetrics.llm import language, near_duplicates, packing, substrings
from roadmetrics.llm.queries import WORD_TOKENIZER
from roadmetrics.llm.tables import DOCUMENT_COLUMNS, load_corpus_table, tokenizer_file
from roadmetrics.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the corpus labels and keep documents in a known language.

    Null texts and texts with no letters are dropped. Unlabeled documents can still pass the filter,
    and duplicate rows are either all kept or all dropped.
    """
    return language.keep_known_languages(
        docs.select(DOCUMENT_COLUMNS), language.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with a five-word shingle similarity of at least 0.8.

    Each cluster keeps a single row with its smallest id, even if that row is duplicated.
    Rows with no words or a null id are not clustered and are always kept.
    """
    return near_duplicates.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 words that also appear in a document with a smaller id.

    Documents that have all their words removed are dropped, and ``n_chars`` is recomputed for modified texts.
    All other rows, including those with null or empty text, are unchanged.
    """
    deduped = substrings.remove_repeated_passages(
        docs.select(DOCUMENT_COLUMNS), min_words=50
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return (
        deduped.filter("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", n_chars)
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into pieces and pack them into 2,048-token sequences.

    Returns one row per piece, with its token ids and position in a sequence. Null or empty text yields
    one piece containing only the end-of-document token. Duplicate rows are each packed separately.
    """
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_file(WORD_TOKENIZER), word_by_word=True
    )
    return packing.pack_pieces(pieces, packing.estimate_shard_count(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet for the next stage to read.

    Each stage writes to its own subdirectory of ``output_dir``, and that subdirectory must not already exist.
    By default, output goes to a scratch directory in shared storage that lasts for the lifetime of the application.
    """
    base_dir = output_dir or storage.create_scratch_folder(spark)
    docs = load_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(
            f"{base_dir}/{name}", compression="zstd"
        )
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for each stage's result")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
