"""Helpers for loading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from roadmetrics.sources.tables import table_path

CORPUS_TABLES = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "pages": ["page_id", "url", "html"],
    "embeddings": ["vec_id", "embedding"],
}
DOCUMENT_COLUMNS = CORPUS_TABLES["documents"]


def load_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a corpus table, selecting the columns listed in ``CORPUS_TABLES``."""
    return spark.read.parquet(table_path(data_dir, table)).select(CORPUS_TABLES[table])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
