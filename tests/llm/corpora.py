"""Builders for small synthetic test corpora."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadmetrics.llm.batches import arrow_schema

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pe", "ta", "ri", "so"],
    "bb": ["sch", "ung", "ei", "ä", "ber", "tz", "lo", "ri"],
    "cc": ["да", "но", "ли", "жи", "ту", "ск", "ве", "ра"],
}


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    """Generate random words of one to four syllables."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(rng, num_words, language))


def make_dataframe(
    spark: SparkSession, rows: Sequence[tuple], ddl: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame with the given DDL schema and at most three partitions."""
    schema = arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns(dict.fromkeys(column_names, lit("extra")))
