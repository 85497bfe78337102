"""Spark writers and readers that round-trip results losslessly as UTF-8 CSV, TSV and JSON.

Every output is a folder of part files. Each write overwrites any previous output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    from_csv,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    split,
)
from pyspark.sql.types import StringType, StructField, StructType

COMMA, TAB = ",", "\t"

# Use RFC 4180 quoting. Trimming is disabled because whitespace is significant in block ids.
CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted values may contain line breaks, so files are not splittable and their size must be capped.
MAX_ROWS_PER_FILE = 2_000_000


def write_delimited(rows: DataFrame, folder: str, separator: str = COMMA) -> None:
    """Write delimited files, each with a header. Nulls become empty fields and empty strings become ``""``."""
    writer = rows.write.options(**CSV_OPTIONS, maxRecordsPerFile=MAX_ROWS_PER_FILE)
    writer.csv(folder, mode="overwrite", sep=separator, header=True)


def write_short_result(rows: DataFrame, folder: str, separator: str = COMMA) -> None:
    """Write a small result (a few dozen rows at most) to a single file, preserving row order."""
    indexed_df = rows.withColumn("_position", monotonically_increasing_id())
    write_delimited(
        indexed_df.coalesce(1).sortWithinPartitions("_position").drop("_position"),
        folder,
        separator,
    )


def read_delimited(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    separator: str = COMMA,
    header: bool = True,
) -> DataFrame:
    """Read files written by ``write_delimited``."""
    # Spark reads a quoted empty string as null unless nullValue is a sentinel that never occurs in the data.
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(folder, sep=separator, header=header, multiLine=True)


def read_result_file(
    spark: SparkSession, path: str, schema: StructType, separator: str = TAB
) -> DataFrame:
    """Read the rows after a file's header, skipping any CLI output before it. Raise ``ValueError`` if it has no header."""
    header_pattern = rf"(?m)^\Q{separator.join(schema.names)}\E\r?$\n?"
    files_df = spark.read.text(path, wholetext=True).select(
        get(split("value", header_pattern, 2), 1).alias("body")
    )
    if not files_df.filter("body IS NULL").isEmpty():
        raise ValueError(
            f"a file under {path} lacks the header {', '.join(schema.names)}"
        )
    records = explode(
        regexp_extract_all("body", lit(r'(?:"[^"]*+"|[^\r\n])++'), 0)
    ).alias("record")
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    ).toDDL()
    fields = from_csv(
        "record",
        string_schema,
        {"sep": separator, "escape": '"', "nullValue": uuid.uuid4().hex},
    )
    parsed_df = files_df.select(records).select(fields.alias("fields"))
    return parsed_df.select(
        *(
            col("fields")[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        )
    )


def write_json(rows: DataFrame, folder: str) -> None:
    """Write a small result to a single JSON Lines file, including null fields."""
    rows.repartition(1).write.json(
        folder, mode="overwrite", encoding="UTF-8", ignoreNullFields=False
    )


def read_json(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read files written by ``write_json``."""
    return spark.read.schema(schema).json(folder)
