"""Raw table definition and line-level validation for landed CSV files.

The files are plain delimited text. Every comma is a delimiter, quotes have no special meaning,
and the first line of each file is its header.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, size, when

from roadmetrics import storage
from roadmetrics.functions.numbers import parse_field_sql
from roadmetrics.schemas import INPUT_SCHEMAS, RAW_COLUMNS, RAW_TYPES
from roadmetrics.session import run_concurrently
from roadmetrics.warehouse.catalog import Warehouse

HEADER = ",".join(RAW_COLUMNS)
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Files are read as plain text because Spark's CSV reader parses numbers leniently, fails on too many fields,
# drops tab-only lines, and treats the second line as the header if the first is blank.
LINE_SCHEMA = "line_text string"
LINE_WITH_SOURCE_COLUMNS = [
    "line_text",
    "_metadata.file_path AS source_file",
    "_metadata.file_block_start AS split_start",
]

# Extra fields remain in one trailing element. The generator stops Spark from repeating the split for each later filter.
SPLIT_FIELDS_SQL = f"explode(array(split(line_text, ',', {len(RAW_COLUMNS) + 1})))"
FIELD_TEXT_EXPRS = {
    name: f"get(fields, {position})" for position, name in enumerate(RAW_COLUMNS)
}
TYPED_FIELDS = [
    f"{parse_field_sql(text_expr, RAW_TYPES[name])} AS {name}"
    for name, text_expr in FIELD_TEXT_EXPRS.items()
]

# Line separator used by ``write_landing_files``. In those files, a carriage return is part of the line's content.
OUTPUT_LINE_SEPARATOR = "\n"
LINES_PER_PART = 5_000_000

RAW_LINES_TABLE = "raw_lines"
RAW_TABLE = "raw_readings"
ACCEPTED_TABLE = "accepted_readings"
QUARANTINE_TABLE = "quarantined_lines"
VALIDATION_TABLE = "file_validation"


def write_landing_files(
    lines: DataFrame, folder: str, piece_lines: int = LINES_PER_PART
) -> None:
    """Write numbered lines unchanged as one text file per ``file_id``, under ``file_id=N``.

    A large file is written in parallel as part files, which are then concatenated by the file
    system or, on a shared disk, by the executors. If neither is supported, one task writes each
    file. Readers skip a file's first line, so line 1 is written first, as an empty line if it is
    missing. Other files in the folder are left unchanged.
    """
    spark = lines.sparkSession
    flag_exprs = [
        expr(f"max(line_no) > {piece_lines} AS is_long"),
        expr("every(line_no != 1) AS lacks_first"),
    ]
    flagged_files = (
        lines.groupBy("file_id")
        .agg(*flag_exprs)
        .filter("is_long OR lacks_first")
        .collect()
    )
    multipart_file_ids = [
        file.file_id
        for file in flagged_files
        if file.is_long and storage.can_concat_parts(spark, folder)
    ]
    if placeholder_headers := [
        (file.file_id, 1, "") for file in flagged_files if file.lacks_first
    ]:
        lines = lines.unionByName(
            spark.createDataFrame(placeholder_headers, INPUT_SCHEMAS["csv_lines"])
        )
    # Range partitioning numbers the part files in line order.
    part_index = expr(f"greatest(line_no, 0) DIV {piece_lines + 1}")
    partitioned_df = (
        lines.repartitionByRange("file_id", part_index)
        if multipart_file_ids
        else lines.repartition("file_id")
    )
    (
        partitioned_df.sortWithinPartitions("file_id", col("line_no") != 1, "line_no")
        .select("file_id", "line_text")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0)
        .partitionBy("file_id")
        .text(folder, lineSep=OUTPUT_LINE_SEPARATOR)
    )
    for file_id in multipart_file_ids:
        storage.concat_parts(spark, f"{folder}/file_id={file_id}")


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into ``fields`` and add the typed raw columns. A parse error nulls only that column."""
    return lines.withColumn("fields", expr(SPLIT_FIELDS_SQL)).selectExpr(
        "*", *TYPED_FIELDS
    )


def reader_options(line_separator: str | None = None) -> dict[str, str]:
    """Return reader options for landed files. By default, both Unix and Windows line endings are accepted."""
    return {"recursiveFileLookup": "true"} | (
        {"lineSep": line_separator} if line_separator else {}
    )


def raw_rows(lines: DataFrame) -> DataFrame:
    """Parse lines into the raw columns and ``source_file``.

    The input must have the ``LINE_WITH_SOURCE_COLUMNS`` columns and be in file order.
    """
    return lines.sparkSession.sql(
        _raw_rows_sql("{located}", "source_file"), located=lines
    )


def define_raw_table(
    warehouse: Warehouse, folder: str, line_separator: str | None = None
) -> DataFrame:
    """Define and return the raw table, a typed view over all files under ``folder``.

    No data is copied, and dropping or redefining the table does not affect the files.
    """
    warehouse.define_files(
        RAW_LINES_TABLE, folder, LINE_SCHEMA, "text", reader_options(line_separator)
    )
    source_sql = f"(SELECT {', '.join(LINE_WITH_SOURCE_COLUMNS)} FROM {{source}})"
    return warehouse.define_view(RAW_TABLE, _raw_rows_sql(source_sql), RAW_LINES_TABLE)


def judge_lines(lines: DataFrame) -> DataFrame:
    """Add the typed columns and a quarantine ``reason``: the first failed check, or null for a valid line."""
    is_header = col("line_text").isin(HEADER, BYTE_ORDER_MARK + HEADER)
    parse_error_sql = " OR ".join(
        f"({text_expr} != '' AND {name} IS NULL)"
        for name, text_expr in FIELD_TEXT_EXPRS.items()
    )
    reason = (
        when(expr("line_no = 1"), when(~is_header, "missing_header"))
        .when(expr("trim(line_text) = ''"), "blank_line")
        .when(is_header, "repeated_header")
        .when(size("fields") != len(RAW_COLUMNS), "field_count")
        .when(expr(parse_error_sql), "bad_number")
        .when(expr("block_id IS NULL OR time_stamp IS NULL"), "missing_key")
    )
    return (
        with_parsed_fields(lines)
        # Use a generator here too, or filtering on the reason would parse every field several times.
        .withColumn("reason", explode(array(reason))).drop("fields")
    )


def validate_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write valid lines as raw rows and quarantine the rest, then write and return the counts per file."""
    validated_df = judge_lines(lines)
    accepted_df = validated_df.filter("reason IS NULL AND line_no != 1").select(
        RAW_COLUMNS
    )
    quarantined_df = validated_df.filter("reason IS NOT NULL").select(
        "file_id", "line_no", "reason", "line_text"
    )
    tables = {ACCEPTED_TABLE: accepted_df, QUARANTINE_TABLE: quarantined_df}
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, table, df) for table, df in tables.items()],
    )
    # Every line after the header is either accepted or quarantined, so subtracting avoids parsing again.
    input_counts_df = lines.selectExpr(
        "file_id", "int(line_no != 1) AS accepted", "0 AS quarantined"
    )
    quarantine_deltas_df = warehouse.read(QUARANTINE_TABLE).selectExpr(
        "file_id", "-int(line_no != 1) AS accepted", "1 AS quarantined"
    )
    counts_df = (
        input_counts_df.unionByName(quarantine_deltas_df)
        .groupBy("file_id")
        .agg(
            F.sum("accepted").alias("accepted"),
            F.sum("quarantined").alias("quarantined"),
        )
    )
    return warehouse.replace(VALIDATION_TABLE, counts_df)


def _raw_rows_sql(source_sql: str, *passthrough_columns: str) -> str:
    """Build SQL that parses lines into typed columns, skipping blank lines and each file's first line.

    Rows are numbered per input split so that a large file is still processed in parallel.
    """
    return f"""
        SELECT {", ".join([*passthrough_columns, *TYPED_FIELDS])} FROM (
            SELECT source_file, {SPLIT_FIELDS_SQL} AS fields FROM (
                SELECT *, row_number() OVER (PARTITION BY source_file, split_start ORDER BY position) AS place
                FROM (SELECT *, monotonically_increasing_id() AS position FROM {source_sql}))
            WHERE (split_start > 0 OR place > 1) AND trim(line_text) != '')"""
