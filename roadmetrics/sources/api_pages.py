"""Parse readings from landed responses of the paginated source API, and check each fetch run for missing data.

A response is valid if the request succeeded and its body is a well-formed JSON object with a
``data`` array. Only the latest valid response for each run and page is used.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    count,
    explode,
    expr,
    from_json,
    inline,
    lit,
    max_by,
    regexp_replace,
    try_subtract,
    when,
)

from roadmetrics.functions.numbers import parse_field
from roadmetrics.operators.ordering import with_running_total
from roadmetrics.schemas import RAW_SCHEMA, RAW_TYPES
from roadmetrics.sources.text_files import CSV_OPTIONS, read_delimited, write_delimited
from roadmetrics.storage import checkpoint
from roadmetrics.warehouse.catalog import Warehouse

FETCHED_TABLE = "raw_fetched"

# API field name for each raw column.
ITEM_KEYS = {
    "block_id": "BLOCKID",
    "speed": "SPEED",
    "golen": "GOLEN",
    "time_stamp": "TIME1",
    "period": "PERIOD",
    "exponent": "EXPONENT",
    "go_time": "GOTIME",
}

# Items and their values are parsed as strings first, so a malformed one does not affect the others.
PAGE_SCHEMA = "struct<total: bigint, data: array<string>>"
ITEM_SCHEMA = ", ".join(f"{key} string" for key in ITEM_KEYS.values())
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a block id sent as a JSON number that the parser would normalize, such as 1.50, 1E3 or -0.
NONCANONICAL_NUMERIC_ID_PATTERN = r'("BLOCKID"\s*:\s*)(?!\d+\s*[,}])(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'

# Matches the start of an array item that is a stringified JSON object, which would be mistaken for a real object.
QUOTED_OBJECT_PATTERN = (
    r'([\[,]\s*+")(?=(?:\s|\\[nrt]|\\u00(?:20|0[9aAdD]))*+(?:\{|\\u007[bB]))'
)


def decode(responses_df: DataFrame) -> DataFrame:
    """Parse each response's reported ``total`` and its ``items``; both are null for an invalid response."""
    # A stringified object contains escaped quotes, so most bodies can skip this regex.
    sanitized_body = when(
        col("body").contains("\\"),
        regexp_replace("body", QUOTED_OBJECT_PATTERN, "$1text "),
    )
    sanitized_body = sanitized_body.otherwise(col("body"))
    # Spark stops parsing after the first JSON value. Wrapping the body in an envelope exposes
    # trailing content, which either makes the document malformed or adds an array element.
    body = regexp_replace(
        when(col("status_code") == 200, sanitized_body),
        NONCANONICAL_NUMERIC_ID_PATTERN,
        '$1"$2"',
    )
    envelope_json = concat(lit('{"pages":['), body, lit('],"closed":true}'))
    envelope = from_json(
        envelope_json,
        f"pages array<{PAGE_SCHEMA}>, closed boolean",
        STRICT_JSON_OPTIONS,
    )
    # Expanding the struct with a generator makes Spark parse the JSON once, not once per referenced field.
    return (
        responses_df.select(
            "response_id", "run_id", "page_no", "page_size", inline(array(envelope))
        )
        .withColumn("page", expr("IF(closed AND size(pages) = 1, get(pages, 0), NULL)"))
        .withColumns(
            {
                "items": col("page.data"),
                "total": expr("IF(page.data IS NULL, NULL, page.total)"),
            }
        )
        .drop("pages", "closed", "page")
    )


def parse_page_readings(responses_df: DataFrame) -> DataFrame:
    """Return one raw, uncleaned row per item in the latest valid response for each run and page."""
    return (
        decode(responses_df)
        .filter("items IS NOT NULL")
        .groupBy("run_id", "page_no")
        .agg(max_by("items", "response_id").alias("items"))
        .select(explode("items").alias("item"))
        .select(inline(array(from_json("item", ITEM_SCHEMA))))
        .select(
            *(
                parse_field(key, RAW_TYPES[name]).alias(name)
                for name, key in ITEM_KEYS.items()
            )
        )
    )


def land_pages(responses_df: DataFrame, folder: str) -> int:
    """Overwrite the CSV files in ``folder`` with the parsed readings and return the number of rows written."""
    observation = Observation()
    write_delimited(
        parse_page_readings(responses_df).observe(
            observation, count("*").alias("rows")
        ),
        folder,
    )
    return observation.get["rows"]


def read_landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw rows written by ``land_pages``."""
    return read_delimited(spark, folder, RAW_SCHEMA)


def define_fetched_table(warehouse: Warehouse, folder: str) -> DataFrame:
    """Define and return a raw table over the files written by ``land_pages``."""
    return warehouse.define_files(
        FETCHED_TABLE,
        folder,
        RAW_SCHEMA,
        "csv",
        {**CSV_OPTIONS, "header": True, "multiLine": True},
    )


def compute_ingest_completeness(responses_df: DataFrame) -> DataFrame:
    """Count each run's requests, failures and rows, and compare the rows with the largest total the API reported."""
    return (
        _summarize_pages(responses_df)
        .groupBy("run_id")
        .agg(
            F.sum("requests").alias("requests"),
            F.sum("failures").alias("failed_requests"),
            count("item_count").alias("pages_received"),
            F.max("total").alias("expected_rows"),
            expr("coalesce(sum(item_count), 0)").alias("received_rows"),
        )
        .withColumn("missing_rows", try_subtract("expected_rows", "received_rows"))
        .withColumn(
            "is_complete", expr("coalesce(expected_rows <= received_rows, false)")
        )
    )


def ingest_resume_ranges(responses_df: DataFrame) -> DataFrame:
    """Return each run's maximal contiguous ranges of expected pages that have no valid response.

    Only range boundaries are generated, so the cost scales with the number of responses rather
    than the reported total, which can be arbitrarily large.
    """
    pages_df = checkpoint(_summarize_pages(responses_df))
    expected_counts_df = pages_df.groupBy("run_id").agg(
        expr("""CASE WHEN max(total) IS NULL OR max(page_size) <= 0 THEN 1
                    WHEN max(total) <= 0 THEN 0
                    ELSE (max(total) - 1) DIV max(page_size) + 1 END AS needed""")
    )
    # A range starts at page 1 or after a received page, and ends at the last page or before a received page.
    boundaries_df = expected_counts_df.selectExpr(
        "run_id", "stack(2, 1L, 1, needed, 0) AS (page_no, opens)"
    ).unionByName(
        pages_df.filter("item_count IS NOT NULL").selectExpr(
            "run_id", "stack(2, page_no + 1L, 1, page_no - 1L, 0) AS (page_no, opens)"
        )
    )
    missing_df = (
        pages_df.unionByName(boundaries_df, allowMissingColumns=True)
        .groupBy("run_id", "page_no")
        .agg(
            count("item_count").alias("received"),
            expr("coalesce(max(opens), 0)").alias("opens"),
            expr("coalesce(sum(failures), 0)").alias("failures"),
        )
        .join(expected_counts_df, "run_id")
        .filter("received = 0 AND page_no BETWEEN 1 AND needed")
    )
    return (
        with_running_total(
            missing_df, "range_no", col("opens"), ["page_no"], by=["run_id"]
        )
        .groupBy("run_id", "range_no")
        .agg(
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
            F.sum("failures").alias("failed_requests"),
        )
        .drop("range_no")
    )


def _summarize_pages(responses_df: DataFrame) -> DataFrame:
    """Aggregate responses by run and page. ``item_count`` and ``total`` come from the latest valid response."""
    return (
        decode(responses_df)
        .withColumn("usable_id", expr("IF(items IS NULL, NULL, response_id)"))
        .groupBy("run_id", "page_no")
        .agg(
            count("*").alias("requests"),
            expr("count_if(items IS NULL)").alias("failures"),
            F.max("page_size").alias("page_size"),
            max_by(array_size("items"), "usable_id").alias("item_count"),
            max_by("total", "usable_id").alias("total"),
        )
    )
