"""Detail table retention. Expired rows are archived as hourly aggregates so the marts keep their full history."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from roadmetrics.analyses.tallies import (
    PARTIAL_AGGREGATES,
    count,
    avg_speed_and_index,
    to_partial_aggregates,
    aggregate_by_grains,
)
from roadmetrics.functions import clock
from roadmetrics.warehouse.catalog import (
    DAY_PARTITION_COLUMNS,
    Warehouse,
    collect_distinct_days,
    filter_by_files,
    filter_by_days,
)
from roadmetrics.warehouse.detail import (
    ARCHIVE_TABLE,
    DETAIL_TABLE,
    open_detail,
    read_detail,
)

ARCHIVE_GRAIN = ["dt", "hour", "block_id"]


def expire_days(warehouse: Warehouse, cutoff_day: str) -> list[str]:
    """Replace detail rows before ``cutoff_day`` with hourly aggregates per block, and return the affected days.

    Late-arriving rows for an already expired day are merged into its aggregates. Archiving and clearing
    the detail partitions are a single rewrite, so the next writer completes both after an interruption.
    """
    expired_days = collect_distinct_days(
        open_detail(warehouse).filter(
            col("dt") < date.fromisoformat(cutoff_day).isoformat()
        )
    )
    aggregates = aggregate_by_grains(
        filter_by_days(read_full_history(warehouse), expired_days), ARCHIVE_GRAIN
    )
    warehouse.declare(ARCHIVE_TABLE, aggregates.schema, DAY_PARTITION_COLUMNS)
    if expired_days:
        warehouse.rewrite_days(
            ARCHIVE_TABLE, aggregates, then_clear={DETAIL_TABLE: expired_days}
        )
    return expired_days


def read_full_history(
    warehouse: Warehouse, files_by_day: Mapping[str, Collection[str]] | None = None
) -> DataFrame:
    """Union detail and archive rows as partial aggregates with day, hour, block and an ``is_archived`` flag.

    If ``files_by_day`` is given, only the files it names for each day are read.
    """

    def apply_file_filter(df: DataFrame) -> DataFrame:
        return df if files_by_day is None else filter_by_files(df, files_by_day)

    detail_df = to_partial_aggregates(apply_file_filter(read_detail(warehouse))).select(
        *ARCHIVE_GRAIN, *PARTIAL_AGGREGATES, lit(False).alias("is_archived")
    )
    if not warehouse.has(ARCHIVE_TABLE):
        return detail_df
    return detail_df.unionByName(
        apply_file_filter(warehouse.read(ARCHIVE_TABLE)).withColumn(
            "is_archived", lit(True)
        )
    )


def summarize_monthly_retention(history: DataFrame) -> DataFrame:
    """Summarize ``read_full_history`` by block and month: archived and retained counts, and averages over both."""
    return history.groupBy("block_id", clock.format_month("dt").alias("month")).agg(
        count("IF(is_archived, readings, 0)").alias("expired_records"),
        count_if("is_archived").alias("archive_rows"),
        expr("count_if(NOT is_archived)").alias("kept_records"),
        *avg_speed_and_index(digits=None),
        F.max("exponent_max").alias("max_exponent"),
    )
