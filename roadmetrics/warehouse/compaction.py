"""Compact the small files that streaming ingestion leaves in day partitions, without changing row values."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_extract

from roadmetrics.warehouse.catalog import Warehouse, filter_by_days

TARGET_FILE_BYTES = 128 * 2**20


def get_daily_file_stats(warehouse: Warehouse, table: str) -> DataFrame:
    """Return the current number of data ``files`` and total ``bytes`` per day partition, without opening any file."""
    files_df = (
        warehouse.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(warehouse.path(table))
    )
    day = regexp_extract("path", r"/dt=([^/]*)/[^/]*$", 1).alias("dt")
    return files_df.groupBy(day).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_days(
    warehouse: Warehouse,
    table: str,
    before_day: str | None = None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact day partitions with more than ``ceil(bytes / target_file_bytes)`` files, and return those days.

    If ``before_day`` is set, only earlier days are considered. Other partitions are untouched, and an
    interrupted compaction is completed first. ``reduce`` may drop rows that readers no longer need.
    """
    warehouse.finish_rewrite(table)
    daily_stats = [
        day
        for day in get_daily_file_stats(warehouse, table).collect()
        if before_day is None or day.dt < before_day
    ]
    files_per_day = {
        day.dt: target_count
        for day in daily_stats
        if day.files > (target_count := math.ceil(day.bytes / target_file_bytes))
    }
    if files_per_day:
        df = filter_by_days(warehouse.read(table), files_per_day)
        warehouse.rewrite_days(table, reduce(df) if reduce else df, files_per_day)
    return sorted(files_per_day)
