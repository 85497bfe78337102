"""Size checks used to choose execution strategies.

A job broadcasts a table, or finishes an aggregation in one task, only after checking its size here.
Above these limits it falls back to a distributed plan with the same result.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, expr

from roadmetrics.storage import checkpoint

MAX_ROWS_PER_TASK = 200_000
MAX_BROADCAST_BYTES = 64 * 2**20

# Target row count for a task that sorts or hashes its entire input.
ROWS_PER_SORT = 500_000

# Rows per file for one day: the small size is the target while cores are idle; the large size is the upper limit.
SMALL_FILE_ROWS = 250_000
LARGE_FILE_ROWS = 2_000_000


def fits_one_task(df: DataFrame) -> bool:
    """Return whether a stored or checkpointed DataFrame is too small to benefit from multiple tasks."""
    return df.count() <= MAX_ROWS_PER_TASK


def estimate_partition_count(spark: SparkSession, rows: float) -> int:
    """Return a partition count that keeps rows per task bounded and is at least the default parallelism."""
    return max(math.ceil(rows / ROWS_PER_SORT), spark.sparkContext.defaultParallelism)


def has_high_cardinality(df: DataFrame, value: str) -> bool:
    """Return whether a column has more distinct values than one task should sort. Scans the column once."""
    return df.agg(approx_count_distinct(value, rsd=0.15)).first()[0] > MAX_ROWS_PER_TASK


def checkpoint_summary(aggregated_df: DataFrame) -> DataFrame:
    """Checkpoint a reused aggregate. If it is small, coalesce it to one partition to avoid downstream shuffles."""
    summary = checkpoint(aggregated_df)
    return summary.coalesce(1) if fits_one_task(summary) else summary


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed DataFrame of scalar columns if it is small enough.

    The size estimate includes string lengths, as block ids can be thousands of characters long. A larger
    DataFrame gets a sort-merge join hint, which lets adaptive query execution split skewed partitions.
    """
    size_bytes = df.selectExpr(_total_bytes_sql(df)).first()[0]
    return df.hint("broadcast" if size_bytes <= MAX_BROADCAST_BYTES else "merge")


def estimate_file_count(spark: SparkSession, rows: int) -> int:
    """Return the number of files for a day's rows, so that loading a few large days still writes in parallel."""
    parallel_files = min(
        math.ceil(rows / SMALL_FILE_ROWS), spark.sparkContext.defaultParallelism
    )
    return max(parallel_files, math.ceil(rows / LARGE_FILE_ROWS))


def select_groups_to_broadcast(df: DataFrame, group_col: str) -> list:
    """Return the values of the low-cardinality ``group_col`` whose rows together fit one broadcast, smallest group first."""
    group_sizes = (
        df.groupBy(group_col).agg(expr(_total_bytes_sql(df.drop(group_col)))).collect()
    )
    group_sizes.sort(key=lambda row: row[1])
    cumulative_bytes = accumulate(size for _, size in group_sizes)
    return [
        value
        for (value, _), total in zip(group_sizes, cumulative_bytes)
        if total <= MAX_BROADCAST_BYTES
    ]


def _total_bytes_sql(df: DataFrame) -> str:
    fixed_bytes = 8 * (len(df.columns) + 2)
    string_bytes_sql = "".join(
        f" + coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    return f"coalesce(sum({fixed_bytes}{string_bytes_sql}), 0)"
