"""Running totals and ranks over groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from roadmetrics.operators.sizes import fits_one_task
from roadmetrics.storage import checkpoint


def with_running_total(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    A plain window sorts each group in one task, so it is used only for small inputs.
    The ``by`` columns must not be null.
    """
    checkpointed_df = checkpoint(df)
    if not fits_one_task(checkpointed_df):
        return with_running_total_by_ranges(
            checkpointed_df, output_col, weight, order_by, by
        )
    return checkpointed_df.coalesce(1).withColumn(
        output_col, F.sum(weight).over(_cumulative_window(by, order_by))
    )


def with_running_total_by_ranges(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``with_running_total`` for a DataFrame that is known to be large.

    Rows are range-partitioned evenly and each partition is summed independently, so the
    group-level window processes only one total per partition.
    """
    # Checkpointing fixes the sampled range boundaries, so totals and rows agree even when tasks are retried.
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    range_keys = [*by, "_range"]
    preceding_ranges = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned_df.groupBy(range_keys)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *range_keys,
            coalesce(F.sum("_total").over(preceding_ranges), lit(0)).alias("_offset")
        )
    )
    return (
        partitioned_df.join(offsets, range_keys)
        .withColumn(
            output_col,
            col("_offset")
            + F.sum(weight).over(_cumulative_window(range_keys, order_by)),
        )
        .select(*df.columns, output_col)
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must break all ties."""
    return with_running_total(df, output_col, lit(1), order_by, by).withColumn(
        output_col, col(output_col).cast("int")
    )


def _cumulative_window(
    by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
