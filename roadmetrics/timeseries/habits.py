"""Recurring congestion and daily deviations from the baseline.

Recurring congestion calls for changes to the road. Deviations suggest weather, holidays or large events.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from roadmetrics.functions import clock, labels
from roadmetrics.timeseries.series import index_series


def with_baseline_excess(hourly_df: DataFrame) -> DataFrame:
    """Add calendar columns and the index's ``excess`` over the baseline to rows keyed by block and ``hour_no``.

    The baseline is the block's mean index for the same hour of day and day type.
    """
    baseline = avg("exponent").over(
        Window.partitionBy("block_id", "is_weekend", "hour")
    )
    return clock.with_calendar(
        hourly_df, col("hour_no") * clock.HOUR_SECONDS
    ).withColumn("excess", col("exponent") - baseline)


def recurring_bottlenecks(
    raw_df: DataFrame, min_jam_pct: int = 50, min_days: int = 5
) -> DataFrame:
    """Find the times of day when a block is congested on most weekdays, or on most weekend days.

    A quarter hour qualifies if it was observed on at least ``min_days`` days of that type and congested on at
    least ``min_jam_pct`` percent of them. Consecutive quarter hours merge into one bottleneck, split at midnight.
    """
    group_cols = ["block_id", "day_type"]
    congested_quarters = (
        clock.with_calendar(
            index_series(raw_df, "quarter_no"),
            col("quarter_no") * clock.QUARTER_HOUR_SECONDS,
        )
        .withColumns(
            {
                "day_type": labels.day_type(),
                "minute": expr("hour * 60 + quarter_hour * 15"),
            }
        )
        .groupBy(*group_cols, "minute")
        .agg(
            count("*").alias("days"),
            count_if(col("exponent") > labels.CONGESTED_INDEX).alias("jam_days"),
            F.sum("exponent").alias("total"),
        )
        .filter(f"days >= {min_days} AND 100 * jam_days >= {min_jam_pct} * days")
    )
    row_number = F.row_number().over(Window.partitionBy(group_cols).orderBy("minute"))
    return (
        congested_quarters.withColumn("run", col("minute") - 15 * row_number)
        .groupBy(*group_cols, "run")
        .agg(
            expr(
                "format_string('%02d:%02d', min(minute) DIV 60, min(minute) % 60)"
            ).alias("starts_at"),
            expr("15 * count(*)").alias("duration_minutes"),
            expr("100 * sum(jam_days) / sum(days)").alias("jam_pct"),
            expr("sum(total) / sum(days)").alias("avg_exponent"),
        )
        .drop("run")
    )


def daily_network_shift(raw_df: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Compute each day's mean index deviation from the block baselines and the share of blocks affected.

    Blocks are weighted equally. An accident worsens a few blocks by more than ``threshold`` index
    points, whereas rain or a holiday affects most of them.
    """
    # Round so that floating-point summation order cannot push a value across the threshold.
    excess = F.round("excess", 9)
    return (
        with_baseline_excess(index_series(raw_df, "hour_no"))
        .groupBy("block_id", "day_no")
        .agg(avg("excess").alias("excess"))
        .groupBy("day_no")
        .agg(
            clock.format_day("day_no").alias("dt"),
            count("*").alias("blocks"),
            avg("excess").alias("avg_excess"),
            (100 * count_if(excess > threshold) / count("*")).alias("worse_pct"),
            (100 * count_if(excess < -threshold) / count("*")).alias("better_pct"),
        )
        .drop("day_no")
    )
