"""Per-block least-squares fits."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, least, row_number

from roadmetrics.cleaning import readings_with_measured_speed
from roadmetrics.functions import clock
from roadmetrics.functions.statistics import correlation

# Relative tolerance for treating split gains as tied.
TIE_TOLERANCE = 1e-12


def index_speed_fit(raw: DataFrame) -> DataFrame:
    """Regress congestion index on measured speed per block, returning slope, intercept and R-squared."""
    has_variance = "min(speed) < max(speed)"
    return (
        readings_with_measured_speed(raw)
        .filter("exponent IS NOT NULL")
        .groupBy("block_id")
        .agg(
            count("*").alias("record_count"),
            expr(f"IF({has_variance}, regr_slope(exponent, speed), NULL)").alias(
                "slope"
            ),
            expr(f"IF({has_variance}, regr_intercept(exponent, speed), NULL)").alias(
                "intercept"
            ),
            F.pow(correlation("speed", "exponent"), 2).alias("r_squared"),
        )
    )


def block_speed_shift(raw: DataFrame, min_days: int = 7) -> DataFrame:
    """Find the best single change point in each block's daily mean speed, breaking ties by earliest day.

    Minimizing squared error is equivalent to maximizing the size-weighted squared difference
    between the two segment means, so cumulative sums can score all splits in one pass.
    """
    daily_speeds = (
        readings_with_measured_speed(raw)
        .groupBy("block_id", "day_no")
        .agg(avg("speed").alias("speed"))
    )
    block_window = Window.partitionBy("block_id")
    preceding_window = block_window.orderBy("day_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Subtract the block's minimum so that a constant series sums to exactly zero and all its splits tie.
    cumulative_sums = (
        daily_speeds.withColumn("base", F.min("speed").over(block_window))
        .withColumn("excess", expr("speed - base"))
        .withColumns(
            {
                "days": count("*").over(block_window),
                "total": F.sum("excess").over(block_window),
                "days_before": count("*").over(preceding_window),
                "total_before": F.sum("excess").over(preceding_window),
            }
        )
    )
    splits = (
        cumulative_sums.withColumn("days_after", expr("days - days_before"))
        .filter(least("days_before", "days_after") >= min_days)
        .selectExpr(
            "*",
            "total_before / days_before AS before",
            "(total - total_before) / days_after AS after",
        )
        .withColumn("gain", expr("days_before * days_after * pow(before - after, 2)"))
    )
    return (
        splits.withColumn("best_gain", F.max("gain").over(block_window))
        .filter(col("gain") >= col("best_gain") * (1 - TIE_TOLERANCE))
        .withColumn("place", row_number().over(block_window.orderBy("day_no")))
        .filter("place = 1")
        .select(
            "block_id",
            clock.format_day("day_no").alias("shift_date"),
            col("days_before").cast("int"),
            col("days_after").cast("int"),
            expr("base + before").alias("speed_before"),
            expr("base + after").alias("speed_after"),
        )
    )
