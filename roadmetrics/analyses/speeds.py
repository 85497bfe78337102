"""Speed metrics based on per-block baselines rather than network-wide thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, trunc

from roadmetrics.cleaning import readings_with_measured_speed
from roadmetrics.functions import clock
from roadmetrics.operators.joins import look_up
from roadmetrics.operators.percentiles import with_percentiles
from roadmetrics.operators.sizes import has_high_cardinality

# A block's free-flow speed is defined as this percentile of its speed readings.
FREE_FLOW_PERCENTILES = {"free_speed": 85}


def travel_time_reliability(raw_df: DataFrame) -> DataFrame:
    """Compute the travel time and planning time indices (free-flow speed over p50 and p05) per block and time slot."""
    is_high_cardinality = has_high_cardinality(raw_df, "speed")
    group_cols = ["block_id", "time_slot"]
    counts_df = (
        readings_with_measured_speed(raw_df)
        .groupBy(*group_cols, "speed")
        .agg(count("*").alias("readings"))
    )
    counts_df = with_percentiles(
        counts_df,
        "speed",
        FREE_FLOW_PERCENTILES,
        ["block_id"],
        split=is_high_cardinality,
    )
    counts_df = with_percentiles(
        counts_df,
        "speed",
        {"median_speed": 50, "p05_speed": 5},
        group_cols,
        split=is_high_cardinality,
    )
    return (
        counts_df.groupBy(group_cols)
        .agg(
            F.sum("readings").alias("record_count"),
            *(
                F.min(name).alias(name)
                for name in ("free_speed", "median_speed", "p05_speed")
            ),
        )
        .selectExpr(
            "*",
            "free_speed / median_speed AS travel_time_index",
            "free_speed / p05_speed AS planning_time_index",
        )
    )


def congestion_delay(raw_df: DataFrame) -> DataFrame:
    """Compute distance, travel time and delay hours relative to free flow, per block and month."""
    counts_df = (
        readings_with_measured_speed(raw_df)
        .filter("golen > 0 AND go_time > 0")
        .groupBy(
            "block_id",
            trunc(clock.day_number_to_date("day_no"), "month").alias("first_day"),
            "speed",
        )
        .agg(
            count("*").alias("readings"),
            F.sum("golen").alias("metres"),
            F.sum("go_time").alias("seconds"),
        )
    )
    return (
        with_percentiles(
            counts_df,
            "speed",
            FREE_FLOW_PERCENTILES,
            ["block_id"],
            split=has_high_cardinality(raw_df, "speed"),
        )
        .groupBy("block_id", clock.format_month("first_day").alias("month"))
        .agg(
            expr("sum(metres) / 1000").alias("vehicle_km"),
            expr("sum(seconds) / 3600").alias("vehicle_hours"),
            expr("sum(speed * seconds) / sum(seconds)").alias("weighted_speed"),
            expr("sum(seconds * greatest(1 - speed / free_speed, 0)) / 3600").alias(
                "delay_hours"
            ),
        )
    )


def speed_outliers(
    raw_df: DataFrame, mad_threshold: float = 5, min_readings: int = 30
) -> DataFrame:
    """Return readings more than ``mad_threshold`` MADs from the median speed of their block, day type and hour.

    The ``spread`` column holds the median absolute deviation (MAD), which is used because it is
    robust to outliers.
    """
    is_high_cardinality = has_high_cardinality(raw_df, "speed")
    group_cols = ["block_id", "is_weekend", "hour"]
    measured_df = readings_with_measured_speed(raw_df)
    counts_df = measured_df.groupBy(*group_cols, "speed").agg(
        count("*").alias("readings")
    )
    counts_df = with_percentiles(
        counts_df, "speed", {"median_speed": 50}, group_cols, split=is_high_cardinality
    )
    abs_deviation = expr("abs(speed - median_speed)")
    baseline_df = (
        with_percentiles(
            counts_df.withColumn("gap", abs_deviation),
            "gap",
            {"spread": 50},
            group_cols,
            split=is_high_cardinality,
        )
        .groupBy(*group_cols, "median_speed", "spread")
        .agg(F.sum("readings").alias("speeds"))
        .filter((col("speeds") >= min_readings) & (col("spread") > 0))
    )
    return (
        look_up(measured_df, baseline_df, group_cols)
        .filter(abs_deviation > mad_threshold * col("spread"))
        .select("block_id", "event_time", "speed", "median_speed", "spread")
    )


def approx_block_speed_percentiles(
    detail_df: DataFrame, accuracy: int = 400
) -> DataFrame:
    """Estimate the p15, p50 and p85 speed per block, weekday and hour using bounded-size sketches.

    Each percentile is an observed speed with a relative rank error of at most about ``1 / accuracy``.
    """
    group_cols = ["block_id", "weekday", "hour"]
    return (
        detail_df.groupBy(group_cols)
        .agg(
            count("*").alias("record_count"),
            percentile_approx("speed", [0.15, 0.5, 0.85], accuracy).alias("band"),
        )
        .selectExpr(
            *group_cols,
            "record_count",
            "band[0] AS p15_speed",
            "band[1] AS p50_speed",
            "band[2] AS p85_speed",
        )
    )
