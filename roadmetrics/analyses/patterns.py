"""Traffic by hour, quarter hour, day and day of the week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc, expr

from roadmetrics.analyses.tallies import (
    SPEED_GRAIN,
    count,
    mean,
    percent_of_readings,
    avg_speed_and_index,
    to_partial_aggregates,
    aggregate_by_grains,
    with_speed_percentiles,
)
from roadmetrics.functions import labels
from roadmetrics.operators.sizes import checkpoint_summary


def hourly_means(traffic_df: DataFrame) -> DataFrame:
    """Return the volume and average speed, congestion index and travel time per hour of day, unordered."""
    return to_partial_aggregates(traffic_df).groupBy("hour").agg(*_volume_and_means())


def hourly_pattern(
    detail_df: DataFrame, speed_rollup_df: DataFrame | None = None
) -> DataFrame:
    """Return hourly averages with the exact median, maximum and minimum speed, ordered by hour.

    Pass ``speed_rollup_df`` to reuse an existing rollup of the detail rows.
    """
    if speed_rollup_df is None:
        speed_rollup_df = checkpoint_summary(
            aggregate_by_grains(detail_df, SPEED_GRAIN)
        )
    return (
        with_speed_percentiles(speed_rollup_df, detail_df, {"p50": 50}, ["hour"])
        .groupBy("hour")
        .agg(
            *_volume_and_means(),
            F.round(F.min("p50"), 2).alias("median_speed"),
            F.max("speed_max").alias("max_speed"),
            F.min("speed_min").alias("min_speed"),
        )
        .orderBy("hour")
    )


def busiest_hours(traffic_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the hours of day with the most readings, breaking ties by earliest hour."""
    return (
        hourly_means(traffic_df)
        .drop("avg_go_time")
        .orderBy(desc("traffic_volume"), "hour")
        .limit(top_n)
    )


def slowest_hours(traffic_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the hours of day with the lowest rounded mean speed, breaking ties by earliest hour."""
    return (
        hourly_means(traffic_df)
        .drop("avg_go_time")
        .orderBy("avg_speed", "hour")
        .limit(top_n)
    )


def quarter_hour_pattern(traffic_df: DataFrame) -> DataFrame:
    """Return the volume and averages per 15-minute interval, ordered by time of day."""
    return (
        to_partial_aggregates(traffic_df)
        .groupBy("hour", "quarter_hour")
        .agg(
            expr("format_string('%d:%02d', hour, quarter_hour * 15)").alias(
                "time_point"
            ),
            count().alias("traffic_volume"),
            *avg_speed_and_index(),
        )
        .orderBy("hour", "quarter_hour")
    )


def hourly_volatility(traffic_df: DataFrame) -> DataFrame:
    """Compute the coefficient of variation of each hour's volume across the days with readings in that hour."""
    # Use exact integer sums so floating-point error cannot misround a standard deviation of exactly x.5.
    moments_df = (
        aggregate_by_grains(traffic_df, ["dt", "hour"])
        .selectExpr("hour", "CAST(readings AS DECIMAL(15, 0)) AS volume")
        .groupBy("hour")
        .agg(
            expr("double(sum(volume)) / count(*)").alias("mean"),
            expr(
                "double(count(*) * sum(volume * volume) - sum(volume) * sum(volume))"
            ).alias("scatter"),
            F.count("*").alias("days"),
        )
    )
    return (
        moments_df.withColumn(
            "deviation", expr("sqrt(try_divide(scatter, days * (days - 1)))")
        )
        .selectExpr(
            "hour",
            "round(deviation / mean, 4) AS cv_coefficient",
            "round(mean) AS avg_volume",
            "round(deviation) AS stddev_volume",
        )
        .orderBy("hour")
    )


def peak_period_table(traffic_df: DataFrame) -> DataFrame:
    """Compare time slots, normalizing volume per observed hour because off-peak is six times as long as a peak."""
    return (
        aggregate_by_grains(traffic_df, ["dt", "hour"])
        .groupBy(labels.time_slot().alias("time_slot"))
        .agg(
            F.count("*").alias("hours_observed"),
            F.round(avg("readings"), 2).alias("volume_per_hour"),
            *avg_speed_and_index(),
        )
    )


def weekday_pattern(traffic_df: DataFrame) -> DataFrame:
    """Return the volume, averages and heavy congestion rate per day of week, starting with Sunday."""
    return (
        to_partial_aggregates(traffic_df)
        .groupBy("weekday", "weekday_name")
        .agg(
            *_volume_and_means(),
            percent_of_readings("heavy_count").alias("heavy_congestion_rate"),
        )
        .orderBy("weekday")
    )


def weekend_compare(traffic_df: DataFrame) -> DataFrame:
    """Return the volume, averages, peak-hour speeds and heavy congestion rate for weekends, then workdays."""
    return (
        to_partial_aggregates(traffic_df)
        .groupBy(labels.day_type().alias("day_type"))
        .agg(
            *_volume_and_means("total_records"),
            *_peak_speeds(),
            percent_of_readings("heavy_count").alias("heavy_congestion_rate"),
        )
        .orderBy(labels.position_of("day_type", (labels.WEEKEND, labels.WORKDAY)))
    )


def weekend_diff(traffic_df: DataFrame) -> DataFrame:
    """Return the differences between the rounded ``weekend_compare`` metrics, or no rows if a day type is missing."""
    metrics_expr = "struct(total_records AS volume, avg_speed AS speed, heavy_congestion_rate AS heavy)"
    pivoted_df = weekend_compare(traffic_df).selectExpr(
        f"max(IF(day_type = '{labels.WEEKEND}', {metrics_expr}, NULL)) AS weekend",
        f"max(IF(day_type = '{labels.WORKDAY}', {metrics_expr}, NULL)) AS workday",
    )
    return pivoted_df.dropna().selectExpr(
        "abs(weekend.volume - workday.volume) AS volume_diff",
        "100 * weekend.volume / workday.volume AS volume_ratio_pct",
        "100 * try_divide(weekend.speed - workday.speed, workday.speed) AS speed_diff_pct",
        "weekend.heavy - workday.heavy AS heavy_rate_diff",
    )


def daily_trend(traffic_df: DataFrame) -> DataFrame:
    """Return the volume, averages and peak-hour speeds per day, ordered by date."""
    return (
        to_partial_aggregates(traffic_df)
        .groupBy("dt", "weekday_name")
        .agg(
            count().alias("daily_volume"),
            mean("speed").alias("daily_avg_speed"),
            mean("exponent").alias("daily_avg_exponent"),
            *_peak_speeds(),
        )
        .orderBy("dt")
    )


def _volume_and_means(volume_alias: str = "traffic_volume") -> list[Column]:
    return [
        count().alias(volume_alias),
        *avg_speed_and_index(),
        mean("go_time").alias("avg_go_time"),
    ]


def _peak_speeds() -> list[Column]:
    return [
        mean("speed", where=labels.IN_MORNING_PEAK).alias("morning_peak_speed"),
        mean("speed", where=labels.IN_EVENING_PEAK).alias("evening_peak_speed"),
    ]
