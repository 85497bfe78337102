"""Street block comparisons: top-N lists, weekly rankings and the drill-down cube."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    lag,
    row_number,
    struct,
    trunc,
)

from roadmetrics.analyses.tallies import (
    count,
    mean,
    percent_of_readings,
    avg_speed_and_index,
    to_partial_aggregates,
    aggregate_by_grains,
)
from roadmetrics.cleaning import enrich, readings_with_index
from roadmetrics.functions import clock, labels
from roadmetrics.functions.numbers import round_for_ranking
from roadmetrics.operators.ordering import with_rank


def most_congested_blocks(
    traffic_df: DataFrame, top_n: int = 10, more_readings_than: int = 10_000
) -> DataFrame:
    """Return the blocks with the highest rounded mean congestion index, among those above the reading count threshold."""
    return (
        to_partial_aggregates(traffic_df)
        .groupBy("block_id")
        .agg(
            count().alias("record_count"),
            *avg_speed_and_index(),
            mean("go_time").alias("avg_go_time"),
            percent_of_readings("heavy_count").alias("severe_congestion_rate"),
        )
        .filter(col("record_count") > more_readings_than)
        .orderBy(desc_nulls_last("avg_exponent"), "block_id")
        .limit(top_n)
    )


def busiest_blocks(traffic_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the blocks with the most readings, breaking ties by ascending block id."""
    return (
        to_partial_aggregates(traffic_df)
        .groupBy("block_id")
        .agg(count().alias("record_count"), *avg_speed_and_index())
        .orderBy(desc("record_count"), "block_id")
        .limit(top_n)
    )


def ultra_slow_blocks(traffic_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the blocks with the most ultra-slow readings, with averages over those readings only."""
    return busiest_blocks(
        to_partial_aggregates(traffic_df).filter("is_slow"), top_n
    ).withColumnRenamed("record_count", "slow_count")


def date_range_report(
    detail_df: DataFrame, start_date: str, end_date: str
) -> DataFrame:
    """Aggregate traffic per block over an inclusive date range. Partition pruning applies to a stored table."""
    start_dt, end_dt = (
        date.fromisoformat(day).isoformat() for day in (start_date, end_date)
    )
    return (
        to_partial_aggregates(detail_df.filter(col("dt").between(start_dt, end_dt)))
        .groupBy("block_id")
        .agg(
            count_distinct("dt").alias("days_seen"),
            count().alias("record_count"),
            *avg_speed_and_index(),
            percent_of_readings("heavy_count").alias("heavy_congestion_rate"),
        )
    )


def daily_worst_blocks(
    raw_df: DataFrame, top_n: int = 10, min_index_readings: int = 6
) -> DataFrame:
    """Return the most congested blocks for each day and time slot.

    Spark applies the limit on ``place`` in each task before the shuffle, so a window partition
    receives only each task's top rows rather than every block.
    """
    rank_window = Window.partitionBy("day_no", "time_slot").orderBy(
        round_for_ranking("avg_exponent").desc(), "block_id"
    )
    return (
        to_partial_aggregates(enrich(raw_df))
        .groupBy("day_no", "time_slot", "block_id")
        .agg(
            count().alias("record_count"),
            count("exponent_count").alias("exponents"),
            *avg_speed_and_index(digits=None),
        )
        .filter(col("exponents") >= min_index_readings)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumn("dt", clock.format_day("day_no"))
        .select(
            "dt",
            "time_slot",
            "place",
            "block_id",
            "record_count",
            "avg_exponent",
            "avg_speed",
        )
    )


def weekly_rank_shifts(raw_df: DataFrame) -> DataFrame:
    """Rank blocks by congestion per week (starting Monday), with the change from the previous calendar week."""
    weekly_df = (
        readings_with_index(raw_df)
        .groupBy(
            trunc(clock.day_number_to_date("day_no"), "week").alias("monday"),
            "block_id",
        )
        .agg(avg("exponent").alias("avg_exponent"))
    )
    ranked_df = with_rank(
        weekly_df,
        "week_rank",
        [round_for_ranking("avg_exponent").desc(), "block_id"],
        by=["monday"],
    )
    block_window = Window.partitionBy("block_id").orderBy("monday")
    return (
        ranked_df.withColumn(
            "earlier",
            lag(struct("monday", "avg_exponent", "week_rank")).over(block_window),
        )
        .withColumn(
            "previous", expr("IF(datediff(monday, earlier.monday) = 7, earlier, NULL)")
        )
        .selectExpr(
            "CAST(monday AS STRING) AS week_start",
            "block_id",
            "avg_exponent",
            "week_rank",
            "previous.avg_exponent AS previous_exponent",
            "previous.week_rank AS previous_rank",
            "previous.week_rank - week_rank AS rank_rise",
        )
    )


def traffic_cube(raw_df: DataFrame) -> DataFrame:
    """Build a cube of the report metrics over block, month, day type and time slot.

    Readings are pre-aggregated at the finest grain, so the 16 grouping sets expand only the aggregated rows.
    """
    readings_df = enrich(raw_df).withColumn(
        "first_day", trunc(clock.day_number_to_date("day_no"), "month")
    )
    aggregated_df = aggregate_by_grains(
        readings_df, ["block_id", "first_day", "is_weekend", "time_slot"]
    ).withColumns(
        {"month": clock.format_month("first_day"), "day_type": labels.day_type()}
    )
    return aggregated_df.cube("block_id", "month", "day_type", "time_slot").agg(
        count().alias("record_count"),
        *avg_speed_and_index(digits=None),
        percent_of_readings("heavy_count", digits=None).alias("heavy_congestion_rate"),
    )
