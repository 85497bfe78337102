"""Congestion episodes, congestion level transitions and daily peak windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lead, row_number, try_divide

from roadmetrics.analyses.tallies import mean, aggregate_by_grains
from roadmetrics.cleaning import enrich
from roadmetrics.functions import clock, labels
from roadmetrics.functions.numbers import round_for_ranking
from roadmetrics.operators.runs import find_slot_runs
from roadmetrics.timeseries.series import index_series

QUARTERS_PER_HOUR = clock.HOUR_SECONDS // clock.QUARTER_HOUR_SECONDS


def congestion_episodes(
    raw_df: DataFrame, threshold: float = labels.CONGESTED_INDEX, min_slots: int = 3
) -> DataFrame:
    """Find maximal runs of consecutive five-minute slots whose mean index exceeds ``threshold``."""
    congested_slots = (
        aggregate_by_grains(enrich(raw_df), ["block_id", "slot_no"])
        .withColumn("exponent", try_divide("exponent_sum", "exponent_count"))
        .filter(col("exponent") > threshold)
    )
    severity_aggs = F.max("exponent").alias("peak_exponent"), mean(
        "speed", digits=None
    ).alias("avg_speed")
    return find_slot_runs(
        congested_slots, ["block_id"], min_slots, *severity_aggs
    ).selectExpr(
        "block_id",
        "start_time",
        "end_time",
        f"slots * {clock.SLOT_SECONDS // 60} AS duration_minutes",
        "peak_exponent",
        "avg_speed",
    )


def level_transitions(raw_df: DataFrame) -> DataFrame:
    """Compute congestion level transition counts and probabilities for a block's consecutive slots, by time of day."""
    block_window = Window.partitionBy("block_id").orderBy("slot_no")
    slot_pairs = (
        index_series(raw_df, "slot_no")
        .withColumns(
            {
                f"next_{name}": lead(name).over(block_window)
                for name in ("slot_no", "exponent")
            }
        )
        .filter("next_slot_no = slot_no + 1")
    )
    from_level_window = Window.partitionBy("time_slot", "from_level")
    return (
        clock.with_calendar(slot_pairs, col("slot_no") * clock.SLOT_SECONDS)
        .groupBy(
            "time_slot",
            labels.congestion_level("exponent").alias("from_level"),
            labels.congestion_level("next_exponent").alias("to_level"),
        )
        .agg(count("*").alias("transitions"))
        .withColumn(
            "probability",
            col("transitions") / F.sum("transitions").over(from_level_window),
        )
    )


def block_peak_window(raw_df: DataFrame) -> DataFrame:
    """Find the most congested hour per block and day, among runs of four quarter hours that all have index data."""
    quarters = aggregate_by_grains(
        enrich(raw_df), ["block_id", "day_no", "quarter_no"]
    ).filter("exponent_count > 0")
    block_day_window = Window.partitionBy("block_id", "day_no")
    hour_window = block_day_window.orderBy("quarter_no").rangeBetween(
        0, QUARTERS_PER_HOUR - 1
    )
    complete_hours = quarters.select(
        "block_id",
        "day_no",
        "quarter_no",
        count("*").over(hour_window).alias("quarters"),
        *(
            F.sum(name).over(hour_window).alias(name)
            for name in ("readings", "speed_sum", "exponent_sum", "exponent_count")
        ),
    ).filter(col("quarters") == QUARTERS_PER_HOUR)
    return (
        complete_hours.withColumn("avg_exponent", expr("exponent_sum / exponent_count"))
        .withColumn(
            "place",
            row_number().over(
                block_day_window.orderBy(
                    round_for_ranking("avg_exponent").desc(), "quarter_no"
                )
            ),
        )
        .filter("place = 1")
        .select(
            "block_id",
            clock.format_day("day_no").alias("dt"),
            clock.start_time("quarter_no", clock.QUARTER_HOUR_SECONDS).alias(
                "window_start"
            ),
            col("readings").alias("record_count"),
            "avg_exponent",
            expr("speed_sum / readings").alias("avg_speed"),
        )
    )
