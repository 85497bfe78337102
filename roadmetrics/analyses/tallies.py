"""Partial aggregates: counts and sums of readings that can be merged in any order.

A detail row is a partial aggregate of a single reading. Because the analyses merge partial
aggregates, the same function works on the detail table, on a rollup shared by a whole report, or on
stored daily aggregates. Parameters named ``traffic_df`` accept any of these, provided that the
input has the analysis's grouping columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadmetrics.cleaning import enrich
from roadmetrics.functions import clock, labels
from roadmetrics.functions.statistics import co_moments
from roadmetrics.operators.joins import look_up
from roadmetrics.operators.percentiles import with_percentiles
from roadmetrics.operators.sizes import checkpoint_summary, has_high_cardinality

# Column name -> (SQL expression for a single reading, aggregate function used to merge it).
PARTIAL_AGGREGATES = {
    "readings": ("1L", "sum"),
    "speed_sum": ("speed", "sum"),
    "speed_min": ("speed", "min"),
    "speed_max": ("speed", "max"),
    "golen_sum": ("golen", "sum"),
    "go_time_sum": ("go_time", "sum"),
    "exponent_sum": ("exponent", "sum"),
    "exponent_count": ("IF(exponent IS NULL, 0L, 1L)", "sum"),
    "exponent_min": ("exponent", "min"),
    "exponent_max": ("exponent", "max"),
    "heavy_count": (f"IF(exponent > {labels.HEAVY_INDEX}, 1L, 0L)", "sum"),
    "extreme_count": (f"IF(exponent > {labels.EXTREME_INDEX}, 1L, 0L)", "sum"),
    "slow_count": (f"IF(speed < {labels.ULTRA_SLOW_SPEED}, 1L, 0L)", "sum"),
    "fast_count": (f"IF(speed > {labels.ULTRA_FAST_SPEED}, 1L, 0L)", "sum"),
}

CORRELATED_MEASURES = {
    "speed_exponent_corr": ("speed", "exponent"),
    "speed_gotime_corr": ("speed", "go_time"),
    "exponent_gotime_corr": ("exponent", "go_time"),
    "speed_golen_corr": ("speed", "golen"),
}

TIME_GRAIN = ("quarter_no", "congestion_level")
BLOCK_GRAIN = ("block_id", "is_slow")
SPEED_GRAIN = ("hour", "speed_step")

# Buckets of 1/16 km/h, plus an overflow bucket from 1,024 km/h: about 16,000 at most, whatever sensors report.
SPEED_BUCKET_EXPR = "int(least(speed, 1024) * 16)"


@dataclass(frozen=True)
class Rollups:
    """Detail rows and their partial aggregates at the three grains that the analyses need.

    ``by_speed`` also has a co-moments column for each requested correlation.
    """

    detail: DataFrame
    by_time: DataFrame
    by_block: DataFrame
    by_speed: DataFrame


def build_rollups(detail_df: DataFrame, correlations: Sequence[str] = ()) -> Rollups:
    """Build all rollups in one scan of the detail rows, so that downstream analyses need not rescan them."""
    calendar_df = (
        detail_df if "quarter_no" in detail_df.columns else restore_calendar(detail_df)
    )
    moments = [
        co_moments(*CORRELATED_MEASURES[name]).alias(name) for name in correlations
    ]
    rollup_df = checkpoint_summary(
        aggregate_by_grains(
            calendar_df, TIME_GRAIN, BLOCK_GRAIN, SPEED_GRAIN, also=moments
        )
    )
    quarter_hour_df = rollup_df.filter("quarter_no IS NOT NULL").select(
        *TIME_GRAIN, *PARTIAL_AGGREGATES
    )
    return Rollups(
        detail=detail_df,
        by_time=clock.with_calendar(
            quarter_hour_df, col("quarter_no") * clock.QUARTER_HOUR_SECONDS
        ),
        by_block=rollup_df.filter("block_id IS NOT NULL").select(
            *BLOCK_GRAIN, *PARTIAL_AGGREGATES
        ),
        by_speed=rollup_df.filter("speed_step IS NOT NULL").select(
            *SPEED_GRAIN, *PARTIAL_AGGREGATES, *correlations
        ),
    )


def to_partial_aggregates(traffic_df: DataFrame) -> DataFrame:
    """Convert detail rows to single-reading partial aggregates. Aggregated input is returned unchanged."""
    if "readings" in traffic_df.columns:
        return traffic_df
    return traffic_df.selectExpr(
        "*",
        f"speed < {labels.ULTRA_SLOW_SPEED} AS is_slow",
        f"{SPEED_BUCKET_EXPR} AS speed_step",
        *(
            f"{row_expr} AS {name}"
            for name, (row_expr, _) in PARTIAL_AGGREGATES.items()
        ),
    )


def aggregate_by_grains(
    traffic_df: DataFrame, *grains: Sequence[str], also: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial aggregates and compute ``also`` per grain in one pass. Keys outside a row's grain are null."""
    keys = list(dict.fromkeys(key for grain in grains for key in grain))
    partials_df = to_partial_aggregates(traffic_df)
    grouped = (
        partials_df.groupBy(keys)
        if len(grains) == 1
        else partials_df.groupingSets([list(grain) for grain in grains], *keys)
    )
    return grouped.agg(
        *(
            expr(f"{agg_func}({name}) AS {name}")
            for name, (_, agg_func) in PARTIAL_AGGREGATES.items()
        ),
        *also,
    )


def aggregate_hourly(raw_df: DataFrame) -> DataFrame:
    """Clean raw readings and aggregate them by hour. Dates and labels are derived per hour, not per reading."""
    return clock.with_calendar(
        aggregate_by_grains(enrich(raw_df), ["hour_no"]),
        col("hour_no") * clock.HOUR_SECONDS,
    )


def restore_calendar(df: DataFrame) -> DataFrame:
    """Add the remaining calendar columns to rows that have ``dt``, ``hour`` and ``quarter_hour``."""
    seconds_expr = f"unix_date(CAST(dt AS DATE)) * {clock.DAY_SECONDS}L + hour * {clock.HOUR_SECONDS} + quarter_hour * {clock.QUARTER_HOUR_SECONDS}"
    return clock.with_calendar(df, expr(seconds_expr))


def with_speed_percentiles(
    by_speed_df: DataFrame,
    detail_df: DataFrame,
    percentiles: Mapping[str, int],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return partial aggregates per speed bucket, each with the exact speed percentiles of its group.

    When sensors report quantized speeds, each bucket holds one distinct speed and the aggregates suffice.
    If a percentile falls in a bucket with several speeds, only that bucket is reread from ``detail_df``.
    """
    bucket_keys = [*group_cols, "speed_step"]
    buckets_df = with_percentiles(
        aggregate_by_grains(by_speed_df, bucket_keys),
        "speed_min",
        percentiles,
        group_cols,
        split=False,
    )
    needs_refinement = expr(
        f"speed_min < speed_max AND speed_min IN ({', '.join(percentiles)})"
    )
    coarse_buckets_df = buckets_df.filter(needs_refinement).select(bucket_keys)
    if coarse_buckets_df.isEmpty():
        return buckets_df
    exact_speeds_df = aggregate_by_grains(
        look_up(to_partial_aggregates(detail_df), coarse_buckets_df, bucket_keys),
        [*bucket_keys, "speed"],
    ).drop("speed")
    refined_df = checkpoint_summary(
        buckets_df.filter(~needs_refinement)
        .drop(*percentiles)
        .unionByName(exact_speeds_df)
    )
    return with_percentiles(
        refined_df,
        "speed_min",
        percentiles,
        group_cols,
        split=has_high_cardinality(refined_df, "speed_min"),
    )


def count(count_col: str = "readings") -> Column:
    """Sum a count column over a group. By default, this is the group's number of readings."""
    return expr(f"coalesce(sum({count_col}), 0)")


def mean(measure: str, *, digits: int | None = 2, where: str = "true") -> Column:
    """Return the mean of a measure over a group's readings, or null if none has a value."""
    count_col = "exponent_count" if measure == "exponent" else "readings"
    return _ratio(
        f"sum(IF({where}, {measure}_sum, NULL))",
        f"sum(IF({where}, {count_col}, NULL))",
        digits,
    )


def percent_of_readings(count_col: str, *, digits: int | None = 2) -> Column:
    """Return the sum of a count column as a percentage of the group's readings."""
    return _ratio(f"100 * sum({count_col})", "sum(readings)", digits)


def avg_speed_and_index(digits: int | None = 2) -> tuple[Column, Column]:
    """Return ``avg_speed`` and ``avg_exponent``, the two means that most results include."""
    return mean("speed", digits=digits).alias("avg_speed"), mean(
        "exponent", digits=digits
    ).alias("avg_exponent")


def percentage(count_col: str) -> Column:
    """Return each row's percentage of a column total. Uses a global window, so only for small per-category results."""
    return F.round(
        expr(f"100 * {count_col}") / F.sum(count_col).over(Window.partitionBy()), 2
    )


def _ratio(numerator: str, denominator: str, digits: int | None) -> Column:
    ratio = f"try_divide({numerator}, {denominator})"
    return expr(ratio if digits is None else f"round({ratio}, {digits})")
