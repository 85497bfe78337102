"""Single-row summaries of the full detail table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from roadmetrics.analyses.distributions import congestion_dist
from roadmetrics.analyses.patterns import busiest_hours
from roadmetrics.analyses.tallies import (
    CORRELATED_MEASURES,
    Rollups,
    count,
    mean,
    percent_of_readings,
    avg_speed_and_index,
    to_partial_aggregates,
    with_speed_percentiles,
)
from roadmetrics.functions import labels
from roadmetrics.functions.numbers import round_for_ranking
from roadmetrics.functions.statistics import correlation, merged_correlation
from roadmetrics.operators.joins import cross_join_single_rows

SPEED_PERCENTILES = {
    f"p{percent}_speed": percent for percent in (25, 50, 75, 90, 95, 99)
}

# Each ``basic_stats`` percentile is an observed speed, with a rank error of at most the row count divided by this value.
PERCENTILE_ACCURACY = 20_000

ANOMALY_COUNT_COLUMNS = {
    "ultra_slow": "slow_count",
    "ultra_fast": "fast_count",
    "extreme_congestion": "extreme_count",
}


def basic_stats(detail_df: DataFrame) -> DataFrame:
    """Return the table's row and block counts, date range, speed percentiles, averages and travel totals."""
    quantiles = ", ".join(str(percent / 100) for percent in SPEED_PERCENTILES.values())
    percentiles = f"percentile_approx(speed, array({quantiles}), {PERCENTILE_ACCURACY})"
    date_template = (
        "date_from_unix_date(int({}(day_no)))"
        if "day_no" in detail_df.columns
        else "date({}(dt))"
    )
    min_date_expr = date_template.format("min")
    max_date_expr = date_template.format("max")
    metrics_df = detail_df.selectExpr(
        "count(*) AS total_records",
        f"string({min_date_expr}) AS start_date",
        f"string({max_date_expr}) AS end_date",
        f"datediff({max_date_expr}, {min_date_expr}) AS date_range_days",
        "round(avg(speed), 2) AS avg_speed",
        "round(stddev_samp(speed), 2) AS speed_stddev",
        "min(speed) AS min_speed",
        "max(speed) AS max_speed",
        *(f"{percentiles}[{i}] AS {name}" for i, name in enumerate(SPEED_PERCENTILES)),
        "round(avg(exponent), 2) AS avg_exponent",
        "min(exponent) AS min_exponent",
        "max(exponent) AS max_exponent",
        "round(avg(go_time), 2) AS avg_go_time",
        "round(sum(go_time) / 3600, 2) AS total_go_time_hours",
        "round(sum(golen) / 1000, 2) AS total_distance_km",
    )
    # Run the distinct count separately, or Spark would keep one percentile sketch per block.
    block_count_df = detail_df.selectExpr("count(DISTINCT block_id) AS total_blocks")
    return cross_join_single_rows(metrics_df, block_count_df).select(
        "total_records", "total_blocks", *metrics_df.columns[1:]
    )


def compute_summary_stats(
    rollups: Rollups, percentiles: Sequence[str] = ("p50_speed", "p95_speed")
) -> DataFrame:
    """Compute the main ``basic_stats`` columns from rollups, with exact values for the requested percentiles."""
    percents = {name: SPEED_PERCENTILES[name] for name in percentiles}
    speeds_df = (
        with_speed_percentiles(rollups.by_speed, rollups.detail, percents)
        if percents
        else rollups.by_speed
    )
    metrics_df = speeds_df.agg(
        count().alias("total_records"),
        *avg_speed_and_index(),
        F.min("speed_min").alias("min_speed"),
        F.max("speed_max").alias("max_speed"),
        *(F.min(name).alias(name) for name in percents),
    )
    block_count_df = rollups.by_block.selectExpr(
        "count(DISTINCT block_id) AS total_blocks"
    )
    return cross_join_single_rows(
        metrics_df,
        block_count_df,
        rollups.by_time.selectExpr("min(dt) AS start_date", "max(dt) AS end_date"),
    )


def summary_report(stats_df: DataFrame, traffic_df: DataFrame) -> DataFrame:
    """Combine ``compute_summary_stats`` output, the congestion distribution and the busiest hours into one nested row."""
    summary_df = stats_df.selectExpr(
        "total_records",
        "total_blocks",
        "named_struct('start', start_date, 'end', end_date) AS date_range",
        "avg_speed",
        "avg_exponent",
        "p50_speed",
        "p95_speed",
    )
    levels_col = _collect_sorted_structs(
        "congestion_level AS level, percentage", order="-record_count, congestion_level"
    )
    hours_col = _collect_sorted_structs(
        "hour, traffic_volume AS volume", order="-traffic_volume, hour"
    )
    return cross_join_single_rows(
        summary_df,
        congestion_dist(traffic_df).agg(levels_col.alias("congestion_distribution")),
        busiest_hours(traffic_df).agg(hours_col.alias("peak_hours")),
    )


def measure_correlations(detail_df: DataFrame) -> DataFrame:
    """Compute Pearson correlations between speed, congestion index, travel time and distance."""
    return detail_df.agg(
        *(
            F.round(correlation(x, y), 4).alias(name)
            for name, (x, y) in CORRELATED_MEASURES.items()
        )
    )


def correlations_from_rollups(rollups: Rollups) -> DataFrame:
    """Compute the subset of ``measure_correlations`` available in the rollups.

    The detail rows are rescanned only if a measure's variance is so low that its sums are numerically unreliable.
    """
    corr_cols = [
        name for name in CORRELATED_MEASURES if name in rollups.by_speed.columns
    ]
    corr_row = rollups.by_speed.agg(
        *(F.round(merged_correlation(name), 4) for name in corr_cols)
    ).first()
    if None in tuple(corr_row):
        return measure_correlations(rollups.detail).select(corr_cols)
    return (
        rollups.detail.sparkSession.range(0, 1, 1, 1)
        .select(*map(lit, corr_row))
        .toDF(*corr_cols)
    )


def anomaly_rates(traffic_df: DataFrame) -> DataFrame:
    """Return the count and percentage of ultra-slow, ultra-fast and extremely congested readings."""
    agg_exprs = []
    for name, count_col in ANOMALY_COUNT_COLUMNS.items():
        agg_exprs += [
            count(count_col).alias(f"{name}_count"),
            percent_of_readings(count_col, digits=4).alias(f"{name}_rate"),
        ]
    return to_partial_aggregates(traffic_df).agg(*agg_exprs)


def key_findings(traffic_df: DataFrame) -> DataFrame:
    """Return uncongested and severely congested percentages, the worst and best weekday, and weekend vs. workday speed."""
    free_flow, mostly_free_flow, *_, severe_congestion = labels.LEVELS
    weekday_df = (
        to_partial_aggregates(traffic_df)
        .groupBy("weekday", "weekday_name", "is_weekend")
        .agg(
            count().alias("readings"),
            F.sum("speed_sum").alias("speed_sum"),
            count(
                f"IF(congestion_level IN ('{free_flow}', '{mostly_free_flow}'), readings, 0)"
            ).alias("good_count"),
            count(f"IF(congestion_level = '{severe_congestion}', readings, 0)").alias(
                "jam_count"
            ),
            mean("exponent", digits=None).alias("mean_index"),
        )
        .withColumn("mean_index", round_for_ranking("mean_index"))
    )

    def get_top_weekday(order: str) -> Column:
        return expr(
            f"min_by(weekday_name, struct({order}, weekday)) FILTER (WHERE mean_index IS NOT NULL)"
        )

    return weekday_df.agg(
        percent_of_readings("good_count").alias("good_share"),
        percent_of_readings("jam_count").alias("jam_share"),
        get_top_weekday("-mean_index").alias("worst_weekday"),
        get_top_weekday("mean_index").alias("best_weekday"),
        coalesce(mean("speed", where="is_weekend"), lit(0.0)).alias(
            "weekend_avg_speed"
        ),
        coalesce(mean("speed", where="NOT is_weekend"), lit(0.0)).alias(
            "workday_avg_speed"
        ),
    )


def _collect_sorted_structs(fields: str, order: str) -> Column:
    """Collect a small (five-row) result into an array of structs, sorted ascending by ``order``."""
    return expr(
        f"sort_array(collect_list(struct({order}, struct({fields}) AS item))).item"
    )
