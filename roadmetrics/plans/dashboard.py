"""Metrics for the dashboard's cards and charts, as a single long-format dataset."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roadmetrics.analyses import blocks, distributions, overview, patterns
from roadmetrics.analyses.tallies import build_rollups
from roadmetrics.sources.text_files import read_json, write_json
from roadmetrics.warehouse.marts import mart_monthly_trend

# Maps each panel to its label column (None for a single-row panel) and its series columns.
PANELS = {
    "basic_stats": (
        None,
        ["total_records", "total_blocks", "avg_speed", "avg_exponent", "max_speed"],
    ),
    "congestion_dist": ("congestion_level", ["percentage"]),
    "speed_grades": ("speed_grade", ["percentage"]),
    "hourly_pattern": ("hour", ["traffic_volume", "avg_speed"]),
    "slowest_hours": ("hour", ["avg_speed"]),
    "busiest_hours": ("hour", ["traffic_volume"]),
    "weekday_pattern": ("weekday", ["avg_speed", "avg_exponent"]),
    "mart_monthly_trend": ("month", ["avg_speed", "avg_exponent"]),
    "most_congested_blocks": ("block_id", ["avg_exponent"]),
    "busiest_blocks": ("block_id", ["record_count"]),
    "weekend_compare": ("day_type", ["total_records", "avg_speed", "avg_exponent"]),
    "time_slot_dist": ("time_slot", ["record_count", "avg_speed"]),
    "measure_correlations": (
        None,
        ["speed_exponent_corr", "speed_gotime_corr", "exponent_gotime_corr"],
    ),
}


def build_dashboard_metrics(detail: DataFrame) -> DataFrame:
    """Return one row per dashboard data point, with its panel, label, series and value."""
    rollups = build_rollups(detail, correlations=PANELS["measure_correlations"][1])
    by_time = rollups.by_time
    by_block = rollups.by_block
    panel_dfs = {
        "basic_stats": overview.compute_summary_stats(rollups, percentiles=()),
        "congestion_dist": distributions.congestion_dist(by_time),
        "speed_grades": distributions.speed_grades(rollups.by_speed),
        "hourly_pattern": patterns.hourly_means(by_time),
        "slowest_hours": patterns.slowest_hours(by_time),
        "busiest_hours": patterns.busiest_hours(by_time),
        "weekday_pattern": patterns.weekday_pattern(by_time),
        "mart_monthly_trend": mart_monthly_trend(by_time),
        "most_congested_blocks": blocks.most_congested_blocks(by_block),
        "busiest_blocks": blocks.busiest_blocks(by_block),
        "weekend_compare": patterns.weekend_compare(by_time),
        "time_slot_dist": distributions.time_slot_dist(by_time),
        "measure_correlations": overview.correlations_from_rollups(rollups),
    }
    return reduce(
        DataFrame.unionByName,
        (_unpivot_panel(panel, df) for panel, df in panel_dfs.items()),
    )


def write_dashboard_feed(detail: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the JSON feed in ``<output_dir>/dashboard_feed`` and read it back as a DataFrame."""
    metrics_df = build_dashboard_metrics(detail)
    path = f"{output_dir}/dashboard_feed"
    write_json(metrics_df, path)
    return read_json(detail.sparkSession, path, metrics_df.schema)


def _unpivot_panel(panel: str, df: DataFrame) -> DataFrame:
    label_col, series_cols = PANELS[panel]
    return df.select(
        lit(panel).alias("panel"),
        (col(label_col).cast("string") if label_col else lit("all")).alias("label"),
        *(col(name).cast("double") for name in series_cols),
    ).unpivot(["panel", "label"], series_cols, "series", "value")
