"""Publish twelve small tab-separated result files for downstream consumers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadmetrics.analyses import blocks, distributions, overview, patterns
from roadmetrics.analyses.tallies import Rollups, build_rollups
from roadmetrics.functions import labels
from roadmetrics.session import run_concurrently
from roadmetrics.sources.text_files import TAB, read_result_file, write_short_result

METRICS_FILE = "01_basic_stats"
METRICS_SCHEMA = StructType().add("metric", "string").add("value", "double")

# The summary metrics in output order, and the output labels for the day types.
METRICS = [
    "total_records",
    "total_blocks",
    "avg_speed",
    "avg_exponent",
    "max_speed",
    "min_speed",
    "median_speed",
    "p95_speed",
]
DAY_TYPE_NAMES = {labels.WEEKEND: "Weekend", labels.WORKDAY: "Weekday"}

CORRELATIONS = ["speed_exponent_corr", "speed_gotime_corr", "exponent_gotime_corr"]


def publish_results(detail: DataFrame, folder: str) -> list[str]:
    """Overwrite the numbered result files under ``folder`` and return their names."""
    results = build_published_results(build_rollups(detail, CORRELATIONS))
    write_tasks = [
        partial(write_short_result, df, f"{folder}/{name}", TAB)
        for name, df in results.items()
    ]
    run_concurrently(detail.sparkSession, write_tasks)
    return list(results)


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published summary metrics, one row per metric."""
    return read_result_file(spark, f"{folder}/{METRICS_FILE}", METRICS_SCHEMA)


def build_published_results(rollups: Rollups) -> dict[str, DataFrame]:
    """Return the results keyed by numbered file name, with only the published columns."""
    by_time = rollups.by_time
    by_block = rollups.by_block
    stats = overview.compute_summary_stats(rollups).withColumnRenamed(
        "p50_speed", "median_speed"
    )
    day_type_stats = patterns.weekend_compare(by_time).replace(
        DAY_TYPE_NAMES, subset="day_type"
    )
    return {
        METRICS_FILE: stats.unpivot([], METRICS, "metric", "value"),
        "02_congestion_dist": distributions.congestion_dist(by_time).drop(
            "avg_go_time"
        ),
        "03_hourly_pattern": patterns.hourly_means(by_time).orderBy("hour"),
        "04_slowest_hours": patterns.slowest_hours(by_time),
        "05_busiest_hours": patterns.busiest_hours(by_time).drop("avg_exponent"),
        "06_weekday_pattern": patterns.weekday_pattern(by_time).drop(
            "weekday", "avg_go_time"
        ),
        "07_most_congested_blocks": blocks.most_congested_blocks(by_block).drop(
            "severe_congestion_rate"
        ),
        "08_busiest_blocks": blocks.busiest_blocks(by_block),
        "09_weekend_compare": day_type_stats.drop(
            "morning_peak_speed", "evening_peak_speed"
        ),
        "10_time_slot_dist": distributions.time_slot_dist(by_time),
        "11_speed_histogram": distributions.speed_histogram(rollups.by_speed, unit=""),
        "12_measure_correlations": overview.correlations_from_rollups(rollups),
    }
