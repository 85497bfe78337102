"""Build all analyses of the detail table and export the main ones as files."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from roadmetrics.analyses import blocks, distributions, overview, patterns
from roadmetrics.analyses.tallies import Rollups, count, build_rollups
from roadmetrics.session import run_concurrently
from roadmetrics.sources import text_files

log = logging.getLogger(__name__)

# Maps each exported analysis to its record count column and its output formats.
EXPORTS = {
    "summary_report": ("total_records", ["json"]),
    "hourly_pattern": ("traffic_volume", ["parquet", "csv"]),
    "congestion_dist": ("record_count", ["parquet", "csv"]),
    "most_congested_blocks": ("record_count", ["parquet", "csv"]),
    "weekday_pattern": ("traffic_volume", ["parquet"]),
    "busiest_blocks": ("record_count", ["parquet"]),
    "time_slot_dist": ("record_count", ["parquet"]),
    "speed_histogram": ("count", ["parquet"]),
    "weekend_compare": ("total_records", ["csv"]),
}


@dataclass(frozen=True)
class Report:
    """The detail table's row count, the analyses by name, and one summary row per output, based on its files."""

    row_count: int
    analyses: dict[str, DataFrame]
    outputs: DataFrame


def run_report(spark: SparkSession, detail_table: str, folder: str) -> Report:
    """Analyse a detail table and overwrite the outputs in ``<folder>/<format>/<analysis>``.

    All exports are derived from one rollup of the table, so they reflect the same snapshot.
    """
    rollups = build_rollups(spark.table(detail_table))
    row_count = rollups.by_time.agg(count()).first()[0]
    log.info("%s holds %d readings", detail_table, row_count)
    analyses = build_all_analyses(rollups)
    export_tasks = [
        partial(_export, analyses[name], name, count_col, file_format, folder)
        for name, (count_col, formats) in EXPORTS.items()
        for file_format in formats
    ]
    return Report(
        row_count,
        analyses,
        reduce(DataFrame.unionByName, run_concurrently(spark, export_tasks)),
    )


def build_all_analyses(rollups: Rollups) -> dict[str, DataFrame]:
    """Return all analysis DataFrames, keyed by name."""
    detail = rollups.detail
    by_time = rollups.by_time
    by_block = rollups.by_block
    by_speed = rollups.by_speed
    return {
        "basic_stats": overview.basic_stats(detail),
        "summary_report": overview.summary_report(
            overview.compute_summary_stats(rollups), by_time
        ),
        "key_findings": overview.key_findings(by_time),
        "anomaly_rates": overview.anomaly_rates(by_time),
        "measure_correlations": overview.measure_correlations(detail),
        "congestion_dist": distributions.congestion_dist(by_time),
        "index_histogram": distributions.index_histogram(by_time),
        "speed_histogram": distributions.speed_histogram(by_speed),
        "time_slot_dist": distributions.time_slot_dist(by_time),
        "hourly_pattern": patterns.hourly_pattern(detail, by_speed),
        "busiest_hours": patterns.busiest_hours(by_time),
        "slowest_hours": patterns.slowest_hours(by_time),
        "quarter_hour_pattern": patterns.quarter_hour_pattern(by_time),
        "hourly_volatility": patterns.hourly_volatility(by_time),
        "weekday_pattern": patterns.weekday_pattern(by_time),
        "weekend_compare": patterns.weekend_compare(by_time),
        "weekend_diff": patterns.weekend_diff(by_time),
        "daily_trend": patterns.daily_trend(by_time),
        "most_congested_blocks": blocks.most_congested_blocks(by_block),
        "busiest_blocks": blocks.busiest_blocks(by_block),
        "ultra_slow_blocks": blocks.ultra_slow_blocks(by_block),
    }


def _export(
    result: DataFrame, name: str, counted: str, file_format: str, folder: str
) -> DataFrame:
    """Write one output, read it back and return a one-row summary of it."""
    spark = result.sparkSession
    path = f"{folder}/{file_format}/{name}"
    if file_format == "parquet":
        result.write.parquet(path, mode="overwrite")
        written = spark.read.schema(result.schema).parquet(path)
    elif file_format == "csv":
        text_files.write_short_result(result, path)
        written = text_files.read_delimited(spark, path, result.schema)
    else:
        text_files.write_json(result, path)
        written = text_files.read_json(spark, path, result.schema)
    return written.agg(
        lit(name).alias("output_name"),
        lit(file_format).alias("file_format"),
        F.count("*").alias("row_count"),
        count(counted).alias("records_covered"),
    )
