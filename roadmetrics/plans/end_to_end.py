"""End-to-end warehouse pipeline: API responses to raw files, detail table, marts and report."""

import logging
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct

from roadmetrics import storage
from roadmetrics.plans.report import run_report
from roadmetrics.sources.api_pages import define_fetched_table, land_pages
from roadmetrics.sources.tables import read_input
from roadmetrics.warehouse.catalog import Warehouse
from roadmetrics.warehouse.detail import (
    register_detail_table,
    build_detail,
    read_detail,
)
from roadmetrics.warehouse.marts import build_marts

log = logging.getLogger(__name__)


def run_warehouse(
    spark: SparkSession, responses_path: str, output: str, database: str
) -> DataFrame:
    """Build the warehouse under ``output`` from Parquet files of API responses, and return the daily overview.

    Each completed stage writes a marker with the input fingerprint. A rerun on the same input
    resumes at the first stage without a matching marker; changed input reruns every stage.
    Each stage overwrites its own output, so the run can safely be interrupted at any point.
    """
    warehouse = Warehouse(spark, database, output)
    responses = read_input(spark, responses_path, "api_pages")
    raw_folder = warehouse.path("raw_files")
    stages = {
        "raw_files": lambda: log.info(
            "landed %d raw rows", land_pages(responses, raw_folder)
        ),
        "detail": lambda: build_detail(
            warehouse, define_fetched_table(warehouse, raw_folder)
        ),
        "marts": lambda: build_marts(warehouse),
        "report": lambda: run_report(
            spark, register_detail_table(warehouse), warehouse.path("report")
        ),
    }
    marker_paths = {stage: warehouse.path(f"_progress/{stage}") for stage in stages}
    fingerprint = storage.compute_fingerprint(spark, responses_path)
    pending = list(
        dropwhile(
            lambda stage: storage.read_marker(spark, marker_paths[stage])
            == fingerprint,
            stages,
        )
    )

    for stage in reversed(pending):
        storage.write_marker(spark, marker_paths[stage], "pending")
    for stage in pending:
        log.info("running stage %s", stage)
        stages[stage]()
        storage.write_marker(spark, marker_paths[stage], fingerprint)
    return build_daily_overview(warehouse)


def build_daily_overview(warehouse: Warehouse) -> DataFrame:
    """Aggregate record count, block count and average speed per day, and join the daily index mart."""
    daily_stats = (
        read_detail(warehouse)
        .groupBy(col("dt").alias("stat_date"))
        .agg(
            count("*").alias("total_records"),
            count_distinct("block_id").alias("total_blocks"),
            F.round(avg("speed"), 2).alias("avg_speed"),
        )
    )
    return daily_stats.join(warehouse.read("mart_index_daily"), "stat_date", "left")
