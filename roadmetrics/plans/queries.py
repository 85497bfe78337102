"""Query entry points for the multi-step jobs.

Each takes a SparkSession and a data directory, and returns a DataFrame. Any output is written to a
scratch folder that exists for the lifetime of the application.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadmetrics.analyses import overview
from roadmetrics.analyses.tallies import build_rollups
from roadmetrics.plans import (
    audit,
    dashboard,
    end_to_end,
    loading,
    publish,
    query_pack,
    report,
)
from roadmetrics.session import run_concurrently
from roadmetrics.sources import raw_csv
from roadmetrics.sources.tables import (
    load_detail,
    load_readings,
    load_table,
    table_path,
)
from roadmetrics.sources.text_files import read_json, write_json
from roadmetrics.storage import create_scratch_folder
from roadmetrics.streaming import alerts, ingest, monitors
from roadmetrics.streaming.feed import read_feed
from roadmetrics.warehouse import marts
from roadmetrics.warehouse.catalog import Warehouse
from roadmetrics.warehouse.detail import (
    DETAIL_TABLE,
    register_detail_table,
    build_detail,
    create_scratch_warehouse_with_detail,
)


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full warehouse pipeline on the landed API responses, and return the daily overview."""
    warehouse = Warehouse.scratch(spark)
    return end_to_end.run_warehouse(
        spark, table_path(data_dir, "api_pages"), warehouse.root, warehouse.database
    )


def run_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report over the stored detail table, and return one row per written output."""
    warehouse = create_scratch_warehouse_with_detail(load_readings(spark, data_dir))
    return report.run_report(
        spark, register_detail_table(warehouse), warehouse.path("report")
    ).outputs


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested JSON summary and read it back."""
    rollups = build_rollups(load_detail(spark, data_dir))
    summary = overview.summary_report(
        overview.compute_summary_stats(rollups), rollups.by_time
    )
    folder = f"{create_scratch_folder(spark)}/summary_report"
    write_json(summary, folder)
    return read_json(spark, folder, summary.schema)


def run_query_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve predefined SQL queries against the stored detail table."""
    warehouse = create_scratch_warehouse_with_detail(load_readings(spark, data_dir))
    return query_pack.execute_query_pack(spark, register_detail_table(warehouse))


def publish_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the twelve result files and read back the summary metrics."""
    folder = create_scratch_folder(spark)
    publish.publish_results(load_detail(spark, data_dir), folder)
    return publish.read_metrics(spark, folder)


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard metrics as JSON and read them back."""
    return dashboard.write_dashboard_feed(
        load_detail(spark, data_dir), create_scratch_folder(spark)
    )


def load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five sources into the detail table in order, refreshing the six marts, and return the mart rows."""
    warehouse = create_scratch_warehouse_with_detail(load_readings(spark, data_dir))
    marts.build_marts(warehouse, monthly=True)
    loading.append_pages(warehouse, table_path(data_dir, "api_pages"))
    marts.reload_and_refresh(
        warehouse, load_table(spark, data_dir, "refetched_readings")
    )
    raw_csv.write_landing_files(
        load_table(spark, data_dir, "csv_lines"), warehouse.path("landing")
    )
    landing_stream = ingest.read_landing_folder(
        spark, warehouse.path("landing"), raw_csv.OUTPUT_LINE_SEPARATOR
    )
    loading.with_mart_refresh(
        ingest.build_csv_landing_job(warehouse, landing_stream)
    ).drain()
    feed = read_feed(spark, table_path(data_dir, "reading_feed"))
    loading.with_mart_refresh(ingest.corrections_ingest(warehouse, feed)).drain()
    return marts.build_mart_overview(warehouse, marts.MART_KEYS)


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw, quarantine, detail, mart and streaming tables, then reopen the warehouse and reconcile them."""
    warehouse = Warehouse.scratch(spark)
    lines = load_table(spark, data_dir, "csv_lines")
    feed = read_feed(spark, table_path(data_dir, "reading_feed"))

    def run_batch_pipeline() -> None:
        raw_csv.write_landing_files(lines, landing_path := warehouse.path("landing"))
        build_detail(
            warehouse,
            raw_csv.define_raw_table(
                warehouse, landing_path, raw_csv.OUTPUT_LINE_SEPARATOR
            ),
        )
        marts.build_marts(warehouse, monthly=True)

    streaming_tasks = [
        job(warehouse, feed).drain
        for job in (monitors.block_status, alerts.congestion_alerts)
    ]
    run_concurrently(
        spark,
        [
            run_batch_pipeline,
            partial(raw_csv.validate_lines, warehouse, lines),
            *streaming_tasks,
        ],
    )
    table_labels = {table: table for table in (DETAIL_TABLE, *marts.ALL_MARTS)} | {
        raw_csv.RAW_TABLE: "raw",
        raw_csv.QUARANTINE_TABLE: "quarantine",
        monitors.STATUS_TABLE: "stream_block_status",
        alerts.ALERT_TABLE: "stream_congestion_alerts",
    }
    # A new database name has no catalog entries, which simulates a later session without a metastore.
    return audit.audit_tables(
        Warehouse(spark, f"{warehouse.database}_reopened", warehouse.root), table_labels
    )
