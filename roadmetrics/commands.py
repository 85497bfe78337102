"""Pipeline steps that a scheduler runs against a persistent warehouse.

Each step takes the warehouse and the paths it works on. Steps share tables through the warehouse
directory, so each can run as a separate Spark application. Steps return any results that should
be displayed.
"""

import logging

from pyspark.sql import DataFrame

from roadmetrics.models import imputation, jam_onset
from roadmetrics.plans import loading
from roadmetrics.plans.audit import audit_tables
from roadmetrics.plans.dashboard import write_dashboard_feed
from roadmetrics.plans.end_to_end import run_warehouse
from roadmetrics.plans.publish import publish_results
from roadmetrics.plans.query_pack import execute_query_pack
from roadmetrics.plans.report import run_report
from roadmetrics.quality.repair import store_repaired_readings
from roadmetrics.sources.raw_csv import define_raw_table
from roadmetrics.sources.tables import read_input
from roadmetrics.streaming import alerts, ingest, monitors, windows
from roadmetrics.streaming.feed import read_feed
from roadmetrics.streaming.jobs import StreamJob
from roadmetrics.warehouse import compaction, corrections, detail, marts, retention
from roadmetrics.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

LOADING_JOBS = {
    "detail": ingest.detail_ingest,
    "corrections": ingest.corrections_ingest,
}
FEED_JOBS = {
    **LOADING_JOBS,
    "daily-mart": windows.daily_mart,
    "quarter-hours": windows.quarter_hour_windows,
    "network-hour": windows.network_hour,
    "health": windows.feed_health,
    "status": monitors.block_status,
    "alerts": alerts.congestion_alerts,
    "deviations": monitors.baseline_deviation,
}


def run(warehouse: Warehouse, responses: str) -> DataFrame:
    """Build raw files, detail table, marts and report from landed service responses; resume if interrupted."""
    return run_warehouse(
        warehouse.spark, responses, warehouse.root, warehouse.database
    ).orderBy("stat_date")


def load(warehouse: Warehouse, readings: str, zone: str | None = None) -> None:
    """Build the detail table from Parquet files of raw readings."""
    detail.build_detail(
        warehouse, read_input(warehouse.spark, readings, "readings"), zone
    )
    loading.refresh_marts_if_built(warehouse)


def load_csv(warehouse: Warehouse, landing: str, zone: str | None = None) -> None:
    """Define the raw table over a folder of CSV files and build the detail table from it."""
    detail.build_detail(warehouse, define_raw_table(warehouse, landing), zone)
    loading.refresh_marts_if_built(warehouse)


def append_pages(warehouse: Warehouse, responses: str) -> None:
    """Idempotently append readings from landed service responses to the detail table."""
    loading.append_pages(warehouse, responses)


def repair(
    warehouse: Warehouse, readings: str, first_day: str, last_day: str
) -> DataFrame:
    """Repair raw readings and store them as ``repaired_readings``, whose folder can be passed to ``load``."""
    return store_repaired_readings(
        warehouse,
        read_input(warehouse.spark, readings, "readings"),
        first_day,
        last_day,
    )


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild the five core marts, and the monthly mart if it exists."""
    marts.build_marts(warehouse)


def build_mart(warehouse: Warehouse, mart: str) -> None:
    """Rebuild a single mart, such as the monthly mart. Subsequent loads keep it up to date."""
    marts.build_mart(warehouse, mart)


def reload(warehouse: Warehouse, refetched: str) -> None:
    """Overwrite the refetched days, batch by batch, and refresh the marts."""
    marts.reload_and_refresh(
        warehouse, read_input(warehouse.spark, refetched, "refetched_readings")
    )


def report(warehouse: Warehouse, output: str) -> dict[str, DataFrame]:
    """Show all analyses and write the main ones as Parquet, CSV and JSON."""
    result = run_report(
        warehouse.spark, detail.register_detail_table(warehouse), output
    )
    return {**result.analyses, "written_outputs": result.outputs}


def questions(warehouse: Warehouse) -> DataFrame:
    """Run the twelve predefined SQL queries."""
    return execute_query_pack(warehouse.spark, detail.register_detail_table(warehouse))


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run an ad hoc SQL statement against any stored tables, including raw, quarantine and live tables."""
    warehouse.attach_all()
    warehouse.spark.catalog.setCurrentDatabase(warehouse.database)
    return warehouse.spark.sql(statement)


def publish(warehouse: Warehouse, output: str) -> None:
    """Write the twelve short tab-separated result files."""
    publish_results(detail.read_detail(warehouse), output)


def dashboard(warehouse: Warehouse, output: str) -> None:
    """Write the dashboard metrics as JSON."""
    write_dashboard_feed(detail.read_detail(warehouse), output)


def preview(warehouse: Warehouse, table: str) -> DataFrame:
    """Show twenty rows of a stored table."""
    return marts.preview_mart(warehouse, table)


def export(warehouse: Warehouse, table: str, output: str) -> None:
    """Export a mart as tab-separated text."""
    marts.export_mart(warehouse, table, output)


def audit(warehouse: Warehouse) -> DataFrame:
    """List every stored table with its size, and reconcile its road blocks with the detail table."""
    return audit_tables(warehouse).orderBy("table_name")


def compact(warehouse: Warehouse, day: str) -> None:
    """Compact small files in the detail table's partitions before the given day."""
    detail.recover_detail_table(warehouse)
    log.info(
        "compacted %d days",
        len(compaction.compact_days(warehouse, detail.DETAIL_TABLE, day)),
    )


def expire(warehouse: Warehouse, day: str) -> None:
    """Replace detail rows before the given day with hourly aggregates. This cannot be undone."""
    log.info("expired %d days", len(retention.expire_days(warehouse, day)))


def merge_corrections(warehouse: Warehouse, feed: str) -> None:
    """Merge late-arriving and corrected records into the detail table."""
    corrections.merge_deliveries(
        warehouse, read_input(warehouse.spark, feed, "reading_feed")
    )
    loading.refresh_marts_if_built(warehouse)


def stream(warehouse: Warehouse, job: str, feed: str, every: str | None = None) -> None:
    """Run a streaming job over the feed, resuming from its last checkpoint."""
    stream_job = FEED_JOBS[job](warehouse, read_feed(warehouse.spark, feed))
    _run_stream(
        loading.with_mart_refresh(stream_job) if job in LOADING_JOBS else stream_job,
        every,
    )


def watch(warehouse: Warehouse, landing: str, every: str | None = None) -> None:
    """Incrementally load new CSV files from a landing folder."""
    job = ingest.build_csv_landing_job(
        warehouse, ingest.read_landing_folder(warehouse.spark, landing)
    )
    _run_stream(loading.with_mart_refresh(job), every)


def train(warehouse: Warehouse, readings: str, day: str) -> None:
    """Store baseline speeds, train the speed and level models, and train the jam model on data before the given day."""
    raw_df = read_input(warehouse.spark, readings, "readings")
    monitors.store_usual_speeds(warehouse, raw_df)
    imputation.train_speed_imputer(warehouse, raw_df)
    imputation.train_level_classifier(warehouse, raw_df)
    jam_onset.train_jam_onset(warehouse, raw_df, before_day=day)


def score(warehouse: Warehouse, readings: str, day: str) -> None:
    """Use the stored models to impute missing speeds and levels, and to predict jam probability from the given day on."""
    raw_df = read_input(warehouse.spark, readings, "readings")
    warehouse.replace("estimated_speeds", imputation.estimate_speeds(warehouse, raw_df))
    warehouse.replace("predicted_levels", imputation.predict_levels(warehouse, raw_df))
    warehouse.replace(
        "jam_chances", jam_onset.predict_jam_onset(warehouse, raw_df, from_day=day)
    )


STEPS = (
    run,
    load,
    load_csv,
    append_pages,
    repair,
    build_marts,
    build_mart,
    reload,
    report,
    questions,
    sql,
    publish,
    dashboard,
    preview,
    export,
    audit,
    compact,
    expire,
    merge_corrections,
    stream,
    watch,
    train,
    score,
)


def _run_stream(job: StreamJob, every: str | None) -> None:
    log.info("running the stream %s in %s", job.name, job.warehouse.root)
    job.start(every).awaitTermination()
