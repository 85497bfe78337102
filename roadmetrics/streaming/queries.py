"""Query entry points that run a streaming job over all available input and return its stored result.

Each takes a session and a data folder, and returns a DataFrame. Output is written to a
scratch folder that is deleted when the application exits.
"""

from pyspark.sql import DataFrame, SparkSession

from roadmetrics.sources.raw_csv import OUTPUT_LINE_SEPARATOR, write_landing_files
from roadmetrics.sources.tables import load_readings, load_table, table_path
from roadmetrics.streaming import alerts, ingest, monitors, windows
from roadmetrics.streaming.feed import read_feed
from roadmetrics.warehouse.catalog import Warehouse


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed CSV file into the detail table exactly once and return the load log."""
    warehouse = Warehouse.scratch(spark)
    write_landing_files(
        load_table(spark, data_dir, "csv_lines"), warehouse.path("landing")
    )
    job = ingest.build_csv_landing_job(
        warehouse,
        ingest.read_landing_folder(
            spark, warehouse.path("landing"), OUTPUT_LINE_SEPARATOR
        ),
    )
    return ingest.loads_per_file_id(job.drain())


def stream_detail_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned, deduplicated feed into a detail table and return its rows."""
    return ingest.detail_ingest(
        Warehouse.scratch(spark), _feed(spark, data_dir)
    ).drain()


def stream_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily congestion index mart, with corrections replacing earlier values."""
    return windows.daily_mart(Warehouse.scratch(spark), _feed(spark, data_dir)).drain()


def stream_quarter_hour_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed and congestion index per block in 15-minute tumbling windows, using on-time rows."""
    return windows.quarter_hour_windows(
        Warehouse.scratch(spark), _feed(spark, data_dir)
    ).drain()


def stream_network_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide metrics over one-hour windows that slide every 15 minutes."""
    return windows.network_hour(
        Warehouse.scratch(spark), _feed(spark, data_dir)
    ).drain()


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, duplicate, missing-key and delay metrics per arrival hour."""
    return windows.feed_health(Warehouse.scratch(spark), _feed(spark, data_dir)).drain()


def stream_block_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest speed and congestion level for each block."""
    return monitors.block_status(
        Warehouse.scratch(spark), _feed(spark, data_dir)
    ).drain()


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per sustained span of heavy congestion."""
    return alerts.congestion_alerts(
        Warehouse.scratch(spark), _feed(spark, data_dir)
    ).drain()


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages with a speed well below the historical baseline for their block, day type and hour."""
    warehouse = Warehouse.scratch(spark)
    monitors.store_usual_speeds(warehouse, load_readings(spark, data_dir))
    return monitors.baseline_deviation(warehouse, _feed(spark, data_dir)).drain()


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "reading_feed"))
