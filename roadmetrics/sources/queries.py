"""Query entry points for ingestion.

Each takes a session and a data directory, and returns a DataFrame. Any output is written to a
scratch folder that exists for the lifetime of the application.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from roadmetrics.schemas import RAW_SCHEMA
from roadmetrics.sources import api_pages, raw_csv
from roadmetrics.sources.sampling import sample_rows
from roadmetrics.sources.tables import load_readings, load_table
from roadmetrics.sources.text_files import read_delimited, write_delimited
from roadmetrics.storage import create_scratch_folder
from roadmetrics.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)


def ingest_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the valid API pages as raw CSV files and read the rows back."""
    folder = f"{create_scratch_folder(spark)}/raw_files"
    row_count = api_pages.land_pages(load_table(spark, data_dir, "api_pages"), folder)
    log.info("landed %d raw rows in %s", row_count, folder)
    return api_pages.read_landed_pages(spark, folder)


def ingest_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fetch run's received row count with the total reported by the API."""
    return api_pages.compute_ingest_completeness(
        load_table(spark, data_dir, "api_pages")
    )


def ingest_resume_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges that each interrupted or failed run still needs to fetch."""
    return api_pages.ingest_resume_ranges(load_table(spark, data_dir, "api_pages"))


def load_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV lines to landing files and return the raw table defined over them."""
    warehouse = Warehouse.scratch(spark)
    raw_csv.write_landing_files(
        load_table(spark, data_dir, "csv_lines"), warehouse.path("landing")
    )
    return raw_csv.define_raw_table(
        warehouse, warehouse.path("landing"), raw_csv.OUTPUT_LINE_SEPARATOR
    )


def validate_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the CSV lines into accepted and quarantined rows, and return the quarantine table."""
    warehouse = Warehouse.scratch(spark)
    raw_csv.validate_lines(warehouse, load_table(spark, data_dir, "csv_lines"))
    log.info("counts per file are in %s", warehouse.name(raw_csv.VALIDATION_TABLE))
    return warehouse.read(raw_csv.QUARANTINE_TABLE)


def sample_raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a random sample of 1,000 raw rows to a CSV file and read it back."""
    folder = f"{create_scratch_folder(spark)}/sample"
    write_delimited(sample_rows(load_readings(spark, data_dir)), folder)
    return read_delimited(spark, folder, RAW_SCHEMA)
