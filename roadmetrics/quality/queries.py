"""Query entry points for the data quality checks.

Each takes a SparkSession and a data directory, and returns a DataFrame. Any output is written to a
scratch folder that exists for the lifetime of the application.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from roadmetrics.quality import (
    block_ids,
    clock_repair,
    profile,
    repair,
    sensors,
    versions,
)
from roadmetrics.sources.tables import load_detail, load_readings, load_table
from roadmetrics.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for nulls, distinct values, range and implausible values."""
    return profile.raw_column_profile(load_readings(spark, data_dir))


def cleaning_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the cleaning defaults bias each block's average speed and jam rate."""
    return profile.cleaning_bias(load_readings(spark, data_dir))


def speed_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block-days where a reported speed is inconsistent with length / travel time."""
    return profile.check_speed_consistency(load_readings(spark, data_dir))


def block_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting coverage per block and day."""
    return sensors.compute_block_day_coverage(load_readings(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes between consecutive readings of a block."""
    return sensors.sensor_outages(load_readings(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks that report a constant speed for an hour or more."""
    return sensors.stuck_sensors(load_readings(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated or conflicting readings to one row each."""
    return versions.dedupe_readings(load_readings(spark, data_dir))


def block_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block ids that are likely formatting variants of a more frequent id."""
    return block_ids.find_block_id_variants(load_detail(spark, data_dir))


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each refetched day would add, remove or change."""
    return versions.refetch_changes(
        load_readings(spark, data_dir),
        load_table(spark, data_dir, "refetched_readings"),
    )


def repair_date_only_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a detail table with date-only timestamps repaired, and return the impact per hour."""
    repaired = clock_repair.store_repaired_detail(
        Warehouse.scratch(spark), load_readings(spark, data_dir)
    )
    return clock_repair.summarize_repair_impact(repaired)


def build_repaired_readings(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-01-01",
    last_day: str = "2024-12-31",
) -> DataFrame:
    """Write and return deduplicated readings with canonical ids and repaired timestamps; quarantine invalid rows."""
    warehouse = Warehouse.scratch(spark)
    counts = repair.store_repaired_readings(
        warehouse, load_readings(spark, data_dir), first_day, last_day
    )
    log.info("rows per kind of repair: %s", dict(counts.collect()))
    return warehouse.read(repair.REPAIRED_TABLE)
