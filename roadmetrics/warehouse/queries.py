"""Query entry points for building and maintaining the warehouse.

Each takes a session and a data directory, and returns a DataFrame. Queries write to a scratch
directory that exists for the lifetime of the application.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from roadmetrics.analyses import blocks
from roadmetrics.analyses.tallies import (
    count,
    avg_speed_and_index,
    to_partial_aggregates,
    aggregate_hourly,
)
from roadmetrics.schemas import DETAIL_COLUMNS, RAW_COLUMNS
from roadmetrics.sources.tables import (
    load_detail,
    load_readings,
    load_table,
    table_path,
)
from roadmetrics.storage import checkpoint
from roadmetrics.streaming.feed import read_feed
from roadmetrics.streaming.ingest import detail_ingest
from roadmetrics.warehouse import (
    compaction,
    corrections,
    detail,
    marts,
    retention,
    sketches,
)
from roadmetrics.warehouse.catalog import Warehouse


def build_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the day-partitioned detail table and return it."""
    warehouse = detail.create_scratch_warehouse_with_detail(
        load_readings(spark, data_dir)
    )
    return detail.read_detail(warehouse).select(DETAIL_COLUMNS)


def reload_detail_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite detail partitions with each refetched batch, and return a load audit per day and block."""
    warehouse = detail.create_scratch_warehouse_with_detail(
        load_readings(spark, data_dir)
    )
    for batch_no, raw_df in detail.iter_batches(
        load_table(spark, data_dir, "refetched_readings")
    ):
        detail.reload_days(warehouse, raw_df, batch_no)
    return detail.build_load_audit(warehouse)


def date_range_report(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2024-02-26",
    last_day: str = "2024-03-10",
) -> DataFrame:
    """Report traffic per block over a date range, scanning only the matching detail partitions."""
    warehouse = detail.create_scratch_warehouse_with_detail(
        load_readings(spark, data_dir)
    )
    return blocks.date_range_report(detail.read_detail(warehouse), first_day, last_day)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five core marts from the stored detail table, and return their union."""
    warehouse = detail.create_scratch_warehouse_with_detail(
        load_readings(spark, data_dir)
    )
    marts.build_marts(warehouse)
    return marts.build_mart_overview(warehouse)


def refresh_marts_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the marts after each refetched batch, and return the final block mart."""
    warehouse = detail.create_scratch_warehouse_with_detail(
        load_readings(spark, data_dir)
    )
    marts.build_marts(warehouse)
    marts.reload_and_refresh(
        warehouse, load_table(spark, data_dir, "refetched_readings")
    )
    return warehouse.read("mart_block_comprehensive")


def mart_index_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily congestion index mart."""
    hourly_df = aggregate_hourly(load_readings(spark, data_dir))
    return marts.store_mart(Warehouse.scratch(spark), marts.mart_index_daily, hourly_df)


def mart_block_comprehensive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the block mart with its congestion ranks."""
    return marts.store_mart(
        Warehouse.scratch(spark),
        marts.mart_block_comprehensive,
        load_detail(spark, data_dir),
    )


def mart_hourly_detailed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hour-of-day mart and return it ordered by hour."""
    mart_df = marts.store_mart(
        Warehouse.scratch(spark),
        marts.mart_hourly_detailed,
        load_detail(spark, data_dir),
    )
    return mart_df.orderBy("hour")


def mart_weekday_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart that compares weekdays with weekends."""
    return marts.store_mart(
        Warehouse.scratch(spark),
        marts.mart_weekday_weekend,
        load_detail(spark, data_dir),
    )


def mart_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the morning-peak mart."""
    return marts.store_mart(
        Warehouse.scratch(spark), marts.mart_peak_hour, load_detail(spark, data_dir)
    )


def mart_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the monthly mart."""
    hourly_df = aggregate_hourly(load_readings(spark, data_dir))
    return marts.store_mart(
        Warehouse.scratch(spark), marts.mart_monthly_trend, hourly_df
    )


def export_mart_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the block mart, export it as TSV and read the export back."""
    warehouse = Warehouse.scratch(spark)
    marts.store_mart(
        warehouse, marts.mart_block_comprehensive, load_detail(spark, data_dir)
    )
    return marts.export_mart(
        warehouse, "mart_block_comprehensive", warehouse.path("exports")
    )


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail table, upsert the feed into it and return the result."""
    warehouse = detail.create_scratch_warehouse_with_detail(
        load_readings(spark, data_dir)
    )
    corrections.merge_deliveries(warehouse, load_table(spark, data_dir, "reading_feed"))
    return detail.read_detail(warehouse).select(*RAW_COLUMNS, "dt", "delivery_id")


def approx_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and merge them into approximate monthly and overall statistics."""
    return sketches.build_monthly_rollup(
        sketches.store_sketches(Warehouse.scratch(spark), load_detail(spark, data_dir))
    )


def warehouse_in_time_zone(
    spark: SparkSession, data_dir: str, zone: str | None = "Australia/Adelaide"
) -> DataFrame:
    """Build the detail table and marts in the given time zone, and return the stored traffic per day and hour."""
    warehouse = Warehouse.scratch(spark)
    detail.build_detail(warehouse, load_readings(spark, data_dir), zone)
    marts.build_marts(warehouse, monthly=True)
    return _aggregate_stored_traffic(warehouse, "dt", "hour", "weekday", "time_slot")


def compact_detail_table(
    spark: SparkSession, data_dir: str, open_day: str = "2024-04-09"
) -> DataFrame:
    """Ingest the feed as hourly files, compact days before ``open_day``, and report traffic and file counts per day."""
    warehouse = Warehouse.scratch(spark)
    detail_ingest(
        warehouse,
        read_feed(spark, table_path(data_dir, "reading_feed")),
        hourly_files=True,
    ).drain()
    stats_before = checkpoint(
        compaction.get_daily_file_stats(warehouse, detail.DETAIL_TABLE)
    )
    compaction.compact_days(warehouse, detail.DETAIL_TABLE, open_day)
    stats_after = compaction.get_daily_file_stats(warehouse, detail.DETAIL_TABLE)
    return (
        _aggregate_stored_traffic(
            warehouse, "dt", (col("dt") < open_day).alias("is_closed")
        )
        .join(stats_before.selectExpr("dt", "files AS files_before"), "dt")
        .join(stats_after.selectExpr("dt", "files AS files_after"), "dt")
    )


def expire_old_days(
    spark: SparkSession, data_dir: str, first_kept_day: str = "2024-03-11"
) -> DataFrame:
    """Archive old days as hourly aggregates, rebuild the marts, and summarize the full history by block and month."""
    warehouse = detail.create_scratch_warehouse_with_detail(
        load_readings(spark, data_dir)
    )
    retention.expire_days(warehouse, first_kept_day)
    marts.build_marts(warehouse, monthly=True)
    return retention.summarize_monthly_retention(retention.read_full_history(warehouse))


def _aggregate_stored_traffic(warehouse: Warehouse, *keys: Column | str) -> DataFrame:
    grouped = to_partial_aggregates(detail.read_detail(warehouse)).groupBy(*keys)
    return grouped.agg(count().alias("record_count"), *avg_speed_and_index(digits=None))
