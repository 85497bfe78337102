"""The detail table: cleaned readings, partitioned by local day. All load types write to this table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from roadmetrics import storage
from roadmetrics.cleaning import enrich, has_key
from roadmetrics.functions import clock
from roadmetrics.operators.sizes import estimate_file_count
from roadmetrics.schemas import DETAIL_SCHEMA, DETAIL_COLUMNS, RAW_SCHEMA
from roadmetrics.warehouse.catalog import DAY_PARTITION_COLUMNS, Warehouse

DETAIL_TABLE = "detail"
ARCHIVE_TABLE = "archived_hours"
BUILD_MARKER = f"{DETAIL_TABLE}/_built"

# Lineage columns needed by later loads: the exact timestamp, and the source reload batch or feed message, if any.
LINEAGE_TYPES = {
    "time_stamp": "bigint",
    "source_batch": "int",
    "delivery_id": "bigint",
    "arrived_at": "timestamp_ntz",
    "arrival_hour_no": "bigint",
}
STORED_SCHEMA = ", ".join(
    [
        DETAIL_SCHEMA,
        *(f"{name} {data_type}" for name, data_type in LINEAGE_TYPES.items()),
    ]
)


def build_detail(
    warehouse: Warehouse, raw_df: DataFrame, zone: str | None = None
) -> None:
    """Fully rebuild the detail table from ``raw_df``. If given, ``zone`` is persisted for all later loads."""
    if zone:
        warehouse.zone = zone
    warehouse.replace(
        DETAIL_TABLE,
        to_stored_detail(warehouse, raw_df, by_day=True),
        DAY_PARTITION_COLUMNS,
        dealt=True,
    )
    if warehouse.has(ARCHIVE_TABLE):
        empty_df = warehouse.spark.createDataFrame(
            [], warehouse.read(ARCHIVE_TABLE).schema
        )
        warehouse.replace(ARCHIVE_TABLE, empty_df, DAY_PARTITION_COLUMNS)
    storage.write_marker(warehouse.spark, warehouse.path(BUILD_MARKER))


def to_stored_detail(
    warehouse: Warehouse, raw_df: DataFrame, by_day: bool = False
) -> DataFrame:
    """Clean raw rows or feed messages and convert them to the detail table's stored schema.

    ``by_day`` rebalances and sorts them by day for writing. This runs before enrichment, while rows are under half as wide.
    """
    zone = warehouse.zone
    if by_day:
        dated_df = clock.with_calendar(
            raw_df.filter(has_key(zone)), clock.local_second("time_stamp", zone)
        )
        rebalanced_df = dated_df.select(*raw_df.columns, col("dt").alias("_day")).hint(
            "rebalance", "_day"
        )
        enriched_df = enrich(
            rebalanced_df.sortWithinPartitions("_day"), zone=zone
        ).withColumn("dt", col("_day"))
    else:
        enriched_df = enrich(raw_df, zone=zone)
    if "arrived_at" in raw_df.columns:
        enriched_df = enriched_df.withColumn(
            "arrival_hour_no", clock.arrival_hour_number()
        )
    existing_cols = enriched_df.columns
    lineage_exprs = (
        name if name in existing_cols else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in LINEAGE_TYPES.items()
    )
    return enriched_df.selectExpr(*DETAIL_COLUMNS, *lineage_exprs)


def create_scratch_warehouse_with_detail(raw_df: DataFrame) -> Warehouse:
    """Create a scratch warehouse with a detail table built from ``raw_df``."""
    warehouse = Warehouse.scratch(raw_df.sparkSession)
    build_detail(warehouse, raw_df)
    return warehouse


def register_detail_table(warehouse: Warehouse) -> str:
    """Register the fully built detail table in the session catalog, and return its qualified name."""
    if not storage.exists(warehouse.spark, warehouse.path(BUILD_MARKER)):
        raise FileNotFoundError(
            f"no detail table has been fully built under {warehouse.root}"
        )
    warehouse.declare(DETAIL_TABLE, STORED_SCHEMA, DAY_PARTITION_COLUMNS)
    return warehouse.name(DETAIL_TABLE)


def read_detail(warehouse: Warehouse) -> DataFrame:
    """Read the detail table through the session catalog."""
    return warehouse.spark.table(register_detail_table(warehouse))


def open_detail(warehouse: Warehouse) -> DataFrame:
    """Return the detail table ready for a load, creating it empty if missing and completing interrupted rewrites."""
    if not warehouse.has(DETAIL_TABLE):
        build_detail(
            warehouse, warehouse.spark.createDataFrame([], RAW_SCHEMA).limit(0)
        )
    return recover_detail_table(warehouse)


def recover_detail_table(warehouse: Warehouse) -> DataFrame:
    """Complete any interrupted merge, compaction or expiry, and return the detail table."""
    register_detail_table(warehouse)
    for table in (DETAIL_TABLE, ARCHIVE_TABLE):
        warehouse.finish_rewrite(table)
    return warehouse.read(DETAIL_TABLE)


def append_readings(
    warehouse: Warehouse, raw_df: DataFrame, source: str, load_no: int = 0
) -> None:
    """Append cleaned rows without modifying existing files. Idempotent for the latest load of ``source``."""
    open_detail(warehouse)
    warehouse.append_once(
        DETAIL_TABLE, to_stored_detail(warehouse, raw_df), source, load_no
    )


def reload_days(warehouse: Warehouse, raw_df: DataFrame, batch_no: int) -> None:
    """Overwrite every day partition for which ``raw_df`` has a valid row. Reloading a batch is idempotent."""
    recover_detail_table(warehouse)
    detail_df = to_stored_detail(
        warehouse, raw_df.withColumn("source_batch", lit(batch_no).cast("int"))
    )
    files_per_day = {
        day: estimate_file_count(warehouse.spark, count)
        for day, count in detail_df.groupBy("dt").count().collect()
    }
    warehouse.overwrite_partitions(
        DETAIL_TABLE, detail_df, DAY_PARTITION_COLUMNS, files_per_day
    )
    if warehouse.has(ARCHIVE_TABLE):
        warehouse.clear_days(ARCHIVE_TABLE, files_per_day)


def iter_batches(refetched_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield the batch number and raw rows of each refetched batch, in the required load order."""
    for batch_no in sorted(
        row.batch_no for row in refetched_df.select("batch_no").distinct().collect()
    ):
        yield batch_no, refetched_df.filter(col("batch_no") == batch_no).drop(
            "batch_no"
        )


def build_load_audit(warehouse: Warehouse) -> DataFrame:
    """Summarize the detail table's record counts and averages by day, block and source batch."""
    return (
        read_detail(warehouse)
        .groupBy("dt", "block_id", "source_batch")
        .agg(
            F.count("*").alias("record_count"),
            avg("speed").alias("avg_speed"),
            avg("exponent").alias("avg_exponent"),
        )
    )
