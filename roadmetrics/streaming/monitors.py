"""Traffic monitoring jobs: the latest status per block and detection of unusually slow traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, struct

from roadmetrics.cleaning import enrich, readings_with_measured_speed
from roadmetrics.operators.sizes import broadcast_if_small
from roadmetrics.storage import checkpoint
from roadmetrics.streaming.feed import with_delay
from roadmetrics.streaming.jobs import StreamJob
from roadmetrics.streaming.sinks import MessageTable, UpsertTable, create_empty_batch
from roadmetrics.warehouse.catalog import Warehouse

STATUS_TABLE = "block_status"
STATUS_COLUMNS = [
    "block_id",
    "delivery_id",
    "event_time",
    "speed",
    "exponent",
    "congestion_level",
]

BASELINE_TABLE = "usual_speeds"
BASELINE_GROUP = ["block_id", "is_weekend", "hour"]
DEVIATION_TABLE = "slow_messages"
DEVIATION_COLUMNS = ["delivery_id", "block_id", "event_time", "speed", "usual_speed"]


def block_status(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Build a job that tracks the latest reading per block, ignoring readings timestamped after their arrival.

    The streaming state holds one row per block. Each batch writes only the affected blocks.
    """
    latest_reading = F.max(struct("time_stamp", "arrived_at", *STATUS_COLUMNS[1:]))
    status_df = (
        with_delay(enrich(feed, zone=warehouse.zone))
        .filter("delay_millis >= 0")
        .groupBy("block_id")
        .agg(latest_reading.alias("newest"))
        .select("block_id", "newest.*")
        .select(STATUS_COLUMNS)
    )
    status_table = UpsertTable(
        warehouse, STATUS_TABLE, status_df, ["block_id"], STATUS_COLUMNS, churns=True
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch commits the streaming state, so a replay must do so even if the write is skipped.
        status_table.add(checkpoint(batch_df), batch_id)

    return StreamJob(
        STATUS_TABLE,
        warehouse,
        status_df,
        upsert_batch,
        status_table.read,
        [status_table],
        "update",
    )


def store_usual_speeds(
    warehouse: Warehouse, history_df: DataFrame, min_samples: int = 10
) -> None:
    """Store the mean measured speed per block, day type and hour, for groups with at least ``min_samples`` readings."""
    baseline_df = (
        readings_with_measured_speed(history_df, warehouse.zone)
        .groupBy(BASELINE_GROUP)
        .agg(
            avg("speed").alias("usual_speed"),
            F.sum("speed").alias("speed_sum"),
            count("*").alias("speeds"),
        )
        .filter(col("speeds") >= min_samples)
    )
    warehouse.replace(BASELINE_TABLE, baseline_df)


def baseline_deviation(
    warehouse: Warehouse, feed: DataFrame, below_pct: int = 70
) -> StreamJob:
    """Build a job that stores deduplicated messages with a measured speed below ``below_pct``% of the baseline."""
    baseline_df = broadcast_if_small(warehouse.read(BASELINE_TABLE))

    def filter_below_baseline(messages_df: DataFrame) -> DataFrame:
        return (
            readings_with_measured_speed(messages_df, warehouse.zone)
            .join(baseline_df, BASELINE_GROUP)
            .filter(f"100 * speeds * speed < {below_pct} * speed_sum")
            .select(*DEVIATION_COLUMNS, "arrived_at", "dt")
        )

    deviation_table = MessageTable(
        warehouse, DEVIATION_TABLE, filter_below_baseline(create_empty_batch(feed))
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        deviation_table.add(filter_below_baseline(batch_df))

    def read_result() -> DataFrame:
        return deviation_table.read().select(DEVIATION_COLUMNS)

    return StreamJob(
        DEVIATION_TABLE, warehouse, feed, write_batch, read_result, [deviation_table]
    )
