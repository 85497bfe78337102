"""Idempotent table sinks whose write cost scales with the size of the micro-batch.

Writes are append-only: a batch adds new rows or new versions of changed rows. Lookups against
earlier batches filter on the affected hours, so Parquet predicate pushdown skips the rest of each
day. Day partitions that accumulate small files are compacted periodically.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from roadmetrics.functions import clock
from roadmetrics.operators.sizes import broadcast_if_small
from roadmetrics.storage import checkpoint
from roadmetrics.warehouse.catalog import (
    DAY_PARTITION_COLUMNS,
    Warehouse,
    filter_by_days,
)
from roadmetrics.warehouse.compaction import compact_days

Transform = Callable[[DataFrame], DataFrame]

# Compaction intervals in batches, assuming five-minute triggers. HOURLY is for tables whose rows change in most batches.
DAILY, HOURLY = 288, 12


def create_empty_batch(stream_df: DataFrame) -> DataFrame:
    """Return an empty batch with the stream's schema, used to derive table schemas before a job starts."""
    return stream_df.sparkSession.createDataFrame([], stream_df.schema)


class MessageTable:
    """A table partitioned by ``dt`` and deduplicated on ``delivery_id``.

    A replayed message is identical to the original, including ``arrived_at``, so deduplication only
    scans the days and arrival hours present in the batch.
    """

    def __init__(self, warehouse: Warehouse, name: str, template_df: DataFrame):
        self.warehouse, self.name = warehouse, name
        warehouse.declare(
            name,
            template_df.withColumn(
                "arrival_hour_no", clock.arrival_hour_number()
            ).schema,
            DAY_PARTITION_COLUMNS,
        )
        # Another catalog may have added partitions since this one registered the table.
        warehouse.spark.catalog.recoverPartitions(warehouse.name(name))
        warehouse.finish_rewrite(name)

    def read(self) -> DataFrame:
        """Return the stored messages."""
        return self.warehouse.read(self.name).filter("delivery_id IS NOT NULL")

    def add(self, messages_df: DataFrame, hourly_files: bool = False) -> None:
        """Append messages that are not already stored, optionally in separate files per arrival hour."""
        messages_df = messages_df.withColumn(
            "arrival_hour_no", clock.arrival_hour_number()
        )
        days, hours = messages_df.agg(
            collect_set("dt"), collect_set("arrival_hour_no")
        ).first()
        if not days:
            return
        existing_df = filter_by_days(self.read(), days).filter(
            col("arrival_hour_no").isin(hours)
        )
        new_df = messages_df.dropDuplicates(["delivery_id"]).join(
            existing_df, "delivery_id", "left_anti"
        )
        # Use a new load ID on every call: the anti join already excludes rows written by an interrupted load.
        split_column = "arrival_hour_no" if hourly_files else None
        self.warehouse.append_once(
            self.name, new_df, "messages", uuid.uuid4().int, split_column
        )

    def tidy(self, batch_id: int) -> None:
        """Compact the table if this batch completes a compaction interval."""
        if (batch_id + 1) % DAILY == 0:
            compact_days(self.warehouse, self.name)


class BatchTable:
    """An append-only table of rows tagged with ``batch_id``, partitioned by the day of ``hour_no`` if present."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        template_df: DataFrame,
        churns: bool = False,
    ):
        self.warehouse = warehouse
        self.name = name
        self.churns = churns
        warehouse.declare(
            name, _with_batch_columns(template_df, 0).schema, DAY_PARTITION_COLUMNS
        )
        warehouse.finish_rewrite(name)

    def read(self) -> DataFrame:
        """Return the rows from all batches."""
        return self.warehouse.read(self.name).drop("dt")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch unless it has already been written."""
        self.warehouse.append_once(
            self.name, _with_batch_columns(rows, batch_id), "stream", batch_id
        )

    def matching(self, rows: DataFrame, key: Sequence[str], batch_id: int) -> DataFrame:
        """Return earlier batches' rows that match the checkpointed ``rows`` on ``key``, scanning only their hours."""
        hours = rows.agg(collect_set("hour_no")).first()[0]
        stored_df = filter_by_days(
            self.warehouse.read(self.name), set(map(clock.day_of_hour, hours))
        )
        keys_df = broadcast_if_small(
            rows.select(*(col(name).alias(f"wanted_{name}") for name in key))
        )
        join_condition = expr(" AND ".join(f"{name} <=> wanted_{name}" for name in key))
        previous_df = stored_df.filter(
            col("hour_no").isin(hours) & (col("batch_id") < batch_id)
        )
        return self._needed(
            previous_df.join(keys_df, join_condition, "left_semi")
        ).drop("dt", "batch_id")

    def tidy(self, batch_id: int) -> None:
        """Compact the table if this batch completes a compaction interval."""
        if (batch_id + 1) % (HOURLY if self.churns else DAILY) == 0:
            compact_days(self.warehouse, self.name, reduce=self._needed)

    def _needed(self, stored_df: DataFrame) -> DataFrame:
        return stored_df


class UpsertTable(BatchTable):
    """A merge-on-read table exposing the latest version per ``key``. All versions of a key must share an ``hour_no``.

    Versions are stored in ``<name>_versions``, and compaction removes superseded ones. The view
    ``name`` selects the SQL expressions in ``shown`` from the current rows that match ``where``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        template_df: DataFrame,
        key: Sequence[str],
        shown: Sequence[str],
        where: str = "true",
        churns: bool = False,
    ):
        super().__init__(warehouse, f"{name}_versions", template_df, churns)
        self.view, self.key = name, list(key)
        self._age = f"row_number() OVER (PARTITION BY dt, {', '.join(key)} ORDER BY batch_id DESC) AS age"
        query = f"SELECT {', '.join(shown)} FROM (SELECT *, {self._age} FROM {{source}}) WHERE age = 1 AND {where}"
        warehouse.define_view(name, query, self.name)

    def read(self) -> DataFrame:
        """Return the current rows from the view."""
        return self.warehouse.read(self.view)

    def since(self, hour_no: int, batch_id: int) -> DataFrame:
        """Return the latest version written before ``batch_id`` for each row at or after ``hour_no``."""
        predicate = f"dt >= '{clock.day_of_hour(hour_no)}' AND hour_no >= {hour_no} AND batch_id < {batch_id}"
        return self._needed(self.warehouse.read(self.name).filter(predicate)).drop(
            "dt", "batch_id"
        )

    def add_up(self, sums_df: DataFrame, batch_id: int) -> None:
        """Add increments, one row per key, to the stored totals. All columns except the key and ``hour_no`` are summed."""
        if batch_id:
            sums_df, group_columns = checkpoint(sums_df), list(
                dict.fromkeys([*self.key, "hour_no"])
            )
            combined_df = sums_df.unionByName(
                self.matching(sums_df, self.key, batch_id)
            )
            sums_df = combined_df.groupBy(group_columns).agg(
                *(
                    F.sum(name).alias(name)
                    for name in sums_df.columns
                    if name not in group_columns
                )
            )
        self.add(sums_df, batch_id)

    def _needed(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.selectExpr("*", self._age).filter("age = 1").drop("age")


def compute_net_change(
    history_table: BatchTable,
    rows: DataFrame,
    key: Sequence[str],
    aggregate: Transform,
    batch_id: int,
) -> DataFrame:
    """Store a batch and return signed deltas for aggregates that count each key once.

    Only history for the batch's keys is read. ``aggregate`` reduces rows to counts and sums. The keys'
    previous contributions are retracted with ``sign`` -1, and their updated ones are added with +1.
    """
    rows = checkpoint(rows)
    history_table.add(rows, batch_id)
    if not batch_id:
        return aggregate(rows).withColumn("sign", lit(1))
    previous_df = checkpoint(history_table.matching(rows, key, batch_id))
    updated_df = aggregate(previous_df.unionByName(rows)).withColumn("sign", lit(1))
    return updated_df.unionByName(aggregate(previous_df).withColumn("sign", lit(-1)))


def _with_batch_columns(rows: DataFrame, batch_id: int) -> DataFrame:
    day = (
        clock.format_day("floor(hour_no / 24)")
        if "hour_no" in rows.columns
        else lit("any")
    )
    return rows.withColumns({"batch_id": lit(batch_id).cast("bigint"), "dt": day})
