"""Upsert late and corrected deliveries into the detail table, keeping the latest delivery per key.

Each merged row stores its arrival time and delivery ID, so an older delivery never overwrites a newer one.
Merges are therefore idempotent, and batches can be applied in any order. An expired partition has no rows
left to update, so a delivery for it counts as an insert.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, struct

from roadmetrics.cleaning import has_key
from roadmetrics.operators.sizes import (
    SMALL_FILE_ROWS,
    estimate_file_count,
    select_groups_to_broadcast,
)
from roadmetrics.schemas import MEASURES, READING_KEY
from roadmetrics.storage import checkpoint
from roadmetrics.warehouse.catalog import (
    Warehouse,
    collect_distinct_days,
    filter_by_days,
)
from roadmetrics.warehouse.detail import DETAIL_TABLE, open_detail, to_stored_detail

log = logging.getLogger(__name__)

# Every merge adds files. Above this many per day beyond what the row count needs, the merge also compacts them.
SPARE_FILES_PER_DAY = 4


@dataclass(frozen=True)
class MergeCounts:
    """The number of keys inserted and replaced by a merge."""

    inserted: int
    replaced: int


def get_latest_deliveries(deliveries: DataFrame, value_cols: list[str]) -> DataFrame:
    """Return ``value_cols`` of the latest delivery per reading key, by arrival time and then highest delivery ID."""
    return (
        deliveries.groupBy(READING_KEY)
        .agg(F.max(struct("arrived_at", "delivery_id", *value_cols)).alias("latest"))
        .select(*READING_KEY, "latest.*")
    )


def merge_deliveries(warehouse: Warehouse, feed: DataFrame) -> MergeCounts:
    """Upsert raw feed messages into the detail table, rewriting only the affected day partitions."""
    stored_df = open_detail(warehouse)
    valid_df = feed.filter(has_key(warehouse.zone))
    incoming_df = checkpoint(
        to_stored_detail(warehouse, get_latest_deliveries(valid_df, MEASURES))
    )
    changes = checkpoint(
        _filter_newer_than_stored(
            incoming_df, filter_by_days(stored_df, collect_distinct_days(incoming_df))
        )
    )
    daily_counts = (
        changes.groupBy("dt")
        .agg(count("*").alias("keys"), count_if("is_new").alias("new_keys"))
        .collect()
    )
    if daily_counts:
        affected_df = filter_by_days(stored_df, [day.dt for day in daily_counts])
        unchanged_df = _filter_by_key(affected_df, changes, "left_anti")
        if (
            len(affected_df.inputFiles())
            > SPARE_FILES_PER_DAY * len(daily_counts)
            + affected_df.count() / SMALL_FILE_ROWS
        ):
            unchanged_df = unchanged_df.hint("rebalance", "dt")
        files_per_day = {
            day.dt: estimate_file_count(warehouse.spark, day.keys)
            for day in daily_counts
        }
        warehouse.rewrite_days(
            DETAIL_TABLE, changes.drop("is_new"), files_per_day, kept=unchanged_df
        )
    inserted = sum(day.new_keys for day in daily_counts)
    counts = MergeCounts(
        inserted=inserted, replaced=sum(day.keys for day in daily_counts) - inserted
    )
    log.info(
        "inserted %d keys and replaced %d, on %d days",
        counts.inserted,
        counts.replaced,
        len(daily_counts),
    )
    return counts


def _filter_newer_than_stored(
    incoming_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Keep incoming rows with a new key or a newer version. Any delivery supersedes a row from a non-feed load."""
    version = struct("arrived_at", "delivery_id")
    stored_versions = (
        _filter_by_key(stored_df, incoming_df, "left_semi")
        .groupBy(READING_KEY)
        .agg(F.max(version).alias("held"))
    )
    return (
        incoming_df.join(
            _prefix_key_columns(stored_versions), _key_join_condition(), "left"
        )
        .withColumn("is_new", isnull("held"))
        .filter(col("is_new") | (version > col("held")))
        .select(*incoming_df.columns, "is_new")
    )


def _filter_by_key(
    stored_df: DataFrame, keys_df: DataFrame, join_type: str
) -> DataFrame:
    """Semi- or anti-join on the reading key. Days with few keys use a broadcast join, even if other days need a shuffle."""

    def join_days(day_filter: Column, join_hint: str) -> DataFrame:
        join_keys = _prefix_key_columns(keys_df.filter(day_filter).select(READING_KEY))
        return stored_df.filter(day_filter).join(
            join_keys.hint(join_hint), _key_join_condition(), join_type
        )

    is_broadcast_day = col("dt").isin(
        select_groups_to_broadcast(keys_df.select(*READING_KEY, "dt"), "dt")
    )
    return join_days(is_broadcast_day, "broadcast").union(
        join_days(~is_broadcast_day, "merge")
    )


def _prefix_key_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in READING_KEY})


def _key_join_condition() -> Column:
    return expr(" AND ".join(f"{name} <=> other_{name}" for name in READING_KEY))
