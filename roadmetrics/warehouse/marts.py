"""Data marts: small aggregate tables that serve recurring queries without scanning the detail table.

All marts derive from daily aggregates, which hold one row per hour and one per day and block. A
manifest tracks their source files, so a refresh after any load reads only the new files.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadmetrics.analyses.tallies import (
    count,
    mean,
    restore_calendar,
    avg_speed_and_index,
    to_partial_aggregates,
    aggregate_by_grains,
)
from roadmetrics.functions import clock, labels
from roadmetrics.functions.numbers import round_for_ranking
from roadmetrics.operators.ordering import with_rank
from roadmetrics.operators.sizes import checkpoint_summary
from roadmetrics.session import run_concurrently
from roadmetrics.sources.text_files import TAB, read_delimited, write_delimited
from roadmetrics.storage import checkpoint
from roadmetrics.warehouse.catalog import (
    DAY_PARTITION_COLUMNS,
    Warehouse,
    filter_by_days,
)
from roadmetrics.warehouse.detail import iter_batches, reload_days, recover_detail_table
from roadmetrics.warehouse.retention import read_full_history

TALLY_TABLE = "daily_tallies"
PREVIEW_ROWS = 20

# Manifest of the source file names, per day, last used to build the daily aggregates and the marts.
TALLIED_FILES = f"{TALLY_TABLE}/_tallied_files"

Mart = Callable[[DataFrame], DataFrame]


def mart_index_daily(traffic: DataFrame) -> DataFrame:
    """Compute the average, maximum and minimum congestion index per day."""
    return (
        to_partial_aggregates(traffic)
        .groupBy(col("dt").alias("stat_date"))
        .agg(
            mean("exponent").alias("avg_exponent"),
            F.max("exponent_max").alias("max_exponent"),
            F.min("exponent_min").alias("min_exponent"),
        )
    )


def mart_block_comprehensive(traffic: DataFrame) -> DataFrame:
    """Compute record counts and averages per block, ranked by unrounded mean index with ties broken by lowest id."""
    block_stats = (
        to_partial_aggregates(traffic)
        .groupBy("block_id")
        .agg(
            count().alias("total_records"),
            *avg_speed_and_index(),
            mean("exponent", digits=None).alias("exact_index"),
        )
    )
    rank_order = [round_for_ranking("exact_index").desc_nulls_last(), "block_id"]
    return with_rank(block_stats, "rank_by_congestion", rank_order).drop("exact_index")


def mart_hourly_detailed(traffic: DataFrame) -> DataFrame:
    """Compute record counts and averages by hour of day."""
    return _aggregate_volume_and_means(traffic, "hour")


def mart_weekday_weekend(traffic: DataFrame) -> DataFrame:
    """Compute record counts and averages for weekdays and weekends."""
    return _aggregate_volume_and_means(
        traffic.withColumn("day_type", labels.day_type()), "day_type"
    )


def mart_monthly_trend(traffic: DataFrame) -> DataFrame:
    """Compute record counts and averages by month."""
    return _aggregate_volume_and_means(
        traffic.withColumn("month", clock.format_month("dt")), "month"
    )


def mart_peak_hour(traffic: DataFrame) -> DataFrame:
    """Return one row of averages for the morning peak, including the whole of its last hour."""
    return (
        to_partial_aggregates(traffic)
        .filter(labels.IN_MORNING_PEAK)
        .agg(
            lit(labels.MORNING_PEAK).alias("peak_type"),
            lit("{}:00-{}:00".format(*labels.MORNING_HOURS)).alias("hour_range"),
            *avg_speed_and_index(),
        )
    )


def store_mart(warehouse: Warehouse, mart: Mart, traffic: DataFrame) -> DataFrame:
    """Overwrite the table named after a mart function with that function's output, and return the table."""
    return warehouse.replace(mart.__name__, mart(traffic))


# Marts written by every build, mapped to their key columns.
CORE_MARTS = {
    mart_block_comprehensive: "block_id",
    mart_index_daily: "stat_date",
    mart_hourly_detailed: "hour",
    mart_weekday_weekend: "day_type",
    mart_peak_hour: "peak_type",
}
MART_KEYS = {**CORE_MARTS, mart_monthly_trend: "month"}
ALL_MARTS = {mart.__name__: mart for mart in MART_KEYS}


def build_marts(warehouse: Warehouse, monthly: bool = False) -> None:
    """Drop and rebuild the marts and the daily aggregates in one scan of the stored history.

    The monthly mart is built if it is requested or already exists.
    """
    recover_detail_table(warehouse)
    history = read_full_history(warehouse)
    current_files = _list_files_by_day(history)
    aggregates = checkpoint_summary(_compute_daily_aggregates(history))
    write_aggregates = partial(
        warehouse.replace, TALLY_TABLE, aggregates, DAY_PARTITION_COLUMNS
    )
    run_concurrently(
        warehouse.spark,
        [write_aggregates, *_build_mart_write_actions(warehouse, aggregates, monthly)],
    )
    warehouse.note(TALLIED_FILES, current_files)


def build_mart(warehouse: Warehouse, name: str) -> None:
    """Drop and rebuild one mart from the stored history."""
    recover_detail_table(warehouse)
    store_mart(warehouse, ALL_MARTS[name], _with_calendar(read_full_history(warehouse)))


def refresh_marts(warehouse: Warehouse) -> None:
    """Incrementally refresh all stored marts, reading only new files regardless of which load wrote them.

    For append-only days, the new files are merged into the existing aggregates. Other changed days,
    and days from an interrupted refresh, are recomputed, so the refresh is idempotent.
    Falls back to a full rebuild if the daily aggregates are missing or incomplete.
    """
    processed_files = warehouse.recall(TALLIED_FILES)
    if not processed_files:
        build_marts(warehouse)
        return
    recover_detail_table(warehouse)
    history = read_full_history(warehouse)
    current_files = _list_files_by_day(history)
    if current_files == processed_files:
        return
    changed_days = [
        day
        for day, file_names in current_files.items()
        if file_names != processed_files.get(day)
    ]
    append_only_days = {
        day
        for day in changed_days
        if processed_files.get(day)
        and set(processed_files[day]) < set(current_files[day])
    }
    aggregates = _compute_daily_aggregates(
        filter_by_days(history, set(changed_days) - append_only_days)
    )
    if append_only_days:
        appended_df = read_full_history(
            warehouse,
            {
                day: set(current_files[day]) - set(processed_files[day])
                for day in append_only_days
            },
        )
        partial_aggregates = aggregates.unionByName(
            _compute_daily_aggregates(appended_df)
        ).unionByName(filter_by_days(warehouse.read(TALLY_TABLE), append_only_days))
        aggregates = checkpoint(
            aggregate_by_grains(partial_aggregates, ["dt", "hour", "block_id"])
        )
    # Mark these days dirty before writing, so a retry reprocesses them even if they were since reverted or deleted.
    warehouse.note(TALLIED_FILES, processed_files | dict.fromkeys(changed_days))
    warehouse.overwrite_partitions(TALLY_TABLE, aggregates, DAY_PARTITION_COLUMNS)
    warehouse.clear_days(TALLY_TABLE, processed_files.keys() - current_files.keys())
    run_concurrently(
        warehouse.spark,
        _build_mart_write_actions(
            warehouse, checkpoint_summary(warehouse.read(TALLY_TABLE))
        ),
    )
    warehouse.note(TALLIED_FILES, current_files)


def reload_and_refresh(warehouse: Warehouse, refetched: DataFrame) -> None:
    """Load refetched batches into the detail table in order, refreshing the marts after each."""
    for batch_no, raw_df in iter_batches(refetched):
        reload_days(warehouse, raw_df, batch_no)
        refresh_marts(warehouse)


def build_mart_overview(
    warehouse: Warehouse, marts: Mapping[Mart, str] = CORE_MARTS
) -> DataFrame:
    """Union the stored marts into a common schema, filling missing columns with nulls."""
    combined_df = None
    for mart, key in marts.items():
        mart_df = warehouse.read(mart.__name__).withColumns(
            {"mart": lit(mart.__name__), "row_key": col(key).cast("string")}
        )
        combined_df = (
            mart_df
            if combined_df is None
            else combined_df.unionByName(mart_df, allowMissingColumns=True)
        )
    return combined_df.select(
        "mart", "row_key", "total_records", "avg_speed", "avg_exponent"
    )


def preview_mart(
    warehouse: Warehouse, mart: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to ``rows`` rows of a stored mart."""
    return warehouse.read(mart).limit(rows)


def export_mart(warehouse: Warehouse, mart: str, folder: str) -> DataFrame:
    """Export a stored mart as TSV, overwriting ``<folder>/<mart>``, and read the export back."""
    mart_df = warehouse.read(mart)
    write_delimited(mart_df, f"{folder}/{mart}", TAB)
    return read_delimited(warehouse.spark, f"{folder}/{mart}", mart_df.schema, TAB)


def _aggregate_volume_and_means(traffic: DataFrame, key: str) -> DataFrame:
    return (
        to_partial_aggregates(traffic)
        .groupBy(key)
        .agg(count().alias("total_records"), *avg_speed_and_index())
    )


def _with_calendar(hourly_df: DataFrame) -> DataFrame:
    return restore_calendar(hourly_df.withColumn("quarter_hour", lit(0)))


def _compute_daily_aggregates(history: DataFrame) -> DataFrame:
    return aggregate_by_grains(history, ["dt", "hour"], ["dt", "block_id"])


def _list_files_by_day(history: DataFrame) -> dict[str, list[str]]:
    """List input file names per day partition. Spark never reuses a name, so they change with every write."""
    files_by_day = defaultdict(list)
    for path in history.inputFiles():
        _, partition_dir, name = path.rsplit("/", 2)
        files_by_day[partition_dir.removeprefix("dt=")].append(name)
    return {day: sorted(file_names) for day, file_names in files_by_day.items()}


def _build_mart_write_actions(
    warehouse: Warehouse, aggregates: DataFrame, monthly: bool = False
) -> list[Callable[[], DataFrame]]:
    by_block = aggregates.filter("block_id IS NOT NULL")
    by_time = _with_calendar(aggregates.filter("hour IS NOT NULL"))
    marts = (
        MART_KEYS
        if monthly or warehouse.has(mart_monthly_trend.__name__)
        else CORE_MARTS
    )
    return [
        partial(store_mart, warehouse, mart, by_block if key == "block_id" else by_time)
        for mart, key in marts.items()
    ]
