"""Streaming aggregations of the feed by quarter hour, sliding hour, day and arrival hour."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr

from roadmetrics.analyses.overview import ANOMALY_COUNT_COLUMNS
from roadmetrics.analyses.tallies import aggregate_by_grains
from roadmetrics.cleaning import enrich
from roadmetrics.functions import clock
from roadmetrics.schemas import READING_KEY
from roadmetrics.session import run_concurrently
from roadmetrics.storage import checkpoint
from roadmetrics.streaming.feed import with_delay
from roadmetrics.streaming.jobs import StreamJob
from roadmetrics.streaming.sinks import (
    BatchTable,
    UpsertTable,
    compute_net_change,
    create_empty_batch,
)
from roadmetrics.warehouse.catalog import Warehouse
from roadmetrics.warehouse.corrections import get_latest_deliveries

QUARTER_HOUR_TABLE = "quarter_hour_windows"
UNTIMELY_TABLE = "untimely_readings"
NETWORK_HOUR_TABLE = "network_hours"
DAILY_MART_TABLE = "live_index_daily"
FEED_HEALTH_TABLE = "feed_health"

# Order matters: a message is assigned to the first class whose condition matches.
MESSAGE_CLASSES = {
    "missing_key": "block_id IS NULL OR time_stamp IS NULL",
    "from_future": "delay_millis < 0",
    "timely": "is_timely",
    "late": "true",
}

_WINDOW = [
    f"{clock.start_time_sql('quarter_no', clock.QUARTER_HOUR_SECONDS)} AS window_start",
    "readings AS traffic_volume",
]
_MEAN_SPEED = "speed_sum / readings AS avg_speed"


def quarter_hour_windows(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Aggregate volume and averages of on-time rows per block and quarter hour. Route other rows to a side table."""
    readings = with_delay(enrich(feed, zone=warehouse.zone))
    key_cols = ["block_id", "quarter_no"]
    sum_cols = ["readings", "speed_sum", "exponent_sum", "exponent_count"]

    def aggregate_timely(batch_df: DataFrame) -> DataFrame:
        return aggregate_by_grains(
            batch_df.filter("is_timely"), [*key_cols, "hour_no"]
        ).select(*key_cols, "hour_no", *sum_cols)

    def filter_untimely(batch_df: DataFrame) -> DataFrame:
        return batch_df.filter("NOT is_timely").drop("is_timely", "quarter_no")

    stream_df = readings.select(
        *feed.columns, "delay_millis", "is_timely", "quarter_no", "hour_no"
    )
    output_exprs = [
        "block_id",
        *_WINDOW,
        _MEAN_SPEED,
        "try_divide(exponent_sum, exponent_count) AS avg_exponent",
    ]
    windows_table = UpsertTable(
        warehouse,
        QUARTER_HOUR_TABLE,
        aggregate_timely(stream_df),
        key_cols,
        output_exprs,
    )
    untimely_table = BatchTable(warehouse, UNTIMELY_TABLE, filter_untimely(stream_df))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = [
            (windows_table.add_up, aggregate_timely(batch_df)),
            (untimely_table.add, filter_untimely(batch_df)),
        ]
        run_concurrently(
            batch_df.sparkSession,
            [partial(write, df, batch_id) for write, df in writes],
        )

    return StreamJob(
        QUARTER_HOUR_TABLE,
        warehouse,
        stream_df,
        write_batch,
        windows_table.read,
        [windows_table, untimely_table],
    )


def network_hour(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Aggregate network-wide volume, active blocks, speed and anomalies over one-hour windows sliding by 15 minutes."""
    sum_cols = ["readings", "speed_sum", *ANOMALY_COUNT_COLUMNS.values()]
    key_cols = ["block_id", "quarter_no"]

    def aggregate_block_windows(batch_df: DataFrame) -> DataFrame:
        # Each window is keyed by its first quarter hour.
        window_starts = expr(
            f"sequence(quarter_no - {clock.HOUR_SECONDS // clock.QUARTER_HOUR_SECONDS - 1}, quarter_no)"
        )
        quarters = aggregate_by_grains(enrich(batch_df, zone=warehouse.zone), key_cols)
        windows = aggregate_by_grains(
            quarters.withColumn("quarter_no", explode(window_starts)), key_cols
        )
        hour_no = clock.interval_number(
            "quarter_no", clock.HOUR_SECONDS // clock.QUARTER_HOUR_SECONDS
        )
        return windows.select(*key_cols, hour_no.alias("hour_no"), *sum_cols)

    def aggregate_network(windows: DataFrame, seen_blocks: DataFrame) -> DataFrame:
        flagged_df = windows.join(
            seen_blocks.selectExpr(*key_cols, "true AS counted"), key_cols, "left"
        )
        new_block_count = expr("count_if(counted IS NULL) AS active_blocks")
        return flagged_df.groupBy("quarter_no", "hour_no").agg(
            new_block_count, *(F.sum(name).alias(name) for name in sum_cols)
        )

    template_df = aggregate_block_windows(create_empty_batch(feed))
    output_exprs = [
        *_WINDOW,
        "active_blocks",
        _MEAN_SPEED,
        *(
            f"{column} AS {name}_count"
            for name, column in ANOMALY_COUNT_COLUMNS.items()
        ),
    ]
    blocks_table = BatchTable(
        warehouse, f"{NETWORK_HOUR_TABLE}_blocks", template_df.drop(*sum_cols)
    )
    hours_table = UpsertTable(
        warehouse,
        NETWORK_HOUR_TABLE,
        aggregate_network(template_df, template_df),
        ["quarter_no"],
        output_exprs,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        windows = checkpoint(aggregate_block_windows(batch_df))
        seen_blocks = (
            checkpoint(blocks_table.matching(windows, key_cols, batch_id))
            if batch_id
            else windows.limit(0)
        )
        writes = [
            (blocks_table.add, windows.join(seen_blocks, key_cols, "left_anti")),
            (hours_table.add_up, aggregate_network(windows, seen_blocks)),
        ]
        run_concurrently(
            batch_df.sparkSession,
            [partial(write, df, batch_id) for write, df in writes],
        )

    return StreamJob(
        NETWORK_HOUR_TABLE,
        warehouse,
        feed,
        write_batch,
        hours_table.read,
        [blocks_table, hours_table],
    )


def daily_mart(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Maintain the daily index mart from each reading's latest delivery, so corrections replace earlier versions."""
    # Keep counts per index value, because a plain running maximum cannot handle retractions.
    # Each day is keyed by its first hour.
    value_cols = ["hour_no", "exponent"]

    def deduplicate_deliveries(batch_df: DataFrame) -> DataFrame:
        return get_latest_deliveries(enrich(batch_df, zone=warehouse.zone), value_cols)

    def count_by_value(df: DataFrame) -> DataFrame:
        by_day = get_latest_deliveries(df, value_cols).withColumn(
            "hour_no", expr("hour_no - pmod(hour_no, 24)")
        )
        return by_day.groupBy(value_cols).agg(count("*").alias("readings"))

    def aggregate_daily(value_counts: DataFrame) -> DataFrame:
        weighted_mean = expr(
            "sum(readings * exponent) / sum(IF(exponent IS NULL, NULL, readings))"
        )
        return (
            value_counts.filter("readings > 0")
            .groupBy("hour_no")
            .agg(
                F.sum("readings").alias("reading_count"),
                F.round(weighted_mean, 2).alias("avg_exponent"),
                F.max("exponent").alias("max_exponent"),
                F.min("exponent").alias("min_exponent"),
            )
        )

    template_df = deduplicate_deliveries(create_empty_batch(feed))
    daily_template_df = aggregate_daily(count_by_value(template_df))
    history_table = BatchTable(warehouse, f"{DAILY_MART_TABLE}_history", template_df)
    counts_table = UpsertTable(
        warehouse,
        f"{DAILY_MART_TABLE}_counts",
        count_by_value(template_df),
        value_cols,
        ["dt", "exponent", "readings"],
        churns=True,
    )
    mart_table = UpsertTable(
        warehouse,
        DAILY_MART_TABLE,
        daily_template_df,
        ["hour_no"],
        ["dt AS stat_date", *daily_template_df.columns[1:]],
        churns=True,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = checkpoint(
            _sum_signed_entries(
                compute_net_change(
                    history_table,
                    deduplicate_deliveries(batch_df),
                    READING_KEY,
                    count_by_value,
                    batch_id,
                ),
                value_cols,
            )
        )
        counts_table.add_up(changes, batch_id)
        mart_table.add(
            aggregate_daily(counts_table.matching(changes, ["hour_no"], batch_id + 1)),
            batch_id,
        )

    return StreamJob(
        DAILY_MART_TABLE,
        warehouse,
        feed,
        write_batch,
        mart_table.read,
        [history_table, counts_table, mart_table],
    )


def feed_health(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Track row counts, distinct messages, missing keys and delays per arrival hour, before any cleaning."""
    # Replays are exact duplicates, so the extra grouping columns never split a delivery_id across groups.
    message_cols = ["delivery_id", "hour_no", "outcome", "delay_millis"]

    def classify_messages(batch_df: DataFrame) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{name}'"
            for name, condition in MESSAGE_CLASSES.items()
        )
        return (
            with_delay(batch_df)
            .withColumns(
                {
                    "hour_no": clock.arrival_hour_number(),
                    "outcome": expr(f"CASE {when_clauses} END"),
                }
            )
            .groupBy(message_cols)
            .agg(count("*").alias("copies"))
        )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(message_cols)
            .agg(F.sum("copies").alias("copies"))
            .groupBy("hour_no")
            .agg(
                F.sum("copies").alias("received"),
                count("*").alias("messages"),
                *(
                    count_if(col("outcome") == name).alias(name)
                    for name in MESSAGE_CLASSES
                ),
                expr("sum(IF(outcome = 'timely', delay_millis, 0))").alias(
                    "timely_millis"
                ),
            )
        )

    output_exprs = [
        f"{clock.start_time_sql('hour_no', clock.HOUR_SECONDS)} AS arrival_hour",
        "received",
        "messages",
    ]
    output_exprs += [
        *MESSAGE_CLASSES,
        "try_divide(timely_millis, timely) / 1000 AS avg_delay_seconds",
    ]
    history_table = BatchTable(
        warehouse,
        f"{FEED_HEALTH_TABLE}_history",
        classify_messages(create_empty_batch(feed)),
    )
    health_table = UpsertTable(
        warehouse,
        FEED_HEALTH_TABLE,
        aggregate_hourly(classify_messages(create_empty_batch(feed))),
        ["hour_no"],
        output_exprs,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = compute_net_change(
            history_table,
            classify_messages(batch_df),
            ["delivery_id"],
            aggregate_hourly,
            batch_id,
        )
        health_table.add_up(_sum_signed_entries(changes, ["hour_no"]), batch_id)

    return StreamJob(
        FEED_HEALTH_TABLE,
        warehouse,
        feed,
        write_batch,
        health_table.read,
        [history_table, health_table],
    )


def _sum_signed_entries(entries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sum each measure column multiplied by ``sign``, grouped by ``group_cols``."""
    sum_cols = [name for name in entries.columns if name not in (*group_cols, "sign")]
    return entries.groupBy(*group_cols).agg(
        *(F.sum(col("sign") * col(name)).alias(name) for name in sum_cols)
    )
