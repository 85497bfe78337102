"""Streaming alerts, one per sustained span of heavy congestion.

An alert is raised as soon as its span is long enough, and is extended while congestion continues.
Each batch merges its timestamps with the stored spans that end near or after them, and writes only
changed spans. Timestamps are merged per day first, so no task sorts a block's entire backlog.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from roadmetrics.cleaning import enrich
from roadmetrics.functions import clock, labels
from roadmetrics.operators.runs import merge_spans
from roadmetrics.storage import checkpoint
from roadmetrics.streaming.feed import with_delay
from roadmetrics.streaming.jobs import StreamJob
from roadmetrics.streaming.sinks import BatchTable, UpsertTable, create_empty_batch
from roadmetrics.warehouse.catalog import Warehouse

HEAVY_TIME_TABLE = "heavy_times"
ALERT_TABLE = "congestion_alerts"

_TIME_KEY = ["block_id", "local_second"]
_SPAN_KEY = ["block_id", "last_second"]
_SPAN_SCHEMA = "block_id string, first_second bigint, last_second bigint, heavy_times bigint, max_exponent double"


@dataclass(frozen=True)
class AlertRule:
    """Alert on ``min_times`` distinct timestamps with an index over ``above`` and gaps of up to ``max_gap`` seconds."""

    above: float = labels.HEAVY_INDEX
    max_gap: int = 600
    min_times: int = 3


DEFAULT_ALERT_RULE = AlertRule()


def congestion_alerts(
    warehouse: Warehouse, feed: DataFrame, rule: AlertRule = DEFAULT_ALERT_RULE
) -> StreamJob:
    """Build a job that updates the alert table from on-time feed messages."""

    def get_congestion_events(messages_df: DataFrame) -> DataFrame:
        on_time_df = with_delay(enrich(messages_df, zone=warehouse.zone)).filter(
            "is_timely"
        )
        congested_df = on_time_df.filter(col("exponent") > rule.above)
        return congested_df.groupBy(*_TIME_KEY, "hour_no").agg(
            F.max("exponent").alias("exponent")
        )

    boundary_exprs = [
        f"{clock.start_time_sql(f'{bound}_second')} AS {bound}_time"
        for bound in ("first", "last")
    ]
    events_table = BatchTable(
        warehouse, HEAVY_TIME_TABLE, get_congestion_events(create_empty_batch(feed))
    )
    spans_table = UpsertTable(
        warehouse,
        ALERT_TABLE,
        warehouse.spark.createDataFrame([], f"{_SPAN_SCHEMA}, hour_no bigint"),
        _SPAN_KEY,
        shown=["block_id", *boundary_exprs, "heavy_times", "max_exponent"],
        where=f"heavy_times >= {max(rule.min_times, 1)}",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = checkpoint(get_congestion_events(batch_df))
        min_second = events_df.agg(F.min("local_second")).first()[0]
        if min_second is None:
            return
        new_df = _build_spans(
            events_df, events_table.matching(events_df, _TIME_KEY, batch_id), rule
        )
        existing_df = checkpoint(
            spans_table.since(
                (min_second - rule.max_gap) // clock.HOUR_SECONDS, batch_id
            ).drop("hour_no")
        )
        spans_table.add(_compute_span_updates(existing_df, new_df, rule), batch_id)
        events_table.add(events_df, batch_id)

    return StreamJob(
        ALERT_TABLE,
        warehouse,
        feed,
        write_batch,
        spans_table.read,
        [events_table, spans_table],
    )


def _build_spans(
    events_df: DataFrame, seen_df: DataFrame, rule: AlertRule
) -> DataFrame:
    """Merge a batch's events into spans per day. Previously seen timestamps can raise the max index but not the count."""
    spans_df = events_df.join(
        seen_df.selectExpr(*_TIME_KEY, "0L AS counts"), _TIME_KEY, "left"
    ).selectExpr(
        "floor(hour_no / 24) AS day_no",
        "block_id",
        "local_second AS first_second",
        "local_second AS last_second",
        "coalesce(counts, 1) AS heavy_times",
        "exponent AS max_exponent",
        "true AS changed",
    )
    return _merge_alert_spans(spans_df, ["day_no", "block_id"], rule).drop("day_no")


def _compute_span_updates(
    existing_df: DataFrame, new_df: DataFrame, rule: AlertRule
) -> DataFrame:
    """Return new and updated spans, plus tombstones (``heavy_times`` = 0) for existing spans that now end later."""
    merged_df = checkpoint(
        _merge_alert_spans(
            new_df.unionByName(existing_df.withColumn("changed", lit(False))),
            ["block_id"],
            rule,
        )
    )
    tombstones_df = existing_df.join(merged_df, _SPAN_KEY, "left_anti").withColumn(
        "heavy_times", lit(0)
    )
    updates_df = merged_df.filter("changed").drop("changed").unionByName(tombstones_df)
    return updates_df.withColumn(
        "hour_no", clock.interval_number("last_second", clock.HOUR_SECONDS)
    )


def _merge_alert_spans(
    spans_df: DataFrame, group_columns: list[str], rule: AlertRule
) -> DataFrame:
    agg_exprs = [
        "sum(heavy_times) AS heavy_times",
        "max(max_exponent) AS max_exponent",
        "any(changed) AS changed",
    ]
    return merge_spans(spans_df, group_columns, rule.max_gap, *map(expr, agg_exprs))
