"""Deduplication of repeated or conflicting readings, and change detection for refetched days."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    lit,
    rand,
    struct,
    when,
    xxhash64,
)

from roadmetrics.cleaning import filter_valid_readings
from roadmetrics.functions import clock
from roadmetrics.operators.joins import look_up
from roadmetrics.operators.sizes import estimate_partition_count
from roadmetrics.schemas import MEASURES, RAW_COLUMNS, READING_KEY
from roadmetrics.storage import checkpoint

# Tie-breaker for equally complete versions: prefer the greatest values, compared in this order.
TIE_ORDER = ["speed", "exponent", "golen", "go_time"]
FILLED = " + ".join(f"int({name} IS NOT NULL)" for name in MEASURES)

# Approximate row count at which a key is hot, and the expected number of sample hits for such a key.
HOT_KEY_ROWS, HOT_KEY_HITS = 200_000, 20

# A key with few duplicates may be sampled twice by chance. This many hits indicate a moderately skewed key.
BUSY_KEY_HITS = 3


def sampled_key_hash(hot_key_rows: int = HOT_KEY_ROWS) -> Column:
    """Return the key hash for rows sampled for hot key detection, and null for all other rows."""
    return when(rand(seed=0) < _sample_share(hot_key_rows), _key_hash())


def dedupe_readings(
    raw_df: DataFrame,
    summed: Sequence[str] = (),
    hot_key_rows: int = HOT_KEY_ROWS,
    hits: DataFrame | None = None,
) -> DataFrame:
    """Keep each reading's most complete version, count its ``copies`` and ``versions``, and sum ``summed``.

    Nearly every key is unique, so partial aggregation would not help and rows are shuffled only
    once. Hot keys are detected by sampling and handled separately, in two stages that each
    aggregate before shuffling. The sample also determines how many partitions are needed for
    each to be sorted in memory.

    Readings for the same block and hour are similar, so they are colocated for better shuffle
    compression. Moderately skewed keys could make those partitions too large, so if any are found
    the rows are partitioned by the full reading key instead.

    A caller that already scans the rows can avoid the sampling scan by passing ``hits``: the
    materialized ``count`` per ``key_hash`` from ``sampled_key_hash`` with the same ``hot_key_rows``.
    """
    valid_df = filter_valid_readings(raw_df).select(
        *RAW_COLUMNS, *summed, _key_hash().alias("key_hash")
    )
    fraction = _sample_share(hot_key_rows)
    if hits is None:
        hits = checkpoint(
            valid_df.select("key_hash")
            .sample(fraction, seed=0)
            .groupBy("key_hash")
            .count()
        )
    sample_size, max_hits, skewed_key_count = hits.selectExpr(
        "coalesce(sum(count), 0)",
        "coalesce(max(count), 0)",
        f"count_if(count >= {BUSY_KEY_HITS} AND count < {HOT_KEY_HITS})",
    ).first()
    num_partitions = estimate_partition_count(
        raw_df.sparkSession, sample_size / fraction
    )
    partition_by = READING_KEY if skewed_key_count else _hourly_bucket_columns()
    if max_hits < HOT_KEY_HITS:
        return _deduplicate_by_sorting(valid_df, summed, num_partitions, partition_by)
    hot_keys_df = hits.filter(col("count") >= HOT_KEY_HITS).select("key_hash")
    regular_df, hot_df = (
        look_up(valid_df, hot_keys_df, ["key_hash"], how)
        for how in ("left_anti", "left_semi")
    )
    return _deduplicate_by_sorting(
        regular_df, summed, num_partitions, partition_by
    ).union(_deduplicate_by_aggregation(hot_df, summed))


def refetch_changes(raw_df: DataFrame, refetched: DataFrame) -> DataFrame:
    """Count the readings a reload would add, remove, change or leave unchanged, per batch and day.

    A reading is unchanged if both sides have the same set of versions. Each batch is compared
    with ``raw_df``, not with earlier batches, and only the refetched days of ``raw_df`` are shuffled.
    """
    fetched_df = _with_day(refetched).withColumn("is_fetched", lit(True))
    refetched_days_df = fetched_df.select("batch_no", "day_no").distinct()
    stored_df = look_up(_with_day(raw_df), refetched_days_df, ["day_no"]).withColumn(
        "is_fetched", lit(False)
    )
    group_keys = ["batch_no", "day_no", *READING_KEY]
    return (
        fetched_df.unionByName(stored_df)
        .groupBy(*group_keys, *MEASURES)
        .agg(expr("any(is_fetched) AS fetched"), expr("any(NOT is_fetched) AS stored"))
        .groupBy(group_keys)
        .agg(
            expr("any(fetched) AS fetched"),
            expr("any(stored) AS stored"),
            expr("every(fetched AND stored) AS same"),
        )
        .groupBy("batch_no", "day_no")
        .agg(
            clock.format_day("day_no").alias("dt"),
            expr("count_if(NOT stored) AS added"),
            expr("count_if(NOT fetched) AS removed"),
            expr("count_if(fetched AND stored AND NOT same) AS changed"),
            expr("count_if(same) AS unchanged"),
        )
        .drop("day_no")
    )


def _key_hash() -> Column:
    return xxhash64(*READING_KEY)


def _sample_share(hot_key_rows: int) -> float:
    return min(HOT_KEY_HITS / hot_key_rows, 1.0)


def _hourly_bucket_columns() -> list[Column]:
    """Return partition expressions that colocate up to twelve keys from the same block and hour.

    Keys share a bucket only if their timestamps and periods advance in step. A block that reports at
    arbitrary milliseconds, or uses midnight for a whole day, is still distributed by individual key.
    """
    period_origin = expr(
        f"time_stamp - coalesce(period, 0) * {clock.SLOT_SECONDS * 1000}L"
    )
    return [
        col("block_id"),
        clock.interval_number("time_stamp", clock.HOUR_SECONDS * 1000),
        period_origin,
    ]


def _deduplicate_by_sorting(
    rows: DataFrame,
    summed: Sequence[str],
    num_partitions: int,
    partition_by: Sequence[Column | str],
) -> DataFrame:
    """Sort each key's rows by completeness, then by ``TIE_ORDER``, and keep the first.

    Equivalent to ``_deduplicate_by_aggregation``, but intended for keys with few rows.
    """

    def deduplicate_table(
        table: pa.Table, is_first: np.ndarray
    ) -> list[pa.RecordBatch]:
        group_starts = np.flatnonzero(is_first)
        aggregates = {
            "copies": np.diff(group_starts, append=len(table)),
            "versions": np.add.reduceat(
                is_first | _differs_from_previous(table, MEASURES),
                group_starts,
                dtype=np.int64,
            ),
        }
        for name in summed:
            by_key = pa.table(
                {"key": is_first.cumsum(), "value": table[name]}
            ).group_by("key", use_threads=False)
            aggregates[name] = by_key.aggregate([("value", "sum")]).sort_by("key")[
                "value_sum"
            ]
        return (
            pa.table(
                {name: table[name].take(group_starts) for name in RAW_COLUMNS}
                | aggregates
            )
            .combine_chunks()
            .to_batches()
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Buffer the rows of each batch's last key, which may continue in the next batch.
        pending_batches = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending_batches, batch]).combine_chunks()
            is_first = _differs_from_previous(table, READING_KEY)
            last_group_start = int(np.flatnonzero(is_first)[-1])
            pending_batches = table[last_group_start:].to_batches()
            if last_group_start:
                yield from deduplicate_table(
                    table[:last_group_start], is_first[:last_group_start]
                )
        if pending_batches:
            yield from deduplicate_table(
                table[last_group_start:], is_first[last_group_start:]
            )

    # Adding 0 normalizes -0.0 to 0.0, as groupBy does.
    normalized_df = rows.select(*RAW_COLUMNS, *summed).withColumns(
        {name: col(name) + 0 for name in MEASURES}
    )
    return (
        normalized_df.repartition(num_partitions, *partition_by)
        .sortWithinPartitions(
            *READING_KEY, expr(FILLED).desc(), *map(desc_nulls_last, TIE_ORDER)
        )
        .mapInArrow(
            deduplicate_batches, _deduplicate_by_aggregation(rows, summed).schema
        )
    )


def _differs_from_previous(rows: pa.Table, names: Sequence[str]) -> np.ndarray:
    """Flag the first row and each row that differs from the previous one in any given column (null-safe)."""
    differs = np.arange(len(rows)) == 0
    for name in names if len(rows) > 1 else ():
        current = rows[name][1:]
        previous = rows[name][:-1]
        differs[1:] |= pc.coalesce(
            pc.not_equal(current, previous),
            pc.xor(current.is_null(), previous.is_null()),
        ).to_numpy()
    return differs


def _deduplicate_by_aggregation(rows: DataFrame, summed: Sequence[str]) -> DataFrame:
    non_null_count = expr(FILLED).alias("filled")
    sum_exprs = [F.sum(name).alias(name) for name in summed]
    output_columns = [
        name if name in READING_KEY else f"best.{name}" for name in RAW_COLUMNS
    ]
    return (
        rows.groupBy(RAW_COLUMNS)
        .agg(count("*").alias("copies"), *sum_exprs)
        .groupBy(READING_KEY)
        .agg(
            F.max(struct(non_null_count, *TIE_ORDER)).alias("best"),
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            *sum_exprs,
        )
        .select(*output_columns, "copies", "versions", *summed)
    )


def _with_day(raw_df: DataFrame) -> DataFrame:
    return clock.with_calendar(
        filter_valid_readings(raw_df), clock.local_second("time_stamp")
    ).select(*raw_df.columns, "day_no")
