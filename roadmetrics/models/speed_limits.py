"""Per-block speed outlier thresholds, computed by iterative sigma clipping.

Clipping runs on counts per block and speed. A block with a bounded number of distinct speeds is
processed within one task, regardless of the number of iterations. High-cardinality blocks use
one Spark aggregation per iteration.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, pmod, sqrt, xxhash64

from roadmetrics.cleaning import readings_with_measured_speed
from roadmetrics.operators.sizes import MAX_ROWS_PER_TASK, broadcast_if_small
from roadmetrics.storage import checkpoint

# Batch blocks into buckets of about this many rows, as the overhead of one UDF call per block would dominate.
ROWS_PER_BUCKET = 50_000

SCHEMA = (
    "block_id string, measured_count bigint, kept_count bigint, rounds int, "
    "mean_speed double, lower_limit double, upper_limit double"
)


def block_speed_limits(
    raw_df: DataFrame,
    num_stddevs: float = 3.0,
    max_distinct_speeds: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return each block's mean speed and outlier thresholds after sigma clipping converges."""
    counts = checkpoint(
        readings_with_measured_speed(raw_df)
        .groupBy("block_id", "speed")
        .agg(count("*").alias("readings"))
    )
    block_stats = counts.groupBy("block_id").agg(
        count("*").alias("speeds"),
        F.sum("readings").alias("measured_count"),
        avg("speed").alias("centre"),
    )
    pending_blocks = checkpoint(
        block_stats.filter(col("speeds") > max_distinct_speeds)
    ).withColumns(
        {"lowest": lit(-math.inf), "highest": lit(math.inf), "rounds": lit(0)}
    )

    def clip_bucket(bucket: pa.Table) -> pa.Table:
        return _sigma_clip_partition(bucket, num_stddevs)

    num_buckets = counts.count() // ROWS_PER_BUCKET + 1
    limits = (
        counts.join(broadcast_if_small(pending_blocks), "block_id", "left_anti")
        .withColumn("bucket", pmod(xxhash64("block_id"), lit(num_buckets)))
        .groupBy("bucket")
        .applyInArrow(clip_bucket, SCHEMA)
    )
    while not pending_blocks.isEmpty():
        clipped_stats = checkpoint(
            _compute_clipped_speed_stats(counts, pending_blocks, num_stddevs)
        )
        limits = limits.unionByName(
            clipped_stats.filter("NOT has_outliers").select(limits.columns)
        )
        pending_blocks = clipped_stats.filter("has_outliers").selectExpr(
            "block_id",
            "measured_count",
            "mean_speed AS centre",
            "greatest(lowest, lower_limit) AS lowest",
            "least(highest, upper_limit) AS highest",
            "rounds + 1 AS rounds",
        )
    return limits


def _sigma_clip_partition(counts: pa.Table, num_stddevs: float) -> pa.Table:
    """Run vectorized sigma clipping on a batch of complete blocks."""
    block_ids = counts["block_id"].combine_chunks().dictionary_encode()
    block_idx = block_ids.indices.to_numpy()
    speeds = counts["speed"].to_numpy()
    weights = counts["readings"].to_numpy()
    sum_per_block = partial(np.bincount, minlength=len(block_ids.dictionary))
    measured_count = sum_per_block(block_idx, weights)
    iterations = np.zeros(len(block_ids.dictionary), np.int32)
    while True:
        kept_count = sum_per_block(block_idx, weights)
        mean = sum_per_block(block_idx, weights * speeds) / kept_count
        deviation = np.abs(speeds - mean[block_idx])
        threshold = num_stddevs * np.sqrt(
            sum_per_block(block_idx, weights * deviation**2)
            / np.where(kept_count > 1, kept_count - 1, np.nan)
        )
        is_outlier = deviation > threshold[block_idx]
        if not is_outlier.any():
            break
        iterations[np.unique(block_idx[is_outlier])] += 1
        block_idx = block_idx[~is_outlier]
        speeds = speeds[~is_outlier]
        weights = weights[~is_outlier]
    return pa.table(
        {
            "block_id": block_ids.dictionary,
            "measured_count": measured_count.astype(np.int64),
            "kept_count": kept_count.astype(np.int64),
            "rounds": iterations,
            "mean_speed": mean,
            "lower_limit": pa.array(mean - threshold, mask=kept_count < 2),
            "upper_limit": pa.array(mean + threshold, mask=kept_count < 2),
        }
    )


def _compute_clipped_speed_stats(
    counts: DataFrame, blocks: DataFrame, num_stddevs: float
) -> DataFrame:
    """Compute each block's mean and thresholds over speeds from ``lowest`` to ``highest``, using sums shifted by ``centre``."""
    return (
        counts.join(broadcast_if_small(blocks), "block_id")
        .filter("speed BETWEEN lowest AND highest")
        .groupBy(blocks.columns)
        .agg(
            F.sum("readings").alias("kept_count"),
            expr("sum(readings * (speed - centre)) / sum(readings) AS shift"),
            expr("sum(readings * pow(speed - centre, 2)) AS squares"),
            F.min("speed").alias("slowest"),
            F.max("speed").alias("fastest"),
        )
        .selectExpr(
            "*",
            "centre + shift AS mean_speed",
            "try_divide(greatest(squares - kept_count * shift * shift, 0), kept_count - 1) AS variance",
        )
        .withColumn("reach", num_stddevs * sqrt("variance"))
        .selectExpr(
            "*",
            "mean_speed - reach AS lower_limit",
            "mean_speed + reach AS upper_limit",
        )
        .withColumn(
            "has_outliers",
            expr(
                "slowest < fastest AND (slowest < lower_limit OR fastest > upper_limit)"
            ),
        )
    )
