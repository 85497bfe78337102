"""Daily sketches, a few kilobytes each, for approximate distinct counts and percentiles over any date range.

Block ids use a HyperLogLog sketch and speeds use a KLL sketch. Unlike daily distinct counts and
daily percentiles, both can be merged without loss of accuracy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    lit,
    xxhash64,
)

from roadmetrics.functions import clock
from roadmetrics.warehouse.catalog import Warehouse

SKETCH_TABLE = "daily_sketches"

# 2^14 HLL registers give about 0.8% count error; KLL with k = 800 gives about 0.4% rank error.
BLOCK_SKETCH_BITS = 14
SPEED_SKETCH_K = 800


def daily_sketches(detail_df: DataFrame) -> DataFrame:
    """Compute the record count, block sketch and speed sketch for each day."""
    return detail_df.groupBy("dt").agg(
        count("*").alias("record_count"),
        # Hash the ids first: the sketch ignores empty strings, which are valid block ids.
        hll_sketch_agg(xxhash64("block_id"), BLOCK_SKETCH_BITS).alias("blocks"),
        kll_sketch_agg_double("speed", SPEED_SKETCH_K).alias("speeds"),
    )


def store_sketches(warehouse: Warehouse, detail_df: DataFrame) -> DataFrame:
    """Overwrite the sketch table with the daily sketches of ``detail_df``, and return the table."""
    return warehouse.replace(SKETCH_TABLE, daily_sketches(detail_df))


def build_monthly_rollup(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into record counts, active blocks and speed percentiles per month and overall ('all')."""
    # A zero-count placeholder ensures the 'all' row exists even when the input is empty.
    placeholder_df = sketches.sparkSession.sql(
        "SELECT 'all' AS month, 0L AS record_count"
    )
    return (
        sketches.withColumn(
            "month", explode(array(clock.format_month("dt"), lit("all")))
        )
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            F.sum("record_count").alias("record_count"),
            hll_sketch_estimate(hll_union_agg("blocks")).alias("active_blocks"),
            kll_merge_agg_double("speeds", SPEED_SKETCH_K).alias("speeds"),
        )
        .selectExpr(
            "month",
            "record_count",
            "active_blocks",
            "IF(record_count > 0, kll_sketch_get_quantile_double(speeds, 0.5D), NULL) AS p50_speed",
            "IF(record_count > 0, kll_sketch_get_quantile_double(speeds, 0.95D), NULL) AS p95_speed",
        )
    )
