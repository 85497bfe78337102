"""Repair readings with date-only timestamps, which would otherwise all be counted in hour 0.

Their ``period`` still identifies the five-minute slot of the day, so the time can be restored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, try_divide

from roadmetrics.cleaning import enrich
from roadmetrics.functions import clock
from roadmetrics.schemas import DETAIL_COLUMNS
from roadmetrics.warehouse.catalog import DAY_PARTITION_COLUMNS, Warehouse

REPAIRED_TABLE = "detail_repaired"


def build_repaired_detail(raw: DataFrame) -> DataFrame:
    """Build detail rows with time columns derived from the repaired time; ``is_repaired`` flags changed rows."""
    is_midnight = (
        f"pmod(time_stamp + {clock.UTC_OFFSET * 1000}, {clock.DAY_SECONDS * 1000}) = 0"
    )
    flagged = enrich(raw).withColumn(
        "is_repaired",
        expr(
            f"{is_midnight} AND coalesce(period BETWEEN 2 AND {clock.SLOTS_PER_DAY}, false)"
        ),
    )
    repaired_seconds = expr(
        f"local_second + IF(is_repaired, (period - 1) * {clock.SLOT_SECONDS}, 0)"
    )
    return clock.with_calendar(flagged, repaired_seconds).select(
        *DETAIL_COLUMNS, "is_repaired"
    )


def store_repaired_detail(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Overwrite the repaired detail table and return it."""
    return warehouse.replace(
        REPAIRED_TABLE, build_repaired_detail(raw), DAY_PARTITION_COLUMNS
    )


def summarize_repair_impact(repaired: DataFrame) -> DataFrame:
    """Compare volume and average speed before and after the repair for each of the 24 hours."""
    totals = repaired.groupBy("hour", "is_repaired").agg(
        count("*").alias("readings"), F.sum("speed").alias("total")
    )
    before_after = totals.selectExpr(
        "stack(2, false, IF(is_repaired, 0, hour), true, hour) AS (is_after, hour)",
        "is_repaired",
        "readings",
        "total",
    )
    all_hours = repaired.sparkSession.range(0, 24, 1, 1).selectExpr("int(id) AS hour")
    return (
        before_after.unionByName(all_hours, allowMissingColumns=True)
        .groupBy("hour")
        .agg(
            expr("sum(IF(NOT is_after, readings, 0)) AS volume_before"),
            expr("sum(IF(is_after, readings, 0)) AS volume_after"),
            expr("sum(IF(is_after AND is_repaired, readings, 0)) AS repaired_count"),
            expr("sum(IF(NOT is_after, total, 0)) AS total_before"),
            expr("sum(IF(is_after, total, 0)) AS total_after"),
        )
        .withColumns(
            {
                f"avg_speed_{phase}": try_divide(f"total_{phase}", f"volume_{phase}")
                for phase in ("before", "after")
            }
        )
        .drop("total_before", "total_after")
        .orderBy("hour")
    )
