"""Gaps-and-islands operators: find runs of consecutive five-minute slots and merge nearby time spans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from roadmetrics.functions import clock


def find_slot_runs(
    slots: DataFrame, by: Sequence[str], min_slots: int, *agg_exprs: Column
) -> DataFrame:
    """Return one row per maximal run of at least ``min_slots`` consecutive slots, with its time range and ``agg_exprs``.

    ``slots`` has one row per group and ``slot_no``, so a group has at most 288 rows per day,
    regardless of the number of underlying readings.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy("slot_no"))
    return (
        slots.withColumn("run", col("slot_no") - row_number)
        .groupBy(*by, "run")
        .agg(
            count("*").alias("slots"),
            clock.start_time("min(slot_no)", clock.SLOT_SECONDS).alias("start_time"),
            clock.start_time("max(slot_no) + 1", clock.SLOT_SECONDS).alias("end_time"),
            *agg_exprs,
        )
        .filter(col("slots") >= min_slots)
        .drop("run")
    )


def merge_spans(
    spans: DataFrame, by: Sequence[str], max_gap: int, *agg_exprs: Column
) -> DataFrame:
    """Merge each group's spans (``first_second`` to ``last_second``) that are at most ``max_gap`` seconds apart.

    Spans may overlap. The output also consists of spans, so long histories can be merged within
    each day first and then across day boundaries.
    """
    window = Window.partitionBy(*by).orderBy("first_second")
    gap = col("first_second") - F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", when(gap <= max_gap, 0).otherwise(1))
        .withColumn("stretch", F.sum("opens").over(window))
        .groupBy(*by, "stretch")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            *agg_exprs,
        )
        .drop("stretch")
    )
