"""Sensor health checks per block: coverage, outages and stuck values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, lead

from roadmetrics.cleaning import enrich, readings_with_measured_speed
from roadmetrics.functions import clock
from roadmetrics.operators.joins import look_up
from roadmetrics.operators.runs import find_slot_runs
from roadmetrics.storage import checkpoint

WORD_BITS = 64


def compute_block_day_coverage(raw: DataFrame) -> DataFrame:
    """Count readings and filled five-minute slots per block and day, with zeros where a block has no readings."""
    # A day's slots fit in a bitmap of five 64-bit words, which allows partial aggregation before the shuffle.
    words = range(-(-clock.SLOTS_PER_DAY // WORD_BITS))
    slots_filled_sql = " + ".join(
        f"bit_count(bit_or(IF(slot DIV {WORD_BITS} = {word}, shiftleft(1L, slot % {WORD_BITS}), 0)))"
        for word in words
    )
    observed = checkpoint(
        enrich(raw)
        .withColumn("slot", expr(f"int(pmod(slot_no, {clock.SLOTS_PER_DAY}))"))
        .groupBy("block_id", "day_no")
        .agg(
            count("*").alias("record_count"),
            expr(slots_filled_sql).alias("slots_filled"),
        )
    )
    # The collected set is bounded by the date range, and every exploded (block, day) pair is needed in the output.
    days = observed.agg(collect_set("day_no")).scalar()
    expected = (
        observed.select("block_id")
        .distinct()
        .select("block_id", explode(days).alias("day_no"))
    )
    return (
        observed.unionByName(expected, allowMissingColumns=True)
        .groupBy("block_id", "day_no")
        .agg(
            clock.format_day("day_no").alias("dt"),
            expr("coalesce(max(record_count), 0)").alias("record_count"),
            expr("coalesce(max(slots_filled), 0)").alias("slots_filled"),
        )
        .withColumn("coverage_pct", expr(f"slots_filled / {clock.SLOTS_PER_DAY} * 100"))
        .drop("day_no")
    )


def sensor_outages(raw: DataFrame, threshold_seconds: int = 1800) -> DataFrame:
    """Find gaps longer than ``threshold_seconds`` between consecutive readings of a block.

    An outage cannot fit inside a time bucket of that length, so only each bucket's first and last
    timestamps matter. This pre-aggregation keeps high-volume blocks from skewing the window sort.
    """
    buckets = (
        enrich(raw)
        .groupBy("block_id", clock.interval_number("local_second", threshold_seconds))
        .agg(
            F.min("local_second").alias("first_second"),
            F.max("local_second").alias("last_second"),
        )
    )
    return (
        buckets.withColumn(
            "next_second",
            lead("first_second").over(
                Window.partitionBy("block_id").orderBy("first_second")
            ),
        )
        .select(
            "block_id",
            clock.start_time("last_second").alias("last_seen"),
            clock.start_time("next_second").alias("next_seen"),
            expr("next_second - last_second").alias("gap_seconds"),
        )
        .filter(col("gap_seconds") > threshold_seconds)
    )


def stuck_sensors(raw: DataFrame, min_slots: int = 12) -> DataFrame:
    """Find runs of consecutive five-minute slots in which a block measured a constant speed.

    Time is bucketed into spans of half the minimum run length, so every run covers a full span. A first
    pass finds the few constant-speed spans, and only those and their neighbours are checked per slot.
    """
    slots_per_span = (min_slots + 1) // 2
    span_keys = ["block_id", "span_no"]
    measured = readings_with_measured_speed(raw).withColumn(
        "span_no", clock.interval_number("slot_no", slots_per_span)
    )
    candidates = (
        _find_constant_speed_groups(measured, span_keys)
        .filter(col("readings") >= slots_per_span)
        .selectExpr(
            "block_id", "explode(sequence(span_no - 1, span_no + 1)) AS span_no"
        )
    )
    slots = _find_constant_speed_groups(
        look_up(measured, candidates, span_keys, "left_semi"), ["block_id", "slot_no"]
    )
    runs = find_slot_runs(
        slots, ["block_id", "speed"], min_slots, F.sum("readings").alias("record_count")
    )
    return runs.select("block_id", "start_time", "end_time", "speed", "record_count")


def _find_constant_speed_groups(
    measured: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Return the groups with a constant speed, including that ``speed`` and the count of ``readings``."""
    return (
        measured.groupBy(group_keys)
        .agg(
            F.min("speed").alias("speed"),
            F.max("speed").alias("top_speed"),
            count("*").alias("readings"),
        )
        .filter("speed = top_speed")
    )
