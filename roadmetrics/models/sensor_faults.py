"""Distinguish sensor faults from real traffic incidents for each block-day.

In a real incident, speed, index and travel time deviate from the block's baseline together. A
fault makes a reading's fields inconsistent or stuck. There are no labels, so each indicator's
normal range is estimated from all block-days using statistics that are robust to outliers.

Sensor drift can contaminate most of a block's history, so its index-adjusted speed is compared
with a baseline from its earliest days with enough readings, rather than from all of its days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from roadmetrics.cleaning import MAX_INDEX, MIN_INDEX, enrich
from roadmetrics.functions import clock
from roadmetrics.models.speed_curve import SpeedCurves
from roadmetrics.operators.joins import look_up
from roadmetrics.storage import checkpoint
from roadmetrics.timeseries.habits import with_baseline_excess

# Minimum standard deviation per fault indicator, so that tiny deviations on a clean network do not
# cause false positives. The first three indicators are log ratios; the rest are daily fractions.
FAULT_INDICATORS = {
    "drifting_speed": 0.012,
    "speed_against_index": 0.02,
    "speed_against_travel": 0.01,
    "frozen_speed": 0.02,
    "missing_speed": 0.03,
    "wrong_clock": 0.03,
}

# Indicators relative to a block's baseline: the median of its earliest days with at least ANCHOR_READINGS readings.
BASELINE_INDICATORS = ("drifting_speed", "speed_against_index")
ANCHOR_DAYS, ANCHOR_READINGS = 7, 12

# An offset counts as drift once it has persisted for this many days with readings.
DRIFT_DAYS = 3

# The daily network-wide offset is the mean of clipped offsets, smoothed with a pseudo-count of zero-offset blocks.
SOUND_BLOCKS, CLIPPED_OFFSET = 20, 0.1

# Incident indicator: the day's largest hourly excess over the block's usual index, in index points.
INCIDENT_SIGN = "worst_excess"
LEAST_INCIDENT_SPREAD = 0.25

# An hour is flagged as frozen if it has at least this many speed readings and all are identical.
FROZEN_READINGS = 4

# Pseudo-count that shrinks daily means toward zero, so that a few readings cannot flag a whole day.
PRIOR_READINGS = 24

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def detect_sensor_faults(
    raw: DataFrame, fault_threshold: float = 5.0, incident_threshold: float = 3.0
) -> DataFrame:
    """Classify each block-day as 'faulty', 'incident' or 'normal'.

    Scores are robust z-scores relative to the typical block-day. ``symptom`` names the
    highest-scoring indicator on a faulty day.
    """
    readings = enrich(raw)
    block_days = checkpoint(
        _with_baseline_indicators(
            compute_daily_fault_indicators(SpeedCurves.fit(readings).attach(readings))
        )
    )
    min_stddevs = {**FAULT_INDICATORS, INCIDENT_SIGN: LEAST_INCIDENT_SPREAD}
    # Drift would inflate the spread of baseline indicators, so use day-to-day differences, which it barely affects.
    reference_exprs = {
        name: F.expr("daily_step / sqrt(2)" if name in BASELINE_INDICATORS else name)
        for name in min_stddevs
    }
    quartiles = block_days.agg(
        *(
            percentile_approx(reference_exprs[name], [0.25, 0.5, 0.75]).alias(name)
            for name in reference_exprs
        )
    ).first()

    def robust_z_score(indicator: str) -> Column:
        q1, median, q3 = quartiles[indicator] or (0.0, 0.0, 0.0)
        deviation = col(indicator) - (0 if indicator in BASELINE_INDICATORS else median)
        return deviation / max((q3 - q1) / NORMAL_IQR, min_stddevs[indicator])

    fault_scores = [
        struct(F.abs(robust_z_score(name)).alias("score"), lit(name).alias("sign"))
        for name in FAULT_INDICATORS
    ]
    is_faulty = col("strongest.score") > fault_threshold
    is_incident = col("incident_score") > incident_threshold
    return block_days.withColumns(
        {
            "strongest": greatest(*fault_scores),
            "incident_score": robust_z_score(INCIDENT_SIGN),
        }
    ).select(
        "block_id",
        clock.format_day("day_no").alias("dt"),
        "record_count",
        col("strongest.score").alias("fault_score"),
        "incident_score",
        when(is_faulty, "faulty")
        .when(is_incident, "incident")
        .otherwise("normal")
        .alias("verdict"),
        when(is_faulty, col("strongest.sign")).alias("symptom"),
    )


def compute_daily_fault_indicators(readings: DataFrame) -> DataFrame:
    """Compute index-adjusted log speed (``level``) and indicators per block-day from readings with curves attached."""
    # The index saturates at both ends of its scale, where it no longer tracks speed.
    level_sql = f"IF(exponent > {MIN_INDEX} AND exponent < {MAX_INDEX}, log_speed - slope * exponent, NULL)"
    reading_indicators = {
        "speed_against_travel": "tanh(ln(measured_speed) + ln(go_time) - ln(golen) - ln(3.6))",
        "missing_speed": "int(log_speed IS NULL)",
        "wrong_clock": f"int(abs(pmod(slot_no, {clock.SLOTS_PER_DAY}) + 1 - period) > 1)",
    }
    is_frozen = f"count(measured_speed) >= {FROZEN_READINGS} AND min(measured_speed) = max(measured_speed)"
    hourly = readings.groupBy("block_id", "hour_no").agg(
        count("*").alias("record_count"),
        avg("exponent").alias("exponent"),
        F.expr(f"sum({level_sql})").alias("level_sum"),
        F.expr(f"count({level_sql})").alias("levels"),
        F.expr(f"IF({is_frozen}, count(*), 0)").alias("frozen_speed"),
        *(
            F.expr(f"sum({expr})").alias(name)
            for name, expr in reading_indicators.items()
        ),
    )
    summed_cols = ["frozen_speed", *reading_indicators]
    smoothed_count = f"(sum(record_count) + {PRIOR_READINGS})"
    return (
        with_baseline_excess(hourly)
        .groupBy("block_id", "day_no")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.expr("coalesce(max(excess), 0)").alias(INCIDENT_SIGN),
            F.sum("levels").alias("levels"),
            F.expr("try_divide(sum(level_sum), sum(levels))").alias("level"),
            *(
                F.expr(f"coalesce(sum({name}), 0) / {smoothed_count} AS {name}")
                for name in summed_cols
            ),
        )
    )


def _with_baseline_indicators(block_days: DataFrame) -> DataFrame:
    """Add each day's offset from the block baseline, net of the network-wide offset, and its persistent drift."""
    block_window = Window.partitionBy("block_id")
    baseline_rank = row_number().over(
        block_window.orderBy(desc(least("levels", lit(ANCHOR_READINGS))), "day_no")
    )
    offsets = checkpoint(
        block_days.withColumn(
            "early_level", when(baseline_rank <= ANCHOR_DAYS, col("level"))
        ).withColumn(
            "offset", col("level") - F.median("early_level").over(block_window)
        )
    )
    clipped = (
        f"IF(abs(offset) > {CLIPPED_OFFSET}, sign(offset) * {CLIPPED_OFFSET}, offset)"
    )
    network_offsets = offsets.groupBy("day_no").agg(
        F.expr(f"sum({clipped}) / (count(offset) + {SOUND_BLOCKS}) AS common")
    )
    block_offset = F.expr(
        f"coalesce((offset - common) * levels / (levels + {PRIOR_READINGS}), 0)"
    )
    day_window = Window.partitionBy("block_id", isnull("level")).orderBy("day_no")
    recent_offsets = [
        F.lag("speed_against_index", lag, 0.0).over(day_window)
        for lag in range(DRIFT_DAYS)
    ]
    drift = greatest(least(*recent_offsets), lit(0.0)) + least(
        greatest(*recent_offsets), lit(0.0)
    )
    return (
        look_up(offsets, network_offsets, ["day_no"])
        .withColumn("speed_against_index", block_offset)
        .withColumns(
            {
                "drifting_speed": drift,
                "daily_step": recent_offsets[0] - recent_offsets[1],
            }
        )
    )
