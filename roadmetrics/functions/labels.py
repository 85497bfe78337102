"""Category labels stored in the warehouse, their thresholds and the expressions that assign them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array_position, element_at, expr, lit

# Congestion levels from free-flowing to jammed, and the inclusive upper index bound of each but the last.
LEVELS = ("畅通", "基本畅通", "缓行", "较拥堵", "拥堵")
LEVEL_RANGES = ("畅通(0-2)", "基本畅通(2-4)", "缓行(4-6)", "较拥堵(6-8)", "拥堵(8-10)")
LEVEL_LIMITS = (2, 4, 6, 8)

# Speed grades from slowest to fastest, and the inclusive lower bound in km/h of each but the first.
SPEED_GRADES = ("严重拥堵", "中度拥堵", "轻度拥堵", "畅通", "非常畅通")
SPEED_GRADE_EDGES = (20, 35, 50, 70)

# Weekday labels starting from Sunday, and the two day types.
WEEKDAYS = ("周日", "周一", "周二", "周三", "周四", "周五", "周六")
WEEKEND, WORKDAY = "周末", "工作日"

# Time-of-day labels in report order, and the inclusive hour range of each peak.
MORNING_PEAK, EVENING_PEAK, OFF_PEAK = TIME_SLOTS = ("早高峰", "晚高峰", "平峰")
MORNING_HOURS = (7, 9)
EVENING_HOURS = (17, 19)

# Exclusive thresholds for a congested, heavy or extreme index, and for abnormally low or high speeds.
CONGESTED_INDEX = 6
HEAVY_INDEX = 8
EXTREME_INDEX = 9
ULTRA_SLOW_SPEED, ULTRA_FAST_SPEED = 10, 90

IN_MORNING_PEAK = "hour BETWEEN {} AND {}".format(*MORNING_HOURS)
IN_EVENING_PEAK = "hour BETWEEN {} AND {}".format(*EVENING_HOURS)


def congestion_level(index_expr: str) -> Column:
    """Map a congestion index to its level label. A null index is classified as jammed."""
    cases = " ".join(
        f"WHEN {index_expr} <= {limit} THEN '{level}'"
        for limit, level in zip(LEVEL_LIMITS, LEVELS)
    )
    return expr(f"CASE {cases} ELSE '{LEVELS[-1]}' END")


def time_slot() -> Column:
    """Map the ``hour`` column to the morning peak, evening peak or off-peak label."""
    return expr(
        f"CASE WHEN {IN_MORNING_PEAK} THEN '{MORNING_PEAK}' "
        f"WHEN {IN_EVENING_PEAK} THEN '{EVENING_PEAK}' ELSE '{OFF_PEAK}' END"
    )


def day_type() -> Column:
    """Map the ``is_weekend`` column to the weekend or workday label."""
    return expr(f"IF(is_weekend, '{WEEKEND}', '{WORKDAY}')")


def band_number(value: str, edges: Sequence[float]) -> Column:
    """Return a value's 1-based bucket number for ascending ``edges``. An edge belongs to the upper bucket."""
    cases = " ".join(
        f"WHEN {value} < {edge} THEN {bucket_no}"
        for bucket_no, edge in enumerate(edges, 1)
    )
    return expr(f"CASE {cases} ELSE {len(edges) + 1} END")


def label_at(position: str, labels: Sequence[str]) -> Column:
    """Return the label at a 1-based position."""
    return element_at(lit(list(labels)), expr(position))


def position_of(label: str, labels: Sequence[str]) -> Column:
    """Return the 1-based position of a label."""
    return array_position(lit(list(labels)), expr(label)).cast("int")
