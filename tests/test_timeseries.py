"""Tests for time series analyses against hand-calculated results."""

from datetime import datetime

import pytest

from roadmetrics.timeseries import habits, jams
from tests.builders import (
    DAY,
    HOUR,
    SLOT,
    make_dataframe,
    make_reading,
    to_epoch_millis,
)
from tests.comparing import rows_of

MIDNIGHT = to_epoch_millis("2024-03-05")


def make_slot_readings(
    start_millis: int, column: str, values: list, **overrides
) -> list[dict]:
    return [
        make_reading(start_millis + slot * SLOT, **{column: value}, **overrides)
        for slot, value in enumerate(values)
    ]


def test_congestion_episode_spans_midnight_but_ends_at_null_index(spark):
    rows = make_slot_readings(
        MIDNIGHT - 2 * SLOT, "exponent", [6.0, 7.0, 9.0, 6.25, None, 8.0, 8.0]
    )
    episodes_df = jams.congestion_episodes(make_dataframe(spark, rows))
    assert rows_of(episodes_df) == [
        ("1", datetime(2024, 3, 4, 23, 55), datetime(2024, 3, 5, 0, 10), 15, 9, 36)
    ]


def test_peak_window_stays_within_one_day_and_breaks_ties_by_earliest_start(spark):
    rows = make_slot_readings(MIDNIGHT - 6 * SLOT, "exponent", [10.0] * 6 + [5.0] * 24)
    peaks_df = jams.block_peak_window(make_dataframe(spark, rows))
    assert rows_of(peaks_df) == [("1", "2024-03-05", datetime(2024, 3, 5), 12, 5, 36)]


def test_recurring_bottlenecks_exclude_one_off_jams(spark):
    rows = []
    for day in range(5):
        start_millis = to_epoch_millis("2024-03-04 08:00") + day * DAY
        rows += make_slot_readings(
            start_millis,
            "exponent",
            [2.0] * 3 + [8.0 if day else 3.0] * 6 + [2.0] * 3,
            block_id="daily",
        )
        rows += make_slot_readings(
            start_millis, "exponent", [2.0 if day else 10.0] * 12, block_id="once"
        )
    assert rows_of(habits.recurring_bottlenecks(make_dataframe(spark, rows))) == [
        ("daily", "工作日", "08:15", 30, 80, 7)
    ]


def test_distinguishes_network_wide_and_local_shifts_of_equal_magnitude(spark):
    excess_by_day = {"2024-03-04": [1, 1, 1, 1], "2024-03-05": [4, 0, 0, 0]}
    days = [f"2024-03-{day:02}" for day in (4, 5, 6, 7, 8, 11, 12, 13, 14, 15)]
    rows = [
        make_reading(
            day,
            block_id=str(block),
            exponent=2.0 + excess_by_day.get(day, [0] * 4)[block],
        )
        for day in days
        for block in range(4)
    ]
    network_shift, local_shift = (
        habits.daily_network_shift(make_dataframe(spark, rows)).orderBy("dt").head(2)
    )
    assert network_shift.avg_excess == pytest.approx(0.8) == local_shift.avg_excess
    assert (network_shift.worse_pct, local_shift.worse_pct) == (100, 25)
