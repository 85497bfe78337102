"""Tests for registered queries on small synthetic inputs, using hand-calculated results instead of a reference implementation."""

import math
from datetime import datetime

import pytest

from roadmetrics.registry import discover_queries
from tests.builders import (
    DAY,
    HOUR,
    MINUTE,
    make_message,
    make_reading,
    to_epoch_millis,
    write_tables,
)
from tests.comparing import rows_of

QUERIES = discover_queries()
MONDAY = "2024-03-04"
MORNING = "早高峰"
EVENING = "晚高峰"
OFF_PEAK = "平峰"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(
        name: str, readings: list[dict] = (), feed: list[dict] = ()
    ) -> list[tuple]:
        result = rows_of(
            QUERIES[name](
                spark,
                write_tables(tmp_path / name, readings=readings, reading_feed=feed),
            )
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result
        ]

    return run_query


def at(time: str, **overrides) -> dict:
    return make_reading(f"{MONDAY} {time}", **overrides)


def test_cube_has_all_grouping_sets_and_null_index_is_not_heavy_congestion(run):
    cube = run(
        "traffic_cube",
        [
            at("08:00", exponent=9.0),
            make_reading("2024-03-09 12:00", speed=None, exponent=None),
        ],
    )
    assert len(cube) == 4 + 12 * 2
    assert cube[0] == (None, None, None, None, 2, 33, 9, 50)
    assert ("1", "2024-03", "周末", OFF_PEAK, 1, 30, None, 0) in cube


def test_reliability_uses_discrete_speed_percentiles(run):
    rows = [at("08:00", speed=speed) for speed in (10.0, 20.0, 25.0, 30.0, 0.0, None)]
    rows += [at("12:00", speed=speed) for speed in (40.0, 50.0, 80.0)]
    expected = [
        ("1", OFF_PEAK, 3, 50, 50, 40, 1, 1.25),
        ("1", MORNING, 4, 50, 20, 10, 2.5, 5),
    ]
    assert run("travel_time_reliability", rows) == expected


def test_delay_uses_free_flow_speed_across_all_months(run):
    rows = [
        at("08:00", speed=20.0, go_time=3600.0),
        at("09:00", speed=40.0, go_time=10800.0),
        at("10:00", golen=0.0),
    ]
    rows.append(make_reading("2024-04-01", speed=80.0, go_time=1800.0))
    assert run("congestion_delay", rows) == [
        ("1", "2024-03", 2, 4, 35, 2.25),
        ("1", "2024-04", 1, 0.5, 80, 0),
    ]


def test_worst_blocks_require_six_non_null_index_values(run):
    rows = [at("08:00", block_id="a")] * 6 + [
        at("09:59", block_id="a", speed=43.0, exponent=None)
    ]
    rows += [at("08:00", block_id="b", exponent=9.0)] * 5 + [
        at("10:00", block_id="b", exponent=9.0)
    ]
    assert run("daily_worst_blocks", rows) == [(MONDAY, MORNING, 1, "a", 7, 3, 37)]


def test_transitions_span_midnight_but_not_null_index_slots(run):
    start_millis = to_epoch_millis(f"{MONDAY} 23:50")
    indexes = [2.0, 2.0, 2.5, None, 9.0]
    rows = [
        make_reading(start_millis + slot * 5 * MINUTE, exponent=index)
        for slot, index in enumerate(indexes)
    ]
    assert run("level_transitions", rows) == [
        (OFF_PEAK, "畅通", "基本畅通", 1, 0.5),
        (OFF_PEAK, "畅通", "畅通", 1, 0.5),
    ]


def test_column_profile_counts_non_finite_values_as_null(run):
    edge_case_values = {
        "block_id": " ",
        "speed": 0.0,
        "golen": -1.0,
        "period": 289,
        "exponent": math.inf,
        "go_time": 0.0,
    }
    assert run(
        "raw_column_profile",
        [
            make_reading(5, period=288, exponent=10.0),
            make_reading(0, **edge_case_values),
        ],
    ) == [
        ("block_id", 2, 0, 2, 1, None, None),
        ("exponent", 2, 1, 1, 0, 10, 10),
        ("go_time", 2, 0, 2, 0, 0, 100),
        ("golen", 2, 0, 2, 1, -1, 1000),
        ("period", 2, 0, 2, 1, 288, 289),
        ("speed", 2, 0, 2, 1, 0, 36),
        ("time_stamp", 2, 0, 2, 1, 0, 5),
    ]


def test_cleaning_bias_reports_effect_of_both_defaults(run):
    values = [(60.0, 11.0), (None, None), (-1.0, None), (40.0, 8.0)]
    rows = [make_reading(speed=speed, exponent=exponent) for speed, exponent in values]
    assert run("cleaning_bias", rows) == [("1", 4, 2, 1, 2, 40, 50, 75, 50)]


def test_volatility_excludes_days_without_readings_and_requires_two_days(run):
    rows = [at("08:00"), *[make_reading("2024-03-07 08:30")] * 4, at("09:00")]
    assert run("hourly_volatility", rows) == [(8, 0.8485, 3, 2), (9, None, 1, None)]


def test_peak_periods_include_end_hour_and_weekends(run):
    rows = [
        at("06:59"),
        at("07:00"),
        at("07:30"),
        at("09:59", speed=0.0),
        make_reading("2024-03-09 19:59", exponent=None),
    ]
    expected_periods = [
        (OFF_PEAK, 1, 1, 36, 3),
        (MORNING, 2, 1.5, 34, 3),
        (EVENING, 1, 1, 36, None),
    ]
    assert run("peak_period_table", rows) == expected_periods
    expected_slots = [
        (OFF_PEAK, 1, 20, 36, 3),
        (MORNING, 3, 60, 34, 3),
        (EVENING, 1, 20, 36, None),
    ]
    assert run("time_slot_dist", rows) == expected_slots


def test_quarter_hour_pattern_covers_full_day_with_unpadded_hours(run):
    rows = [at("07:14:59"), make_reading("2024-03-05 07:00", speed=36.25), at("23:45")]
    assert run("quarter_hour_pattern", rows) == [
        (7, 0, "7:00", 2, 36.13, 3),
        (23, 3, "23:45", 1, 36, 3),
    ]


def test_ultra_slow_bounds_are_exclusive_and_ties_sort_lexicographically(run):
    rows = [make_reading(block_id=str(block), speed=9.0) for block in range(5, 11)]
    rows += [make_reading(block_id="9", speed=speed) for speed in (0.0, -5.0, 10.0)]
    assert run("ultra_slow_blocks", rows) == [
        (block_id, 1, 9, 3) for block_id in ("10", "5", "6", "7", "8")
    ]


def test_regression_returns_nulls_when_either_variable_is_constant(run):
    points_by_block = {
        "line": [(10, 12), (20, 6), (30, 5), (0, 0)],
        "one index": [(10, 3), (20, 3)],
    }
    points_by_block["one speed"] = [(9, 1), (9, 2)]
    rows = [
        make_reading(block_id=block_id, speed=x, exponent=y)
        for block_id, points in points_by_block.items()
        for x, y in points
    ]
    assert run("index_speed_fit", rows) == [
        ("line", 3, -0.25, 12, round(25 / 28, 9)),
        ("one index", 2, 0, 3, None),
        ("one speed", 2, None, None, None),
    ]


def test_query_pack_returns_expected_results_for_all_twelve_queries(run):
    rows = [
        at("08:00", speed=20.0, exponent=7.0),
        at("12:00", speed=50.0, exponent=1.0),
    ]
    rows.append(
        make_reading("2024-03-09 12:00", block_id="2", speed=None, exponent=None)
    )
    expected_by_query = {
        1: {"avg_speed": 33.33, "total_records": 3},
        2: {"畅通": 1, "较拥堵": 1, "拥堵": 1},
        3: {"8": 1, "12": 2},
        4: {"8": 20, "12": 40},
        5: {"8": 1, "12": 2},
        6: {"周一": 2, "周六": 1},
        7: {"1": 4, "2": None},
        8: {"1": 2, "2": 1},
        9: {"工作日": 35, "周末": 30},
        10: {MORNING: 1, OFF_PEAK: 2},
        11: {"20-35": 2, ">50": 1},
        12: {"corr": -1},
    }
    assert run("run_query_pack", rows) == sorted(
        (query_no, *pair)
        for query_no, results in expected_by_query.items()
        for pair in results.items()
    )


def test_late_row_is_counted_in_four_sliding_hour_windows(run):
    feed = [
        make_message(1, f"{MONDAY} 00:14", 3 * DAY, speed=9.0),
        make_message(2, f"{MONDAY} 00:15", speed=91.0, exponent=9.5),
    ]
    assert run("stream_network_hour", feed=feed) == [
        (datetime(2024, 3, 3, 23, 15), 1, 1, 9, 1, 0, 0),
        (datetime(2024, 3, 3, 23, 30), 2, 1, 50, 1, 1, 1),
        (datetime(2024, 3, 3, 23, 45), 2, 1, 50, 1, 1, 1),
        (datetime(2024, 3, 4, 0, 0), 2, 1, 50, 1, 1, 1),
        (datetime(2024, 3, 4, 0, 15), 1, 1, 91, 0, 1, 1),
    ]


def test_feed_health_assigns_each_message_to_one_category(run):
    arrival_millis = to_epoch_millis(f"{MONDAY} 12:30")
    feed = [
        make_message(delivery_id, arrival_millis - delay, delay)
        for delivery_id, delay in enumerate([-1, 0, 2 * HOUR, 2 * HOUR + 1])
    ]
    feed += [feed[1], make_message(9, arrival_millis + 1, -1, block_id=None)]
    assert run("stream_feed_health", feed=feed) == [
        (datetime(2024, 3, 4, 4), 6, 5, 1, 1, 2, 1, 3600)
    ]


def test_deviation_requires_ten_baseline_readings_and_speed_strictly_below_threshold(
    run,
):
    history = (
        [at("08:00", speed=50.0)] * 10
        + [at("09:00", speed=50.0)] * 9
        + [at("09:00", speed=0.0)]
    )
    speeds = [("08:05", 34.75), ("08:05", 35.0), ("08:05", 0.0), ("09:05", 5.0)]
    feed = [
        make_message(delivery_id, f"2024-03-05 {time}", speed=speed)
        for delivery_id, (time, speed) in enumerate(speeds)
    ]
    assert run("stream_baseline_deviation", history, feed * 2) == [
        (0, "1", datetime(2024, 3, 5, 8, 5), 34.75, 50)
    ]


def test_equal_means_tie_regardless_of_reading_count(run):
    counts = [7, 13, 29, 6, 41, 17, 53, 11, 9, 23]
    start_millis = to_epoch_millis(MONDAY)
    quarter_hour_readings = [
        make_reading(start_millis + n * 15 * MINUTE, exponent=2.65)
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    assert run("block_peak_window", quarter_hour_readings)[0][2] == datetime(2024, 3, 4)
    block_readings = [
        make_reading(block_id=str(n), exponent=2.65)
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    for name, rank_column_index in [
        ("mart_block_comprehensive", 4),
        ("weekly_rank_shifts", 3),
    ]:
        assert [row[rank_column_index] for row in run(name, block_readings)] == list(
            range(1, 11)
        )
    assert [row[3] for row in run("daily_worst_blocks", block_readings)] == list(
        "0123456789"
    )
    daily_readings = [
        make_reading(start_millis + n * DAY, exponent=2.65)
        for n, count in enumerate(counts)
        for _ in range(count)
    ]
    assert run("key_findings", daily_readings)[0][2:4] == ("周日", "周日")


def test_stddev_and_correlation_are_numerically_stable_for_large_speeds(run):
    rows = [
        at(f"0{step}:00", speed=1e9 + step, exponent=float(step)) for step in range(3)
    ]
    assert run("basic_stats", rows)[0][6] == 1
    assert run("run_query_pack", rows)[-1] == (12, "corr", 1)
