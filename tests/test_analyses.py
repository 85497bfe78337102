"""Edge-case tests for the analyses, checked against hand-computed results."""

import random
from collections import defaultdict

import pytest

from roadmetrics.analyses import (
    blocks,
    distributions,
    overview,
    patterns,
    queries,
    speeds,
)
from roadmetrics.analyses.tallies import build_rollups
from roadmetrics.cleaning import to_detail
from roadmetrics.sources.tables import load_detail
from roadmetrics.warehouse.marts import mart_block_comprehensive
from tests.builders import make_dataframe, make_reading, write_tables
from tests.comparing import assert_tables_equal, rows_of, run_sql, get_reference_sql


@pytest.fixture
def detail(spark):
    return lambda rows: to_detail(make_dataframe(spark, rows))


def test_null_index_counts_as_congested_but_not_as_heavy_congestion(detail):
    detail_df = detail(
        [make_reading(exponent=exponent) for exponent in (None, 9.0, 8.0, 1.0)]
    )
    assert tuple(distributions.congestion_dist(detail_df).first()) == (
        "拥堵",
        2,
        50,
        36,
        9,
        100,
    )
    assert patterns.weekday_pattern(detail_df).first().heavy_congestion_rate == 25


def test_speed_on_bin_edge_falls_in_upper_bin(detail):
    histogram = distributions.speed_histogram(
        detail([make_reading(speed=speed) for speed in (9.99, 10.0, 79.99, 80.0)])
    )
    assert [row.speed_range for row in histogram.collect()] == [
        "0-10 km/h",
        "10-20 km/h",
        "70-80 km/h",
        ">80 km/h",
    ]


def test_speed_bands_require_one_more_label_than_edges(detail):
    with pytest.raises(ValueError, match="3 bands"):
        distributions.speed_band_distribution(detail([]), [10, 20], ["slow", "fast"])


def test_means_round_half_up_and_percentiles_are_discrete(detail):
    stats = overview.basic_stats(
        detail([make_reading(speed=10.0), make_reading(speed=20.25)])
    ).first()
    assert (stats.avg_speed, stats.speed_stddev, stats.p50_speed, stats.p75_speed) == (
        15.13,
        7.25,
        10,
        20.25,
    )


@pytest.mark.parametrize("is_huge", [False, True])
def test_high_cardinality_speeds_keep_rollup_small_and_percentiles_exact(
    spark, request, tmp_path, is_huge
):
    if is_huge:
        request.getfixturevalue("as_if_huge")
    rng = random.Random(1)
    rows = [
        make_reading(f"2024-03-04 0{hour}:00", speed=rng.uniform(39, 41))
        for hour in range(3)
        for _ in range(1000)
    ]
    rows += [make_reading(speed=rng.uniform(2000, 9000)) for _ in range(100)]
    data_dir = write_tables(tmp_path, readings=rows)
    assert build_rollups(load_detail(spark, data_dir)).by_speed.count() < 100
    for query in (queries.basic_stats, queries.hourly_pattern):
        assert_tables_equal(
            query(spark, data_dir), run_sql(get_reference_sql(query.__name__), data_dir)
        )


def test_top_blocks_sort_by_rounded_mean_and_mart_by_exact_mean(detail):
    index_by_block = {"a": 5.001, "b": 5.004, "10": 7.0, "9": 7.0, "0": None}
    detail_df = detail(
        [
            make_reading(block_id=block_id, exponent=index)
            for block_id, index in index_by_block.items()
        ]
        * 2
        + [make_reading()]
    )
    top_blocks = blocks.most_congested_blocks(detail_df, more_readings_than=1)
    assert [row.block_id for row in top_blocks.collect()] == ["10", "9", "a", "b", "0"]
    mart = mart_block_comprehensive(detail_df).orderBy("rank_by_congestion")
    assert [row.block_id for row in mart.collect()] == ["10", "9", "b", "a", "1", "0"]


def test_no_weekend_data_gives_empty_diff_and_zero_weekend_speed(detail):
    workdays = detail([make_reading("2024-03-04 12:00")])
    assert patterns.weekend_diff(workdays).isEmpty()
    findings = overview.key_findings(workdays).first()
    assert (findings.weekend_avg_speed, findings.workday_avg_speed) == (0, 36)


def test_correlation_is_null_for_constant_measure(detail):
    detail_df = detail(
        [
            make_reading(speed=10.0 * step, exponent=10.0 - step, go_time=0.1)
            for step in range(1, 8)
        ]
    )
    assert tuple(overview.measure_correlations(detail_df.repartition(3)).first()) == (
        -1,
        None,
        None,
        None,
    )


def test_ranks_are_compared_only_across_consecutive_weeks(spark):
    raw_df = make_dataframe(
        spark, [make_reading(day) for day in ("2024-03-03", "2024-03-04", "2024-03-18")]
    )
    shifts = blocks.weekly_rank_shifts(raw_df).select("week_start", "previous_rank")
    assert rows_of(shifts) == [
        ("2024-02-26", None),
        ("2024-03-04", 1),
        ("2024-03-18", None),
    ]


def test_outliers_are_more_than_five_mads_from_group_median(spark):
    baseline_speeds = [39.0, 40.0, 41.0] * 10
    rows = [
        make_reading(speed=speed)
        for speed in [*baseline_speeds, 45.0, 45.25, 5.0, 5.0, 0.0]
    ]
    rows += [
        make_reading(block_id="few", speed=speed)
        for speed in [*baseline_speeds[:28], 5.0]
    ]
    outliers = speeds.speed_outliers(make_dataframe(spark, rows)).drop("event_time")
    assert rows_of(outliers) == [("1", 5, 40, 1), ("1", 5, 40, 1), ("1", 45.25, 40, 1)]


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_approximate_percentiles_are_within_their_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    speeds_by_group = defaultdict(list)
    for *group_key, speed in (
        load_detail(spark, data_dir)
        .select("block_id", "weekday", "hour", "speed")
        .collect()
    ):
        speeds_by_group[tuple(group_key)].append(speed)
    percentile_rows = queries.approx_block_speed_percentiles(spark, data_dir).collect()
    assert len(percentile_rows) == len(speeds_by_group)
    for row in percentile_rows:
        group_speeds = speeds_by_group[row[:3]]
        assert row.record_count == len(group_speeds)
        assert row.p15_speed <= row.p50_speed <= row.p85_speed
        for quantile, value in zip((0.15, 0.5, 0.85), row[4:]):
            min_rank = sum(speed < value for speed in group_speeds) + 1
            max_rank = sum(speed <= value for speed in group_speeds)
            assert min_rank <= max_rank
            assert (
                min_rank - len(group_speeds) / 100 - 1
                <= quantile * len(group_speeds)
                <= max_rank + len(group_speeds) / 100 + 1
            )
