"""Check physical plans for performance regressions that small inputs would not reveal."""

import re

import pytest

from roadmetrics.registry import discover_queries
from tests.comparing import get_physical_plan

QUERIES = discover_queries()

# Measure columns that each single-scan query should read in addition to block_id and time_stamp.
EXPECTED_MEASURE_COLUMNS = {
    "congestion_dist": "speed exponent go_time",
    "index_histogram": "speed exponent",
    "speed_histogram": "speed",
    "time_slot_dist": "speed exponent",
    "busiest_hours": "speed exponent",
    "quarter_hour_pattern": "speed exponent",
    "hourly_volatility": "",
    "weekday_pattern": "speed exponent go_time",
    "weekend_diff": "speed exponent",
    "daily_trend": "speed exponent",
    "key_findings": "speed exponent",
    "anomaly_rates": "speed exponent",
    "measure_correlations": "speed golen exponent go_time",
    "most_congested_blocks": "speed exponent go_time",
    "ultra_slow_blocks": "speed exponent",
    "daily_worst_blocks": "speed exponent",
    "traffic_cube": "speed exponent",
    "approx_block_speed_percentiles": "speed",
    "travel_time_reliability": "speed",
    "raw_column_profile": "speed golen period exponent go_time",
    "sensor_outages": "",
    "congestion_episodes": "speed exponent",
    "level_transitions": "exponent",
    "block_peak_window": "speed exponent",
    "recurring_bottlenecks": "exponent",
    "daily_network_shift": "exponent",
    "block_speed_shift": "speed",
}


@pytest.mark.parametrize("name", EXPECTED_MEASURE_COLUMNS)
def test_single_pruned_scan_is_aggregated_before_first_shuffle(spark, sample_dir, name):
    plan = get_physical_plan(QUERIES[name](spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == {
        "block_id",
        "time_stamp",
        *EXPECTED_MEASURE_COLUMNS[name].split(),
    }
    assert (
        re.search(r"PushedFilters: .*IsNotNull\(block_id\)", plan)
        or name == "raw_column_profile"
    )
    before_first_shuffle = re.split(r"\(\d+\) Exchange", plan)[0]
    assert re.search(r"\(\d+\) (Object)?HashAggregate", before_first_shuffle)
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)


def test_low_speed_filter_is_pushed_down(spark, sample_dir):
    assert "LessThan(speed,10.0)" in get_physical_plan(
        QUERIES["ultra_slow_blocks"](spark, sample_dir)
    )


def test_top_n_queries_apply_limit_per_partition(spark, sample_dir):
    assert "TakeOrderedAndProject" in get_physical_plan(
        QUERIES["busiest_blocks"](spark, sample_dir)
    )
    assert "row_number(), 10, Partial" in get_physical_plan(
        QUERIES["daily_worst_blocks"](spark, sample_dir)
    )


def test_basic_stats_aggregates_parquet_scan_without_expand(spark, sample_dir):
    plan = get_physical_plan(QUERIES["basic_stats"](spark, sample_dir))
    assert "Scan parquet" in plan and not re.search("Expand|ExistingRDD", plan)


def test_dedupe_shuffles_and_sorts_once_for_typical_keys(spark, sample_dir):
    plan = get_physical_plan(QUERIES["dedupe_readings"](spark, sample_dir))
    assert re.findall(r"\(\d+\) (Scan|Exchange|Sort)\b", plan) == [
        "Scan",
        "Exchange",
        "Sort",
    ]


def test_query_pack_reads_only_from_shared_rollup(spark, sample_dir):
    assert "Scan parquet" not in get_physical_plan(
        QUERIES["run_query_pack"](spark, sample_dir)
    )
