"""Check each query's columns against the docs, and its rows against DuckDB reference SQL where available."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest

from roadmetrics.registry import discover_queries
from roadmetrics.session import run_concurrently
from tests.comparing import assert_tables_equal, run_sql, get_reference_sql

QUERIES = discover_queries()
CATALOGUE = Path(__file__).parents[1] / "docs" / "queries.md"

# Samples, sketches, file counts and fitted models have no reference SQL. Their packages' own tests cover them.
QUERIES_WITHOUT_SQL = {
    "sample_raw_extract",
    "approx_monthly_rollup",
    "compact_detail_table",
    "approx_block_speed_percentiles",
    "block_speed_limits",
    "adjusted_block_index",
    "detect_sensor_faults",
    "similar_blocks",
    "cluster_block_profiles",
    "forecast_hourly_speed",
    "predict_jam_onset",
    "impute_missing_speed",
    "classify_missing_level",
}

# Queries whose row order is part of the result.
ORDERED_QUERIES = {
    "mart_hourly_detailed",
    "congestion_dist",
    "index_histogram",
    "speed_histogram",
    "speed_grades",
    "time_slot_dist",
    "hourly_pattern",
    "busiest_hours",
    "slowest_hours",
    "quarter_hour_pattern",
    "hourly_volatility",
    "weekday_pattern",
    "weekend_compare",
    "daily_trend",
    "most_congested_blocks",
    "busiest_blocks",
    "ultra_slow_blocks",
}

# Queries that choose their execution plan based on input size.
SIZE_CHECKED_QUERIES = [
    "summary_report",
    "hourly_pattern",
    "weekly_rank_shifts",
    "travel_time_reliability",
    "congestion_delay",
    "speed_outliers",
    "ingest_resume_ranges",
    "build_marts",
    "upsert_corrections",
    "dashboard_feed",
    "stuck_sensors",
    "refetch_changes",
    "stream_baseline_deviation",
]


@pytest.fixture(scope="class")
def results(
    request: pytest.FixtureRequest, spark
) -> Iterator[dict[tuple[str, str], Future]]:
    """Map each selected test case to a future. Queries run concurrently because small jobs leave cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.cls is request.cls
    ]
    cases = dict.fromkeys(
        (params["name"], params["folder"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


class TestEveryQuery:
    @pytest.mark.parametrize("folder", ["odd_dir", "sample_dir", "empty_dir"])
    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
    )
    def test_matches_reference_sql(self, request, results, name, folder):
        expected = run_sql(get_reference_sql(name), request.getfixturevalue(folder))
        assert_tables_equal(
            results[name, folder].result(), expected, ordered=name in ORDERED_QUERIES
        )

    @pytest.mark.parametrize("folder", ["empty_dir"])
    @pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
    def test_query_without_sql_returns_at_most_a_total_row_for_empty_input(
        self, results, name, folder
    ):
        rows = [
            tuple(row.values()) for row in results[name, folder].result().to_pylist()
        ]
        assert rows == (
            [("all", 0, 0, None, None)] if name == "approx_monthly_rollup" else []
        )

    @pytest.mark.parametrize("folder", ["empty_dir"])
    @pytest.mark.parametrize("name", QUERIES)
    def test_columns_match_documentation(self, results, name, folder):
        (entry,) = (
            line
            for line in CATALOGUE.read_text("utf-8").splitlines()
            if line.startswith(f"| `{name}` |")
        )
        assert entry.endswith(
            f"| {', '.join(results[name, folder].result().column_names)} |"
        )


def test_large_input_plans_match_reference_sql(spark, odd_dir, as_if_huge):
    def check_query(name: str) -> None:
        assert_tables_equal(
            QUERIES[name](spark, odd_dir),
            run_sql(get_reference_sql(name), odd_dir),
            ordered=name in ORDERED_QUERIES,
        )

    run_concurrently(
        spark, [partial(check_query, name) for name in SIZE_CHECKED_QUERIES]
    )
