"""Test the output files of multi-step jobs and resuming the end-to-end pipeline."""

import json
from functools import partial
from unittest.mock import DEFAULT, patch

import pytest

from roadmetrics.cleaning import to_detail
from roadmetrics.plans import dashboard, end_to_end, publish, report
from roadmetrics.session import run_concurrently
from roadmetrics.sources.tables import load_readings
from roadmetrics.warehouse.detail import register_detail_table, build_detail
from tests.builders import (
    Stopped,
    make_dataframe,
    item,
    make_reading,
    response,
    write_tables,
)
from tests.comparing import (
    assert_tables_equal,
    list_data_files,
    rows_of,
    run_sql,
    get_reference_sql,
)

ROWS = [
    make_reading("2024-03-03 08:00", speed=15.0, exponent=9.0),
    *[make_reading("2024-03-04 12:00")] * 3,
]


def read_output_lines(output_dir) -> list[str]:
    (file,) = list_data_files(output_dir)
    return file.read_text(encoding="utf-8").splitlines()


def test_analyses_from_shared_rollups_match_reference_sql(
    spark, warehouse, odd_dir, tmp_path
):
    build_detail(warehouse, load_readings(spark, odd_dir))
    result = report.run_report(
        spark, register_detail_table(warehouse), str(tmp_path / "report")
    )
    assert result.row_count == spark.table(register_detail_table(warehouse)).count()

    def assert_matches_reference(name: str) -> None:
        assert_tables_equal(
            result.analyses[name],
            run_sql(get_reference_sql(name), odd_dir),
            ordered=True,
        )

    run_concurrently(
        spark, [partial(assert_matches_reference, name) for name in result.analyses]
    )


def test_report_rerun_overwrites_all_outputs(spark, warehouse, tmp_path):
    report_dir = tmp_path / "report"
    for rows in (ROWS * 2, ROWS):
        build_detail(warehouse, make_dataframe(spark, rows))
        outputs = report.run_report(
            spark, register_detail_table(warehouse), str(report_dir)
        ).outputs.collect()
    assert len(outputs) == 12
    assert {
        row.records_covered
        for row in outputs
        if row.output_name != "most_congested_blocks"
    } == {4}
    assert read_output_lines(report_dir / "csv" / "congestion_dist") == [
        "congestion_level,record_count,percentage,avg_speed,avg_exponent,avg_go_time",
        "基本畅通,3,75.0,36.0,3.0,100.0",
        "拥堵,1,25.0,15.0,9.0,100.0",
    ]
    assert len(read_output_lines(report_dir / "csv" / "most_congested_blocks")) == 1
    (summary_json,) = read_output_lines(report_dir / "json" / "summary_report")
    assert '{"level":"拥堵","percentage":25.0}' in summary_json
    assert json.loads(summary_json)["date_range"] == {
        "start": "2024-03-03",
        "end": "2024-03-04",
    }


def test_published_files_are_numbered_sorted_and_overwritten(spark, tmp_path):
    for rows in (ROWS * 2, ROWS):
        names = publish.publish_results(
            to_detail(make_dataframe(spark, rows)), str(tmp_path)
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == names
    assert [name[:2] for name in names] == [f"{i:02}" for i in range(1, 13)]

    def read_first_column(name: str) -> list[str]:
        return [line.split("\t")[0] for line in read_output_lines(tmp_path / name)]

    assert read_first_column("01_basic_stats") == ["metric", *publish.METRICS]
    assert read_first_column("09_weekend_compare") == ["day_type", "Weekend", "Weekday"]
    assert read_first_column("11_speed_histogram") == ["speed_range", "10-20", "30-40"]
    assert read_output_lines(tmp_path / "05_busiest_hours") == [
        "hour\ttraffic_volume\tavg_speed",
        "12\t3\t36.0",
        "8\t1\t15.0",
    ]


def test_dashboard_feed_writes_explicit_nulls_and_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "index.html").touch()
    dashboard.write_dashboard_feed(
        to_detail(make_dataframe(spark, ROWS)), str(tmp_path)
    )
    records = [json.loads(line) for line in read_output_lines(tmp_path)]
    assert {
        "panel": "measure_correlations",
        "label": "all",
        "series": "speed_gotime_corr",
        "value": None,
    } in records
    assert (tmp_path / "index.html").exists()


def test_pipeline_resumes_after_failure_and_restarts_on_new_input(
    spark, warehouse, tmp_path
):
    def write_input(rows: list[dict]) -> None:
        write_tables(
            tmp_path / "input",
            api_pages=[response(1, 1, {"data": [item(row) for row in rows]})],
        )

    def run_pipeline() -> list[tuple]:
        responses_path = str(tmp_path / "input" / "api_pages.parquet")
        overview_df = end_to_end.run_warehouse(
            spark, responses_path, warehouse.root, warehouse.database
        )
        return rows_of(overview_df.select("stat_date", "total_records", "avg_exponent"))

    def run_and_assert_skipped(*steps: str) -> list[tuple]:
        with patch.multiple(end_to_end, **dict.fromkeys(steps, DEFAULT)) as step_mocks:
            overview = run_pipeline()
        assert not any(mock.called for mock in step_mocks.values())
        return overview

    write_input(ROWS)
    with patch.object(end_to_end, "build_marts", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        run_pipeline()
    expected = [("2024-03-03", 1, 9), ("2024-03-04", 3, 3)]
    assert run_and_assert_skipped("land_pages", "build_detail") == expected
    assert (
        run_and_assert_skipped(
            "land_pages", "build_detail", "build_marts", "run_report"
        )
        == expected
    )

    write_input(ROWS[:1])
    assert run_pipeline() == expected[:1]
    assert (
        json.loads(read_output_lines(warehouse.path("report/json"))[0])["total_records"]
        == 1
    )
