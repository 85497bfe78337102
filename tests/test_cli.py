"""Tests for the CLI. Steps share tables only through the warehouse directory."""

import uuid

import pyarrow.parquet as pq
import pytest

from roadmetrics.cli import main
from roadmetrics.registry import discover_queries
from tests.builders import (
    HEADER,
    item,
    make_message,
    make_reading,
    response,
    to_epoch_millis,
    write_tables,
)
from tests.comparing import list_data_files


@pytest.fixture
def step(spark, tmp_path, capsys):
    """Run a CLI step in a fresh database to simulate a new application, and return its stdout."""

    def run_step(*args: object) -> str:
        database = f"test_{uuid.uuid4().hex}"
        main(
            [
                *map(str, args),
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--database",
                database,
            ]
        )
        return capsys.readouterr().out

    return run_step


@pytest.fixture
def data(tmp_path):
    write_tables(
        tmp_path / "data",
        readings=[make_reading("2024-03-04"), make_reading("2024-03-05", speed=None)],
        refetched_readings=[make_reading("2024-03-06", batch_no=1)],
        reading_feed=[make_message(1, "2024-03-04", speed=12.5)],
        api_pages=[response(1, 1, {"data": [item(make_reading("2024-03-04"))]})],
    )
    return tmp_path / "data"


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries())


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nothing", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_query_prints_result_or_writes_parquet(spark, data, tmp_path, capsys):
    main(["query", "congestion_dist", str(data)])
    assert "基本畅通" in capsys.readouterr().out
    main(["query", "daily_trend", str(data), "--output", str(tmp_path / "trend")])
    assert pq.read_table(tmp_path / "trend").num_rows == 2


def test_full_run_followed_by_reload_and_all_outputs(step, data, tmp_path):
    assert "2024-03-04" in step("run", data / "api_pages.parquet")
    step("reload", data / "refetched_readings.parquet")
    assert "2024-03-06" in step("preview", "mart_index_daily")
    assert "total_records" in step("questions")
    for command, file_count in [
        ("report", 12),
        ("publish", 12),
        ("dashboard", 1),
        ("export mart_peak_hour", 1),
    ]:
        step(*command.split(), tmp_path / command)
        assert len(list_data_files(tmp_path / command)) == file_count


def test_loads_from_parquet_and_csv_landing_directory(step, data, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        f"{HEADER}\n7,40,1,{to_epoch_millis('2024-01-02')},1,2,3\n"
    )
    loads = [
        ("load", data / "readings.parquet", "2024-03-05"),
        ("load-csv", landing_dir, "2024-01-02"),
    ]
    for command, source, day in loads:
        step(command, source)
        step("build-marts")
        assert day in step("preview", "mart_index_daily")
    step("build-mart", "mart_monthly_trend")
    assert "2024-01-02" in step(
        "sql", "SELECT dt FROM detail JOIN mart_monthly_trend ON month = left(dt, 7)"
    )
    step("watch", landing_dir)
    assert "2024-01-02" in step("preview", "load_log")


def test_merges_and_streams_feed(step, data):
    step("load", data / "readings.parquet")
    step("merge-corrections", data / "reading_feed.parquet")
    assert "12.5" in step("preview", "detail")
    step("stream", "status", data / "reading_feed.parquet")
    assert "12.5" in step(
        "sql", "SELECT s.speed FROM block_status s JOIN detail USING (block_id)"
    )


def test_repair_load_with_time_zone_compact_expire_and_audit(step, data, tmp_path):
    assert "respelled_id" in step(
        "repair", data / "readings.parquet", "2024-01-01", "2024-12-31"
    )
    step("load", tmp_path / "warehouse" / "repaired_readings", "--zone", "UTC")
    step("append-pages", data / "api_pages.parquet")
    for command in ("compact", "expire"):
        step(command, "2024-03-04")
    assert "2024-03-03 16 2" in step(
        "sql", "SELECT concat_ws(' ', dt, hour, readings) FROM archived_hours"
    )
    assert "unplaced_readings" in step("audit")


def test_trains_and_scores_models_in_separate_steps(step, data):
    for command in ("train", "score"):
        step(command, data / "readings.parquet", "2024-03-05")
    assert str(to_epoch_millis("2024-03-05")) in step("preview", "estimated_speeds")
