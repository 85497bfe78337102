"""Tests for streaming jobs with incremental input, out-of-order data and injected failures."""

import os
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from roadmetrics import storage
from roadmetrics.session import run_concurrently
from roadmetrics.sources.raw_csv import OUTPUT_LINE_SEPARATOR, write_landing_files
from roadmetrics.sources.tables import load_readings, load_table
from roadmetrics.streaming import alerts, ingest, monitors, sinks, windows
from roadmetrics.streaming.feed import read_feed
from roadmetrics.streaming.jobs import StreamJob
from roadmetrics.streaming.sinks import MessageTable
from roadmetrics.warehouse.catalog import Warehouse
from tests.builders import (
    DAY,
    HEADER,
    HOUR,
    MINUTE,
    SLOT,
    Stopped,
    make_arrow_table,
    make_dataframe,
    make_message,
    reopen_warehouse,
    to_epoch_millis,
)
from tests.comparing import (
    assert_tables_equal,
    list_data_files,
    rows_of,
    run_sql,
    get_reference_sql,
)

JOBS = {
    "stream_detail_ingest": ingest.detail_ingest,
    "stream_daily_mart": windows.daily_mart,
    "stream_quarter_hour_windows": windows.quarter_hour_windows,
    "stream_network_hour": windows.network_hour,
    "stream_feed_health": windows.feed_health,
    "stream_block_status": monitors.block_status,
    "stream_congestion_alerts": alerts.congestion_alerts,
    "stream_baseline_deviation": monitors.baseline_deviation,
}


class Feed:
    """File-based message source. Each delivery writes a file and returns a new job on the same warehouse."""

    def __init__(self, warehouse: Warehouse, folder: Path):
        self.warehouse = warehouse
        self.folder = folder
        self.files = 0
        folder.mkdir()

    def deliver(
        self,
        messages: list[dict],
        make_job: Callable[[Warehouse, DataFrame], StreamJob],
    ) -> StreamJob:
        self.files += 1
        pq.write_table(
            make_arrow_table(messages, "reading_feed"),
            self.folder / f"{self.files}.parquet",
        )
        return make_job(
            reopen_warehouse(self.warehouse),
            read_feed(self.warehouse.spark, str(self.folder)),
        )


@pytest.fixture
def feed(warehouse, tmp_path) -> Feed:
    return Feed(warehouse, tmp_path / "feed")


def kill_before_commit(job: StreamJob) -> None:
    """Fail a job after it writes a micro-batch but before it commits, so the batch is replayed on restart."""

    def write_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        job.write_batch(batch_df, batch_id)
        raise Stopped

    with pytest.raises(StreamingQueryException, match="Stopped"):
        replace(job, write_batch=write_and_fail).drain()


def kill_during_file_move(job: StreamJob) -> None:
    """Fail a job after it has moved only one daily partition's files into a table."""
    original_move = storage.move_parts

    def move_and_fail(*args: object) -> None:
        if not completed_moves:
            completed_moves.append(original_move(*args))
        raise Stopped

    completed_moves = []
    with patch.object(storage, "move_parts", move_and_fail), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.drain()


def heavy(*event_times: str | int) -> list[dict]:
    return [
        make_message(delivery_id, event_time, exponent=9.0)
        for delivery_id, event_time in enumerate(event_times)
    ]


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    spark, warehouse, feed, odd_rows, odd_dir, name
):
    monitors.store_usual_speeds(warehouse, load_readings(spark, odd_dir))
    messages = odd_rows["reading_feed"]
    kill_before_commit(feed.deliver(messages[::2], JOBS[name]))
    expected = run_sql(get_reference_sql(name), odd_dir)
    assert expected.num_rows > 0
    assert_tables_equal(feed.deliver(messages[1::2], JOBS[name]).drain(), expected)


def test_landing_files_are_loaded_exactly_once(spark, warehouse, odd_dir, tmp_path):
    def land_files(file_filter: str) -> StreamJob:
        landing_folder = str(tmp_path / "landing")
        write_landing_files(
            load_table(spark, odd_dir, "csv_lines").filter(file_filter),
            landing_folder,
            piece_lines=40,
        )
        return ingest.build_csv_landing_job(
            reopen_warehouse(warehouse),
            ingest.read_landing_folder(spark, landing_folder, OUTPUT_LINE_SEPARATOR),
        )

    land_files("file_id > 2").drain()
    kill_before_commit(land_files("file_id = 2"))
    job = land_files("file_id < 2")
    expected = run_sql(get_reference_sql("stream_csv_landing"), odd_dir)
    assert_tables_equal(ingest.loads_per_file_id(job.drain()), expected)
    assert job.warehouse.read("detail").count() == sum(
        expected["loaded_rows"].to_pylist()
    )


def test_landing_file_with_old_modification_time_is_loaded(spark, warehouse, tmp_path):
    landing_folder = tmp_path / "landing"
    landing_folder.mkdir()
    for name, modified_date in [
        ("recent.csv", "2024-03-04"),
        ("old.csv", "2023-03-04"),
    ]:
        (landing_folder / name).write_text(f"{HEADER}\n7,40,1,1000,1,2,3\n")
        os.utime(landing_folder / name, (to_epoch_millis(modified_date) / 1000,) * 2)
        load_log_df = ingest.build_csv_landing_job(
            warehouse, ingest.read_landing_folder(spark, str(landing_folder))
        ).drain()
    assert rows_of(load_log_df.select("batch_id", "loaded_rows")) == [(0, 1), (1, 1)]


def test_messages_with_null_keys_are_quarantined_once(feed):
    messages = [
        make_message(1, "2024-03-04"),
        make_message(2, "2024-03-04", block_id=None),
    ]
    messages.append(make_message(3, "2024-03-04", time_stamp=None))
    for _ in range(2):
        job = feed.deliver(messages * 2, ingest.detail_ingest)
        assert rows_of(job.drain().select("delivery_id")) == [(1,)]
    assert rows_of(
        job.warehouse.read(ingest.FEED_QUARANTINE_TABLE).select("delivery_id")
    ) == [(2,), (3,)]


def test_messages_are_deduplicated_when_partition_is_missing_from_catalog(
    spark, warehouse
):
    messages_df = make_dataframe(
        spark, [make_message(1, "2024-03-04")], "reading_feed"
    ).selectExpr("*", "'2024-03-04' AS dt")
    MessageTable(warehouse, "messages", messages_df)
    for catalog in (reopen_warehouse(warehouse), warehouse):
        table = MessageTable(catalog, "messages", messages_df)
        table.add(messages_df)
    assert table.read().count() == 1


def test_early_and_late_rows_are_routed_to_side_table(feed):
    delays = [-1, 0, 2 * HOUR, 2 * HOUR + 1]
    job = feed.deliver(
        [make_message(1, "2024-03-04", delay) for delay in delays],
        windows.quarter_hour_windows,
    )
    assert rows_of(job.drain()) == [("1", datetime(2024, 3, 4), 2, 36, 3)]
    assert rows_of(
        job.warehouse.read(windows.UNTIMELY_TABLE).select("delay_millis")
    ) == [(-1,), (2 * HOUR + 1,)]


def test_correction_retracts_previous_value_from_aggregates(feed):
    feed.deliver(
        [make_message(1, "2024-03-04", exponent=10.0)], windows.daily_mart
    ).drain()
    corrected_df = feed.deliver(
        [make_message(2, "2024-03-04", 30 * DAY, exponent=None)], windows.daily_mart
    ).drain()
    assert rows_of(corrected_df) == [("2024-03-04", 1, None, None, None)]


def test_late_row_updates_only_counts_of_old_and_new_values(feed):
    messages = [
        make_message(block, "2024-03-04", block_id=str(block)) for block in range(100)
    ]
    feed.deliver(messages, windows.daily_mart).drain()
    job = feed.deliver(
        [make_message(100, "2024-03-04", DAY, block_id="7", exponent=8.0)],
        windows.daily_mart,
    )
    assert rows_of(job.drain()) == [("2024-03-04", 100, 3.05, 8, 3)]
    updated_counts_df = job.warehouse.read(
        f"{windows.DAILY_MART_TABLE}_counts_versions"
    ).filter("batch_id = 1")
    assert rows_of(updated_counts_df.select("exponent", "readings")) == [
        (3, 99),
        (8, 1),
    ]


def test_block_status_recovers_from_interrupted_write(feed):
    initial_messages = [
        make_message(1, "2024-03-04 08:00"),
        make_message(2, "2024-03-04 08:00", block_id="2"),
    ]
    feed.deliver(initial_messages, monitors.block_status).drain()
    kill_during_file_move(
        feed.deliver([make_message(3, "2024-03-04 09:00")], monitors.block_status)
    )
    status_df = feed.deliver(
        [make_message(4, "2024-03-04 07:00", DAY)], monitors.block_status
    ).drain()
    assert rows_of(status_df.select("block_id", "delivery_id")) == [("1", 3), ("2", 2)]


def test_late_row_merges_two_alerts_across_midnight(feed):
    before_midnight = heavy("2024-03-04 23:40", "2024-03-04 23:45", "2024-03-04 23:50")
    after_midnight = heavy("2024-03-05 00:10", "2024-03-05 00:15", "2024-03-05 00:20")
    assert (
        feed.deliver(before_midnight + after_midnight, alerts.congestion_alerts)
        .drain()
        .count()
        == 2
    )
    alerts_df = feed.deliver(
        heavy("2024-03-05 00:00"), alerts.congestion_alerts
    ).drain()
    assert rows_of(alerts_df) == [
        ("1", datetime(2024, 3, 4, 23, 40), datetime(2024, 3, 5, 0, 20), 7, 9)
    ]


def test_multi_day_congestion_remains_one_alert_after_restart(feed):
    event_times = range(
        to_epoch_millis("2024-03-04 23:45"),
        to_epoch_millis("2024-03-07 01:00"),
        10 * MINUTE,
    )
    assert (
        feed.deliver(heavy(*event_times[:2]), alerts.congestion_alerts)
        .drain()
        .isEmpty()
    )
    feed.deliver(heavy(*event_times[2:-3]), alerts.congestion_alerts).drain()
    job = feed.deliver(heavy(*event_times[-3:]), alerts.congestion_alerts)
    kill_during_file_move(job)
    alerts_df = alerts.congestion_alerts(
        reopen_warehouse(job.warehouse), job.rows
    ).drain()
    assert rows_of(alerts_df) == [
        (
            "1",
            datetime(2024, 3, 4, 23, 45),
            datetime(2024, 3, 7, 0, 55),
            len(event_times),
            9,
        )
    ]


def test_rows_written_per_batch_stay_constant_and_small_files_are_compacted(
    spark, tmp_path, monkeypatch
):
    num_batches = 7
    monkeypatch.setattr(sinks, "DAILY", num_batches)
    monkeypatch.setattr(sinks, "HOURLY", num_batches)
    folder = tmp_path / "reading_feed.parquet"
    folder.mkdir()
    for batch_index in range(num_batches):
        # Batches start and end on the half hour, so each shares an hour with the previous batch.
        event_times = [
            to_epoch_millis("2024-03-04 01:30") + batch_index * 3 * HOUR + slot * SLOT
            for slot in range(37)
        ]
        messages = [
            make_message(
                event_time + block, event_time, block_id=str(block), exponent=9.0
            )
            for event_time in event_times
            for block in range(5)
        ]
        pq.write_table(
            make_arrow_table(messages, "reading_feed"),
            folder / f"{batch_index}.parquet",
        )
        os.utime(folder / f"{batch_index}.parquet", (batch_index, batch_index))

    def check_job(name: str) -> None:
        job = JOBS[name](
            Warehouse.scratch(spark),
            read_feed(spark, str(folder), max_bytes_per_batch=1),
        )
        rows_written = []

        def write_and_count(batch_df: DataFrame, batch_id: int) -> None:
            files_before = set(list_data_files(job.warehouse.root))
            job.write_batch(batch_df, batch_id)
            new_files = set(list_data_files(job.warehouse.root)) - files_before
            rows_written.append(
                sum(pq.read_metadata(file).num_rows for file in new_files)
            )

        assert_tables_equal(
            replace(job, write_batch=write_and_count).drain(),
            run_sql(get_reference_sql(name), tmp_path),
        )
        assert len(rows_written) == num_batches and len(set(rows_written[1:])) == 1, (
            name,
            rows_written,
        )
        partition_folders = [
            file.parent for file in list_data_files(job.warehouse.root)
        ]
        assert len(partition_folders) == len(set(partition_folders)), name

    run_concurrently(
        spark,
        [
            partial(check_job, name)
            for name in JOBS
            if name != "stream_baseline_deviation"
        ],
    )


def test_lookup_scans_only_hours_in_batch(spark, warehouse, configure):
    configure("spark.sql.adaptive.enabled", False)

    def make_hourly_batch(hour_no: int) -> DataFrame:
        return spark.range(100).selectExpr("id", f"{hour_no}L AS hour_no")

    table = sinks.BatchTable(warehouse, "history", make_hourly_batch(0))
    rows_scanned = []
    for hour_no in range(8):
        table.add(make_hourly_batch(hour_no), hour_no)
        matched_df = table.matching(
            make_hourly_batch(hour_no).limit(3), ["id"], hour_no + 1
        )
        assert len(matched_df.collect()) == 3
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        rows_scanned.append(scan.metrics().apply("numOutputRows").value())
    assert rows_scanned == [100] * 8
