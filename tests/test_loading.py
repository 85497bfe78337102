"""Tests for detail table loads, compaction and retention, including recovery from crashes at critical points."""

from datetime import datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from roadmetrics.plans import loading
from roadmetrics.quality import repair, versions
from roadmetrics.quality.versions import dedupe_readings
from roadmetrics.schemas import RAW_COLUMNS
from roadmetrics.sources.tables import load_readings
from roadmetrics.streaming import ingest
from roadmetrics.warehouse import compaction, detail, marts, queries, retention
from roadmetrics.warehouse.corrections import merge_deliveries
from tests.builders import (
    HEADER,
    HOUR,
    Stopped,
    make_dataframe,
    make_message,
    make_reading,
    reopen_warehouse,
    to_epoch_millis,
    write_tables,
)
from tests.comparing import (
    assert_tables_equal,
    get_physical_plan,
    rows_of,
    run_sql,
    collect_stage_metrics,
    get_reference_sql,
)
from tests.test_streaming import Feed, kill_before_commit
from tests.test_warehouse import (
    MONDAY,
    TUESDAY,
    TWO_DAY_READINGS,
    WEDNESDAY,
    list_partition_files,
)


def test_streamed_csv_rows_reach_marts_exactly_once_after_replay(
    spark, warehouse, tmp_path
):
    detail.build_detail(warehouse, make_dataframe(spark, TWO_DAY_READINGS))
    marts.build_marts(warehouse, monthly=True)
    monday_files = list_partition_files(warehouse, "detail", MONDAY)
    (landing_dir := tmp_path / "landing").mkdir()
    lines = [
        HEADER,
        *(
            f"watched,40,1,{to_epoch_millis(day)},1,2,3"
            for day in (TUESDAY, "2024-04-01")
        ),
    ]
    (landing_dir / "a.csv").write_text("\n".join(lines))

    kill_before_commit(
        ingest.build_csv_landing_job(
            warehouse, ingest.read_landing_folder(spark, str(landing_dir))
        )
    )
    reopened = reopen_warehouse(warehouse)
    loading.with_mart_refresh(
        ingest.build_csv_landing_job(
            reopened, ingest.read_landing_folder(spark, str(landing_dir))
        )
    ).drain()
    monthly_counts = reopened.read("mart_monthly_trend").select(
        "month", "total_records"
    )
    assert rows_of(monthly_counts) == [("2024-03", 5), ("2024-04", 1)]
    marts.build_marts(reopened)
    assert (
        reopened.read("mart_block_comprehensive")
        .filter("block_id = 'watched'")
        .first()
        .total_records
        == 2
    )
    assert list_partition_files(warehouse, "detail", MONDAY) == monday_files


def test_time_zone_persists_across_loads_and_dst_overlap_keeps_both_readings(
    spark, warehouse
):
    # Adelaide's clocks went back from 03:00 to 02:00 at 00:30 UTC+8.
    detail.build_detail(
        warehouse,
        make_dataframe(spark, [make_reading("2024-04-07 00:00")]),
        "Australia/Adelaide",
    )
    with pytest.raises(PySparkException):
        detail.build_detail(warehouse, make_dataframe(spark, []), "Nowhere/Land")
    reopened = reopen_warehouse(warehouse)
    merge_deliveries(
        reopened,
        make_dataframe(spark, [make_message(1, "2024-04-07 01:00")], "reading_feed"),
    )
    assert (
        rows_of(detail.read_detail(reopened).select("event_time", "hour"))
        == [(datetime(2024, 4, 7, 2, 30), 2)] * 2
    )


def test_interrupted_compaction_recovers_and_partition_accepts_late_rows(
    warehouse, tmp_path
):
    def build_hourly_ingest(warehouse, feed):
        return ingest.detail_ingest(warehouse, feed, hourly_files=True)

    def delete_partition_and_crash(*_):
        for file in list_partition_files(warehouse, "detail", MONDAY):
            file.unlink()
        raise Stopped

    feed = Feed(warehouse, tmp_path / "feed")
    messages = [make_message(i, [MONDAY, TUESDAY][i % 2], i * HOUR) for i in range(6)]
    expected = feed.deliver(messages, build_hourly_ingest).drain().toArrow()
    tuesday_files = list_partition_files(warehouse, "detail", TUESDAY)
    assert [pq.read_metadata(file).num_rows for file in tuesday_files] == [1, 1, 1]
    with (
        patch.object(warehouse, "overwrite_partitions", delete_partition_and_crash),
        pytest.raises(Stopped),
    ):
        compaction.compact_days(warehouse, "detail", TUESDAY)

    reopened = reopen_warehouse(warehouse)
    assert compaction.compact_days(reopened, "detail", TUESDAY) == []
    assert (
        len(list_partition_files(reopened, "detail", MONDAY)) == 1
        and list_partition_files(reopened, "detail", TUESDAY) == tuesday_files
    )
    assert_tables_equal(reopened.read("detail").select(expected.column_names), expected)
    assert (
        feed.deliver([*messages, make_message(9, MONDAY)], build_hourly_ingest)
        .drain()
        .count()
        == 7
    )


def test_compaction_writes_one_file_per_closed_day_and_preserves_rows(
    spark, sample_dir
):
    daily_stats = queries.compact_detail_table(spark, sample_dir).toArrow()
    aggregates = "count(*) AS record_count, avg(speed) AS avg_speed, avg(exponent) AS avg_exponent"
    expected = run_sql(
        f"SELECT dt, {aggregates} FROM ({get_reference_sql('stream_detail_ingest')}) GROUP BY 1",
        sample_dir,
    )
    assert_tables_equal(daily_stats.select(expected.column_names), expected)
    assert max(daily_stats["files_before"].to_pylist()) >= 24
    assert all(
        day["files_after"] == (1 if day["is_closed"] else day["files_before"])
        for day in daily_stats.to_pylist()
    )


def test_interrupted_expiry_recovers_and_handles_late_rows_and_reloads(
    spark, warehouse
):
    detail.build_detail(
        warehouse, make_dataframe(spark, [*TWO_DAY_READINGS, make_reading(WEDNESDAY)])
    )
    marts.build_marts(warehouse, monthly=True)
    retained_files = list_partition_files(warehouse, "detail", WEDNESDAY)
    with (
        patch.object(warehouse, "clear_days", side_effect=Stopped),
        pytest.raises(Stopped),
    ):
        retention.expire_days(warehouse, TUESDAY)

    reopened = reopen_warehouse(warehouse)
    late_rows = [make_reading(MONDAY, speed=12.0)]
    refetched_rows = [make_reading(TUESDAY, exponent=None)]
    detail.append_readings(reopened, make_dataframe(spark, late_rows), "late")
    assert retention.expire_days(reopened, WEDNESDAY) == [MONDAY, TUESDAY]
    assert retention.expire_days(reopened, WEDNESDAY) == []
    assert [
        list_partition_files(reopened, "detail", day)
        for day in (MONDAY, TUESDAY, WEDNESDAY)
    ] == [[], [], retained_files]
    detail.reload_days(reopened, make_dataframe(spark, refetched_rows), 1)
    history = retention.read_full_history(reopened)
    assert rows_of(retention.summarize_monthly_retention(history)) == [
        ("1", "2024-03", 3, 1, 2, 31.2, 3, 3)
    ]
    marts.refresh_marts(reopened)
    full_detail_df = detail.to_stored_detail(
        reopened,
        make_dataframe(
            spark,
            [
                *TWO_DAY_READINGS[:2],
                *late_rows,
                *refetched_rows,
                make_reading(WEDNESDAY),
            ],
        ),
    )
    for mart in marts.MART_KEYS:
        assert_tables_equal(reopened.read(mart.__name__), mart(full_detail_df))


def test_repairs_are_counted_and_idempotent(spark, warehouse):
    timestamp_ms = to_epoch_millis("2024-03-04 00:10")
    rows = [
        make_reading(timestamp_ms, block_id="7"),
        make_reading(timestamp_ms, block_id="07", speed=50.0),
    ]
    rows += [
        make_reading(
            timestamp_ms, block_id="7", time_stamp=to_epoch_millis("2024-03-04") // 1000
        )
    ]
    rows += [
        make_reading(block_id=" "),
        make_reading(None),
        make_reading(1_000_000_000),
    ]
    counts = repair.store_repaired_readings(
        warehouse, make_dataframe(spark, rows), "2024-01-01", "2024-12-31"
    )
    assert dict(counts.collect()) == dict.fromkeys(repair.REPAIR_FLAGS, 1) | {
        "quarantined": 3
    }
    repaired_rows = rows_of(warehouse.read(repair.REPAIRED_TABLE))
    assert repaired_rows == [("7", 50, 1000, timestamp_ms, 3, 3, 100, 3, 2)]
    quarantined_df = (
        warehouse.read(repair.QUARANTINE_TABLE)
        .filter("block_id = '1'")
        .select("time_stamp", "reason")
    )
    assert rows_of(quarantined_df) == [
        (None, "no_stamp"),
        (1_000_000_000, "day_out_of_range"),
    ]
    repaired_df = make_dataframe(spark, [dict(zip(RAW_COLUMNS, repaired_rows[0]))])
    repair.store_repaired_readings(warehouse, repaired_df, "2024-01-01", "2024-12-31")
    assert rows_of(warehouse.read(repair.REPAIRED_TABLE)) == [
        (*repaired_rows[0][:7], 1, 0)
    ]
    assert warehouse.read(repair.QUARANTINE_TABLE).isEmpty()


def test_repair_needs_no_extra_scan_for_hot_key_detection(spark, warehouse, tmp_path):
    rows = [make_reading(block_id=str(i % 5), speed=float(i)) for i in range(5000)]
    raw_df = load_readings(spark, write_tables(tmp_path / "input", readings=rows))
    stages = collect_stage_metrics(
        spark,
        lambda: repair.store_repaired_readings(
            warehouse, raw_df, "2024-01-01", "2024-12-31"
        ),
    )
    assert sum(stage.inputRecords() for stage in stages) // len(rows) == 3


@pytest.mark.parametrize("share", [0.000001, 0.5, 1.0])
def test_sampling_detects_hot_key_created_by_repairs_without_changing_output(
    spark, warehouse, share
):
    timestamp_ms = to_epoch_millis("2024-03-04 00:10")
    midnight_ms = to_epoch_millis("2024-03-04")
    rows = [
        make_reading(timestamp_ms, block_id="7"),
        make_reading(timestamp_ms, block_id="07"),
        make_reading(timestamp_ms, block_id="7", time_stamp=midnight_ms),
    ] * 19
    rows += [
        make_reading(timestamp_ms, block_id="7", time_stamp=timestamp_ms // 1000)
    ] * 19
    rows += [
        make_reading(timestamp_ms, period=None, speed=None),
        make_reading(timestamp_ms, block_id=None),
        make_reading(None, block_id="07"),
    ] * 2
    with (
        patch.object(versions, "_sample_share", return_value=share),
        patch.object(versions, "look_up", wraps=versions.look_up) as lookup_spy,
    ):
        counts = repair.store_repaired_readings(
            warehouse, make_dataframe(spark, rows), "2024-01-01", "2024-12-31"
        )
    assert lookup_spy.called == (share >= 0.5)
    assert dict(counts.collect()) == dict.fromkeys(repair.REPAIR_FLAGS, 19) | {
        "quarantined": 4
    }
    repaired_rows = rows_of(warehouse.read(repair.REPAIRED_TABLE))
    assert repaired_rows == [
        ("1", None, 1000, timestamp_ms, None, 3, 100, 2, 0),
        ("7", 36, 1000, timestamp_ms, 3, 3, 100, 76, 57),
    ]
    quarantined_df = warehouse.read(repair.QUARANTINE_TABLE).select(
        "block_id", "time_stamp", "reason"
    )
    assert (
        rows_of(quarantined_df)
        == [(None, timestamp_ms, "no_block")] * 2 + [("07", None, "no_stamp")] * 2
    )


def test_repair_reports_zero_counts_for_empty_input(spark, warehouse):
    counts = repair.store_repaired_readings(
        warehouse, make_dataframe(spark, []), "2024-01-01", "2024-12-31"
    )
    assert dict(counts.collect()) == dict.fromkeys(
        [*repair.REPAIR_FLAGS, "quarantined"], 0
    )
    assert warehouse.read(repair.REPAIRED_TABLE).isEmpty()


def test_deduplicating_hot_key_separately_gives_same_result(spark, odd_dir):
    raw_df = load_readings(spark, odd_dir).union(
        make_dataframe(spark, [make_reading(speed=float(i % 900)) for i in range(2000)])
    )
    deduped_df = dedupe_readings(raw_df, hot_key_rows=500)
    assert "Union" in get_physical_plan(deduped_df)
    assert_tables_equal(deduped_df, dedupe_readings(raw_df))
