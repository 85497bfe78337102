"""Test the data quality checks against hand-computed results."""

from datetime import datetime

import pytest

from roadmetrics.cleaning import to_detail
from roadmetrics.quality import (
    block_ids,
    clock_repair,
    profile,
    repair,
    sensors,
    versions,
)
from tests.builders import SLOT, make_dataframe, make_reading, to_epoch_millis
from tests.comparing import get_physical_plan, rows_of

LATE_EVENING = to_epoch_millis("2024-03-04 23:00")


@pytest.mark.parametrize("min_slots", [5, 12])
def test_detects_full_stuck_run_at_any_start_offset(spark, min_slots):
    runs = [
        (start, length)
        for start in range(12)
        for length in (min_slots - 1, min_slots, 3 * min_slots + 1)
    ]
    rows = [
        make_reading(
            LATE_EVENING + slot * SLOT,
            block_id=f"{start}+{length}",
            speed=99.0 if is_stuck else 10.0 + slot,
        )
        for start, length in runs
        for slot in range(-3, 60)
        for is_stuck in [start <= slot < start + length]
    ]
    stuck_df = sensors.stuck_sensors(make_dataframe(spark, rows), min_slots).select(
        "block_id", "record_count"
    )
    assert rows_of(stuck_df) == sorted(
        (f"{start}+{length}", length) for start, length in runs if length >= min_slots
    )


def test_missing_speeds_are_not_flagged_as_stuck(spark):
    rows = [make_reading(LATE_EVENING + slot * SLOT, speed=None) for slot in range(30)]
    assert sensors.stuck_sensors(make_dataframe(spark, rows)).isEmpty()


def test_gap_of_exactly_30_minutes_is_not_an_outage(spark):
    rows = [make_reading(LATE_EVENING + millis) for millis in (0, 1_800_999, 3_601_000)]
    outages_df = sensors.sensor_outages(make_dataframe(spark, rows))
    assert rows_of(outages_df) == [
        ("1", datetime(2024, 3, 4, 23, 30), datetime(2024, 3, 5, 0, 0, 1), 1801)
    ]


def test_coverage_counts_distinct_slots_and_includes_days_without_readings(spark):
    rows = [
        make_reading(to_epoch_millis("2024-03-04") + slot * SLOT) for slot in range(288)
    ] * 2
    coverage_df = sensors.compute_block_day_coverage(
        make_dataframe(spark, [*rows, make_reading("2024-03-09", block_id="2")])
    )
    assert rows_of(coverage_df)[:2] == [
        ("1", "2024-03-04", 576, 288, 100),
        ("1", "2024-03-09", 0, 0, 0),
    ]


def test_dedupe_keeps_most_complete_version_without_merging_fields(spark):
    rows = [
        make_reading(speed=90.0, golen=None),
        make_reading(speed=40.0, golen=5.0),
        *[make_reading(speed=30.0, golen=9.0)] * 2,
    ]
    deduped_df = versions.dedupe_readings(make_dataframe(spark, rows)).select(
        "speed", "golen", "copies", "versions"
    )
    assert rows_of(deduped_df) == [(40, 5, 4, 3)]


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_dedupe_returns_one_row_per_key_across_arrow_batches(
    spark, configure, batch_rows
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    keys = [(f"{block:02}", period) for block in range(20) for period in (None, 7)]
    speeds = [None, -0.0, None, 0.0, -5.0]
    rows = [
        make_reading(block_id=block, period=period, speed=speed)
        for speed in speeds
        for block, period in keys
    ]
    deduped_df = versions.dedupe_readings(
        make_dataframe(spark, rows).selectExpr("*", "speed AS total"), summed=["total"]
    )
    actual = rows_of(
        deduped_df.selectExpr(
            "block_id", "period", "string(speed)", "copies", "versions", "total"
        )
    )
    assert actual == [(*key, "0.0", 5, 3, -5) for key in keys]


def test_dedupe_handles_edge_case_keys_and_drops_rows_with_missing_keys(spark):
    periods = [None, -(2**31), 0, 1, 2, 2**31 - 1]
    keys = [
        (block, ts, period)
        for block in ("", "1")
        for ts in (-1, 0, SLOT)
        for period in periods
    ]
    rows = [
        make_reading(ts, block_id=block, period=period) for block, ts, period in keys
    ]
    missing_key_rows = [make_reading(None), make_reading(block_id=None)]
    deduped_df = versions.dedupe_readings(
        make_dataframe(spark, (rows + missing_key_rows) * 2)
    )
    assert rows_of(deduped_df.select("block_id", "time_stamp", "period", "copies")) == [
        (*key, 2) for key in keys
    ]
    assert versions.dedupe_readings(make_dataframe(spark, missing_key_rows)).isEmpty()


def test_filters_do_not_duplicate_timestamp_repair_expression(spark):
    raw_df = make_dataframe(spark, [make_reading()]).checkpoint()
    valid_df = repair.repair_readings(raw_df, "2024-01-01", "2024-12-31").filter(
        "reason IS NULL"
    )
    assert get_physical_plan(versions.dedupe_readings(valid_df)).count("pmod(") == 1


def test_refetched_days_are_compared_by_key(spark):
    stored_rows = [
        make_reading(block_id=block_id)
        for block_id in ("same", "same", "revised", "lost")
    ] + [make_reading("2024-01-01")]
    refetched_rows = [
        make_reading(block_id="same"),
        make_reading(block_id="revised", speed=None),
        make_reading(block_id="new"),
    ]
    refetched_df = make_dataframe(
        spark, [row | {"batch_no": 1} for row in refetched_rows], "refetched_readings"
    )
    assert rows_of(
        versions.refetch_changes(make_dataframe(spark, stored_rows), refetched_df)
    ) == [(1, "2024-03-04", 1, 1, 1, 1)]


def test_speed_consistency_tolerance_is_inclusive(spark):
    rows = [
        make_reading(speed=36.0, go_time=100.0, golen=golen)
        for golen in (799.0, 800.0, 1200.0, 1201.0)
    ]
    assert (
        profile.check_speed_consistency(make_dataframe(spark, rows))
        .first()
        .mismatch_count
        == 2
    )


def test_stored_time_columns_are_derived_from_repaired_timestamp(spark, warehouse):
    rows = [
        make_reading("2024-03-04", period=100),
        make_reading("2024-03-04 00:00:00.001", period=100),
    ]
    stored_df = clock_repair.store_repaired_detail(
        warehouse, make_dataframe(spark, rows)
    )
    assert rows_of(
        stored_df.select(
            "event_time", "hour", "quarter_hour", "time_slot", "dt", "is_repaired"
        )
    ) == [
        (datetime(2024, 3, 4), 0, 0, "平峰", "2024-03-04", False),
        (datetime(2024, 3, 4, 8, 15), 8, 1, "早高峰", "2024-03-04", True),
    ]


def test_block_id_variants_map_to_most_frequent_form(spark):
    ids = ["70", "70", "070", " 70 ", "７０", "7", "0", "000", "0a", "a", "N/A", "n/a"]
    variants_df = block_ids.find_block_id_variants(
        to_detail(
            make_dataframe(spark, [make_reading(block_id=block_id) for block_id in ids])
        )
    )
    actual = dict(variants_df.select("block_id", "usual_id").collect())
    assert actual == {"070": "70", " 70 ": "70", "７０": "70", "000": "0", "n/a": "N/A"}
