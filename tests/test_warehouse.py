"""Tests for the warehouse layers: full loads, incremental updates and failure recovery."""

import uuid
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from roadmetrics import storage
from roadmetrics.analyses.blocks import date_range_report
from roadmetrics.operators import sizes
from roadmetrics.sources.tables import load_detail
from roadmetrics.warehouse import detail, marts, queries, sketches
from roadmetrics.warehouse.catalog import Warehouse
from roadmetrics.warehouse.corrections import MergeCounts, merge_deliveries
from tests.builders import (
    HOUR,
    Stopped,
    make_dataframe,
    make_message,
    make_reading,
    reopen_warehouse,
)
from tests.comparing import (
    assert_tables_equal,
    list_data_files,
    rows_of,
    collect_stage_metrics,
)

MONDAY = "2024-03-04"
TUESDAY = "2024-03-05"
WEDNESDAY = "2024-03-06"
TWO_DAY_READINGS = [
    make_reading(MONDAY),
    make_reading(MONDAY),
    make_reading(TUESDAY, block_id="gone"),
    make_reading(TUESDAY, exponent=9.0),
]


def list_partition_files(warehouse: Warehouse, table: str, day: str) -> list[Path]:
    return list_data_files(warehouse.path(f"{table}/dt={day}"))


def corrupt_files(files: list[Path]) -> None:
    assert files
    for file in files:
        # Write invalid Parquet so that any job that reads the file fails.
        file.write_bytes(b"not parquet")


@pytest.fixture
def built(spark, warehouse) -> Warehouse:
    detail.build_detail(warehouse, make_dataframe(spark, TWO_DAY_READINGS))
    return warehouse


@pytest.mark.parametrize("name", ["", "a.b", "a; DROP TABLE b", "../up"])
def test_invalid_table_names_are_rejected(warehouse, name):
    with pytest.raises(ValueError, match="not a valid"):
        warehouse.read(name)


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(
        spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "the city's 数据")
    )
    detail.build_detail(warehouse, make_dataframe(spark, TWO_DAY_READINGS))
    assert detail.read_detail(warehouse).count() == 4


def test_detail_is_date_partitioned_snappy_parquet_with_qualified_name(spark, built):
    (file,) = list_partition_files(built, "detail", MONDAY)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
    daily_counts_df = spark.sql(
        f"SELECT dt, count(*) FROM {built.database}.detail GROUP BY dt"
    )
    assert rows_of(daily_counts_df) == [(MONDAY, 2), (TUESDAY, 2)]


def test_failed_build_is_not_read_as_empty_table(spark, warehouse):
    with pytest.raises(PySparkException):
        detail.build_detail(
            warehouse,
            make_dataframe(spark, TWO_DAY_READINGS).withColumn(
                "golen", expr("double(period DIV 0)")
            ),
        )
    with pytest.raises(FileNotFoundError, match="no detail table"):
        detail.read_detail(warehouse)


def test_rebuild_replaces_entire_table(spark, built):
    detail.build_detail(built, make_dataframe(spark, [make_reading(TUESDAY)]))
    for warehouse in (built, reopen_warehouse(built)):
        assert rows_of(detail.read_detail(warehouse).select("dt")) == [(TUESDAY,)]


def test_reload_overwrites_only_affected_partitions(spark, built):
    monday_files = list_partition_files(built, "detail", MONDAY)
    batch_df = make_dataframe(
        spark,
        [
            make_reading(TUESDAY),
            make_reading(WEDNESDAY),
            make_reading(MONDAY, block_id=None),
        ],
    )
    reopened = reopen_warehouse(built)
    for _ in range(2):
        detail.reload_days(reopened, batch_df, 7)
    audit_df = detail.build_load_audit(reopened).select(
        "dt", "block_id", "source_batch", "record_count"
    )
    assert rows_of(audit_df) == [
        (MONDAY, "1", None, 2),
        (TUESDAY, "1", 7, 1),
        (WEDNESDAY, "1", 7, 1),
    ]
    assert list_partition_files(built, "detail", MONDAY) == monday_files


def test_date_range_report_prunes_partitions(built):
    corrupt_files(list_partition_files(built, "detail", TUESDAY))
    assert rows_of(
        date_range_report(detail.read_detail(built), "2024-03-01", MONDAY)
    ) == [("1", 1, 2, 36, 3, 0)]


def test_mart_refresh_matches_rebuild_without_reading_unchanged_partitions(
    spark, built
):
    marts.build_marts(built, monthly=True)
    batch = [
        make_reading(f"{TUESDAY} 08:00", speed=20.0),
        make_reading("2024-03-09 18:00", block_id="new", exponent=None),
    ]
    expected_detail_df = detail.read_detail(
        detail.create_scratch_warehouse_with_detail(
            make_dataframe(spark, TWO_DAY_READINGS[:2] + batch)
        )
    )
    corrupt_files(list_partition_files(built, "detail", MONDAY))

    reopened = reopen_warehouse(built)
    refetched_df = make_dataframe(
        spark, [row | {"batch_no": 1} for row in batch], "refetched_readings"
    )
    with patch.object(marts, "store_mart", side_effect=Stopped), pytest.raises(Stopped):
        marts.reload_and_refresh(reopened, refetched_df)
    marts.reload_and_refresh(reopened, refetched_df)
    for mart in marts.MART_KEYS:
        assert_tables_equal(reopened.read(mart.__name__), mart(expected_detail_df))


def test_refresh_ignores_incomplete_aggregates_after_interrupted_build(built):
    Path(built.path(marts.TALLY_TABLE).removeprefix("file:")).mkdir()
    marts.refresh_marts(built)
    assert rows_of(built.read("mart_index_daily").select("stat_date")) == [
        (MONDAY,),
        (TUESDAY,),
    ]


def test_refresh_ignores_stale_aggregates_after_full_load(spark, built):
    marts.build_marts(built)
    detail.build_detail(
        built, make_dataframe(spark, [make_reading(TUESDAY), make_reading(WEDNESDAY)])
    )
    marts.refresh_marts(built)
    assert rows_of(built.read("mart_index_daily").select("stat_date")) == [
        (TUESDAY,),
        (WEDNESDAY,),
    ]


def test_any_mart_can_be_previewed_and_reexported(spark, warehouse, tmp_path):
    for size in (50, 30):
        warehouse.replace("numbers", spark.range(size))
        assert marts.preview_mart(reopen_warehouse(warehouse), "numbers").count() == 20
        assert_tables_equal(
            marts.export_mart(warehouse, "numbers", str(tmp_path / "exports")),
            spark.range(size),
        )


class TestCorrections:
    FEED = [
        make_message(1, MONDAY, delay=2 * HOUR, speed=50.0),
        make_message(2, MONDAY, delay=HOUR, speed=40.0),
        make_message(3, WEDNESDAY, period=None, speed=10.0),
        make_message(4, WEDNESDAY, period=None, speed=20.0),
    ]
    MERGED = [
        (MONDAY, 1, 50),
        (TUESDAY, None, 36),
        (TUESDAY, None, 36),
        (WEDNESDAY, 4, 20),
    ]

    @pytest.fixture(autouse=True)
    def stored(self, spark, warehouse):
        detail.build_detail(warehouse, make_dataframe(spark, TWO_DAY_READINGS))

    def merge(self, warehouse: Warehouse, messages: list[dict]) -> MergeCounts:
        return merge_deliveries(
            warehouse, make_dataframe(warehouse.spark, messages, "reading_feed")
        )

    def table(self, warehouse: Warehouse) -> list[tuple]:
        return rows_of(
            detail.recover_detail_table(warehouse).select("dt", "delivery_id", "speed")
        )

    def test_merge_reports_key_counts_and_rewrites_only_affected_partitions(
        self, warehouse
    ):
        tuesday_files = list_partition_files(warehouse, detail.DETAIL_TABLE, TUESDAY)
        assert self.merge(warehouse, self.FEED) == MergeCounts(inserted=1, replaced=1)
        assert self.merge(warehouse, self.FEED) == MergeCounts(inserted=0, replaced=0)
        assert self.table(warehouse) == self.MERGED
        assert (
            list_partition_files(warehouse, detail.DETAIL_TABLE, TUESDAY)
            == tuesday_files
        )

    def test_merge_handles_out_of_order_batches(self, warehouse):
        self.merge(warehouse, self.FEED[::2])
        self.merge(warehouse, self.FEED[1::2])
        assert self.table(warehouse) == self.MERGED

    def test_interrupted_partition_overwrite_loses_no_data(self, warehouse):
        def delete_partition_files_and_fail(*_):
            for file in list_partition_files(warehouse, detail.DETAIL_TABLE, TUESDAY):
                file.unlink()
            raise Stopped

        correction = [make_message(9, TUESDAY, speed=70.0)]
        with patch.object(
            warehouse, "overwrite_partitions", delete_partition_files_and_fail
        ), pytest.raises(Stopped):
            self.merge(warehouse, correction)
        reopened = reopen_warehouse(warehouse)
        self.merge(reopened, correction)
        assert self.table(reopened) == [
            (MONDAY, None, 36),
            (MONDAY, None, 36),
            (TUESDAY, None, 36),
            (TUESDAY, 9, 70),
        ]

    def test_interrupted_file_move_loses_no_data(self, warehouse):
        def move_and_fail(*args, original_move=storage.move_parts):
            original_move(*args)
            raise Stopped

        with patch.object(storage, "move_parts", move_and_fail), pytest.raises(Stopped):
            self.merge(warehouse, [make_message(9, TUESDAY, speed=70.0)])
        assert self.table(reopen_warehouse(warehouse))[2:] == [
            (TUESDAY, None, 36),
            (TUESDAY, 9, 70),
        ]

    def test_skewed_merge_writes_lightly_updated_partition_once_without_shuffling_it(
        self, spark, warehouse, monkeypatch
    ):
        monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 200)
        detail.build_detail(
            warehouse,
            make_dataframe(
                spark,
                [make_reading(MONDAY, block_id=str(block)) for block in range(2000)],
            ),
        )
        feed = [
            make_message(0, MONDAY),
            *(
                make_message(block, TUESDAY, block_id=str(block))
                for block in range(1, 21)
            ),
        ]
        stages = collect_stage_metrics(spark, lambda: self.merge(warehouse, feed))
        assert sum(stage.shuffleWriteRecords() for stage in stages) < 1000
        assert sum(stage.outputRecords() for stage in stages) < 2100
        assert len(self.table(warehouse)) == 2020

    def test_repeated_merges_keep_file_count_bounded(self, warehouse):
        for block in range(2, 8):
            self.merge(warehouse, [make_message(block, MONDAY, block_id=str(block))])
        assert len(list_partition_files(warehouse, detail.DETAIL_TABLE, MONDAY)) <= 5
        assert len(self.table(warehouse)) == 10

    def test_interrupted_merge_is_not_applied_to_rebuilt_table(self, spark, warehouse):
        with patch.object(
            warehouse, "overwrite_partitions", side_effect=Stopped
        ), pytest.raises(Stopped):
            self.merge(warehouse, self.FEED)
        detail.build_detail(warehouse, make_dataframe(spark, [make_reading(MONDAY)]))
        assert self.table(warehouse) == [(MONDAY, None, 36)]


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_sketch_estimates_are_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    detail_pdf = (
        load_detail(spark, data_dir)
        .selectExpr("left(dt, 7) AS month", "block_id", "speed")
        .toArrow()
        .to_pandas()
    )
    estimates = queries.approx_monthly_rollup(spark, data_dir).collect()
    assert sorted(estimate.month for estimate in estimates) == sorted(
        {*detail_pdf["month"], "all"}
    )
    for estimate in estimates:
        group_pdf = (
            detail_pdf
            if estimate.month == "all"
            else detail_pdf[detail_pdf["month"] == estimate.month]
        )
        assert estimate.record_count == len(group_pdf)
        assert estimate.active_blocks == pytest.approx(
            group_pdf["block_id"].nunique(), rel=0.05, abs=2
        )
        for quantile, value in [(0.5, estimate.p50_speed), (0.95, estimate.p95_speed)]:
            assert (
                np.sum(group_pdf["speed"] < value)
                <= (quantile + 0.02) * len(group_pdf) + 1
            )
            assert (
                np.sum(group_pdf["speed"] <= value)
                >= (quantile - 0.02) * len(group_pdf) - 1
            )


def test_daily_sketch_size_is_bounded(spark):
    readings_df = spark.range(500_000).selectExpr(
        f"'{MONDAY}' AS dt", "string(id) AS block_id", "double(id) AS speed"
    )
    (summary,) = sketches.daily_sketches(readings_df).collect()
    assert len(summary.blocks) + len(summary.speeds) < 50_000


def test_refresh_after_append_reads_only_new_files(spark, built):
    marts.build_marts(built, monthly=True)
    corrupt_files(list_partition_files(built, detail.DETAIL_TABLE, TUESDAY))
    late_readings = [
        make_reading(TUESDAY, speed=12.0, exponent=None),
        make_reading(TUESDAY, block_id="new"),
        make_reading(WEDNESDAY),
    ]
    detail.append_readings(built, make_dataframe(spark, late_readings), "late")
    marts.refresh_marts(built)
    expected_detail_df = detail.to_stored_detail(
        built, make_dataframe(spark, [*TWO_DAY_READINGS, *late_readings])
    )
    for mart in marts.MART_KEYS:
        assert_tables_equal(built.read(mart.__name__), mart(expected_detail_df))


def test_retried_refresh_does_not_double_count_new_files(spark, built):
    marts.build_marts(built, monthly=True)
    detail.append_readings(
        built, make_dataframe(spark, [make_reading(TUESDAY)]), "late"
    )
    with patch.object(marts, "store_mart", side_effect=Stopped), pytest.raises(Stopped):
        marts.refresh_marts(built)
    marts.refresh_marts(built)
    assert built.read("mart_monthly_trend").first().total_records == 5


def test_large_partition_is_reloaded_by_multiple_tasks(
    spark, built, monkeypatch, configure
):
    monkeypatch.setattr(sizes, "LARGE_FILE_ROWS", 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    detail.reload_days(
        built,
        make_dataframe(
            spark, [make_reading(MONDAY, block_id=str(block)) for block in range(800)]
        ),
        1,
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows
        for file in list_partition_files(built, detail.DETAIL_TABLE, MONDAY)
    ]
    assert len(rows_per_file) > 1 and sum(rows_per_file) == 800
