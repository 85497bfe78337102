"""Tests that partition sizes stay bounded as the input grows. All readings are synthetic."""

import pytest
from pyspark.sql import DataFrame

from roadmetrics.models.jam_onset import build_jam_examples
from roadmetrics.operators import sizes
from roadmetrics.quality.versions import dedupe_readings
from roadmetrics.schemas import MEASURES
from tests.builders import HOUR, SLOT, to_epoch_millis


@pytest.fixture(autouse=True)
def small_sorts(monkeypatch) -> None:
    monkeypatch.setattr(sizes, "ROWS_PER_SORT", 1000, raising=False)


def readings(spark, num_blocks: int) -> DataFrame:
    """Generate free-flow readings for 20 consecutive slots per block."""
    return spark.range(20 * num_blocks).selectExpr(
        "string(id DIV 20) AS block_id",
        f"{to_epoch_millis('2024-03-04 08:00')} + id % 20 * {SLOT} AS time_stamp",
        "int(97 + id % 20) AS period",
        *(f"3D AS {name}" for name in ("speed", "golen", "exponent", "go_time")),
    )


def max_partition_rows(df: DataFrame) -> int:
    return max(
        row[1]
        for row in df.checkpoint()
        .selectExpr("spark_partition_id()")
        .groupBy(1)
        .count()
        .collect()
    )


@pytest.mark.parametrize("blocks", [500, 2000])
def test_jam_examples_have_bounded_partition_size(spark, blocks):
    examples_df = build_jam_examples(readings(spark, blocks))
    assert examples_df.count() == 19 * blocks
    assert max_partition_rows(examples_df) < 2000


def test_dedupe_has_bounded_partition_size(spark):
    assert (
        max_partition_rows(dedupe_readings(readings(spark, 2000), hot_key_rows=200))
        < 2000
    )


def test_dedupe_keeps_each_block_hour_in_one_partition(spark):
    deduped_df = dedupe_readings(readings(spark, 50)).checkpoint()
    assert (
        deduped_df.selectExpr(
            "block_id", f"time_stamp DIV {HOUR}", "spark_partition_id()"
        )
        .distinct()
        .count()
        == 2 * 50
    )


@pytest.mark.parametrize("millis, period", [("id", "1"), ("id", "NULL"), ("0", "id")])
def test_dedupe_splits_high_cardinality_block_hour_across_partitions(
    spark, millis, period
):
    key_exprs = [
        "'1' AS block_id",
        f"bigint({millis}) AS time_stamp",
        f"int({period}) AS period",
    ]
    raw_df = spark.range(20_000).selectExpr(
        *key_exprs, *(f"3D AS {name}" for name in MEASURES)
    )
    assert max_partition_rows(dedupe_readings(raw_df, hot_key_rows=200)) < 2000


def test_dedupe_splits_heavily_duplicated_block_hour_across_partitions(spark):
    raw_df = readings(spark, 1).crossJoin(spark.range(2000)).drop("id")
    assert max_partition_rows(dedupe_readings(raw_df, hot_key_rows=8000)) < 6
