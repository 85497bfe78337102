"""Check that a salted join matches a regular join and spreads hot keys across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from roadmetrics.operators.joins import salted_left_join
from tests.comparing import rows_of


@pytest.fixture
def sides(spark):
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key"
    return spark.range(4000).selectExpr("id", key_expr), spark.range(1000).selectExpr(
        "id AS key", "-id AS found"
    )


def test_matches_left_join_for_hot_rare_unmatched_and_null_keys(sides):
    skewed_df, lookup_df = sides
    assert rows_of(salted_left_join(skewed_df, lookup_df, "key", "id")) == rows_of(
        skewed_df.join(lookup_df, "key", "left")
    )


def test_hot_key_is_spread_across_partitions_without_aqe(sides, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    partition_stats = (
        salted_left_join(*sides, "key", "id")
        .groupBy(spark_partition_id())
        .agg(count("*"), F.max("found"))
    )
    assert max(row_count for _, row_count, _ in partition_stats.collect()) < 500
