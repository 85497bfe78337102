"""Skew-tolerant lookup joins and cross joins of single-row DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from roadmetrics.operators.sizes import broadcast_if_small
from roadmetrics.storage import checkpoint


def look_up(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a computed lookup, broadcasting the lookup to avoid a shuffle if it is small enough.

    Spark cannot predict the output size of an aggregation, and would shuffle both sides before
    runtime statistics are available.
    """
    # Re-alias the columns to avoid ambiguous self-join references, as the lookup may derive from ``rows``.
    checkpointed_df = checkpoint(lookup).toDF(*lookup.columns)
    return rows.join(broadcast_if_small(checkpointed_df), list(on), how)


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left join materialized rows to a lookup of any size, salting the join key with a hash of ``spread_by``.

    A lookup row is replicated only for the salts that occur with its key, so rare keys add little overhead.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(num_salts)))
    salted_lookup = (
        salted_df.select(join_key, "_salt").distinct().join(lookup, join_key)
    )
    return salted_df.join(
        salted_lookup.toDF(*salted_lookup.columns), [join_key, "_salt"], "left"
    ).drop("_salt")


def cross_join_single_rows(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    subqueries = {
        f"_row{index}": other.select(struct("*")).scalar()
        for index, other in enumerate(others)
    }
    return first.withColumns(subqueries).select(
        *first.columns, *(f"{name}.*" for name in subqueries)
    )
