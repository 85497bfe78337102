"""Exact percentiles from value counts.

Sensors usually report at a fixed resolution, so counting rows per value reduces any number of readings
to a few thousand rows per group before the shuffle. That costs about as much as a quantile sketch.
``has_high_cardinality`` checks this assumption; if it fails, each group is split across many tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from roadmetrics.operators.ordering import with_running_total_by_ranges


def with_percentiles(
    counts: DataFrame,
    value: str,
    percentiles: Mapping[str, int],
    by: Sequence[str],
    *,
    split: bool,
) -> DataFrame:
    """Add each group's percentiles of ``value`` to all its rows, one column per entry of ``percentiles``.

    Each row of ``counts`` is weighted by its ``readings`` column. A percentile is the smallest
    value with at least that percentage of the values at or below it. ``split`` is the result of
    ``has_high_cardinality``; it affects only the query plan, not the output.
    """
    percentile_exprs = {
        name: F.min(F.expr(f"IF(_up_to * 100 >= _size * {percent}, {value}, NULL)"))
        for name, percent in percentiles.items()
    }
    add_percentiles = _add_by_ranges if split else _add_by_window
    return add_percentiles(counts, value, percentile_exprs, list(by)).select(
        *counts.columns, *percentiles
    )


def _add_by_window(
    counts: DataFrame, value: str, reached: Mapping[str, Column], by: list[str]
) -> DataFrame:
    cumulative_window = Window.partitionBy(*by).orderBy(value)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "_up_to": F.sum("readings").over(cumulative_window),
            "_size": F.sum("readings").over(group_window),
        }
    ).withColumns({name: expr.over(group_window) for name, expr in reached.items()})


def _add_by_ranges(
    counts: DataFrame, value: str, reached: Mapping[str, Column], by: list[str]
) -> DataFrame:
    cumulative_df = with_running_total_by_ranges(
        counts, "_up_to", col("readings"), [value], by
    )
    with_group_size = _join_group_aggregates(
        cumulative_df, cumulative_df, {"_size": F.sum("readings")}, by
    )
    return _join_group_aggregates(cumulative_df, with_group_size, reached, by)


def _join_group_aggregates(
    df: DataFrame, source_df: DataFrame, agg_exprs: Mapping[str, Column], by: list[str]
) -> DataFrame:
    """Aggregate ``source_df`` per group and join the results to every row of that group in ``df``."""
    aggregated_df = source_df.groupBy(*by).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    if by:
        return df.join(aggregated_df, by)
    return df.withColumn(
        "_values", aggregated_df.select(struct(*agg_exprs)).scalar()
    ).select(*df.columns, "_values.*")
