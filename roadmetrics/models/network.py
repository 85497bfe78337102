"""Infer block connectivity from congestion correlation, since no table provides block locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from roadmetrics.operators.correlation import (
    SERIES_PER_TILE,
    CorrelationRule,
    collect_series,
    summarize_correlation_edges,
)
from roadmetrics.operators.graphs import find_component_roots
from roadmetrics.storage import checkpoint
from roadmetrics.timeseries.series import index_series

CORRELATED_LINK_RULE = CorrelationRule(min_correlation=0.9, min_shared=24)


def co_congestion_groups(
    raw: DataFrame,
    rule: CorrelationRule = CORRELATED_LINK_RULE,
    tile_size: int = SERIES_PER_TILE,
) -> DataFrame:
    """Group blocks into connected components, linking those whose hourly mean indexes are correlated."""
    series = checkpoint(
        collect_series(index_series(raw, "hour_no"), "block_id", "hour_no", "exponent")
    )
    edge_summaries = summarize_correlation_edges(series, rule, tile_size)
    link_counts = checkpoint(
        edge_summaries.groupBy("id", "root").agg(F.sum("links").alias("links"))
    )
    roots = find_component_roots(
        link_counts.filter("id != root").selectExpr("id AS node", "root")
    )
    members = (
        series.select("id")
        .unionByName(link_counts.drop("root"), allowMissingColumns=True)
        .unionByName(roots.withColumnRenamed("node", "id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            expr("coalesce(min(root), id) AS group_id"),
            expr("coalesce(sum(links), 0) AS link_count"),
        )
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return members.join(group_sizes, "group_id").selectExpr(
        "id AS block_id", "group_id", "group_size", "link_count"
    )
