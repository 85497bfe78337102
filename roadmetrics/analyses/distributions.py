"""Distributions of readings by congestion level, speed range and time slot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from roadmetrics.analyses.tallies import (
    count,
    mean,
    percentage,
    avg_speed_and_index,
    to_partial_aggregates,
)
from roadmetrics.functions import labels

HISTOGRAM_EDGES = tuple(range(10, 90, 10))


def congestion_dist(traffic_df: DataFrame) -> DataFrame:
    """Return the count, percentage and averages per congestion level, by descending count."""
    return (
        to_partial_aggregates(traffic_df)
        .groupBy("congestion_level")
        .agg(
            count().alias("record_count"),
            *avg_speed_and_index(),
            mean("go_time").alias("avg_go_time"),
        )
        .withColumn("percentage", percentage("record_count"))
        .select(
            "congestion_level",
            "record_count",
            "percentage",
            "avg_speed",
            "avg_exponent",
            "avg_go_time",
        )
        .orderBy(desc("record_count"), "congestion_level")
    )


def index_histogram(traffic_df: DataFrame) -> DataFrame:
    """Return the count, percentage and mean speed per congestion index bin (one per level), lowest first."""
    return (
        to_partial_aggregates(traffic_df)
        .groupBy("congestion_level")
        .agg(count().alias("count"), mean("speed").alias("avg_speed"))
        .withColumn("level_no", labels.position_of("congestion_level", labels.LEVELS))
        .withColumns(
            {
                "exponent_range": labels.label_at("level_no", labels.LEVEL_RANGES),
                "percentage": percentage("count"),
            }
        )
        .orderBy("level_no")
        .select("exponent_range", "count", "percentage", "avg_speed")
    )


def speed_band_distribution(
    traffic_df: DataFrame, bin_edges: Sequence[float], bin_labels: Sequence[str]
) -> DataFrame:
    """Return the count and percentage per speed bin defined by ascending ``bin_edges``, slowest first.

    For input pre-aggregated by speed bucket, the edges must align with bucket boundaries, as integers do.
    """
    if len(bin_labels) != len(bin_edges) + 1:
        raise ValueError(
            f"{len(bin_edges)} edges make {len(bin_edges) + 1} bands, but there are {len(bin_labels)} names"
        )
    return (
        to_partial_aggregates(traffic_df)
        .groupBy(labels.band_number("speed_min", bin_edges).alias("band"))
        .agg(count().alias("count"))
        .withColumns(
            {
                "speed_range": labels.label_at("band", bin_labels),
                "percentage": percentage("count"),
            }
        )
        .orderBy("band")
        .select("speed_range", "count", "percentage")
    )


def speed_histogram(
    traffic_df: DataFrame,
    bin_edges: Sequence[int] = HISTOGRAM_EDGES,
    unit: str = " km/h",
) -> DataFrame:
    """Return a speed histogram with bins labeled by their edges, 10 km/h wide by default."""
    range_labels = [
        f"{low}-{high}" for low, high in zip((0, *bin_edges), bin_edges)
    ] + [f">{bin_edges[-1]}"]
    return speed_band_distribution(
        traffic_df, bin_edges, [label + unit for label in range_labels]
    )


def speed_grades(traffic_df: DataFrame) -> DataFrame:
    """Return the count and percentage for the five speed grades, slowest first."""
    grades_df = speed_band_distribution(
        traffic_df, labels.SPEED_GRADE_EDGES, labels.SPEED_GRADES
    )
    return grades_df.withColumnsRenamed(
        {"speed_range": "speed_grade", "count": "record_count"}
    )


def time_slot_dist(traffic_df: DataFrame) -> DataFrame:
    """Return the count, percentage and averages for morning peak, evening peak and off-peak, in that order."""
    return (
        to_partial_aggregates(traffic_df)
        .groupBy("time_slot")
        .agg(count().alias("record_count"), *avg_speed_and_index())
        .withColumn("percentage", percentage("record_count"))
        .select("time_slot", "record_count", "percentage", "avg_speed", "avg_exponent")
        .orderBy(labels.position_of("time_slot", labels.TIME_SLOTS))
    )
