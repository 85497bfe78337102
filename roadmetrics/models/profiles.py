"""Nearest-neighbour search and clustering of blocks by daily congestion profile."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit

from roadmetrics.cleaning import readings_with_index
from roadmetrics.operators.neighbours import find_nearest_neighbours
from roadmetrics.operators.ordering import with_rank
from roadmetrics.operators.sizes import checkpoint_summary

HOURS = 24

# Profile distances up to this value are treated as floating-point error from averaging.
PROFILE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Clustering:
    """Each block's ``cluster_no`` and ``distance`` to its centroid, and each cluster's centroid ``profile``."""

    blocks: DataFrame
    means: DataFrame


def daily_profiles(raw: DataFrame, min_readings: int = 200) -> DataFrame:
    """Compute the mean index by hour of day for blocks with enough readings, filling gaps with the block mean."""
    return (
        readings_with_index(raw)
        .groupBy("block_id", "hour")
        .agg(count("*").alias("exponents"), F.sum("exponent").alias("total"))
        .groupBy("block_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(hour, total / exponents))) AS hourly"
            ),
            expr("sum(total) / sum(exponents) AS overall"),
            F.sum("exponents").alias("exponents"),
        )
        .filter(col("exponents") >= min_readings)
        .selectExpr(
            "block_id",
            f"transform(sequence(0, {HOURS - 1}), h -> coalesce(hourly[h], overall)) AS profile",
        )
    )


def similar_blocks(
    profiles: DataFrame, k: int = 5, approx_factor: float = 1.1
) -> DataFrame:
    """Find each block's ``k`` approximate nearest neighbours.

    Each distance is at most ``approx_factor`` times that of the exact neighbour at the same rank.
    """
    vectors = profiles.selectExpr("block_id AS id", "profile AS vector")
    return find_nearest_neighbours(vectors, k, approx_factor).withColumnRenamed(
        "id", "block_id"
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, tolerance: float = 0.005
) -> Clustering:
    """Run k-means until the fraction of blocks that would be reassigned is at most ``tolerance``.

    Clusters are initialized from quantiles of mean congestion and each iteration only improves on
    them, so no seed or iteration limit is needed. An empty cluster is reinitialized with the
    profile farthest from its nearest centroid.
    """
    profiles = checkpoint_summary(profiles)
    num_blocks = profiles.count()
    assignments = _assign_quantile_groups(profiles, num_blocks, num_clusters)
    means, _ = _update_centroids(assignments, col("cluster_no"))
    # Detect cycles, which occur only when blocks swap between clusters that differ by floating-point error alone.
    visited = []
    while num_blocks and means not in visited[:-1]:
        visited.append(means)
        centroids = list(means.values())
        replacements = (
            _farthest_profile(profiles, centroids)
            if len(centroids) < num_clusters
            else []
        )
        nearest = _nearest_centroid(centroids + replacements)["cluster_no"]
        next_means, num_reassigned = _update_centroids(assignments, nearest)
        if not replacements and num_reassigned <= tolerance * num_blocks:
            break
        assignments, means = profiles.withColumn("cluster_no", nearest), next_means

    when_clauses = " ".join(
        f"WHEN cluster_no = {cluster_no} THEN {_array_literal_sql(mean)}"
        for cluster_no, mean in means.items()
    )
    distance = (
        expr(_distance_sql(f"CASE {when_clauses} END")) if num_blocks else lit(0.0)
    )
    return Clustering(
        blocks=assignments.select("block_id", "cluster_no", distance.alias("distance")),
        means=assignments.groupBy("cluster_no").agg(_mean_profile()),
    )


def _assign_quantile_groups(
    profiles: DataFrame, num_blocks: int, num_groups: int
) -> DataFrame:
    """Split blocks into equal-sized groups by mean congestion, assigning any remainder to the lowest groups."""
    size, remainder = divmod(num_blocks, num_groups)
    cutoff_rank = remainder * (size + 1)
    with_level = profiles.withColumn(
        "level", expr("aggregate(profile, 0D, (sum, value) -> sum + value)")
    )
    group_sql = f"IF(rank <= {cutoff_rank}, ceil(rank / {size + 1}), {remainder} + ceil((rank - {cutoff_rank}) / {max(size, 1)}))"
    return with_rank(with_level, "rank", ["level", "block_id"]).withColumn(
        "cluster_no", expr(group_sql).cast("int")
    )


def _update_centroids(
    assignments: DataFrame, cluster_no: Column
) -> tuple[dict[int, list[float]], int]:
    """Return the centroids under a new cluster assignment and the number of reassigned blocks."""
    groups = (
        assignments.withColumn("new_no", cluster_no)
        .groupBy("new_no")
        .agg(_mean_profile(), expr("count_if(new_no != cluster_no) AS moved"))
        .collect()
    )
    return {group.new_no: group.profile for group in sorted(groups)}, sum(
        group.moved for group in groups
    )


def _mean_profile() -> Column:
    return expr(
        "array("
        + ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS))
        + ") AS profile"
    )


def _farthest_profile(
    profiles: DataFrame, centroids: list[list[float]]
) -> list[list[float]]:
    """Return a list with the profile farthest from its nearest centroid, or ``[]`` if all match a centroid."""
    candidates = profiles.withColumn(
        "distance", _nearest_centroid(centroids)["distance"]
    ).filter(col("distance") > PROFILE_TOLERANCE)
    return [
        row.profile for row in candidates.orderBy(desc("distance"), "block_id").head(1)
    ]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    centroids_sql = ", ".join(_array_literal_sql(centroid) for centroid in centroids)
    candidate_sql = (
        f"struct({_distance_sql('centre')} AS distance, position + 1 AS cluster_no)"
    )
    return expr(
        f"array_min(transform(array({centroids_sql}), (centre, position) -> {candidate_sql}))"
    )


def _distance_sql(other: str) -> str:
    return f"sqrt(aggregate(zip_with(profile, {other}, (a, b) -> (a - b) * (a - b)), 0D, (sum, part) -> sum + part))"


def _array_literal_sql(values: list[float]) -> str:
    return "array(" + ", ".join(f"{value!r}D" for value in values) + ")"
