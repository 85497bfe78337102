"""The twelve predefined SQL queries.

Each query returns a label and a value column. They read the ``by_time``, ``by_block`` and
``by_speed`` rollups, so the whole pack scans the detail table once instead of twelve times.
"""

from pyspark.sql import DataFrame, SparkSession

from roadmetrics.analyses.overview import correlations_from_rollups
from roadmetrics.analyses.tallies import build_rollups
from roadmetrics.functions import labels

# Coarse speed buckets, and the lower bound in km/h of each bucket after the first.
SPEED_RANGES = ("<20", "20-35", "35-50", ">50")
SPEED_RANGE_EDGES = (20, 35, 50)

VOLUME_SQL = "sum(readings)"
MEAN_SPEED_SQL = "round(try_divide(sum(speed_sum), sum(readings)), 2)"
MEAN_INDEX_SQL = "round(try_divide(sum(exponent_sum), sum(exponent_count)), 2)"


def _group_by_sql(label_col: str, value_expr: str, source: str) -> str:
    return f"SELECT {label_col} AS label, {value_expr} AS value FROM {{{source}}} GROUP BY {label_col}"


def _top_n_sql(limit: int, direction: str, query: str) -> str:
    return f"{query} ORDER BY value {direction} NULLS LAST, label LIMIT {limit}"


QUERY_TEMPLATES = {
    1: f"""SELECT stack(2, 'total_records', volume, 'avg_speed', speed) AS (label, value)
           FROM (SELECT double(coalesce({VOLUME_SQL}, 0)) AS volume, {MEAN_SPEED_SQL} AS speed FROM {{by_time}})""",
    2: _group_by_sql("congestion_level", VOLUME_SQL, "by_time"),
    3: _group_by_sql("hour", VOLUME_SQL, "by_time"),
    4: _top_n_sql(5, "ASC", _group_by_sql("hour", MEAN_SPEED_SQL, "by_time")),
    5: _top_n_sql(5, "DESC", _group_by_sql("hour", VOLUME_SQL, "by_time")),
    6: _group_by_sql("weekday_name", VOLUME_SQL, "by_time"),
    7: _top_n_sql(10, "DESC", _group_by_sql("block_id", MEAN_INDEX_SQL, "by_block")),
    8: _top_n_sql(10, "DESC", _group_by_sql("block_id", VOLUME_SQL, "by_block")),
    9: _group_by_sql("day_type", MEAN_SPEED_SQL, "by_time"),
    10: _group_by_sql("time_slot", VOLUME_SQL, "by_time"),
    11: _group_by_sql("speed_range", VOLUME_SQL, "by_speed"),
    12: "SELECT 'corr' AS label, speed_exponent_corr AS value FROM {correlations}",
}


def execute_query_pack(spark: SparkSession, detail_table: str) -> DataFrame:
    """Run all queries against a detail table and union the results as ``query_no``, ``label`` and ``value``."""
    rollups = build_rollups(
        spark.table(detail_table), correlations=["speed_exponent_corr"]
    )
    bucketed_speeds = rollups.by_speed.withColumn(
        "band", labels.band_number("speed_min", SPEED_RANGE_EDGES)
    )
    queries = [
        f"SELECT {query_no} AS query_no, string(label) AS label, double(value) AS value FROM ({query})"
        for query_no, query in QUERY_TEMPLATES.items()
    ]
    return spark.sql(
        " UNION ALL ".join(queries),
        by_time=rollups.by_time.withColumn("day_type", labels.day_type()),
        by_block=rollups.by_block,
        by_speed=bucketed_speeds.withColumn(
            "speed_range", labels.label_at("band", SPEED_RANGES)
        ),
        correlations=correlations_from_rollups(rollups),
    )
