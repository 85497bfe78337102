"""Profile the raw data and measure the bias introduced by the cleaning defaults."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_if, explode, expr, lit

from roadmetrics.cleaning import (
    DEFAULT_SPEED,
    MAX_INDEX,
    MIN_INDEX,
    filter_valid_readings,
    readings_with_measured_speed,
)
from roadmetrics.functions import clock, labels
from roadmetrics.functions.numbers import finite_or_null
from roadmetrics.schemas import MEASURES, RAW_COLUMNS, RAW_TYPES

# Per-column SQL predicates that match invalid non-null values.
INVALID_VALUE_CONDITIONS = {
    "block_id": "trim(block_id) = ''",
    "speed": "speed <= 0",
    "golen": "golen < 0",
    "time_stamp": "time_stamp <= 0",
    "period": f"period NOT BETWEEN 1 AND {clock.SLOTS_PER_DAY}",
    "exponent": f"exponent NOT BETWEEN {MIN_INDEX} AND {MAX_INDEX}",
    "go_time": "go_time < 0",
}


def raw_column_profile(raw: DataFrame) -> DataFrame:
    """Compute null, exact distinct and implausible value counts and the range of each raw column in one scan.

    Grouping sets first count rows per column and value. Within a grouping set all other columns
    are null, so a single expression over all columns yields the value of the grouped column.
    """
    column_name_cases = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'" for name in RAW_COLUMNS
    )
    numeric_casts = ", ".join(
        f"double({name})" for name, dtype in RAW_TYPES.items() if dtype != "string"
    )
    value_counts = (
        raw.withColumns({name: finite_or_null(name) for name in MEASURES})
        .groupingSets([[name] for name in RAW_COLUMNS], *RAW_COLUMNS)
        .agg(
            expr(f"CASE {column_name_cases} END").alias("column_name"),
            count("*").alias("copies"),
        )
        .selectExpr(
            "column_name",
            "copies",
            f"coalesce({numeric_casts}) AS number",
            f"block_id IS NOT NULL OR coalesce({numeric_casts}) IS NOT NULL AS is_present",
            f"{' OR '.join(INVALID_VALUE_CONDITIONS.values())} AS is_implausible",
        )
    )
    all_columns = raw.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(RAW_COLUMNS)).alias("column_name")
    )
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr("coalesce(sum(copies), 0)").alias("row_count"),
            expr("sum(IF(NOT is_present, copies, 0))").alias("null_count"),
            count_if("is_present").alias("distinct_count"),
            expr("sum(IF(is_implausible, copies, 0))").alias("implausible_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def cleaning_bias(raw: DataFrame) -> DataFrame:
    """Compare each block's average speed and jam rate after cleaning with those from measured values only."""
    is_jammed = f"exponent > {labels.HEAVY_INDEX}"
    return (
        filter_valid_readings(raw)
        .withColumn("measured", expr("IF(speed > 0, speed, NULL)"))
        .groupBy("block_id")
        .agg(
            count("*").alias("record_count"),
            expr("count_if(measured IS NULL)").alias("imputed_speeds"),
            expr(f"count_if({INVALID_VALUE_CONDITIONS['exponent']})").alias(
                "clamped_exponents"
            ),
            expr("count_if(exponent IS NULL)").alias("null_exponents"),
            avg(coalesce("measured", lit(DEFAULT_SPEED))).alias("avg_speed_cleaned"),
            avg("measured").alias("avg_speed_measured"),
            expr(f"100 * count_if({is_jammed} OR exponent IS NULL) / count(*)").alias(
                "jam_rate_cleaned"
            ),
            expr(f"try_divide(100 * count_if({is_jammed}), count(exponent))").alias(
                "jam_rate_measured"
            ),
        )
    )


def check_speed_consistency(raw: DataFrame, tolerance_pct: int = 20) -> DataFrame:
    """Return the block-days where a reported speed differs from length / travel time by more than the tolerance."""
    # |3.6 * golen / go_time - speed| > speed * tolerance, without division to avoid rounding errors at the threshold.
    is_mismatch = (
        f"abs(360 * golen - 100 * speed * go_time) > {tolerance_pct} * speed * go_time"
    )
    return (
        readings_with_measured_speed(raw)
        .filter("golen > 0 AND go_time > 0")
        .groupBy("block_id", "day_no")
        .agg(
            clock.format_day("day_no").alias("dt"),
            count("*").alias("checked_count"),
            count_if(expr(is_mismatch)).alias("mismatch_count"),
            avg("speed").alias("avg_speed"),
            expr("3.6D * sum(golen) / sum(go_time)").alias("implied_speed"),
        )
        .filter("mismatch_count > 0")
        .drop("day_no")
    )
