"""Model-based imputation of missing speeds and congestion levels, improving on the cleaning defaults.

Both models are saved to the warehouse, so later runs can score without retraining. Every fifth
day of the month is held out of training, and those rows are also scored to measure the error.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    dayofmonth,
    expr,
    isnotnull,
    isnull,
    max_by,
    struct,
)

from roadmetrics.cleaning import enrich
from roadmetrics.functions import clock, labels
from roadmetrics.models.speed_curve import VALID_SPEED_RANGE, SpeedCurves
from roadmetrics.warehouse.catalog import Warehouse

SPEED_MODEL = "speed_imputer"
LEVEL_MODEL = "level_classifier"
SPEED_RATIO_TABLE = f"{LEVEL_MODEL}_paces"

# Ratio of speed to the block's free-flow speed (`pace`), in 2% buckets. Valid speeds yield at most about 500 buckets.
SPEED_RATIO_BUCKET_EXPR = (
    "floor(50 * (coalesce(log_speed, log_implied) - free_log_speed))"
)


def is_held_out() -> Column:
    """Return whether an enriched reading belongs to the holdout set."""
    return dayofmonth(clock.day_number_to_date("day_no")) % 5 == 0


def train_speed_imputer(warehouse: Warehouse, raw: DataFrame) -> None:
    """Fit speed curves on the training split and overwrite the saved model."""
    SpeedCurves.fit(enrich(raw).filter(~is_held_out())).save(warehouse, SPEED_MODEL)


def estimate_speeds(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Estimate missing and held-out speeds from each reading's other fields.

    The implied speed (length / travel time) and the block's speed curve prediction are weighted by
    their training accuracy. If neither is available, fall back to the block's typical speed.
    """
    to_score = enrich(raw).filter(is_held_out() | isnull("measured_speed"))
    log_estimate = """coalesce(
        IF(has_curve, implied_weight * log_implied + (1 - implied_weight) * on_curve, NULL),
        log_implied, on_curve, typical_log_speed)"""
    min_log_speed, max_log_speed = (math.log(speed) for speed in VALID_SPEED_RANGE)
    return (
        SpeedCurves.load(warehouse, SPEED_MODEL)
        .attach(to_score)
        .withColumn("on_curve", expr("free_log_speed + slope * exponent"))
        .selectExpr(
            "block_id",
            "time_stamp",
            "period",
            "measured_speed",
            f"exp(least(greatest({log_estimate}, {min_log_speed}), {max_log_speed})) AS estimated_speed",
        )
    )


def train_level_classifier(warehouse: Warehouse, raw: DataFrame) -> None:
    """Learn the most frequent level per speed ratio bucket on the training split and overwrite the saved model."""
    training = enrich(raw).filter(~is_held_out() & isnotnull("exponent"))
    curves = SpeedCurves.fit(training)
    curves.save(warehouse, LEVEL_MODEL)
    mode_by_bucket = (
        curves.attach(training)
        .groupBy(expr(SPEED_RATIO_BUCKET_EXPR).alias("pace"), "congestion_level")
        .count()
        .filter("pace IS NOT NULL")
        .groupBy("pace")
        .agg(
            max_by("congestion_level", struct("count", "congestion_level")).alias(
                "pace_level"
            )
        )
    )
    warehouse.replace(SPEED_RATIO_TABLE, mode_by_bucket)


def predict_levels(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Predict the congestion level from the speed ratio for readings that are held out or have no index.

    Buckets unseen in training fall back to inverting the block's speed curve. Readings with no
    measured or implied speed get the level of the block's typical index.
    """
    to_score = enrich(raw).filter(is_held_out() | isnull("exponent"))
    index_from_curve = (
        "try_divide(coalesce(log_speed, log_implied) - free_log_speed, slope)"
    )
    return (
        SpeedCurves.load(warehouse, LEVEL_MODEL)
        .attach(to_score)
        .selectExpr(
            "*",
            f"{SPEED_RATIO_BUCKET_EXPR} AS pace",
            f"coalesce({index_from_curve}, typical_index) AS likely_index",
        )
        .join(broadcast(warehouse.read(SPEED_RATIO_TABLE)), "pace", "left")
        .select(
            "block_id",
            "time_stamp",
            "period",
            expr("IF(exponent IS NULL, NULL, congestion_level)").alias("true_level"),
            coalesce("pace_level", labels.congestion_level("likely_index")).alias(
                "predicted_level"
            ),
        )
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count held-out readings by true and predicted level."""
    return (
        predictions.filter("true_level IS NOT NULL")
        .groupBy("true_level", "predicted_level")
        .count()
    )
