"""Query entry points for the models.

Each query takes a SparkSession and a data directory and returns a DataFrame. Any tables it writes
go to a scratch directory that exists for the lifetime of the application.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from roadmetrics.models import (
    block_effects,
    block_fits,
    forecast,
    imputation,
    jam_onset,
    network,
    profiles,
    sensor_faults,
    speed_limits,
)
from roadmetrics.sources.tables import load_readings
from roadmetrics.warehouse.catalog import Warehouse

log = logging.getLogger(__name__)

# Train/test cutoff: forecasts are trained on earlier days and evaluated from this day onward.
FIRST_FORECAST_DAY = "2024-04-01"


def index_speed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of congestion index on speed for each block."""
    return block_fits.index_speed_fit(load_readings(spark, data_dir))


def block_speed_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each block's daily mean speed."""
    return block_fits.block_speed_shift(load_readings(spark, data_dir))


def block_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-block thresholds for speed outliers."""
    return speed_limits.block_speed_limits(load_readings(spark, data_dir))


def adjusted_block_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each block's congestion index, adjusted for the hours in which it reports."""
    return block_effects.adjusted_block_index(load_readings(spark, data_dir))


def co_congestion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group blocks with correlated congestion."""
    return network.co_congestion_groups(load_readings(spark, data_dir))


def detect_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each block-day as faulty, a real incident or normal."""
    return sensor_faults.detect_sensor_faults(load_readings(spark, data_dir))


def similar_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each block's five approximate nearest neighbours by daily congestion profile."""
    return profiles.similar_blocks(
        profiles.daily_profiles(load_readings(spark, data_dir))
    )


def cluster_block_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign blocks to five clusters by daily congestion profile, and save the centroids."""
    clustering = profiles.cluster_profiles(
        profiles.daily_profiles(load_readings(spark, data_dir))
    )
    Warehouse.scratch(spark).replace("cluster_profiles", clustering.means)
    return clustering.blocks


def forecast_hourly_speed(
    spark: SparkSession, data_dir: str, first_day: str = FIRST_FORECAST_DAY
) -> DataFrame:
    """Save and return a one-week hourly speed forecast with actuals, and log its error metrics."""
    warehouse = Warehouse.scratch(spark)
    raw = load_readings(spark, data_dir)
    predictions = warehouse.replace(
        "speed_forecast", forecast.forecast_hourly_speed(raw, first_day)
    )
    log.info(
        "forecast errors: %s", forecast.forecast_errors(predictions).first().asDict()
    )
    return predictions.drop("baseline_speed")


def predict_jam_onset(
    spark: SparkSession, data_dir: str, first_day: str = FIRST_FORECAST_DAY
) -> DataFrame:
    """Train and save the jam onset model, then score uncongested slots from ``first_day`` onward."""
    warehouse = Warehouse.scratch(spark)
    raw = load_readings(spark, data_dir)
    jam_onset.train_jam_onset(warehouse, raw, before_day=first_day)
    return jam_onset.predict_jam_onset(warehouse, raw, from_day=first_day)


def impute_missing_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the speed imputer, then estimate missing and held-out speeds."""
    warehouse = Warehouse.scratch(spark)
    raw = load_readings(spark, data_dir)
    imputation.train_speed_imputer(warehouse, raw)
    return imputation.estimate_speeds(warehouse, raw)


def classify_missing_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the level classifier, predict missing and held-out levels, and log the confusion matrix."""
    warehouse = Warehouse.scratch(spark)
    raw = load_readings(spark, data_dir)
    imputation.train_level_classifier(warehouse, raw)
    predictions = warehouse.replace(
        "predicted_levels", imputation.predict_levels(warehouse, raw)
    )
    for true_level, predicted_level, count in imputation.confusion_counts(
        predictions
    ).collect():
        log.info(
            "held out as %s, predicted as %s: %d", true_level, predicted_level, count
        )
    return predictions
