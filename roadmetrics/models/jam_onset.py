"""Predict the probability that an uncongested block becomes congested within 30 minutes.

A logistic regression combines the block's current and recent index with its historical jam rate
for the same half hour and day type.
"""

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, expr, lit

from roadmetrics.functions import clock, labels
from roadmetrics.operators.sizes import broadcast_if_small, checkpoint_summary
from roadmetrics.storage import checkpoint
from roadmetrics.timeseries.series import slots_by_block
from roadmetrics.warehouse.catalog import Warehouse

JAM_RATE_TABLE = "jam_onset_habits"
WEIGHT_TABLE = "jam_onset_weights"

HORIZON_SLOTS = 6
JAM_RATE_KEYS = ["block_id", "is_weekend", "half_hour"]

# Smooth with a pseudo-count of one jam-free half hour, so that a single day cannot push the rate to 1.
JAM_RATE_EXPR = f"coalesce(jams, 0) / (coalesce(cases, 0) + {HORIZON_SLOTS})"

# Bin width for each feature. Binning lets any number of examples be aggregated into
# roughly ten thousand weighted rows before fitting.
FEATURE_BIN_WIDTHS = {
    "exponent": 0.25,
    "recent_mean": 0.25,
    "recent_peak": 1,
    "habit": 0.05,
}


def build_jam_examples(raw: DataFrame) -> DataFrame:
    """Label uncongested five-minute slots that have data in the next 30 minutes, and add backward-looking features."""
    slot_window = Window.partitionBy("block_id").orderBy("slot_no")
    future_peak = F.max("exponent").over(slot_window.rangeBetween(1, HORIZON_SLOTS))
    examples = (
        slots_by_block(raw)
        .withColumns(
            {
                "jam_followed": future_peak > labels.CONGESTED_INDEX,
                "recent_mean": avg("exponent").over(slot_window.rangeBetween(-2, 0)),
                "recent_peak": F.max("exponent").over(
                    slot_window.rangeBetween(-HORIZON_SLOTS, 0)
                ),
            }
        )
        .filter(f"exponent <= {labels.CONGESTED_INDEX} AND jam_followed IS NOT NULL")
    )
    return clock.with_calendar(
        examples, col("slot_no") * clock.SLOT_SECONDS
    ).withColumn("half_hour", expr("hour * 2 + quarter_hour DIV 2"))


def train_jam_onset(warehouse: Warehouse, raw: DataFrame, before_day: str) -> None:
    """Train in one pass over the rows before ``before_day`` and overwrite the saved model."""
    examples = build_jam_examples(
        raw.filter(col("time_stamp") < clock.midnight_epoch_ms(before_day))
    )
    count_exprs = {"cases": count("*"), "jams": count_if("jam_followed")}

    # Exclude each example's own day from its jam rate to avoid target leakage.
    rate_window = Window.partitionBy(JAM_RATE_KEYS).orderBy("day_no")
    all_days = rate_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    current_day = rate_window.rangeBetween(Window.currentRow, Window.currentRow)
    out_of_fold = examples.withColumns(
        {
            name: n.over(all_days) - n.over(current_day)
            for name, n in count_exprs.items()
        }
    )

    training_cols = [*FEATURE_BIN_WIDTHS, "label"]
    grouped_counts = checkpoint(
        _with_features(out_of_fold)
        .withColumn("label", col("jam_followed").cast("double"))
        .groupingSets([JAM_RATE_KEYS, training_cols], *JAM_RATE_KEYS, *training_cols)
        .agg(*(n.alias(name) for name, n in count_exprs.items()))
    )
    weights = _fit(
        checkpoint_summary(
            grouped_counts.filter("label IS NOT NULL").select(*training_cols, "cases")
        )
    )
    warehouse.replace(
        JAM_RATE_TABLE,
        grouped_counts.filter("block_id IS NOT NULL").select(
            *JAM_RATE_KEYS, *count_exprs
        ),
    )
    warehouse.replace(
        WEIGHT_TABLE, warehouse.spark.createDataFrame(pa.Table.from_pylist([weights]))
    )


def predict_jam_onset(warehouse: Warehouse, raw: DataFrame, from_day: str) -> DataFrame:
    """Score examples on or after ``from_day`` with the saved model, returning probabilities and actual outcomes."""
    weights = warehouse.read(WEIGHT_TABLE).first()
    lookback_start_ms = (
        clock.midnight_epoch_ms(from_day) - HORIZON_SLOTS * clock.SLOT_SECONDS * 1000
    )
    examples = build_jam_examples(
        raw.filter(col("time_stamp") >= lookback_start_ms)
    ).filter(col("day_no") >= clock.day_number(from_day))
    log_odds = sum(
        (col(name) * weights[name] for name in FEATURE_BIN_WIDTHS),
        lit(weights["intercept"]),
    )
    return _with_features(
        examples.join(
            broadcast_if_small(warehouse.read(JAM_RATE_TABLE)), JAM_RATE_KEYS, "left"
        )
    ).select(
        "block_id",
        col("event_time").alias("slot_start"),
        "jam_followed",
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("habit", expr(f"sqrt({JAM_RATE_EXPR})")).withColumns(
        {
            name: expr(f"rint({name} / {bin_width}D) * {bin_width}D")
            for name, bin_width in FEATURE_BIN_WIDTHS.items()
        }
    )


def _fit(examples: DataFrame) -> dict[str, float]:
    """Fit the intercept and feature weights, falling back to a smoothed base rate if either class is absent."""
    class_counts = dict(examples.groupBy("label").sum("cases").collect())
    if len(class_counts) < 2:
        odds = (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
        return {"intercept": math.log(odds), **dict.fromkeys(FEATURE_BIN_WIDTHS, 0.0)}
    training = examples.withColumn(
        "features", array_to_vector(array(*FEATURE_BIN_WIDTHS))
    )
    model = LogisticRegression(weightCol="cases", regParam=1e-4, tol=1e-4).fit(training)
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURE_BIN_WIDTHS, model.coefficients.toArray().tolist())),
    }
