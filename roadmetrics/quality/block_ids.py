"""Detect block ids that are likely formatting variants of the same id.

The warehouse matches ids exactly, so each variant counts as a separate block. This check only
reports the candidates; whether to merge them is up to the data provider.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lower, regexp_replace, translate, trim

from roadmetrics.storage import checkpoint

FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"


def normalize_block_id(block_id: str) -> Column:
    """Trim and lowercase an id, convert full-width digits to ASCII, and strip leading zeros if it is numeric."""
    normalized = lower(trim(translate(block_id, FULL_WIDTH_DIGITS, ASCII_DIGITS)))
    return regexp_replace(normalized, r"\A(?=[0-9]++\z)0+(?=[0-9])", "")


def find_block_id_variants(detail: DataFrame) -> DataFrame:
    """Map each variant id to the most frequent id with the same normalized form; ties go to the smaller id."""
    counts = checkpoint(
        detail.groupBy("block_id").agg(count("*").alias("record_count"))
    )
    normalized_ids = counts.withColumn("plain", normalize_block_id("block_id"))
    canonical = normalized_ids.groupBy("plain").agg(
        expr("min(struct(-record_count AS rarity, block_id)) AS usual")
    )
    return (
        normalized_ids.join(canonical, "plain")
        .filter("block_id != usual.block_id")
        .selectExpr(
            "block_id",
            "record_count",
            "usual.block_id AS usual_id",
            "-usual.rarity AS usual_record_count",
        )
    )
