"""Reproducible random sampling for small extracts of the raw data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

HASH_RANGE = 2**64


def sample_rows(df: DataFrame, size: int = 1000, seed: int = 42) -> DataFrame:
    """Sample ``size`` rows from a Parquet table uniformly without replacement.

    Each row is hashed on its content, file name and row index, and the rows with the lowest hashes
    are selected. Duplicate rows are therefore sampled independently, and the result does not depend
    on cluster size or task retries.
    """
    # Prefilter so that each task emits only candidate rows. The probability of too few is below 1e-80.
    fraction = min(1.0, (2 * size + 200) / max(df.count(), 1))
    hash_threshold = min(int(fraction * HASH_RANGE), HASH_RANGE - 1) - HASH_RANGE // 2
    row_hash = xxhash64(
        lit(seed), "_metadata.file_name", "_metadata.row_index", *df.columns
    )
    return (
        df.withColumn("ticket", row_hash)
        .filter(col("ticket") <= hash_threshold)
        .orderBy("ticket")
        .limit(size)
        .drop("ticket")
    )
