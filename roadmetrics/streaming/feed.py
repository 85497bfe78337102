"""Streaming source for the reading feed, and per-message arrival delay."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from roadmetrics.functions import clock
from roadmetrics.schemas import INPUT_SCHEMAS

MAX_DELAY_MILLIS = 2 * clock.HOUR_SECONDS * 1000

# Limits the micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30


def stream_reader(
    spark: SparkSession, schema: str, max_bytes_per_batch: int
) -> DataStreamReader:
    """Return a reader for new files of any age. By default, Spark skips files over a week older than the newest seen."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=max_bytes_per_batch, maxFileAge="36500d"
    )


def read_feed(
    spark: SparkSession, path: str, max_bytes_per_batch: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream messages from a folder of Parquet files or from a single file."""
    # The file source requires a folder or a glob. Converting the path to a glob also supports single files.
    glob_pattern = re.sub(r"(\w)/?$", r"[\1]", path)
    return stream_reader(
        spark, INPUT_SCHEMAS["reading_feed"], max_bytes_per_batch
    ).parquet(glob_pattern)


def with_delay(messages_df: DataFrame) -> DataFrame:
    """Add ``delay_millis`` (arrival time minus event time) and ``is_timely`` (a delay of zero to two hours)."""
    # Use double arithmetic so that an extreme timestamp from a faulty clock cannot cause an overflow.
    delay = expr(f"({clock.ARRIVAL_MICROS} - 1000D * time_stamp) / 1000")
    return messages_df.withColumns(
        {"delay_millis": delay, "is_timely": delay.between(0, MAX_DELAY_MILLIS)}
    )
