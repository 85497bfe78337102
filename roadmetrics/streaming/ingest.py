"""Exactly-once ingestion of the feed and newly landed files into the detail table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, regexp_extract

from roadmetrics.cleaning import enrich, has_key
from roadmetrics.schemas import DETAIL_COLUMNS
from roadmetrics.session import run_concurrently
from roadmetrics.sources import raw_csv
from roadmetrics.storage import checkpoint
from roadmetrics.streaming.feed import MAX_BYTES_PER_BATCH, stream_reader
from roadmetrics.streaming.jobs import StreamJob
from roadmetrics.streaming.sinks import BatchTable, MessageTable, create_empty_batch
from roadmetrics.warehouse import detail
from roadmetrics.warehouse.catalog import Warehouse
from roadmetrics.warehouse.corrections import merge_deliveries

FEED_QUARANTINE_TABLE = "feed_quarantine"
LOAD_LOG_TABLE = "load_log"


def detail_ingest(
    warehouse: Warehouse, feed: DataFrame, hourly_files: bool = False
) -> StreamJob:
    """Build a job that deduplicates messages into the detail table, quarantining keyless ones by arrival date.

    With ``hourly_files``, a backlog is written to separate files per arrival hour, as if loaded hourly.
    """

    def get_invalid_messages(messages_df: DataFrame) -> DataFrame:
        return messages_df.filter(~has_key(warehouse.zone)).withColumn(
            "dt", expr("string(date(arrived_at))")
        )

    detail_table = MessageTable(
        warehouse, detail.DETAIL_TABLE, detail.open_detail(warehouse)
    )
    quarantine_table = MessageTable(
        warehouse, FEED_QUARANTINE_TABLE, get_invalid_messages(feed)
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        write_detail = partial(
            detail_table.add, detail.to_stored_detail(warehouse, batch_df), hourly_files
        )
        run_concurrently(
            batch_df.sparkSession,
            [
                write_detail,
                partial(quarantine_table.add, get_invalid_messages(batch_df)),
            ],
        )

    def read_result() -> DataFrame:
        return detail_table.read().select("delivery_id", *DETAIL_COLUMNS)

    return StreamJob(
        "feed_detail",
        warehouse,
        feed,
        write_batch,
        read_result,
        [detail_table, quarantine_table],
    )


def corrections_ingest(warehouse: Warehouse, feed: DataFrame) -> StreamJob:
    """Build a job that upserts each reading's latest delivery into the detail table, replacing rows from any source.

    Every batch rewrites the affected day partitions, so this job is best run with a long trigger interval.
    """

    def write_batch(batch_df: DataFrame, _: int) -> None:
        merge_deliveries(warehouse, batch_df)

    detail.open_detail(warehouse)
    return StreamJob(
        "feed_corrections",
        warehouse,
        feed,
        write_batch,
        partial(detail.read_detail, warehouse),
    )


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    line_separator: str | None = None,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the lines of every new file under ``folder``, each with its source location."""
    reader = stream_reader(spark, raw_csv.LINE_SCHEMA, max_bytes_per_batch).options(
        **raw_csv.reader_options(line_separator)
    )
    return (
        reader.format("text").load(folder).selectExpr(raw_csv.LINE_WITH_SOURCE_COLUMNS)
    )


def build_csv_landing_job(warehouse: Warehouse, lines_df: DataFrame) -> StreamJob:
    """Build a job that cleans and loads new files into the detail table. Its result is the load log, one row per file."""

    def build_log_entries(raw_df: DataFrame) -> DataFrame:
        load_stats_df = (
            enrich(raw_df, zone=warehouse.zone)
            .groupBy("source_file")
            .agg(
                count("*").alias("loaded_rows"),
                F.min("dt").alias("first_dt"),
                F.max("dt").alias("last_dt"),
                F.sum("speed").alias("speed_sum"),
            )
        )
        raw_counts_df = raw_df.groupBy("source_file").agg(count("*").alias("raw_rows"))
        return raw_counts_df.join(load_stats_df, "source_file", "left").fillna(
            0, ["loaded_rows"]
        )

    load_log_table = BatchTable(
        warehouse,
        LOAD_LOG_TABLE,
        build_log_entries(raw_csv.raw_rows(create_empty_batch(lines_df))),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_df = checkpoint(raw_csv.raw_rows(batch_df))
        detail.append_readings(warehouse, raw_df, "landing", batch_id)
        load_log_table.add(build_log_entries(raw_df), batch_id)

    return StreamJob(
        "landing",
        warehouse,
        lines_df,
        write_batch,
        load_log_table.read,
        [load_log_table],
    )


def loads_per_file_id(load_log_df: DataFrame) -> DataFrame:
    """Aggregate the load log by the ID in each source path's ``file_id=N`` folder."""
    file_id = regexp_extract("source_file", r".*/file_id=(-?\d+)/", 1).try_cast(
        "bigint"
    )
    return load_log_df.groupBy(file_id.alias("file_id")).agg(
        F.sum("raw_rows").alias("raw_rows"),
        F.sum("loaded_rows").alias("loaded_rows"),
        expr("sum(raw_rows - loaded_rows)").alias("dropped_rows"),
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        expr("try_divide(sum(speed_sum), sum(loaded_rows))").alias("avg_speed"),
    )
