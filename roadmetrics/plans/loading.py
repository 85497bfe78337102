"""Batch and streaming loads into the detail table that keep the marts up to date."""

from dataclasses import replace

from pyspark.sql import DataFrame

from roadmetrics import storage
from roadmetrics.sources.api_pages import parse_page_readings
from roadmetrics.sources.tables import read_input
from roadmetrics.streaming.jobs import StreamJob
from roadmetrics.warehouse import detail, marts
from roadmetrics.warehouse.catalog import Warehouse


def append_pages(warehouse: Warehouse, responses_path: str) -> None:
    """Append readings from landed API responses. Idempotent: the same files are loaded only once."""
    readings = parse_page_readings(
        read_input(warehouse.spark, responses_path, "api_pages")
    )
    detail.append_readings(
        warehouse,
        readings,
        f"pages-{storage.compute_fingerprint(warehouse.spark, responses_path)}",
    )
    refresh_marts_if_built(warehouse)


def refresh_marts_if_built(warehouse: Warehouse) -> None:
    """Refresh the marts if any exist in this warehouse."""
    if any(map(warehouse.has, marts.ALL_MARTS)):
        marts.refresh_marts(warehouse)


def with_mart_refresh(job: StreamJob) -> StreamJob:
    """Wrap a detail table ingest job to refresh the marts for the changed days after each micro-batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        job.write_batch(batch, batch_id)
        refresh_marts_if_built(job.warehouse)

    return replace(job, write_batch=write_batch)
