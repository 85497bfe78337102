"""SQL audit of warehouse tables: row counts and block coverage against the detail table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from roadmetrics.warehouse.catalog import Warehouse
from roadmetrics.warehouse.detail import DETAIL_TABLE


def audit_tables(
    warehouse: Warehouse, labels: Mapping[str, str] | None = None
) -> DataFrame:
    """Count each table's rows, distinct blocks, blocks not in the detail table, and detail blocks missing from it.

    ``labels`` maps the tables to audit to their output labels; by default all are audited under their own names.
    Tables without ``block_id`` get only a row count. Each table is scanned once and none is modified.
    """
    stored_tables = warehouse.attach_all()
    labels = labels or dict(zip(stored_tables, stored_tables))
    tables = list(dict.fromkeys([DETAIL_TABLE, *labels]))
    block_id_flags = ["block_id" in warehouse.read(table).columns for table in tables]
    union_sql = " UNION ALL ".join(
        f"SELECT {index} AS number, {'block_id' if has_block_id else 'NULL'} AS block_id FROM {warehouse.name(table)}"
        for index, (table, has_block_id) in enumerate(zip(tables, block_id_flags))
    )
    values_sql = ", ".join(
        f"({index}, :label{index}, {has_block_id})"
        for index, has_block_id in enumerate(block_id_flags)
    )
    return warehouse.spark.sql(
        f"""
        WITH blocks AS (
            SELECT number, block_id, count(*) AS row_count, min(number) OVER (PARTITION BY block_id) = 0 AS is_known
            FROM ({union_sql}) GROUP BY number, block_id),
        counts AS (
            SELECT number, sum(row_count) AS row_count, count(block_id) AS blocks,
                count(block_id) FILTER (WHERE is_known) AS known
            FROM blocks GROUP BY number),
        filled AS (
            SELECT table_name, nvl(row_count, 0) AS row_count, max(nvl(known, 0)) OVER () AS in_detail,
                IF(has_blocks, nvl(blocks, 0), NULL) AS block_count, IF(has_blocks, nvl(known, 0), NULL) AS known
            FROM (VALUES {values_sql}) AS tables(number, table_name, has_blocks) LEFT JOIN counts USING (number))
        SELECT table_name, row_count, block_count,
            block_count - known AS unknown_blocks, in_detail - known AS absent_blocks
        FROM filled WHERE table_name IS NOT NULL""",
        {f"label{index}": labels.get(table) for index, table in enumerate(tables)},
    )
