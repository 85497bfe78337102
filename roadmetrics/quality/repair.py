"""Repair raw readings: canonicalize block ids, fix timestamps, deduplicate, and quarantine invalid rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, isnull, when

from roadmetrics.cleaning import has_key
from roadmetrics.functions import clock
from roadmetrics.operators.joins import look_up
from roadmetrics.quality.block_ids import find_block_id_variants
from roadmetrics.quality.versions import dedupe_readings, sampled_key_hash
from roadmetrics.schemas import RAW_COLUMNS
from roadmetrics.session import run_concurrently
from roadmetrics.storage import checkpoint
from roadmetrics.warehouse.catalog import Warehouse

REPAIRED_TABLE = "repaired_readings"
QUARANTINE_TABLE = "unplaced_readings"
COUNT_TABLE = "repair_counts"

REPAIR_FLAGS = ["respelled_id", "stamp_in_seconds", "date_only_stamp"]
IS_REPAIRED = " OR ".join(REPAIR_FLAGS)


def repair_readings(raw: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Repair ids and timestamps, adding a flag per repair, the ``original`` row and any quarantine ``reason``.

    Ids are mapped to their most frequent variant, positive ten-digit timestamps are treated as epoch
    seconds, and timestamps at local midnight are shifted to the slot given by ``period``.
    """
    id_mapping = find_block_id_variants(raw.filter(has_key())).select(
        "block_id", "usual_id"
    )
    is_epoch_seconds = f"time_stamp BETWEEN {10**9} AND {10**10 - 1}"
    is_midnight = f"pmod(millis, {clock.DAY_SECONDS * 1000}) = {(clock.DAY_SECONDS - clock.UTC_OFFSET) * 1000}"
    repaired_ms = f"IF(date_only_stamp, millis + (period - 1) * {clock.SLOT_SECONDS * 1000}L, millis)"
    min_ms = clock.midnight_epoch_ms(first_day)
    max_ms = clock.midnight_epoch_ms(last_day) + clock.DAY_SECONDS * 1000 - 1
    return (
        look_up(raw, id_mapping, ["block_id"], "left")
        .selectExpr(
            "* EXCEPT (block_id, time_stamp, usual_id)",
            f"struct({', '.join(RAW_COLUMNS)}) AS original",
            "usual_id IS NOT NULL AS respelled_id",
            f"coalesce({is_epoch_seconds}, false) AS stamp_in_seconds",
            "IF(stamp_in_seconds, time_stamp * 1000, time_stamp) AS millis",
            f"coalesce({is_midnight} AND period BETWEEN 2 AND {clock.SLOTS_PER_DAY}, false) AS date_only_stamp",
            "coalesce(usual_id, block_id) AS block_id",
        )
        # Without explode, the repair would be inlined into every timestamp filter, making code too large to compile.
        .selectExpr("*", f"explode(array({repaired_ms})) AS time_stamp")
        .selectExpr(
            "* EXCEPT (millis)",
            f"""CASE WHEN coalesce(trim(block_id), '') = '' THEN 'no_block'
                     WHEN time_stamp IS NULL THEN 'no_stamp'
                     WHEN time_stamp NOT BETWEEN {min_ms} AND {max_ms} THEN 'day_out_of_range' END AS reason""",
        )
    )


def store_repaired_readings(
    warehouse: Warehouse, raw: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Overwrite the repaired, quarantine and count tables, and return the row count per repair type.

    The repaired table has the raw columns, so the detail table can be built from it. The quarantine,
    the counts and the sample used to detect hot keys share a single scan.
    """
    repaired = repair_readings(raw, first_day, last_day)
    valid = repaired.filter("reason IS NULL").withColumn(
        "repaired_copies", expr(f"int({IS_REPAIRED})")
    )
    key_hash = when(isnull("reason"), sampled_key_hash()).alias("key_hash")
    flagged = repaired.select("original", "reason", *REPAIR_FLAGS, key_hash)
    audit_rows = checkpoint(
        flagged.filter(f"reason IS NOT NULL OR {IS_REPAIRED} OR key_hash IS NOT NULL")
    )

    conditions = {name: f"{name} AND reason IS NULL" for name in REPAIR_FLAGS} | {
        "quarantined": "reason IS NOT NULL"
    }
    count_exprs = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    counts_by_hash = checkpoint(
        audit_rows.groupBy("key_hash").agg(count("*").alias("count"), *count_exprs)
    )
    sampled_key_counts = counts_by_hash.filter("key_hash IS NOT NULL")
    counts = counts_by_hash.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in conditions)
    )
    tables = {
        REPAIRED_TABLE: dedupe_readings(
            valid, summed=["repaired_copies"], hits=sampled_key_counts
        ).drop("versions"),
        QUARANTINE_TABLE: audit_rows.filter("reason IS NOT NULL").select(
            "original.*", "reason"
        ),
        COUNT_TABLE: counts.unpivot([], counts.columns, "repair", "row_count"),
    }
    return run_concurrently(
        warehouse.spark,
        [partial(warehouse.replace, *table) for table in tables.items()],
    )[-1]
