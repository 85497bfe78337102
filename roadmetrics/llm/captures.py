"""Group WARC records into one nested row per capture using their concurrent-to IDs.

Crawlers link the records of a transaction in different ways: request to response, response to
request, or metadata to either. Links are therefore treated as undirected edges and traversed
breadth-first from the responses, joining on IDs only. Records can be in any file and in any order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    when,
)

from roadmetrics.operators.joins import look_up
from roadmetrics.storage import checkpoint

# Record types that hold the captured content.
RESPONSE_TYPES = ["response", "revisit", "resource"]

RECORDS_PER_ROW = 1000


def assemble_captures(
    records_df: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Return one row per capture: ``capture_id``, ``part``, ``response``, ``requests``, ``metadata`` and ``others``.

    Each record is a struct of all its columns, and arrays are sorted by ID, then by content. A record
    is assigned to the nearest linked response, revisit or resource, with ties broken by smallest ID.
    A record with no path to one forms its own capture with a null response. A record without an ID
    gets a ``capture_id`` hashed from its content. Additional responses with the same ID go to
    ``others``. Only ``warcinfo`` records, which describe a file, are dropped.

    To bound row size, a capture with more than ``records_per_row`` records, including duplicates, is
    split into multiple parts with the response in part 0. ``records_df`` is scanned twice, or three
    times if any capture is oversized.
    """
    keyed_df = records_df.filter("record_type IS DISTINCT FROM 'warcinfo'").select(
        coalesce("record_id", concat(lit("unnamed:"), md5(to_json(struct("*"))))).alias(
            "id"
        ),
        coalesce("record_type", lit("")).isin(RESPONSE_TYPES).alias("is_response"),
        struct("*").alias("record"),
    )
    links_df = checkpoint(keyed_df.select("id", "is_response", "record.concurrent_to"))
    ids_df = checkpoint(
        links_df.groupBy("id").agg(
            bool_or("is_response").alias("is_response"), count("*").alias("size")
        )
    )
    responses_df = ids_df.filter("is_response").selectExpr(
        "id", "size", "id AS capture_id"
    )
    resolved_df = _resolve_capture_ids(
        ids_df.filter("NOT is_response").select("id", "size"), responses_df, links_df
    )
    part_counts_df = (
        responses_df.union(resolved_df)
        .groupBy("capture_id")
        .agg(ceil(F.sum("size") / records_per_row).alias("parts"))
    )
    assigned_df = keyed_df.join(resolved_df, "id", "left").selectExpr(
        "nvl(capture_id, id) AS capture_id", "is_response", "record"
    )
    with_parts_df = _assign_parts(
        assigned_df, checkpoint(part_counts_df.filter("parts > 1")), records_per_row
    )

    def collect_sorted_records(condition: Column) -> Column:
        return array_sort(
            collect_list(when(condition, col("record"))), _compare_by_id_and_content
        )

    record_type = coalesce("record.record_type", lit(""))
    return (
        with_parts_df.groupBy("capture_id", "part")
        .agg(
            collect_sorted_records(col("is_response")).alias("responses"),
            collect_sorted_records(record_type == "request").alias("requests"),
            collect_sorted_records(record_type == "metadata").alias("metadata"),
            collect_sorted_records(
                ~record_type.isin("request", "metadata", *RESPONSE_TYPES)
            ).alias("others"),
        )
        .selectExpr(
            "capture_id",
            "part",
            "IF(part = 0, get(responses, 0), NULL) AS response",
            "requests",
            "metadata",
            "concat(slice(responses, IF(part = 0, 2, 1), size(responses)), others) AS others",
        )
    )


def with_originals(captures_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Add an ``original`` column with the response in ``records_df`` that a capture revisits, or null if none.

    The join is salted to avoid skew: revisits of one response are spread across all partitions, and
    the response is replicated only for the salts in use.
    """
    num_salts = int(records_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    referenced_df = (
        records_df.filter("refers_to IS NOT NULL")
        .groupBy(col("refers_to").alias("_original_id"))
        .agg(expr(f"collect_set(pmod(xxhash64(record_id), {num_salts})) AS salts"))
    )
    responses_df = records_df.filter("record_type = 'response'").selectExpr(
        "record_id AS _original_id", "struct(*) AS original"
    )
    originals_df = responses_df.join(referenced_df, "_original_id").dropDuplicates(
        ["_original_id"]
    )
    salted_df = originals_df.selectExpr(
        "_original_id", "explode(salts) AS _salt", "original"
    )
    # Key non-revisits by their capture ID, since a shared null join key would send them all to the same tasks.
    join_keys = {
        "_original_id": expr("coalesce(response.refers_to, 'none:' || capture_id)"),
        "_salt": expr(f"pmod(xxhash64(response.record_id), {num_salts})"),
    }
    return (
        captures_df.withColumns(join_keys)
        .join(salted_df, list(join_keys), "left")
        .drop(*join_keys)
    )


def _resolve_capture_ids(
    unresolved_df: DataFrame, responses_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Give each ``id`` the nearest response's ``capture_id`` by breadth-first search, falling back to its own ID."""
    edges_df = links_df.select("id", explode("concurrent_to").alias("neighbour"))
    undirected_edges_df = edges_df.union(edges_df.select("neighbour", "id"))
    frontier_df, resolved_dfs = responses_df, []
    while True:
        reached_df = undirected_edges_df.join(
            frontier_df.withColumnRenamed("id", "neighbour"), "neighbour"
        )
        hop_df = checkpoint(
            unresolved_df.join(
                reached_df.groupBy("id").agg(F.min("capture_id").alias("capture_id")),
                "id",
                "left",
            )
        )
        frontier_df = hop_df.filter("capture_id IS NOT NULL")
        unresolved_df = hop_df.filter("capture_id IS NULL").drop("capture_id")
        resolved_dfs.append(frontier_df)
        if unresolved_df.isEmpty() or frontier_df.isEmpty():
            return reduce(
                DataFrame.union,
                resolved_dfs,
                unresolved_df.withColumn("capture_id", col("id")),
            )


def _assign_parts(
    records_df: DataFrame, oversized_df: DataFrame, records_per_row: int
) -> DataFrame:
    """Add a ``part`` number to each record, which is 0 unless its capture is in ``oversized_df``.

    Duplicate records are indistinguishable, and numbering them in arrival order would not be
    deterministic after an executor failure. Instead, they are deduplicated with a count and then
    re-expanded in runs assigned to consecutive parts.
    """
    if oversized_df.isEmpty():
        return records_df.withColumn("part", lit(0))
    distinct_df = checkpoint(
        look_up(records_df, oversized_df, ["capture_id"])
        .groupBy(
            "capture_id",
            "parts",
            "is_response",
            sha2(_serialize_record("record"), 256).alias("digest"),
        )
        .agg(first("record").alias("record"), count("*").alias("copies"))
    )
    first_response_df = (
        distinct_df.filter("is_response")
        .groupBy("capture_id")
        .agg(F.min("digest").alias("first_digest"))
    )
    first_part_expr = "IF(digest = first_digest, 0, pmod(xxhash64(digest), parts))"
    split_df = (
        look_up(distinct_df, first_response_df, ["capture_id"], "left")
        .withColumn(
            "run", expr(f"explode(sequence(0L, (copies - 1) DIV {records_per_row}))")
        )
        .withColumn("part", expr(f"int(({first_part_expr} + run) % parts)"))
        .repartition(
            int(records_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "capture_id",
            "part",
        )
        .withColumn(
            "copy",
            expr(
                f"explode(sequence(1, least({records_per_row}, copies - run * {records_per_row})))"
            ),
        )
    )
    single_part_df = look_up(
        records_df, oversized_df, ["capture_id"], "left_anti"
    ).withColumn("part", lit(0))
    return single_part_df.union(split_df.select(single_part_df.columns))


def _serialize_record(record: Column | str) -> Column:
    """Serialize a record of any schema to JSON. The default format would truncate timestamps to milliseconds."""
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    return to_json(
        record,
        {
            "timestampFormat": f"{timestamp_format}XXX",
            "timestampNTZFormat": timestamp_format,
        },
    )


def _compare_by_id_and_content(one: Column, other: Column) -> Column:
    return coalesce(
        _compare_values(one.record_id, other.record_id),
        _compare_values(_serialize_record(one), _serialize_record(other)),
        lit(0),
    )


def _compare_values(one: Column, other: Column) -> Column:
    return when(one < other, -1).when(one > other, 1)
