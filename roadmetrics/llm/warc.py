"""Read and write WARC archives, and deduplicate payloads using revisit records.

Reads and writes use Spark's built-in file sources, so they work on any storage Spark supports,
and its commit protocol prevents partial files when an executor is lost.
"""

import re
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from string import ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    nvl,
    replace,
    sha1,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.types import StructType

from roadmetrics import storage
from roadmetrics.llm.batches import (
    SLICE_BYTES,
    Columns,
    arrow_schema,
    to_bytes_list,
    map_slices,
    slice_batches,
)
from roadmetrics.operators.joins import look_up

# Maps record columns to the named fields defined by the WARC standard.
NAMED_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
CONCURRENT_TO = "WARC-Concurrent-To"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# A record's content block consists of its HTTP headers and a blank line (if it has headers), then its payload.
RECORD_SCHEMA = (
    f"{', '.join(f'{name} string' for name in NAMED_FIELDS)}, concurrent_to array<string>, "
    "other_fields array<struct<name: string, value: string>>, http_head string, payload binary"
)

_READ_SCHEMA = f"{RECORD_SCHEMA}, archive string, intact boolean"
_BLANK_LINE = b"\r\n\r\n"
_HEADER_FOLD = re.compile(r"\r\n[ \t]+")
_FIELD_TO_COLUMN = {field.lower(): name for name, field in NAMED_FIELDS.items()} | {
    "content-length": "length"
}


def payload_sha1(payload: Column | str) -> Column:
    """Return the payload's SHA-1 in uppercase Base32, as used in WARC files. Null is treated as empty."""
    digest = sha1(coalesce(payload, lit(b"")))
    groups = (
        lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*groups), digits + ascii_uppercase[:22], ascii_uppercase + "234567"
    )


def deduplicate_payloads(
    records: DataFrame, order_by: str = "date", min_bytes: int = 0
) -> DataFrame:
    """Add payload digests to responses and convert duplicates into revisit records with no payload.

    The first response per payload is retained, ordered by ``order_by`` (nulls first), then ``record_id``.
    Null payloads are treated as empty, and payloads under ``min_bytes`` are not deduplicated. The result
    follows ``RECORD_SCHEMA``. Only digests are aggregated, so this scales to any number of duplicates.
    """
    is_response = col("record_type") == "response"
    hashed_df = (
        records.select(*_record_columns(records), col(order_by).alias("place"))
        .withColumn("sha1", concat(lit("sha1:"), payload_sha1("payload")))
        .withColumn(
            "shared",
            when(
                is_response & (nvl(F.length("payload"), lit(0)) >= min_bytes),
                col("sha1"),
            ),
        )
    )
    originals_df = (
        hashed_df.filter("shared IS NOT NULL")
        .groupBy("shared")
        .agg(
            F.min(struct("place", "record_id")).record_id.alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    # Use record_id as the join key for all other records, since null keys would skew them into a single task.
    keyed_df = hashed_df.withColumn("shared", coalesce("shared", "record_id"))
    is_duplicate = col("record_id") != col("original")
    revisit = {
        "record_type": "revisit",
        "refers_to": col("original"),
        "profile": IDENTICAL_PAYLOAD,
        "payload": None,
    }
    updates = {
        name: when(is_duplicate, value).otherwise(col(name))
        for name, value in revisit.items()
    }
    updates["payload_digest"] = when(is_response, col("sha1")).otherwise(
        col("payload_digest")
    )
    return (
        look_up(keyed_df, originals_df, ["shared"], "left")
        .withColumns(updates)
        .select(arrow_schema(RECORD_SCHEMA).names)
    )


def write_archives(records: DataFrame, folder: str, compression_level: int = 1) -> None:
    """Write one ``.warc.gz`` file per partition to a new folder, with one gzip member per record.

    Null or missing ``RECORD_SCHEMA`` columns are omitted, and extra columns are ignored.
    Line breaks in field values are percent-encoded. Rows are not deduplicated.
    """

    def format_field(field: Column, value: Column) -> Column:
        for character, escape in (("\r", "%0D"), ("\n", "%0A")):
            value = replace(value, lit(character), lit(escape))
        return concat(field, lit(": "), value)

    def compress_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "member": [
                _to_gzip_member(record, compression_level)
                for record in to_bytes_list(batch["record"])
            ]
        }

    http_head = coalesce(
        concat(col("http_head").cast("binary"), lit(_BLANK_LINE)), lit(b"")
    )
    block = concat(http_head, coalesce("payload", lit(b"")))
    header = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        *(format_field(lit(field), col(name)) for name, field in NAMED_FIELDS.items()),
        transform(
            "concurrent_to",
            lambda record_id: format_field(lit(CONCURRENT_TO), record_id),
        ),
        transform(
            "other_fields", lambda field: format_field(field["name"], field["value"])
        ),
        concat(lit("Content-Length: "), F.length("block").cast("string")),
    )
    record_bytes = concat(
        header.cast("binary"), lit(_BLANK_LINE), "block", lit(_BLANK_LINE)
    ).alias("record")
    serialized_df = (
        records.select(_record_columns(records))
        .withColumn("block", block)
        .select(record_bytes)
    )
    members_df = map_slices(serialized_df, "record", compress_batch, "member binary")
    members_df.select(col("member").cast("string")).write.text(
        folder, compression="none", lineSep="\0"
    )
    storage.rename_parts(records.sparkSession, folder, ".txt", ".warc.gz")


def read_archives(
    spark: SparkSession, folder: str, ignore_corrupt_files: bool = False
) -> DataFrame:
    """Read records from a folder's ``.warc.gz`` and ``.warc`` files, adding ``archive`` and ``intact`` columns.

    Compressed files are streamed and can be any size; uncompressed files are loaded fully into memory.
    If a block does not match its declared length, ``intact`` is false and parsing resumes at the next
    header. Corrupt gzip data fails the job, unless ``ignore_corrupt_files`` is set, which skips the
    rest of that file. Field names are case-insensitive, and an empty folder yields no rows.
    """
    schema = arrow_schema(_READ_SCHEMA)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            zip(to_bytes_list(batch["archive"]), to_bytes_list(batch["value"]))
            for batch in slice_batches(batches, "value")
        )
        records, size = [], 0
        for archive, values in groupby(chain.from_iterable(parts), itemgetter(0)):
            for record in _parse_records(
                chunk for _, value in values for chunk in value.split(_BLANK_LINE)
            ):
                records.append(record | {"archive": archive})
                size += len(record["payload"]) + 512
                if size >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, size = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    reader = spark.read.option("ignoreCorruptFiles", ignore_corrupt_files)
    gzip_df = reader.text(
        folder, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    plain_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.warc")
    columns = ["_metadata.file_path AS archive", "binary(value) AS value"]
    return (
        gzip_df.selectExpr(columns)
        .union(plain_df.selectExpr(columns))
        .mapInArrow(parse_partition, _READ_SCHEMA)
    )


def _record_columns(records: DataFrame) -> list[Column]:
    return [
        (col(field.name) if field.name in records.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(RECORD_SCHEMA)
    ]


def _to_gzip_member(record: bytes, compression_level: int) -> bytes:
    """Return a gzip member without its trailing zero byte, which the text writer adds as the line separator.

    That byte is the most significant byte of the record's length. For records of 16 MiB or more it
    is nonzero, so an empty member is appended to provide the trailing zero.
    """
    member = zlib.compress(record, compression_level, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _parse_records(chunks: Iterator[bytes]) -> Iterator[dict]:
    """Parse one file's records from its blank-line-delimited chunks."""
    for chunk in chunks:
        if not (header := chunk.lstrip()).startswith(b"WARC/"):
            continue
        record = _parse_header(header.decode(errors="replace"))
        declared_length = record.pop("length", "")
        length = (
            int(declared_length)
            if declared_length.isdecimal() and len(declared_length) < 20
            else -1
        )
        # If a block ends with CRLF, the delimiter matches two bytes early.
        parts, size = [], -len(_BLANK_LINE)
        while size < length - 2 and (part := next(chunks, None)) is not None:
            parts.append(part)
            size += len(_BLANK_LINE) + len(part)
        block = _BLANK_LINE.join(parts) + b"\r\n" * (size == length - 2)
        if record.get("content_type", "").lower().startswith("application/http"):
            http_head, _, block = block.partition(_BLANK_LINE)
            record["http_head"] = http_head.decode(errors="replace")
        yield record | {"payload": block, "intact": size in (length, length - 2)}


def _parse_header(header: str) -> dict:
    record = {"concurrent_to": [], "other_fields": []}
    for line in _HEADER_FOLD.sub(" ", header).split("\r\n")[1:]:
        field, _, value = line.partition(":")
        if column := _FIELD_TO_COLUMN.get(field.lower()):
            record[column] = value.strip(" \t")
        elif field.lower() == CONCURRENT_TO.lower():
            record["concurrent_to"].append(value.strip(" \t"))
        else:
            record["other_fields"].append((field, value.strip(" \t")))
    return record
