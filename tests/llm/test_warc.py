"""Tests for lossless WARC round trips and grouping records into captures. All records are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, substring_index

from roadmetrics.llm.captures import assemble_captures, with_originals
from roadmetrics.llm.style_tree import extract_main_text
from roadmetrics.llm.warc import read_archives, deduplicate_payloads, write_archives
from tests.comparing import rows_of
from tests.llm.corpora import make_dataframe, add_conflicting_columns

PAYLOADS_SCHEMA = "record_id string, record_type string, payload binary"
LINKS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"


def members(data: bytes) -> list[bytes]:
    decompressed = []
    while data:
        decompressor = zlib.decompressobj(31)
        decompressed.append(decompressor.decompress(data))
        data = decompressor.unused_data
    return decompressed


def summarize_captures(captures) -> list[tuple]:
    id_columns = (
        col(f"{name}.record_id")
        for name in ("response", "requests", "metadata", "others")
    )
    return rows_of(captures.select(substring_index("capture_id", ":", 1), *id_columns))


def test_arbitrary_bytes_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"WARC/1.1\r\nContent-Length: 3",
        b"\0",
        b"\xff\xfe",
        b"text",
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(1500)
    ] + [b"long " * 3_500_000]
    rows = [(f"<{i:04}>", "resource", payload) for i, payload in enumerate(payloads)]
    records = add_conflicting_columns(
        make_dataframe(spark, rows, PAYLOADS_SCHEMA), "block", "record"
    ).withColumn("target_uri", lit("é\r\nx"))
    write_archives(records, str(tmp_path / "out"))
    parsed_df = read_archives(spark, str(tmp_path / "out"))
    columns = ["record_id", "record_type", "payload", "target_uri", "intact"]
    assert rows_of(parsed_df.select(columns)) == [
        (*row, "é%0D%0Ax", True) for row in rows
    ]
    gzip_members = [
        member
        for file in tmp_path.glob("out/*.warc.gz")
        for member in members(file.read_bytes())
        if member
    ]
    assert len(gzip_members) == len(rows) and all(
        member.startswith(b"WARC/1.1\r\nWARC-Type") for member in gzip_members
    )


def test_reads_third_party_and_corrupt_archives(spark, tmp_path):
    block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nbody\r\n\r\nmore"
    valid_record = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <a>\r\nWARC-Concurrent-To: <b>\r\n"
        b"WARC-Concurrent-To: <c>\r\nX-Note: one\r\n  two\r\nContent-Type: application/http\r\n"
        b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(block), block)
    )
    record_without_length = (
        b"WARC/1.0\r\nWARC-Record-ID: <d>\r\n\r\nstray\r\n\r\njunk\r\n\r\n"
    )
    (tmp_path / "one.warc.gz").write_bytes(
        gzip.compress(record_without_length + valid_record)
    )
    (tmp_path / "two.warc").write_bytes(
        valid_record + valid_record.replace(b"<a>", b"<e>")[:-12]
    )
    parsed_df = read_archives(spark, str(tmp_path))
    assert rows_of(parsed_df.select("record_id", "intact")) == [("<a>", True)] * 2 + [
        ("<d>", False),
        ("<e>", False),
    ]
    expected = (
        ["<b>", "<c>"],
        [("X-Note", "one two")],
        "HTTP/1.1 200 OK\r\nServer: x",
        b"body\r\n\r\nmore",
    )
    assert (
        parsed_df.filter("intact")
        .select("concurrent_to", "other_fields", "http_head", "payload")
        .first()
        == expected
    )


def test_truncated_archive_fails_unless_skipping_is_enabled(spark, tmp_path):
    first, second = (
        b"WARC/1.1\r\nContent-Length: 99999\r\n\r\n%s\r\n\r\n" % (byte * 99_999)
        for byte in (b"a", b"b")
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:-20]
    )
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_archives(spark, str(tmp_path)).collect()
    assert rows_of(
        read_archives(spark, str(tmp_path), True).filter("intact").select("payload")
    ) == [(b"a" * 99_999,)]


def test_duplicate_payloads_become_revisits_of_first_record(spark):
    rows = [
        ("c", "response", b"same"),
        ("a", "response", b"same"),
        ("b", "request", b"same"),
    ]
    rows += [("d", "response", None), ("e", "response", b"")]
    records = add_conflicting_columns(
        make_dataframe(spark, rows, PAYLOADS_SCHEMA), "original", "shared", "place"
    )
    deduped_df = deduplicate_payloads(records, "place")
    same_digest, empty_digest = (
        "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        for data in (b"same", b"")
    )
    assert rows_of(
        deduped_df.select(
            "record_id", "record_type", "refers_to", "payload", "payload_digest"
        )
    ) == [
        ("a", "response", None, b"same", same_digest),
        ("b", "request", None, b"same", None),
        ("c", "revisit", "a", None, same_digest),
        ("d", "response", None, None, empty_digest),
        ("e", "revisit", "d", None, empty_digest),
    ]
    resolved_df = with_originals(assemble_captures(deduped_df), deduped_df).filter(
        "original IS NOT NULL"
    )
    assert rows_of(resolved_df.select("capture_id", "original.payload")) == [
        ("c", b"same"),
        ("e", None),
    ]
    assert (
        deduplicate_payloads(records, "place", min_bytes=1)
        .filter("record_type = 'revisit'")
        .count()
        == 1
    )


def test_links_are_resolved_bidirectionally_and_transitively(spark):
    rows = [
        ("a", "response", None),
        ("a1", "request", ["a"]),
        ("a2", "metadata", ["a1"]),
        ("a3", "conversion", ["a2"]),
    ]
    rows += [
        ("b", "revisit", ["b1", None]),
        ("b1", "request", ["b"]),
        ("tie", "metadata", ["b", "a"]),
    ]
    rows += [
        ("c", "response", ["a"]),
        ("c", "response", ["a"]),
        ("lost", "request", ["nowhere"]),
    ]
    rows += [("file", "warcinfo", []), (None, None, None)]
    records = add_conflicting_columns(
        make_dataframe(spark, rows, LINKS_SCHEMA), "id", "capture_id", "part", "record"
    )
    assert summarize_captures(assemble_captures(records)) == [
        ("a", "a", ["a1"], ["a2", "tie"], ["a3"]),
        ("b", "b", ["b1"], [], []),
        ("c", "c", [], [], ["c"]),
        ("lost", None, ["lost"], [], []),
        ("unnamed", None, [], [], [None]),
    ]


def test_oversized_capture_is_split_into_parts(spark):
    rows = [("a", "response", []), *((f"m{i}", "metadata", ["a"]) for i in range(499))]
    parts = (
        assemble_captures(
            make_dataframe(spark, rows, LINKS_SCHEMA), records_per_row=100
        )
        .orderBy("part")
        .collect()
    )
    assert [part.response is not None for part in parts] == [
        True,
        False,
        False,
        False,
        False,
    ]
    assert (
        sum(len(part.metadata) for part in parts) == 499
        and max(len(part.metadata) for part in parts) < 150
    )


@pytest.mark.parametrize("huge", [False, True])
def test_heavily_duplicated_ids_are_split_into_parts_without_data_loss(
    request, spark, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    rows = (
        [("a", "response", [], 0)] * 950
        + [("a1", "request", ["a"], 0)] * 730
        + [(None, "metadata", [], 0)] * 401
    )
    rows += [("b", "response", [], version) for version in range(600)] + [
        ("c", "response", [], 0)
    ]
    parts = assemble_captures(
        make_dataframe(spark, rows, f"{LINKS_SCHEMA}, version int"), records_per_row=100
    ).collect()
    records_by_part = [
        list(
            filter(None, [part.response, *part.requests, *part.metadata, *part.others])
        )
        for part in parts
    ]
    record_counts = Counter(
        (record.record_id, record.version)
        for records in records_by_part
        for record in records
    )
    assert (
        record_counts == Counter((row[0], row[-1]) for row in rows)
        and max(map(len, records_by_part)) <= 200
    )
    assert sorted((part.capture_id, part.part) for part in parts if part.response) == [
        ("a", 0),
        ("b", 0),
        ("c", 0),
    ]


def test_responses_with_duplicate_ids_are_ordered_by_content(spark):
    rows = [("a", "response", ["one"]), ("a", "response", ["two"])]
    for input_rows in (rows, rows[::-1]):
        assert assemble_captures(
            make_dataframe(spark, input_rows, LINKS_SCHEMA)
        ).first().response.concurrent_to == ["one"]


def test_revisits_of_one_payload_are_spread_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [(f"{i:03}", "response", b"same") for i in range(800)]
    deduped_df = deduplicate_payloads(
        make_dataframe(spark, rows, PAYLOADS_SCHEMA), "record_id"
    )
    resolved_df = with_originals(assemble_captures(deduped_df), deduped_df).select(
        spark_partition_id(), "original.record_id"
    )
    partition_sizes, original_counts = map(Counter, zip(*resolved_df.collect()))
    assert (
        original_counts == {None: 1, "000": 799} and max(partition_sizes.values()) < 400
    )


def test_extracts_main_text_from_archived_captures(spark, tmp_path):
    rows = [("a", "response", "<nav>Menu</nav><p>Café".encode()), ("b", "request", b"")]
    write_archives(make_dataframe(spark, rows, PAYLOADS_SCHEMA), str(tmp_path / "out"))
    pages = assemble_captures(read_archives(spark, str(tmp_path / "out"))).selectExpr(
        "xxhash64(capture_id) AS page_id",
        "response.target_uri AS url",
        "string(response.payload) AS html",
    )
    assert rows_of(extract_main_text(pages).select("text")) == [("",), ("Café",)]


def test_empty_input_produces_no_captures(spark, tmp_path):
    write_archives(
        deduplicate_payloads(make_dataframe(spark, [], PAYLOADS_SCHEMA), "record_id"),
        str(tmp_path / "out"),
    )
    assert (
        assemble_captures(read_archives(spark, str(tmp_path / "out"))).collect() == []
    )
