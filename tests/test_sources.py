"""Test API pages, landing files, text exports and sampling. All responses and malformed lines are synthetic."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import StructType

from roadmetrics.schemas import RAW_SCHEMA
from roadmetrics.sources import api_pages, queries, raw_csv, text_files
from roadmetrics.sources.sampling import sample_rows
from roadmetrics.sources.tables import load_readings, load_table
from tests.builders import (
    HEADER,
    EDGE_CASE_IDS,
    make_file_lines,
    make_dataframe,
    item,
    make_reading,
    response,
    write_tables,
)
from tests.comparing import (
    assert_tables_equal,
    list_data_files,
    rows_of,
    run_sql,
    get_reference_sql,
)


def test_land_pages_returns_row_count_and_overwrites_on_rerun(spark, tmp_path):
    page = {"data": [item(make_reading(1000, block_id="a,b", speed=None))] * 2}
    for _ in range(2):
        assert (
            api_pages.land_pages(
                make_dataframe(spark, [response(1, 1, page)], "api_pages"),
                str(tmp_path),
            )
            == 2
        )
    (file,) = list_data_files(tmp_path)
    assert file.read_text().splitlines() == [
        HEADER,
        *['"a,b",,1000.0,1000,97,3.0,100.0'] * 2,
    ]


def test_uses_latest_valid_response_per_run_and_page(spark):
    def make_page(block_id: str) -> dict:
        return {"data": [item(make_reading(block_id=block_id))]}

    responses = [
        response(1, 1, make_page("early")),
        response(2, 1, make_page("late")),
        response(3, 1, make_page("failed"), status_code=503),
        response(4, 1, '{"data": [{"BLOCKID": "cut off"}'),
        response(5, 1, '{"data": []},{"data": []}'),
        response(6, 1, make_page("other run"), run_id=2),
    ]
    readings_df = api_pages.parse_page_readings(
        make_dataframe(spark, responses, "api_pages")
    )
    assert rows_of(readings_df.select("block_id")) == [("late",), ("other run",)]


def test_json_encoded_string_items_are_not_parsed_as_objects(spark):
    encoded_item = '{"BLOCKID": "7"}'
    page = {
        "data": [
            encoded_item,
            f" \n{encoded_item}",
            item(make_reading(block_id=f',"{encoded_item}')),
        ]
    }
    readings_df = api_pages.parse_page_readings(
        make_dataframe(spark, [response(1, 1, page)], "api_pages")
    )
    assert rows_of(readings_df.select("block_id")) == [
        (None,),
        (None,),
        (f',"{encoded_item}',),
    ]


def test_numeric_json_ids_preserve_original_text(spark):
    id_literals = ["-0", "1.50", "108", "1E3", "123456789012345678901234567890"]
    body = (
        '{"data": ['
        + ", ".join(f'{{"BLOCKID": {text}}}' for text in id_literals)
        + "]}"
    )
    readings_df = api_pages.parse_page_readings(
        make_dataframe(spark, [response(1, 1, body)], "api_pages")
    )
    assert [row.block_id for row in readings_df.collect()] == id_literals


def test_resume_ranges_handle_huge_total_without_enumerating_pages(spark):
    responses = [
        response(1, 2, {"total": 10**18, "data": []}),
        response(2, 4, None, status_code=None),
    ]
    ranges_df = api_pages.ingest_resume_ranges(
        make_dataframe(spark, responses, "api_pages")
    )
    assert rows_of(ranges_df) == [(1, 1, 1, 0), (1, 3, 10**17, 1)]


def test_writes_one_landing_file_per_file_id_in_line_order(spark, tmp_path):
    files = [["no header", "c", "\t", "a"], [""]]
    lines = make_file_lines(1, files[0]) + make_file_lines(2, files[1])
    raw_csv.write_landing_files(
        make_dataframe(spark, lines[::-1], "csv_lines"), str(tmp_path)
    )
    assert [
        file.read_text().splitlines() for file in list_data_files(tmp_path)
    ] == files


def test_write_landing_files_preserves_other_files(spark, tmp_path):
    (tmp_path / "earlier.csv").write_text(HEADER)
    for file_id in (1, 2, 2):
        raw_csv.write_landing_files(
            make_dataframe(spark, make_file_lines(file_id, [HEADER]), "csv_lines"),
            str(tmp_path),
        )
    assert (tmp_path / "earlier.csv").exists()
    assert len(list_data_files(tmp_path)) == 2


def test_large_file_is_reassembled_from_chunks(
    spark, warehouse, odd_rows, odd_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.files.maxPartitionBytes", 2000)
    landing_dir = tmp_path / "landing"
    raw_csv.write_landing_files(
        load_table(spark, odd_dir, "csv_lines"), str(landing_dir), piece_lines=25
    )
    (file,) = list_data_files(landing_dir / "file_id=1")
    lines = sorted(
        (row["line_no"], row["line_text"])
        for row in odd_rows["csv_lines"]
        if row["file_id"] == 1
    )
    assert file.read_bytes().decode() == "".join(f"{text}\n" for _, text in lines)
    raw_df = raw_csv.define_raw_table(
        warehouse, str(landing_dir), raw_csv.OUTPUT_LINE_SEPARATOR
    )
    assert_tables_equal(raw_df, run_sql(get_reference_sql("load_raw_csv"), odd_dir))


def test_raw_table_returns_typed_values_for_lf_and_crlf_files(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, line_ending in [("unix.csv", "\n"), ("windows.csv", "\r\n")]:
        (landing_dir / name).write_text(
            f"{HEADER}\n7,1,1,1,1,1,2.5\n", newline=line_ending
        )
    raw_csv.define_raw_table(warehouse, str(landing_dir))
    assert rows_of(
        spark.sql(f"SELECT go_time FROM {warehouse.name(raw_csv.RAW_TABLE)}")
    ) == [(2.5,), (2.5,)]


def test_dropping_and_redefining_raw_table_preserves_source_files(
    spark, warehouse, tmp_path
):
    file = tmp_path / "landing" / "readings.csv"
    file.parent.mkdir()
    file.write_text(f"{HEADER}\n7,41.5,abc,1000,1,2,3,extra\n")
    for _ in range(2):
        assert rows_of(raw_csv.define_raw_table(warehouse, str(file.parent))) == [
            ("7", 41.5, None, 1000, 1, 2, 3)
        ]
    spark.sql(f"DROP TABLE {warehouse.name(raw_csv.RAW_LINES_TABLE)}")
    assert list(file.parent.iterdir()) == [file]


def test_every_non_header_line_is_accepted_or_quarantined(spark, warehouse):
    valid_line = "7,-1,2,1000,999,2,3"
    lines = make_file_lines(
        1,
        [
            HEADER,
            valid_line,
            valid_line,
            " ",
            HEADER,
            "7,1",
            "7,NaN,,1,,,",
            "7,1,1,,1,1,1",
        ],
    )
    lines += make_file_lines(2, [valid_line]) + make_file_lines(3, [HEADER])
    counts_df = raw_csv.validate_lines(
        warehouse, make_dataframe(spark, lines, "csv_lines")
    )
    assert rows_of(counts_df) == [(1, 2, 5), (2, 0, 1), (3, 0, 0)]
    assert (
        rows_of(warehouse.read(raw_csv.ACCEPTED_TABLE))
        == [("7", -1, 2, 1000, 999, 2, 3)] * 2
    )
    reasons = [
        reason for _, _, reason, _ in rows_of(warehouse.read(raw_csv.QUARANTINE_TABLE))
    ]
    assert reasons == [
        "blank_line",
        "repeated_header",
        "field_count",
        "bad_number",
        "missing_key",
        "missing_header",
    ]


@pytest.mark.parametrize("separator", [text_files.COMMA, text_files.TAB])
def test_delimited_text_round_trip_is_lossless(spark, tmp_path, separator):
    ids = [
        *EDGE_CASE_IDS,
        None,
        '"',
        '""',
        "#7",
        "a\\",
        '\\"',
        "a\r\nb",
        "a\r",
        "\t",
        "block_id",
        "null",
        "x" * 50_000,
    ]
    rows = [make_reading(block_id=block_id) for block_id in ids] + [
        dict.fromkeys(make_reading())
    ]
    rows += [
        make_reading(ts, speed=speed)
        for ts, speed in enumerate([math.nan, math.inf, -math.inf, 1e-300, 1 / 3])
    ]
    text_files.write_delimited(make_dataframe(spark, rows), str(tmp_path), separator)
    assert_tables_equal(
        text_files.read_delimited(spark, str(tmp_path), RAW_SCHEMA, separator),
        make_dataframe(spark, rows),
    )


def test_small_result_is_written_to_single_file_in_row_order(spark, tmp_path):
    text_files.write_short_result(
        spark.range(50, numPartitions=7).orderBy(desc("id")), str(tmp_path)
    )
    (file,) = list_data_files(tmp_path)
    assert file.read_text().split() == ["id", *map(str, range(49, -1, -1))]


@pytest.mark.parametrize("stray_line", ["", "OK\n", '"opens a quote\n'])
def test_read_result_file_skips_preamble_before_header(spark, tmp_path, stray_line):
    Path(tmp_path, "result.tsv").write_text(
        f"{stray_line}metric\tvalue\nblocks\t75\nspeed\t\n"
    )
    schema = StructType().add("metric", "string").add("value", "double")
    assert rows_of(text_files.read_result_file(spark, str(tmp_path), schema)) == [
        ("blocks", 75),
        ("speed", None),
    ]


def test_result_file_preserves_special_characters_and_requires_matching_header(
    spark, tmp_path
):
    df = make_dataframe(
        spark,
        [make_reading(block_id=block_id) for block_id in [*EDGE_CASE_IDS, None, '"']],
    )
    text_files.write_short_result(df, str(tmp_path), text_files.TAB)
    assert_tables_equal(
        text_files.read_result_file(spark, str(tmp_path), df.schema), df
    )
    with pytest.raises(ValueError, match="lacks the header"):
        text_files.read_result_file(
            spark, str(tmp_path), StructType().add("metric", "string")
        )


def test_extract_is_representative_sample_of_unmodified_rows(spark, sample_dir):
    raw_df = load_readings(spark, sample_dir)
    extract_df = queries.sample_raw_extract(spark, sample_dir)
    assert extract_df.count() == 1000
    assert extract_df.exceptAll(raw_df).isEmpty()
    for group_col in ("block_id", expr("floor((time_stamp / 1000 + 28800) / 86400)")):
        sample_counts, raw_counts = (
            Counter(dict(df.groupBy(group_col).count().collect()))
            for df in (extract_df, raw_df)
        )
        assert (
            max(
                abs(
                    sample_counts[key] / sample_counts.total()
                    - raw_counts[key] / raw_counts.total()
                )
                for key in raw_counts
            )
            < 0.05
        )


def test_sampling_is_deterministic_per_seed_and_treats_duplicates_independently(
    spark, tmp_path
):
    rows = [make_reading(block_id="copy")] * 1000 + [
        make_reading(ts) for ts in range(2000)
    ]
    raw_df = load_readings(spark, write_tables(tmp_path, readings=rows))
    first_sample, same_seed_sample, other_seed_sample = (
        rows_of(sample_rows(raw_df, 300, seed)) for seed in (1, 1, 2)
    )
    assert first_sample == same_seed_sample != other_seed_sample
    assert 70 < sum(row[0] == "copy" for row in first_sample) < 130
    assert sample_rows(raw_df, 5000).count() == 3000
