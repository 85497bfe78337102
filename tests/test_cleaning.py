"""Tests for cleaning and numeric parsing, checked against hand-computed results."""

import math
from datetime import datetime

import pytest

from roadmetrics.cleaning import enrich, to_detail
from roadmetrics.functions.numbers import parse_field
from roadmetrics.schemas import DETAIL_TYPES
from tests.builders import make_dataframe, make_reading, to_epoch_millis

# Case name -> (overrides for the default reading, expected cleaned values or None if the row is dropped).
CASES = {
    "no stamp": ({"at": None}, None),
    "before 1900": ({"at": "1899-12-31 23:59:59"}, None),
    "after 9999": ({"at": to_epoch_millis("9999-12-31 23:59:59") + 1000}, None),
    "first second": (
        {"at": "1900-01-01"},
        {"dt": "1900-01-01", "hour": 0, "weekday_name": "周一"},
    ),
    "last second": (
        {"at": "9999-12-31 23:59:59.999"},
        {"dt": "9999-12-31", "hour": 23, "quarter_hour": 3},
    ),
    "negative stamp": (
        {"at": -1500},
        {"event_time": datetime(1970, 1, 1, 7, 59, 59), "weekday": 5},
    ),
    "milliseconds": (
        {"at": "2024-03-04 07:59:59.999"},
        {"event_time": datetime(2024, 3, 4, 7, 59, 59)},
    ),
    "gap in summer time": (
        {"at": "2024-03-10 02:30"},
        {"event_time": datetime(2024, 3, 10, 2, 30), "hour": 2},
    ),
    "Friday night": (
        {"at": "2024-03-01 23:59:59"},
        {"weekday": 6, "is_weekend": False, "dt": "2024-03-01"},
    ),
    "Saturday": (
        {"at": "2024-03-02"},
        {"weekday": 7, "weekday_name": "周六", "is_weekend": True},
    ),
    "Sunday": (
        {"at": "2024-03-03"},
        {"weekday": 1, "weekday_name": "周日", "is_weekend": True},
    ),
    "before the peak": ({"at": "2024-03-04 06:59:59"}, {"time_slot": "平峰"}),
    "end of the morning peak": ({"at": "2024-03-04 09:59:59"}, {"time_slot": "早高峰"}),
    "after the peak": (
        {"at": "2024-03-04 10:00"},
        {"time_slot": "平峰", "quarter_hour": 0},
    ),
    "end of the evening peak": ({"at": "2024-03-04 19:59:59"}, {"time_slot": "晚高峰"}),
    "no speed": ({"speed": None}, {"speed": 30, "measured_speed": None}),
    "zero speed": ({"speed": 0.0}, {"speed": 30, "measured_speed": None}),
    "endless speed": ({"speed": math.inf}, {"speed": 30, "measured_speed": None}),
    "absurd speed": ({"speed": 999.0}, {"speed": 999, "measured_speed": 999}),
    "no travel": ({"golen": None, "go_time": math.nan}, {"golen": 0, "go_time": 0}),
    "negative travel": ({"golen": -5.0, "go_time": -1.0}, {"golen": -5, "go_time": -1}),
    "index below the scale": (
        {"exponent": -0.5},
        {"exponent": 0, "congestion_level": "畅通"},
    ),
    "index on a limit": ({"exponent": 2.0}, {"congestion_level": "畅通"}),
    "index past a limit": ({"exponent": 2.25}, {"congestion_level": "基本畅通"}),
    "index on the last limit": ({"exponent": 8.0}, {"congestion_level": "较拥堵"}),
    "index above the scale": (
        {"exponent": 12.0},
        {"exponent": 10, "congestion_level": "拥堵"},
    ),
    "no index": ({"exponent": None}, {"exponent": None, "congestion_level": "拥堵"}),
    "endless index": (
        {"exponent": -math.inf},
        {"exponent": None, "congestion_level": "拥堵"},
    ),
    "period out of range": ({"period": 999}, {"period": 999}),
}

# Synthetic field string -> (expected double, expected int).
FIELD_PARSING_CASES = {
    "41.5": (41.5, None),
    " -7 ": (-7, -7),
    "+007": (7, 7),
    "34.": (34, None),
    "1.25E4": (12500, None),
    "2147483648": (2147483648, None),
    **dict.fromkeys(
        [
            "",
            " ",
            "NaN",
            "Infinity",
            "1e999",
            "12d",
            "0x1F",
            "12,480",
            "４２",
            "\t5",
            "5\n",
        ],
        (None, None),
    ),
}


@pytest.fixture(scope="module")
def cleaned(spark) -> dict[str, dict]:
    raw_df = make_dataframe(
        spark,
        [
            make_reading(block_id=case, **overrides)
            for case, (overrides, _) in CASES.items()
        ],
    )
    return {row["block_id"]: row for row in enrich(raw_df).toArrow().to_pylist()}


@pytest.mark.parametrize("case", CASES)
def test_cleaning(cleaned, case):
    _, expected = CASES[case]
    if expected is None:
        assert case not in cleaned
    else:
        assert {name: cleaned[case][name] for name in expected} == expected


def test_drops_only_null_block_ids_and_keeps_duplicates(spark):
    detail_df = to_detail(
        make_dataframe(
            spark,
            [make_reading(block_id=block_id) for block_id in (None, "", " 7 ", " 7 ")],
        )
    )
    assert detail_df.dtypes == list(DETAIL_TYPES.items())
    assert sorted(row.block_id for row in detail_df.collect()) == ["", " 7 ", " 7 "]


def test_default_speed_is_configurable(spark):
    assert (
        to_detail(make_dataframe(spark, [make_reading(speed=-1.0)]), default_speed=45)
        .first()
        .speed
        == 45
    )


def test_parses_only_plain_finite_numbers(spark):
    text_df = make_dataframe(
        spark, [make_reading(block_id=text) for text in FIELD_PARSING_CASES]
    ).selectExpr("block_id AS text")
    parsed_df = text_df.select(
        "text", parse_field("text", "double"), parse_field("text", "int")
    )
    assert {
        text: (double_value, int_value)
        for text, double_value, int_value in parsed_df.collect()
    } == FIELD_PARSING_CASES
