"""Tests for the column expression helpers."""

from datetime import UTC, date, datetime
from hashlib import sha256
from itertools import product
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col, expr, lit

from playlake.functions import dates, measures, paths, text
from playlake.functions.keys import surrogate_key
from tests.builders import make_timestamp, collect_rows, values


@pytest.fixture
def check(spark):
    """Return a helper asserting that a single-column expression maps each key of `cases` to its value."""

    def assert_expression(expression, cases: dict, data_type: str = "string") -> None:
        input_df = values(spark, f"value {data_type}", [(value,) for value in cases])
        outputs = [row[0] for row in collect_rows(input_df, expression(col("value")))]
        assert dict(zip(cases, outputs, strict=True)) == cases

    return assert_expression


def test_surrogate_key_skips_null_parts_unless_strict(spark):
    df = values(
        spark,
        "id string, day date",
        [("é", date(2025, 3, 1)), ("a", None), ("", date(2025, 3, 1))],
    )
    full_key, null_day_key, empty_id_key = (
        sha256(key.encode()).hexdigest()
        for key in ("é||2025-03-01", "a", "||2025-03-01")
    )
    keys = collect_rows(
        df, surrogate_key("id", "day"), surrogate_key("id", "day", strict=True)
    )
    assert keys == [
        (full_key, full_key),
        (null_day_key, None),
        (empty_id_key, empty_id_key),
    ]


def test_date_prefix_is_parsed_strictly_without_timezone_conversion(check):
    invalid = [
        "2025-02-30",
        "2025-3-1",
        "2025-03",
        "2025",
        " 2025-03-01",
        "0000-01-01",
        "",
        None,
    ]
    valid = ["2025-03-01", "2025-03-01T23:30:00-08:00", "2025-03-01 and more"]
    check(
        dates.leading_day,
        {**dict.fromkeys(valid, date(2025, 3, 1)), **dict.fromkeys(invalid)},
    )


def test_timestamp_parsing_respects_offsets_and_defaults_to_utc(check):
    valid = {
        "2025-03-01T06:00:00Z": make_timestamp(1, 6),
        "2025-03-01T01:00:00-05:00": make_timestamp(1, 6),
        "2025-03-01T11:30:00+0530": make_timestamp(1, 6),
        "2025-03-01T08:00+02": make_timestamp(1, 6),
        "2025-03-01 06:00:00": make_timestamp(1, 6),
        "2025-03-01T06:00:00,25Z": make_timestamp(1, 6).replace(microsecond=250_000),
        "2025-03-01": make_timestamp(1),
        "20250301T060000Z": make_timestamp(1, 6),
        "20250301T0700+0100": make_timestamp(1, 6),
        "2025-03-01T06": make_timestamp(1, 6),
    }
    invalid = [
        "now",
        "epoch",
        "2025",
        "06:00:00",
        "2025-02-30T06:00:00Z",
        "2025-03-01T25:00:00Z",
        "",
        None,
    ]
    check(
        lambda _: expr(dates.iso_timestamp_sql("value")),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_days_hours_and_formatted_timestamps_use_utc(check):
    end_of_day = make_timestamp(1, 23, 59.99)
    pre_epoch_time = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    check(
        dates.utc_day,
        {
            end_of_day: date(2025, 3, 1),
            make_timestamp(2): date(2025, 3, 2),
            pre_epoch_time: pre_epoch_time.date(),
            None: None,
        },
        "timestamp",
    )
    check(
        dates.utc_hour,
        {
            end_of_day: make_timestamp(1, 23),
            pre_epoch_time: pre_epoch_time.replace(minute=0),
        },
        "timestamp",
    )
    check(
        dates.utc_stamp,
        {end_of_day: "2025-03-01T23:59:59Z", pre_epoch_time: "1969-12-31T23:30:00Z"},
        "timestamp",
    )


def test_weeks_begin_on_monday(check):
    check(
        dates.monday_of,
        {date(2025, 3, 3): date(2025, 3, 3), date(2025, 3, 2): date(2025, 2, 24)},
        "date",
    )


def test_list_entries_are_trimmed_and_distinct(check):
    check(
        text.list_entries,
        {
            " b,\ta b , b\n": ["b", "a b"],
            "a,,A,": ["a", "", "A"],
            "": [""],
            "\u00a0a": ["a"],
        },
    )


def test_percent_decoding_leaves_undecodable_input_unchanged(check):
    unchanged = ["0012", "a+b", "50%", "%zz", "%FF", "%C3", "%-1", "a%20b%"]
    decoded = {"a%20b+c": "a b+c", "%C3%a9": "é", "%2525": "%25", "%EF%BF%BD": "\ufffd"}
    check(text.percent_decode, {**decoded, **{value: value for value in unchanged}})


def test_percent_decoding_matches_urllib_unquote(check):
    def decode_with_urllib(value: str) -> str:
        try:
            return unquote(value, errors="strict")
        except UnicodeDecodeError:
            return value

    fragments = [
        "a",
        "+",
        "é",
        "%25",
        "%2B",
        "%00",
        "%C3",
        "%A9",
        "%EF%BF",
        "%BD",
        "%ED%A0%80",
        "%F0%9F%98",
        "%80",
        "%C0",
    ]
    check(
        text.percent_decode,
        {
            value: decode_with_urllib(value)
            for value in map("".join, product(fragments, repeat=3))
        },
    )


def test_raw_path_preserves_path_safe_ids_and_hashes_unsafe_ids(spark):
    safe_ids = ["", "a b", "50%", "%20", "c:\\d", "é+😀", "a/b", "..", "x" * 246]
    unsafe_ids = [
        "../../x",
        "a/",
        "a//b",
        "a/./b",
        "a/media_stats.json",
        "a\0",
        "x" * 247,
        "é" * 200,
    ]
    df = values(
        spark,
        "media_id string, load_date string",
        [(key, "2025-03-01") for key in safe_ids + unsafe_ids],
    )
    folders = [f"media_id={key}" for key in safe_ids]
    folders += [f"unplaced={sha256(key.encode()).hexdigest()}" for key in unsafe_ids]
    expected = [(f"raw/x/load_date=2025-03-01/{folder}/y.json",) for folder in folders]
    assert collect_rows(df, paths.build_raw_path(lit("x"), lit("y"))) == expected


def test_is_data_file_requires_exact_path_layout(check):
    cases = {
        "raw/anything/load_date=2025-13-45/media_id=a/any name.json": True,
        "raw/media_inventory/load_date=2025-03-01/x.json": True,
        "raw/media_inventory/load_date=2025-03-01/media_id=a/x.json": False,
        "raw/media_stats/load_date=2025-03-01/x.json": False,
        "raw/media_stats/load_date=latest/media_id=a/x.json": False,
        "raw/media_stats/load_date=2025-03-01/media_id=a/x.json.tmp": False,
        "raw/media_stats/load_date=2025-03-01/media_id=a/x.json\n": False,
        "raw/media_stats/load_date=2025-03-01/media_id=a/x.JSON": False,
        "old/raw/media_stats/load_date=2025-03-01/media_id=a/x.json": False,
    }
    check(paths.is_data_file, cases)


def test_safe_divide_returns_null_unless_denominator_is_positive(check):
    check(
        lambda denominator: measures.safe_divide(lit(3), denominator),
        {2: 1.5, 0: None, -2: None, None: None},
        "bigint",
    )


def test_percent_labels_have_two_decimals_and_no_commas(check):
    labels = {
        0.075: "7.50%",
        0.0: "0.00%",
        12.5: "1250.00%",
        -0.00126: "-0.13%",
        None: None,
    }
    check(lambda _: measures.format_percent("value"), labels, "double")
