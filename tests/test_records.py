"""Tests for parsing review records from lines and messages. All invalid inputs are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest

from ratingyard.operators.layouts import DEFAULT_LAYOUT, DelimitedLines, JsonLines
from ratingyard.operators.records import (
    RECORD_FIELDS,
    decode_messages,
    is_valid,
    encode_json_value,
    parse_records,
)
from ratingyard.sources.tables import RECORD_SCHEMA
from tests.build import timestamp_at, create_df, get_physical_plan, collect_rows
from tests.compare import assert_same_rows
from tests.odd_tables import TEXTS

NULL_RECORD = (None,) * len(RECORD_FIELDS)


def parsed(spark, lines, layout=DEFAULT_LAYOUT):
    parsed_df = parse_records(
        create_df(spark, "line string", [(line,) for line in lines]), "line", layout
    )
    return {line: tuple(fields) for line, *fields in collect_rows(parsed_df)}


def test_invalid_lines_get_error_status_and_null_fields(spark):
    expected = {
        "": "blank",
        " \t": "blank",
        "{} x": "malformed",
        "{},{}": "malformed",
        '{},{"_seal":"0"}]}': "malformed",
        "[{}]": "malformed",
        "null": "malformed",
        '{"rating": NaN}': "malformed",
        '{"rating": 04}': "malformed",
        '{"rating": 4,}': "malformed",
        '{"text": "raw\ttab"}': "malformed",
        '{"rating": "4.0", "item": "P1"}': "wrong_type",
        '{"rating": true}': "wrong_type",
        '{"review_id": 1.0}': "wrong_type",
        '{"review_id": 9223372036854775808}': "wrong_type",
        '{"item": 7}': "wrong_type",
        '{"text": []}': "wrong_type",
        '{"ts": "2023-02-30T00:00:00Z"}': "wrong_type",
        '{"ts": "2023-02-01T25:00:00Z"}': "wrong_type",
        '{"ts": "2023-02-01T00:00:00"}': "wrong_type",
        " {} ": "valid",
        '{"rating": null, "ts": null, "Item": 7}': "valid",
    }
    assert parsed(spark, expected) == {
        line: (status, *NULL_RECORD) for line, status in expected.items()
    }


def test_malformed_detection_matches_python_json_on_fuzzed_lines(spark):
    valid_line = '{"review_id": 7, "rating": 4.5, "text": "a \\"b\\" \\u00e9", "x": [1, {"a": null}]}'
    rng, lines = random.Random(0), set()
    for _ in range(3_000):
        start = rng.randrange(len(valid_line) + 1)
        replacement = rng.choice(["", *'{}[]",:\\ 0e-.x'])
        lines.add(
            valid_line[:start]
            + replacement
            + valid_line[start + rng.choice([0, 1, 2, 100]) :]
        )

    def is_json_object(line):
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    statuses = {line: status for line, (status, *_) in parsed(spark, lines).items()}
    well_formed = {line for line in lines if statuses[line] in ("valid", "wrong_type")}
    assert well_formed == set(filter(is_json_object, lines))


def test_json_layout_supports_field_mapping_and_epoch_seconds(spark):
    layout = JsonLines(
        names={"rating": "overall", "ts": "unix.time"}, epoch_seconds=True
    )
    valid_line = (
        '{"overall": 5, "rating": "ignored", "unix.time": 1709251200, "item": "P1"}'
    )
    epoch_millis_line = '{"unix.time": 1709251200000}'
    assert parsed(spark, [valid_line, epoch_millis_line], layout) == {
        valid_line: ("valid", None, None, 5.0, None, "P1", timestamp_at(), None),
        epoch_millis_line: ("wrong_type", *NULL_RECORD),
    }


def test_layout_rejects_unknown_field(spark):
    with pytest.raises(ValueError, match="ratnig"):
        parsed(spark, ["{}"], JsonLines(names={"ratnig": "overall"}))


def test_comma_separated_layout(spark):
    layout = DelimitedLines(
        columns=["review_id", "shop", "category", "star count", "ts"],
        names={"rating": "star count"},
    )
    quoted_line = '1,x,"Trail, ""Pool""",4.5,2024-03-01T01:00:00+01:00'
    expected = {
        quoted_line: (
            "valid",
            1,
            'Trail, "Pool"',
            4.5,
            None,
            None,
            timestamp_at(),
            None,
        ),
        ",,,,": ("valid", *NULL_RECORD),
        "review_id,shop,category,star count,ts": ("wrong_type", *NULL_RECORD),
        "1,x,Books,NaN,": ("wrong_type", *NULL_RECORD),
        "1.0,x,Books,4,": ("wrong_type", *NULL_RECORD),
        "1,x,Books,4": ("malformed", *NULL_RECORD),
        "1,x,Books,4,,extra": ("malformed", *NULL_RECORD),
        "": ("blank", *NULL_RECORD),
    }
    assert parsed(spark, expected, layout) == expected


def test_tab_separated_layout_without_quoting(spark):
    layout = DelimitedLines(columns=["text", "rating"], delimiter="\t", quote="")
    line = '"12 inch\\\t3'
    assert parsed(spark, [line], layout)[line][3::4] == (3.0, '"12 inch\\')


def test_message_round_trip_preserves_values(spark):
    timestamps = [
        None,
        timestamp_at(microseconds=1),
        datetime(1500, 2, 28, 23, 59, 59, 999_999, UTC),
    ]
    records = [
        (
            -(2**63) + n,
            text,
            [None, 0.1, 1e-300][n % 3],
            text,
            text,
            timestamps[n % 3],
            text,
        )
        for n, text in enumerate(TEXTS)
    ]
    value = encode_json_value(RECORD_FIELDS).alias("msg_value")
    decoded_df = decode_messages(create_df(spark, RECORD_SCHEMA, records).select(value))
    assert_same_rows(collect_rows(decoded_df, *RECORD_FIELDS), records)


def test_valid_records_with_extreme_values_round_trip(spark):
    lines = [
        '{"rating": 1e999}',
        '{"rating": -1e999}',
        '{"text": "\\"rating\\":\\"Infinity\\""}',
    ]
    lines += [
        '{"ts": "9999-12-31T23:59:59-05:00"}',
        '{"ts": "0000-01-01T00:00:00+05:00"}',
    ]
    parsed_df = parse_records(
        create_df(spark, "line string", [(line,) for line in lines]), "line"
    )
    round_trip_df = decode_messages(
        parsed_df.select(encode_json_value(RECORD_FIELDS).alias("msg_value"))
    )
    expected_df, actual_df = (
        df.selectExpr("status", "rating", "unix_micros(ts)", "text")
        for df in (parsed_df, round_trip_df)
    )
    assert collect_rows(expected_df) == collect_rows(actual_df) and set(
        collect_rows(expected_df, "status")
    ) == {("valid",)}


def test_status_filter_does_not_reparse_json(spark):
    lines_df = spark.range(3).selectExpr("CAST(id AS STRING) AS line")
    filtered_df = (
        parse_records(lines_df, "line").filter(is_valid()).filter("rating > 2")
    )
    assert get_physical_plan(filtered_df).count("from_json") == 1
