"""Tests for JSON Lines input and CSV output. The malformed lines are synthetic."""

from datetime import datetime
from dwellwatch.operators.lines import parse_reading_lines
from tests.compare import rows
from tests.fleets import at, create_df

EXPECTED_STATUSES = {
    '{"timestamp": 1}': "ok",
    ' \n{"timestamp": 4e12, "x": {"timestamp": "no"}}\t': "ok",
    '{"timestamp": -0.0, "end_mark": [1]}': "ok",
    '{"timestamp": "x", "timestamp": 1e-320}': "ok",
    '{"timestamp": 1, "value": {"a": 1, "a": 2}}': "ok",
    '{"timestamp": 4000000000000.5}': "bad_time",
    '{"timestamp": 1e999}': "bad_time",
    '{"timestamp": "1"}': "bad_time",
    '{"timestamp": true}': "bad_time",
    '{"timestamp": [1]}': "bad_time",
    '{"TIMESTAMP": 1}': "bad_time",
    '{"timestamp": 1} x': "malformed",
    '{"timestamp": 1},{"timestamp": 1}': "malformed",
    '{"timestamp": 1},{"end_mark": "0"}]': "malformed",
    '{"timestamp": 1}]': "malformed",
    '{"timestamp": 1}}': "malformed",
    '{"timestamp": 1,}': "malformed",
    '{"timestamp": 01}': "malformed",
    '{"timestamp": 1, "value": NaN}': "malformed",
    '{"timestamp": 1, "x": [1, oops], "y": 2}': "malformed",
    '{"timestamp": 1, "x": [1,]}': "malformed",
    '{"timestamp": 1, "sensor": ["a",]}': "malformed",
    '{"timestamp": 1, "value": "bad \\q escape"}': "malformed",
    '{"timestamp": 1, "value": "raw\ttab"}': "malformed",
    "{'timestamp': 1}": "malformed",
    '"{\\"timestamp\\": 1}"': "malformed",
    '""': "malformed",
    "[]": "malformed",
}


def _parse_lines(spark, lines):
    return parse_reading_lines(
        create_df(
            spark, "reading_lines", [(n, 1, line) for n, line in enumerate(lines)]
        )
    )


def test_line_must_be_single_json_object_with_valid_timestamp(spark):
    statuses = [
        status
        for _, status in rows(
            _parse_lines(spark, EXPECTED_STATUSES), "line_id", "status"
        )
    ]
    assert dict(zip(EXPECTED_STATUSES, statuses)) == EXPECTED_STATUSES


def test_json_fields_are_parsed_without_type_coercion(spark):
    lines = [
        '{"timestamp": 1774992095770.9996, "sensor": "s", "value": "12", "bucket": 12}',
        '{"timestamp": 1.5e3, "sensor": [null, "s"], "value": -12, "bucket": "\\u00fc\\n"}',
    ]
    assert rows(
        _parse_lines(spark, lines),
        "line_id",
        "ts",
        "sensor",
        "bucket",
        "value_str",
        "value_num",
    ) == [
        (0, datetime(2026, 3, 31, 21, 21, 35, 771000), "s", None, "12", None),
        (1, datetime(1970, 1, 1, 0, 0, 1, 500000), "unknown_sensor", "ü\n", None, -12),
    ]
