"""Tests for parsing and validating numbers, creation timestamps and JSON objects."""

import json
from datetime import datetime, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meshgauge.functions import json_text, times
from meshgauge.functions.values import number
from meshgauge.session import sql_settings


def evaluate(spark, texts, expression, column="text"):
    df = spark.createDataFrame([(text,) for text in texts], f"{column} string")
    return df.select(expression).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parses_only_finite_decimals(spark, ansi):
    valid = {"1": 1.0, " -2.5\t": -2.5, "+.5": 0.5, "3.": 3.0, "1E-2": 0.01}
    invalid = [
        "",
        " ",
        "n/a",
        "inf",
        "NaN",
        "1d",
        "0x1p3",
        "1e999",
        "1 2",
        "1,5",
        "١",
        None,
    ]
    with sql_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(spark, [*valid, *invalid], number("text"))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_creation_time_requires_valid_timestamp_and_ignores_session_timezone(spark):
    noon = datetime(2025, 3, 9, 12, tzinfo=timezone.utc)
    valid = {
        "2025-03-09T12:00:00Z": noon,
        "2025-03-09T14:30:00.000001+02:30": noon.replace(microsecond=1),
    }
    invalid = [
        "2025-03-09T12:00:00",
        "2025-03-09 12:00:00Z",
        "2025-02-29T12:00:00Z",
        "2025-03-09T24:00:00Z",
        "2025-03-09T12:00:60Z",
        "2025-03-09T12:00:00.1234567Z",
        "2025-03-09T12:00:00Z\n",
        "",
    ]
    with sql_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        parsed = evaluate(spark, [*valid, *invalid], times.creation_time(), "createdat")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_period_number_floors_pre_epoch_timestamps(spark):
    period = times.period_number(F.col("text").cast("timestamp"), 15)
    assert evaluate(
        spark, ["1969-12-31T23:59:59Z", "1970-01-01T00:15:00Z"], period
    ) == [-1, 1]


def test_is_object_requires_exactly_one_valid_json_object(spark):
    # Intentionally malformed JSON lines.
    malformed = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},{}',
        '{"a":1}]',
        '{"a":1}}',
        '{"a":1,}',
    ]
    nonstandard = [
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
        '{"a":{"b":tru}}',
    ]
    non_objects = ['[{"a":1}]', "[]", "null", "1", '"{}"', ""]
    valid = ["{}", ' {"a": [1, {"b": "}"}]}\t', '{"a":1,"a":2}']
    invalid = malformed + nonstandard + non_objects
    results = evaluate(spark, invalid + valid, json_text.is_object("text"))
    assert results == [False] * len(invalid) + [True] * len(valid)


def collect_json_types(spark, lines):
    members_per_line = evaluate(spark, lines, json_text.members("text"))
    return [
        {member["key"]: member["kind"] for member in members}
        for members in members_per_line
    ]


def test_members_uses_last_duplicate_key_and_parses_long_strings(spark):
    lines = ['{"a":1,"b":"1","a":[]}', json.dumps({"a": 'x\\"' * 50_000, "b": None})]
    assert collect_json_types(spark, lines) == [
        {"a": "array", "b": "string"},
        {"a": "string", "b": "null"},
    ]


JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
TEXTS = st.text(alphabet='"\\{}[]:, sé1\n ', max_size=6)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats(-1e9, 1e9) | TEXTS,
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(TEXTS, children, max_size=2),
    max_leaves=4,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.dictionaries(TEXTS, JSON_VALUES, max_size=4), min_size=10, max_size=20)
)
def test_member_types_match_python_json_types(spark, objects):
    lines = [json.dumps(obj, ensure_ascii=False) for obj in objects]
    expected = [
        {key: JSON_TYPES.get(type(v), "number") for key, v in obj.items()}
        for obj in objects
    ]
    assert collect_json_types(spark, lines) == expected
