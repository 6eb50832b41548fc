"""Strict parsing of JSON Lines input, where each line must be a single object.

By default, Spark's parser accepts single quotes, ignores content after the first value and
expands a top-level array into multiple rows. Each line is therefore wrapped in an envelope
that only parses intact if the line is exactly one value.

The parser also normalizes numbers read into string fields, which would turn release 2.10 into
2.1. To preserve their text, such numbers are escaped as sentinel-prefixed strings before parsing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from meshgauge.functions.values import bind, holds, record

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
# Randomized so that input data cannot collide with or spoof the sentinel.
_SENTINEL = f"seal{uuid.uuid4().hex}"

# Integers and short decimals without a trailing zero round-trip through the parser unchanged.
_STABLE_NUMBER = (
    r"(?:0|-?[1-9]\d*+|-?(?!0\.000)\d{1,7}+\.(?:0|\d{0,6}[1-9]))(?![\d.eE])"
)
# Captures the text before the next unstable numeric value, then the value. Greedy quantifiers
# inside a possessive group do not backtrack either, and are faster in Java than possessive ones.
_UP_TO_UNSTABLE_NUMBER = (
    rf'((?:[^"\d-]+|"(?:[^"\\]+|\\.)*+"|{_STABLE_NUMBER})*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*[,\]}])"
)
# An escaped number is either a standalone JSON string or quoted inside a stringified nested value.
_SENTINEL_PATTERN = rf'\\"{_SENTINEL}([^\\]++)\\"|{_SENTINEL}'

_KIND_BY_FIRST_CHARACTER = {
    "s": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# The ``value`` that :func:`members` returns for an empty string.
EMPTY_STRING = "s"


def _parse_in_envelope(line: Column | str, schema: StructType) -> Column:
    """Parse the line as the first element of an array whose second element is a sentinel."""
    element_schema = StructType([*schema]).add(_SENTINEL, "boolean")
    envelope_schema = (
        StructType().add(_SENTINEL, ArrayType(element_schema)).add("damaged", "string")
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), line, F.lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    return F.from_json(wrapped, envelope_schema, _OPTIONS)


def _is_single_object(envelope: Column) -> Column:
    values = envelope[_SENTINEL]
    is_intact = F.get(values, 1)[_SENTINEL] & envelope["damaged"].isNull()
    return holds(is_intact & F.get(values, 0).isNotNull())


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.regexp_like(line, F.lit(r"^[ \t]*\z"))


def is_object(line: Column | str) -> Column:
    """Check whether a line is exactly one complete JSON object; never null."""
    return bind(_parse_in_envelope(line, StructType()), _is_single_object)


def parse_object(line: Column | str, schema: StructType) -> Column:
    """Parse a line into a struct, or return null if it is not a JSON object.

    Fields with type mismatches become null, and numbers keep their original text. Clean lines
    are parsed once. Corrupt lines are reparsed to distinguish type mismatches from syntax
    errors, and lines with escaped numbers are reparsed to restore those numbers.
    """

    def extract_payload(envelope: Column) -> Column:
        is_valid = _is_single_object(envelope) | is_object(line)
        return F.when(is_valid, F.get(envelope[_SENTINEL], 0).dropFields(_SENTINEL))

    def unescape_numbers(parsed: Column) -> Column:
        return F.from_json(
            F.regexp_replace(F.to_json(parsed), _SENTINEL_PATTERN, "$1"), schema
        )

    def parse(text: Column) -> Column:
        return bind(
            bind(_parse_in_envelope(text, schema), extract_payload),
            lambda parsed: F.when(
                text.contains(_SENTINEL), unescape_numbers(parsed)
            ).otherwise(parsed),
        )

    # regexp_replace retries the match at every character, so only run it on lines that need it.
    needs_escaping = F.regexp_like(line, F.lit(f"^{_UP_TO_UNSTABLE_NUMBER}"))
    escaped_line = F.regexp_replace(
        line, rf"\G{_UP_TO_UNSTABLE_NUMBER}", f'$1"{_SENTINEL}$2"'
    )
    return bind(F.coalesce(F.when(needs_escaping, escaped_line), line), parse)


def members(line: Column | str) -> Column:
    """Return the top-level members of a line, or null if it is not a JSON object.

    Each is a struct of ``key``, ``kind`` and an opaque ``value`` for :func:`nested_members`.
    For duplicate keys, the last occurrence is kept.
    """
    # "1" and 1 are identical when parsed as text, so prefix strings with "s" to distinguish them.
    prefixed_line = F.regexp_replace(line, _STRING_LITERAL, '"s$1"')
    return F.when(is_object(line), nested_members(prefixed_line))


def nested_members(value: Column) -> Column:
    """Return the members nested in the ``value`` of a member whose kind is ``object``."""

    def to_member(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        kind = F.when(entry["value"].isNull(), "null")
        for char, kind_name in _KIND_BY_FIRST_CHARACTER.items():
            kind = kind.when(first_char == char, kind_name)
        key = F.substr(entry["key"], F.lit(2))
        return record(key=key, kind=kind.otherwise("number"), value=entry["value"])

    def deduplicate_by_key(entries: Column) -> Column:
        return bind(
            entries["key"],
            lambda keys: F.filter(
                entries,
                lambda entry, index: F.array_position(keys, entry["key"]) == index + 1,
            ),
        )

    reversed_entries = F.reverse(
        F.map_entries(F.from_json(value, "map<string,string>"))
    )
    return F.transform(bind(reversed_entries, deduplicate_by_key), to_member)
