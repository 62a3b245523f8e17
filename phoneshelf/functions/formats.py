"""Helpers for values serialised in string columns: JSON, list literals and number lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phoneshelf.functions.attributes import NUMBER
from phoneshelf.functions.basics import ColumnOrName, bind, map_lookup
from phoneshelf.functions.text import (
    WHITESPACE,
    decode_code_point,
    extract_all_matches,
    replace_matches,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_json_value(text: Column, data_type: str) -> Column:
    """Parse exactly one JSON value into ``struct<value: data_type>``, or return null if invalid.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the text in an
    envelope that must be parsed to the end detects trailing content in the same pass.
    Both envelope keys are derived from a hash of the text, so the input cannot spoof them.
    """
    text_hash = F.xxhash64(text).cast("string")
    keys = [text_hash, F.concat(text_hash, F.lit("."))]
    prefix = F.lit('{"items":{"'), keys[0], F.lit('":[')
    suffix = F.lit(',null],"'), keys[1], F.lit('":null}}')
    envelope = F.from_json(
        F.concat(*prefix, text, *suffix),
        f"items map<string,array<{data_type}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        items = F.get(F.map_values(parsed["items"]), 0)
        is_valid = parsed.unreadable.isNull() & (
            F.map_keys(parsed["items"]) == F.array(*keys)
        )
        return F.when(
            is_valid & (F.size(items) == 2), F.struct(F.get(items, 0).alias("value"))
        )

    return bind(envelope, unwrap_envelope)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one valid JSON value of any type; false for null."""
    return parse_json_value(text, "string").isNotNull()


_ESCAPE = (
    r"\\(?:x\p{XDigit}{2}|(?:u|U000\p{XDigit}|U0010)\p{XDigit}{4}|[0-7]{1,3}|[^xuU])"
)
_LITERAL_ITEM = (
    rf"""(?:None|'(?:[^'\\\r\n]++|{_ESCAPE})*+'|"(?:[^"\\\r\n]++|{_ESCAPE})*+")"""
)

# Python's single-character escapes: character after the backslash -> decoded value.
_SHORT_ESCAPES = {
    "\n": "",
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
}


def _list_pattern(item: str) -> str:
    return rf"\[\s*+(?:{item}\s*+(?:,\s*+|(?=\])))*+\]"


def _decode_escape(escape: Column) -> Column:
    body = F.substr(escape, F.lit(2))
    return (
        F.when(body.rlike("^[xuU]"), decode_code_point(F.substr(escape, F.lit(3)), 16))
        .when(body.rlike("^[0-7]"), decode_code_point(body, 8))
        .otherwise(map_lookup(body, _SHORT_ESCAPES))
    )


def _parse_string_literal(item: Column) -> Column:
    unquoted = F.substring(item, 2, F.length(item) - 2)
    return F.when(item != "None", replace_matches(unquoted, _ESCAPE, _decode_escape))


def nested_list_literal(text: Column) -> Column:
    """Parse a Python ``list[list[str | None]]`` literal, returning null for any other text."""
    inner = _list_pattern(_LITERAL_ITEM)
    decoded = F.transform(
        extract_all_matches(F.regexp_replace(text, r"\A\s*\[", ""), f"(?s){inner}"),
        lambda row: F.transform(
            extract_all_matches(row, f"(?s){_LITERAL_ITEM}"), _parse_string_literal
        ),
    )
    return F.when(text.rlike(rf"(?s)\A\s*+{_list_pattern(inner)}\s*+\z"), decoded)


def format_nested_list(lists: ColumnOrName) -> Column:
    """Serialise nested lists as JSON with ``None`` for null; inverse of ``nested_list_literal``."""
    return F.regexp_replace(
        F.to_json(lists), rf'\G((?:{_LITERAL_ITEM}|[^"n])*+)null', "$1None"
    )


def number_list(text: ColumnOrName) -> Column:
    """Parse ``[50.0, 8.0]`` or ``50.0,8.0`` into an array; empty for null or malformed text."""
    item = f"{WHITESPACE}*+{NUMBER}{WHITESPACE}*+"
    items = f"{item}(?:,{item})*+"
    is_list = F.rlike(
        text, F.lit(rf"\A(?:{WHITESPACE}*+\[{items}\]{WHITESPACE}*+|{items})\z")
    )
    return (
        F.when(is_list, extract_all_matches(text, NUMBER))
        .otherwise(F.array())
        .cast("array<double>")
    )


def list_sum(numbers: ColumnOrName) -> Column:
    """Sum a numeric array, returning 0 if it is empty."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
