"""Strict parsing of JSON objects, with no partial results."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    struct,
    substr,
    substring,
    transform,
    when,
)

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
# The sentinel key is random so that input data cannot forge it.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
# A quote after a word character closes a string, so in valid JSON this only matches member values.
_PLAIN_VALUE = r'":(?<=\w":) *(?:(")[\w.-]+(")|([1-9])\d*)'


def parse_json_object(text: Column, data_type: str) -> Column:
    """Parse ``text`` as a struct or map; null unless it is exactly one JSON object of that type.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    To detect this, the text is wrapped in an envelope between two sentinel keys. Input that closes
    the envelope early or injects members fails the check for exactly these three keys.
    """
    sentinel = f'"{_SENTINEL_KEY}":null'
    envelope = from_json(
        concat(
            lit('{"content":{' + sentinel + ',"text":'),
            text,
            lit("," + sentinel + "}}"),
        ),
        f"content map<string, {data_type}>, damage string",
        _STRICT_OPTIONS,
    )
    valid_envelopes = F.filter(
        array(envelope),
        lambda parsed: parsed["damage"].isNull()
        & (map_keys(parsed["content"]) == lit([_SENTINEL_KEY, "text", _SENTINEL_KEY])),
    )
    return get(valid_envelopes, 0)["content"]["text"]


def json_skeleton(text: Column) -> Column:
    """Normalize JSON by emptying simple string values and truncating integers to one digit.

    Keys, types and validity are preserved, so documents with the same structure become nearly
    identical.
    """
    return regexp_replace(text, _PLAIN_VALUE, '":$1$2$3')


def json_members(text: Column) -> Column:
    """Return the ``name`` and ``json_type`` of each top-level member, in document order.

    Returns null unless ``text`` is a JSON object. Parsing values as strings would lose the
    difference between ``"1"`` and ``1``, so every string is first prefixed with a marker.
    """
    marked_text = regexp_replace(text, _STRING_TOKEN, f'"{_STRING_MARKER}$1"')
    return transform(
        map_entries(parse_json_object(marked_text, "map<string, string>")),
        lambda member: struct(
            substr(member["key"], lit(2)).alias("name"),
            _infer_json_type(substring(member["value"], 1, 1)).alias("json_type"),
        ),
    )


def _infer_json_type(first_char: Column) -> Column:
    return (
        when(first_char == _STRING_MARKER, "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isNull(), "null")
        .otherwise("number")
    )
