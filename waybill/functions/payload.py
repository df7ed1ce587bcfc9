"""Strict parsing of JSON payloads.

By default ``from_json`` is permissive: it ignores trailing content, returns partial results after a
syntax error, coerces numbers to strings and reformats them in the process. Enforcing a data contract
requires detecting the first three and preventing the last.

To preserve types and number formats, tokens are tagged before parsing: the string ``"a"`` becomes ``":a"``
and the number ``1.50`` becomes ``"1.50:"``. The first character of a value parsed as a string then
identifies its type.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from secrets import token_hex

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    element_at,
    from_json,
    lit,
    lower,
    map_entries,
    map_from_arrays,
    nullif,
    regexp_replace,
    reverse,
    rtrim,
    size,
    substr,
    substring_index,
    to_json,
    transform,
    when,
    zip_with,
)

from waybill.functions.columns import is_one_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
# Matches the output of from_json when it coerces an array, object, boolean or number to a string.
_AMBIGUOUS_TYPE_PATTERN = (
    r'\A(?:[\[{"]|(?:true|false|-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[Ee][-+]?\d+)?)\z)'
)
# Marks the end of the envelope. Randomly generated per process so a payload cannot forge it.
_ENVELOPE_SENTINEL = token_hex(16)

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[Ee][-+]?+\d++)?+"
# Unterminated strings consume the remaining input and numeric keys stay unquoted, so both remain syntax errors.
_TOKEN_PATTERN = (
    rf'(?s)"({_STRING_BODY_PATTERN})(?:"|\\?\z)|({_NUMBER_PATTERN})(?!\s*+:)'
)
_TAGGED_TOKEN_PATTERN = rf'("):({_STRING_BODY_PATTERN}")|"([^":]++):"'
_TYPES_BY_FIRST_CHAR = {
    ":": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}


def parse_enveloped(payload: Column | str, schema: str) -> Column:
    """Parse a payload wrapped in an envelope, so that trailing content causes a syntax error.

    The payload, which may be only partially parsed, is the first element of ``bodies`` in the result.
    """
    envelope = concat(
        lit('{"bodies":['), payload, lit(f'],"seal":"{_ENVELOPE_SENTINEL}"}}')
    )
    return from_json(
        envelope,
        f"bodies array<{schema}>, seal string, fault string",
        _STRICT_JSON_OPTIONS,
    )


def is_valid_payload(parsed: Column) -> Column:
    """Return whether the payload was exactly one JSON value with no syntax error or type mismatch."""
    return (
        (parsed["seal"] == _ENVELOPE_SENTINEL)
        & parsed["fault"].isNull()
        & (size(parsed["bodies"]) == 1)
    )


def json_string(text: Column, variant: Column) -> Column:
    """Return the value parsed as ``text`` if it was originally a JSON string, otherwise null.

    ``variant`` is the same value parsed as a variant. It is expensive, so it is evaluated only when
    the type of ``text`` is ambiguous.
    """
    # Any variant can be cast to a string, but only a string variant can be cast to binary.
    verified_string = variant.try_cast("binary").cast("string")
    return when(text.rlike(_AMBIGUOUS_TYPE_PATTERN), verified_string).otherwise(text)


def tag_json_tokens(payload: Column | str) -> Column:
    """Tag the keys, strings and numbers in a payload. The result is valid JSON if and only if the input is."""
    return regexp_replace(payload, _TOKEN_PATTERN, '"$2:$1"')


def json_type(value: Column) -> Column:
    """Return a tagged value's JSON type: string, number, boolean, null, array or object."""
    type_lookup = map_from_arrays(
        lit(list(_TYPES_BY_FIRST_CHAR)), lit(list(_TYPES_BY_FIRST_CHAR.values()))
    )
    return when(value.isNull(), "null").otherwise(
        coalesce(type_lookup[value.substr(1, 1)], lit("number"))
    )


def plain_text(value: Column) -> Column:
    """Strip the type tags from a value.

    Strings are returned unescaped and nulls stay null. Other values are returned as compact JSON
    with their original number formatting.
    """
    is_nested = value.startswith("[") | value.startswith("{")
    return (
        when(value.startswith(":"), substr(value, lit(2)))
        .when(is_nested, regexp_replace(value, _TAGGED_TOKEN_PATTERN, "$1$2$3"))
        .otherwise(rtrim(value, lit(":")))
    )


def json_object(keys: Column, values: Column) -> Column:
    """Serialise parallel arrays of keys and tagged values as a JSON object."""

    def quote_string(text: Column) -> Column:
        return btrim(to_json(array(text)), lit("[]"))

    def format_field(key: Column, value: Column) -> Column:
        value_json = when(
            value.startswith(":"), quote_string(substr(value, lit(2)))
        ).otherwise(plain_text(value))
        return concat(quote_string(key), lit(":"), coalesce(value_json, lit("null")))

    return concat(
        lit("{"), array_join(zip_with(keys, values, format_field), ","), lit("}")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda variable so ``func`` can reuse it without re-evaluating it."""
    return transform(array(value), func)[0]


def parse_strict(payload: Column | str, schema: str) -> Column:
    """Parse the payload with ``schema``, returning null unless the entire payload conforms."""
    return _evaluate_once(
        parse_enveloped(payload, schema),
        lambda parsed: when(is_valid_payload(parsed), parsed["bodies"][0]),
    )


def parse_tagged_fields(
    payload: Column | str, exclude_keys: Collection[str] = ()
) -> Column:
    """Return the top-level ``(key, value)`` pairs in order, or null if the payload is not one valid JSON object.

    Values are tagged, and duplicate keys are preserved.
    """
    fields = map_entries(parse_strict(tag_json_tokens(payload), "map<string, string>"))
    if exclude_keys:
        fields = F.filter(
            fields,
            lambda field: ~is_one_of(field["key"], [f":{key}" for key in exclude_keys]),
        )
    return transform(
        fields, lambda field: field.withField("key", substr(field["key"], lit(2)))
    )


def last_value_per_key(keys: Column, values: Column) -> Column:
    """Return the last value for each key, in the order of ``array_distinct(keys)``."""

    def get_last_value(key: Column) -> Column:
        return element_at(values, -array_position(reverse(keys), key).cast("int"))

    distinct_keys = array_distinct(keys)
    return when(size(distinct_keys) == size(keys), values).otherwise(
        transform(distinct_keys, get_last_value)
    )


def urn_tail(urn: Column) -> Column:
    """Return the segment after a URN's last colon, or the whole string if it has no colon; null if empty."""
    return nullif(substring_index(urn, ":", -1), lit(""))


def snake_case(name: Column) -> Column:
    """Convert a camelCase key to a snake_case column name: ``signatureOK`` becomes ``signature_ok``."""
    return lower(regexp_replace(name, "[A-Z](?<=[a-z0-9].)", "_$0"))
