"""Strict, type-preserving extraction of top-level fields from JSON payloads.

``from_json`` alone is not enough for schemaless payloads: it cannot distinguish ``4`` from ``"4"``
or a null field from an absent one, and it accepts text after the closing brace. Fields are therefore
read as *tokens*. A string's token is its unescaped text between double quotes, any other value's
token is its JSON text, and an absent field's token is empty.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_PATTERN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)("?)'
_SIMPLE_SCALAR_PATTERN = (
    r'-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?|"[^"\\\x00-\x1f]*+"|null|true|false'
)
_QUOTED_NUMBER_PATTERN = (
    r'\A" *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *"\z'
)
# Captures the text before the next numeric value (group 1) and the number itself (group 2).
_NEXT_NUMBER_PATTERN = (
    r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*+:)"
)
# Larger exponents are not expanded, since a few bytes of input could become gigabytes.
_MAX_EXPONENT = 1000


def parse_object_members(payload: Column) -> Column:
    """Parse a JSON object's fields into ``array<struct<name, token>>``, in source order.

    The result is null unless ``payload`` is exactly one standard JSON object.
    """
    # Add an escaped pair of quotes to each string so that they survive parsing. Only the sentinel
    # object appended below has a key without them, so finding it second rules out trailing content.
    quoted = F.regexp_replace(payload, _STRING_PATTERN, r'"\\"$1\\"$2')
    # Quote each number so that the parser does not round it to a double.
    quoted = F.regexp_replace(quoted, _NEXT_NUMBER_PATTERN, '$1"$2"')
    parsed = F.from_json(
        F.concat(F.lit('{"objects":['), quoted, F.lit(',{"end":0}]}')),
        "objects array<map<string,string>>, broken string",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "broken",
        },
    )

    def to_member(entry: Column) -> Column:
        token = F.coalesce(entry["value"], F.lit("null"))
        return F.struct(_unquote(entry["key"]).alias("name"), token.alias("token"))

    def extract_members(result: Column) -> Column:
        first = F.get(result["objects"], 0)
        second = F.get(result["objects"], 1)
        is_single_object = result["broken"].isNull() & second["end"].isNotNull()
        return F.when(is_single_object, F.transform(F.map_entries(first), to_member))

    # Reject truncated payloads up front: one failed parse costs as much as dozens of successful ones.
    has_braces = F.btrim(payload, F.lit(" \t\r\n")).like("{%}")
    return F.when(has_braces, _evaluate_once(parsed, extract_members))


def match_simple_tokens(payload: Column, names: Sequence[str]) -> Column:
    """Run the fast path of :func:`extract_tokens`: one regex match, several times cheaper than parsing.

    It matches objects that contain only the requested fields, with no escapes or nesting. On a
    match, the result is ``{`` followed by the tokens, each prefixed with a tab.
    """
    field_pattern = "|".join(
        f'{re.escape(name)}": ?+({_SIMPLE_SCALAR_PATTERN})' for name in names
    )
    object_pattern = (
        rf'(\{{)(?:"(?:{field_pattern})(?:, ?+(?=")|(?=\}}))){{1,{len(names)}}}+\}}\z'
    )
    replacement = "\t".join(f"${group}" for group in range(1, len(names) + 2))
    return F.regexp_replace(payload, rf"(?s)\A(?:{object_pattern}|.*)", replacement)


def extract_tokens(
    payload: Column, simple_tokens: Column, names: Sequence[str]
) -> Column:
    """Return a struct with one token per field in ``names``, or null if ``payload`` is not a JSON object.

    ``simple_tokens`` is the result of :func:`match_simple_tokens` for the payload. Duplicate keys
    resolve to their last value.
    """

    def get_last_token(fields: Column, name: str) -> Column:
        matching_fields = F.filter(fields, lambda field: field["name"] == name)
        return F.coalesce(
            F.try_element_at(matching_fields, F.lit(-1))["token"], F.lit("")
        )

    def select_fields(fields: Column) -> Column:
        selected = F.struct(
            *[get_last_token(fields, name).alias(name) for name in names]
        )
        return F.when(fields.isNotNull(), selected)

    matched = F.struct(
        *[
            _get_matched_token(simple_tokens, index).alias(name)
            for index, name in enumerate(names)
        ]
    )
    return F.when(simple_tokens.startswith("{"), matched).otherwise(
        _evaluate_once(parse_object_members(payload), select_fields)
    )


def extract_all_fields(
    payload: Column, simple_tokens: Column, names: Sequence[str]
) -> Column:
    """Return all fields like :func:`parse_object_members`, keeping the last value of duplicate keys.

    Optimized for payloads that contain only ``names``. ``simple_tokens`` is the result of
    :func:`match_simple_tokens` for the payload. Absent ``names`` may appear with an empty token.
    """

    def deduplicate_by_name(fields: Column) -> Column:
        reversed_names = F.reverse(fields["name"])
        return F.filter(
            F.reverse(fields),
            lambda field, index: F.array_position(reversed_names, field["name"])
            > index,
        )

    matched = [
        F.struct(
            F.lit(name).alias("name"),
            _get_matched_token(simple_tokens, index).alias("token"),
        )
        for index, name in enumerate(names)
    ]
    parsed = _evaluate_once(parse_object_members(payload), deduplicate_by_name)
    return F.when(simple_tokens.startswith("{"), F.array(*matched)).otherwise(parsed)


def is_absent(token: Column) -> Column:
    return token == ""


def is_absent_or_null(token: Column) -> Column:
    return token.isin("", "null")


def is_string(token: Column) -> Column:
    return token.startswith('"')


def is_number(token: Column) -> Column:
    """Return whether the token is a number.

    Only numbers start with a minus or a digit, which sort after ``"`` and before all other tokens.
    """
    return (token >= "-") & (token < ":")


def json_type(token: Column) -> Column:
    """Return the token's type: ``null``, ``boolean``, ``string``, ``array``, ``object`` or ``number``."""
    return (
        F.when(token == "null", "null")
        .when(token.isin("true", "false"), "boolean")
        .when(is_string(token), "string")
        .when(token.startswith("["), "array")
        .when(token.startswith("{"), "object")
        .otherwise("number")
    )


def token_to_text(token: Column) -> Column:
    """Return a string's content or any other value's JSON text, so that ``7`` equals ``"7"``."""
    return (
        F.when(is_string(token), _unquote(token))
        .when(token == "-0", "0")
        .otherwise(token)
    )


def normalize_number_text(token: Column) -> Column:
    """Return an integer literal's digits, or else the shortest equal decimal with a fractional part."""

    def trim_zeros(decimal: Column) -> Column:
        return F.regexp_replace(
            decimal, r"\A(-?)0*([0-9]+\.[0-9](?:[0-9]*[1-9])?)0*\z", "$1$2"
        )

    return (
        F.when(
            _has_exponent(token), F.coalesce(trim_zeros(_expand_exponent(token)), token)
        )
        .when(token.contains("."), trim_zeros(token))
        .when(token == "-0", "0")
        .otherwise(token)
    )


def truncate_to_integer(number: Column) -> Column:
    """Truncate a decimal string toward zero without floating-point rounding; return 0 on 64-bit overflow."""
    decimal = F.when(_has_exponent(number), _expand_exponent(number)).otherwise(number)
    return F.coalesce(F.substring_index(decimal, ".", 1).try_cast("bigint"), F.lit(0))


def coerce_to_integer(token: Column) -> Column:
    """Coerce a token to an integer.

    Numbers and numeric strings are truncated toward zero, ``true`` is 1, and anything else is 0.
    """
    return (
        F.when(is_number(token), truncate_to_integer(token))
        .when(
            is_string(token),
            truncate_to_integer(F.regexp_extract(token, _QUOTED_NUMBER_PATTERN, 1)),
        )
        .otherwise((token == "true").cast("bigint"))
    )


def _get_matched_token(simple_tokens: Column, index: int) -> Column:
    return F.substring_index(
        F.substring_index(simple_tokens, "\t", index + 2), "\t", -1
    )


def _has_exponent(number: Column) -> Column:
    return number.contains("E") | number.contains("e")


def _expand_exponent(number: Column) -> Column:
    """Convert scientific notation to a plain decimal string, or null if the exponent is out of range."""
    sign, integer_part, fraction_part, exponent_text = (
        F.regexp_extract(number, r"([+-]?)([0-9]*)\.?([0-9]*)[eE](.*)", group)
        for group in (1, 2, 3, 4)
    )
    exponent = exponent_text.try_cast("int")
    zeros = F.lit("0" * (_MAX_EXPONENT + 1))
    point_position = F.length(integer_part) + exponent + (_MAX_EXPONENT + 2)
    expanded = F.overlay(
        F.concat(zeros, integer_part, fraction_part, zeros),
        F.lit("."),
        point_position,
        F.lit(0),
    )
    return F.when(
        exponent.between(-_MAX_EXPONENT, _MAX_EXPONENT), F.concat(sign, expanded)
    )


def _unquote(token: Column) -> Column:
    return token.substr(F.lit(2), F.length(token) - 2)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
