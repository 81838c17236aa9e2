"""Strict parsing of the JSON object at the start of a string."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    btrim,
    concat,
    from_json,
    length,
    lit,
    map_keys,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

PARSE_ERROR = "_parse_error"

# By default, Spark is more lenient than the JSON standard.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_LITERAL_PATTERN = r"^-?\d+\z"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

# Spark's parser rejects the entire document if a number's length or the nesting depth exceeds these limits.
_MAX_NUMBER_LENGTH = 1000
_MAX_NESTING_DEPTH = 1000


def _quote_long_numbers(text: Column) -> Column:
    skip_pattern = rf'(?:{_STRING_PATTERN}|[^"\d-]++|[\d.eE+-]{{1,{_MAX_NUMBER_LENGTH}}}+(?![\d.eE+-]))*+'
    number_pattern = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*[,}\]])"
    return regexp_replace(text, rf"\G({skip_pattern})({number_pattern})", '$1"$2"')


def _to_json_string(value: Column) -> Column:
    """Minify a JSON value and encode it as a JSON string literal."""
    minified = regexp_replace(value, rf"({_STRING_PATTERN})|\s++", "$1")
    return btrim(to_json(array(minified)), lit("[]"))


def _quote_deep_values(text: Column) -> Column:
    """Quote top-level member values that exceed the nesting limit.

    Makes a single pass over the brackets outside string literals, copying text only when such a value closes.
    """
    segments = regexp_extract_all(
        text, lit(rf'\G(?:{_STRING_PATTERN}|[^"\[\]{{}}]++)*+[\[\]{{}}]'), 0
    )

    def build_state(**fields: Column) -> Column:
        return struct(*[value.alias(name) for name, value in fields.items()])

    def slice_text(start: Column, end: Column) -> Column:
        return substr(text, start + 1, end - start)

    def update_state(state: Column, segment: Column) -> Column:
        depth = state["level"] + when(
            segment.endswith("[") | segment.endswith("{"), 1
        ).otherwise(-1)
        offset = state["read"] + length(segment)
        is_top_level = state["level"] == 1
        closes_deep_value = state["too_deep"] & (depth == 1)
        prefix = slice_text(state["copied"], state["opened"])
        value = slice_text(state["opened"], offset)
        return build_state(
            level=depth,
            read=offset,
            opened=when(is_top_level, offset - 1).otherwise(state["opened"]),
            copied=when(closes_deep_value, offset).otherwise(state["copied"]),
            too_deep=(state["too_deep"] & ~closes_deep_value)
            | (depth > _MAX_NESTING_DEPTH),
            copy=when(
                closes_deep_value, concat(state["copy"], prefix, _to_json_string(value))
            ).otherwise(state["copy"]),
        )

    zero = lit(0)
    initial_state = build_state(
        level=zero,
        read=zero,
        opened=zero,
        copied=zero,
        too_deep=lit(False),
        copy=lit(""),
    )
    return aggregate(
        segments,
        initial_state,
        update_state,
        lambda state: concat(state["copy"], substr(text, state["copied"] + 1)),
    )


def quote_oversized_values(text: Column) -> Column:
    """Convert numbers and member values that exceed Spark's parser limits to JSON strings.

    Values over the nesting limit are only checked for balanced brackets. Short inputs are returned unchanged.
    """
    may_exceed_depth = regexp_count(text, lit(r"[\[{]")) > _MAX_NESTING_DEPTH
    depth_limited = when(may_exceed_depth, _quote_deep_values(text)).otherwise(text)
    may_exceed_limits = octet_length(text) > min(_MAX_NUMBER_LENGTH, _MAX_NESTING_DEPTH)
    return when(may_exceed_limits, _quote_long_numbers(depth_limited)).otherwise(text)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse JSON into a struct of `schema` plus `PARSE_ERROR`, which is set if the input or a field fails to parse.

    The struct itself is null for null or blank input.
    """
    schema_with_error = StructType([*schema, StructField(PARSE_ERROR, StringType())])
    return from_json(
        text,
        schema_with_error,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": PARSE_ERROR},
    )


def parse_members(text: Column) -> Column:
    """Parse top-level members into a string map, preserving order and duplicate keys. Returns null for non-objects."""
    return from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)


def mark_strings(text: Column) -> Column:
    """Prefix every JSON key and string value with a space.

    The marker distinguishes `"401"` from `401` once both are parsed as strings. A space is inserted after every
    quote. After a closing quote it is insignificant whitespace, so the validity of the JSON is unchanged.
    """
    return replace(text, lit('"'), lit('" '))


def marked_name(name: str) -> str:
    """Return a field name as it appears after `mark_strings`."""
    return f" {name}"


def member_names(text: Column, marked_members: Column) -> Column:
    """Recover the original keys of members parsed after `mark_strings`. Only input with escapes is parsed again."""
    unmarked_names = transform(
        map_keys(marked_members), lambda name: substr(name, lit(2))
    )
    return when(text.contains("\\"), map_keys(parse_members(text))).otherwise(
        unmarked_names
    )


def is_integer_literal(marked_value: Column) -> Column:
    return marked_value.rlike(_INTEGER_LITERAL_PATTERN)


def json_type(marked_value: Column) -> Column:
    """Infer the JSON type of a value that was parsed as a string after `mark_strings`."""
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .when(is_integer_literal(marked_value), "integer")
        .otherwise("number")
    )
