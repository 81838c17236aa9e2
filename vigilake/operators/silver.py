"""Parse Bronze rows into typed Silver rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, lit, when
from pyspark.sql.types import IntegralType, StructField, StructType

from vigilake import schemas
from vigilake.functions.columns import evaluate_once
from vigilake.functions.json import (
    PARSE_ERROR,
    is_integer_literal,
    mark_strings,
    marked_name,
    parse_object,
    quote_oversized_values,
)

_QUOTED_METADATA_KEY = "accepts_quoted"


def allow_quoted_integer(
    payload_schema: StructType, field_name: str, pattern: str
) -> StructType:
    """Return a schema whose integer field `field_name` also accepts strings matching the regex `pattern`.

    The rule is stored in the field's metadata, so it persists with the parsed table.
    """
    lenient_field = StructField(
        field_name,
        payload_schema[field_name].dataType,
        metadata={_QUOTED_METADATA_KEY: pattern},
    )
    return StructType(
        [
            lenient_field if field.name == field_name else field
            for field in payload_schema
        ]
    )


def parse_payloads(bronze_df: DataFrame, payload_schema: StructType) -> DataFrame:
    """Add the parsed payload fields and a `fault` column to Bronze rows. No rows are dropped.

    The payload is the leading JSON object in `raw_json`. Field names must match exactly, and duplicate keys use
    the last value. An integer field is null unless it holds an in-range integer literal. `fault` is 'empty',
    'not_an_object' (all fields are null), 'wrong_type' (an invalid integer field was set to null) or null.
    """
    integer_fields = [
        field for field in payload_schema if isinstance(field.dataType, IntegralType)
    ]
    fallback_schema = schemas.schema(
        **{marked_name(field.name): schemas.TEXT for field in integer_fields}
    )
    raw, text, typed, literals = map(col, ("raw_json", "_text", "_typed", "_literals"))

    # As a separate column this is compiled and evaluated once. Inlined, it would be interpreted for each parse.
    sanitized_df = bronze_df.withColumn("_text", quote_oversized_values(raw))

    # Nearly all rows need only one parse. Spark reports malformed JSON and type mismatches the same way, so the
    # few rows that fail are parsed again with their integer fields as strings.
    is_valid = typed.isNotNull() & typed[PARSE_ERROR].isNull()
    is_well_formed = literals.isNotNull() & literals[PARSE_ERROR].isNull()
    fallback_parse = when(~is_valid, parse_object(mark_strings(text), fallback_schema))
    parsed_df = sanitized_df.withColumn(
        "_typed", parse_object(text, payload_schema)
    ).withColumn("_literals", evaluate_once(fallback_parse))

    def get_literal(field: StructField) -> Column:
        return literals[marked_name(field.name)]

    def recover_value(field: StructField) -> Column:
        if field not in integer_fields:
            return typed[field.name]
        is_number = is_integer_literal(get_literal(field))
        if _QUOTED_METADATA_KEY in field.metadata:
            is_number |= get_literal(field).rlike(
                rf"^ (?:{field.metadata[_QUOTED_METADATA_KEY]})\z"
            )
        return when(is_number, get_literal(field).try_cast(field.dataType))

    has_type_mismatch = lit(False)
    for field in integer_fields:
        has_type_mismatch |= (
            get_literal(field).isNotNull() & recover_value(field).isNull()
        )
    fault = (
        when(is_valid, lit(None).cast("string"))
        .when(raw.isNull() | (btrim(raw, lit(" \t\r\n")) == ""), "empty")
        .when(~is_well_formed, "not_an_object")
        .when(has_type_mismatch, "wrong_type")
    )
    payload_cols = [
        when(is_valid, typed[field.name])
        .when(is_well_formed, recover_value(field))
        .alias(field.name, metadata=field.metadata)
        for field in payload_schema
    ]
    return parsed_df.select(*bronze_df.columns, *payload_cols, fault.alias("fault"))


def with_parse_fault(bronze_df: DataFrame, payload_schema: StructType) -> DataFrame:
    """Add only the `fault` column from `parse_payloads`, avoiding the cost of decoding string fields."""
    integer_schema = StructType(
        [field for field in payload_schema if isinstance(field.dataType, IntegralType)]
    )
    return parse_payloads(bronze_df, integer_schema).drop(*integer_schema.names)


def to_silver(bronze_df: DataFrame, payload_schema: StructType) -> DataFrame:
    """Return one flat, typed row per Bronze row. Unparseable messages are kept with null payload fields."""
    return parse_payloads(bronze_df, payload_schema).select(
        *schemas.ARRIVAL_SCHEMA.names, *payload_schema.names
    )
