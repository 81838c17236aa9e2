"""Compare payload parsing with Python's JSON decoder. The malformed messages are synthetic test data."""

import json
import random
from collections import Counter

import pytest

from tests.builders import at, make_df
from tests.comparison import assert_same_rows, collect_rows
from vigilake.analytics.quality import schema_drift
from vigilake.operators.silver import (
    allow_quoted_integer,
    parse_payloads,
    with_parse_fault,
)
from vigilake.schemas import INT, LONG, TEXT, TIME, schema
from vigilake.topics import AUTH

PAYLOAD_SCHEMA = schema(name=TEXT, port=INT, size=LONG)
VALUES = [
    "22",
    "-0",
    "2147483648",
    "-2147483648",
    "1" + "0" * 30,
    "22.5",
    '"22"',
    '" 22"',
    '""',
    "null",
    "true",
]
VALUES += [
    '"a \\"b\\" \\\\"',
    '"\\u0430\\n"',
    '{"port": 1, "x": [1, "y"]}',
    "[]",
    '"{}"',
]
NAMES = ["name", "port", "size", "Port", " port", "po\\u0072t", "extra"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \r\n",
    "{}",
    "[]",
    "null",
    "7",
    "plain",
    '[{"port": 1}]',
    "{'port': 1}",
    '{"port": 1,}',
]
EDGE_CASE_TEXTS += [
    '{"port": NaN}',
    '{"port": 01}',
    '{"port": 1, "name": {"a":}}',
    '{"name": "a\tb"}',
    '{"x": "\\q"}',
]


@pytest.fixture(scope="module")
def messages() -> list[str | None]:
    rng, texts = random.Random(1), []
    for _ in range(1500):
        members = ", ".join(
            f'"{rng.choice(NAMES)}": {rng.choice(VALUES)}'
            for _ in range(rng.randrange(1, 6))
        )
        text = rng.choice(["{%s}", "{%s}", ' \n{%s} {"port": 9}', "{%s}}"]) % members
        texts.append(text if rng.random() < 0.85 else text[: rng.randrange(len(text))])
    return [*texts, *EDGE_CASE_TEXTS]


@pytest.fixture
def bronze(spark, messages):
    rows = [{"raw_json": text, "kafka_timestamp": at()} for text in messages]
    return make_df(spark, rows, schema(raw_json=TEXT, kafka_timestamp=TIME))


def parse_leading_object(text: str | None) -> dict | None:
    try:
        value, _ = json.JSONDecoder(parse_constant=int).raw_decode(
            (text or "").lstrip()
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def reference_parse(text: str | None) -> tuple:
    fields = parse_leading_object(text)
    if fields is None:
        return None, None, None, "not_an_object" if text and text.strip() else "empty"
    name = fields.get("name")
    raw_values = [fields.get("port"), fields.get("size")]
    if not isinstance(name, str | None):
        name = json.dumps(name, separators=(",", ":"))
    numbers = [
        n if type(n) is int and -(2**bits) <= n < 2**bits else None
        for n, bits in zip(raw_values, (31, 63))
    ]
    return name, *numbers, None if numbers == raw_values else "wrong_type"


def test_fields_and_parse_faults_match_json_decoder(bronze, messages):
    parsed = parse_payloads(bronze.select("raw_json"), PAYLOAD_SCHEMA)
    assert_same_rows(parsed, [(text, *reference_parse(text)) for text in messages])


def test_number_over_parser_length_limit_does_not_affect_other_fields(spark):
    templates = [
        '{"x": [N, -N.5], "name": "\\" N", "port": 22}',
        '{"name": N, "size": N}',
    ]
    templates += ['{"x": 0N}', "{N: 1}", '{"x": N']
    texts = [template.replace("N", "7" * 1100) for template in templates]
    parsed = parse_payloads(
        make_df(spark, [{"raw_json": text} for text in texts], schema(raw_json=TEXT)),
        PAYLOAD_SCHEMA,
    )
    assert_same_rows(parsed, [(text, *reference_parse(text)) for text in texts])


def test_value_over_parser_depth_limit_does_not_affect_other_fields(spark):
    values = ["[" * depth + "]" * depth for depth in (998, 999, 1000, 1100)]
    values += ['{"a ]\\" ": [1, ' * 600 + "null" + "]}" * 600, '"' + "[" * 1100 + '"']
    templates = [
        '{"name": "é", "x": V, "port": 22}',
        '{"x": V, "y": [[]], "z": V, "size": 7} V',
        '{"name": V, "port": V}',
    ]
    templates += [
        '{"x": V, "n": ' + "7" * 1100 + ', "port": 1}',
        '{"port": 1, "x": V',
        '{"port": 1, "x": [V}',
        "[V]",
    ]
    texts = [template.replace("V", value) for template in templates for value in values]
    parsed = parse_payloads(
        make_df(spark, [{"raw_json": text} for text in texts], schema(raw_json=TEXT)),
        PAYLOAD_SCHEMA,
    )
    assert_same_rows(parsed, [(text, *reference_parse(text)) for text in texts])


def test_parses_payload_with_one_megabyte_of_nested_arrays(spark):
    text = '{"x": ' + "[" * 500_000 + "]" * 500_000 + ', "port": 22}'
    parsed = parse_payloads(
        make_df(spark, [{"raw_json": text}], schema(raw_json=TEXT)), PAYLOAD_SCHEMA
    )
    assert collect_rows(parsed.select("port", "fault")) == [(22, None)]


def test_parse_faults_are_unchanged_without_string_fields(bronze, messages):
    validated = with_parse_fault(bronze.select("raw_json"), PAYLOAD_SCHEMA)
    assert_same_rows(
        validated, [(text, reference_parse(text)[-1]) for text in messages]
    )


def test_schema_drift_distinguishes_json_types(bronze, messages):
    json_types = {
        str: "string",
        int: "integer",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    members = [
        member
        for text in messages
        for member in (parse_leading_object(text) or {}).items()
    ]
    counts = Counter(
        (name, json_types.get(type(value), "null"), name == "port")
        for name, value in members
    )
    drift = schema_drift(bronze, AUTH).select(
        "field", "json_type", "declared", "row_count"
    )
    assert_same_rows(drift, [(*key, count) for key, count in counts.items()])


def test_quoted_integers_parse_only_for_allowed_field_and_pattern(spark):
    texts = [
        '{"port": "404", "size": "404"}',
        '{"port": "4044"}',
        '{"port": "404\\n"}',
        '{"port": 7}',
    ]
    bronze = make_df(
        spark, [{"raw_json": text} for text in texts], schema(raw_json=TEXT)
    )
    parsed = parse_payloads(
        bronze, allow_quoted_integer(PAYLOAD_SCHEMA, "port", r"\d{3}")
    ).select("port", "size")
    assert collect_rows(parsed) == [(404, None), (None, None), (None, None), (7, None)]
