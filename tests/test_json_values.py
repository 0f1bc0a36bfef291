"""Tests for strict JSON parsing, using Python's parser as the reference. Malformed inputs are synthetic."""

import json
from random import Random

import pytest
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import ArrayType, StructType

from playlake.functions.json_values import (
    is_object,
    merge_json_objects,
    json_field_sql,
    get_string_field,
    cast_variant,
    with_parsed_json,
)
from playlake.schemas import (
    AGGREGATED,
    COUNT,
    CURVE,
    DAILY,
    FLAG,
    INVENTORY,
    NUMBER,
    SCHEMAS,
    TEXT,
)
from tests.builders import collect_rows, values

VALID_VALUES_BY_TYPE = {
    TEXT: ["", "x", "12", 'é"\n'],
    COUNT: [0, -7, 2**62],
    NUMBER: [0, 3, 0.1, 1e-9, 1e300],
    FLAG: [True, False],
}
MIXED_TYPE_VALUES = [
    None,
    "12",
    "NaN",
    "Infinity",
    "",
    "[1]",
    "true",
    1,
    1.5,
    True,
    [],
    [1],
    {},
    {"name": 1},
    {"Name": None},
]


def test_valid_json_must_contain_exactly_one_value(spark):
    objects = ["{}", ' \n{"a": [1, {"b": null}]}\r\n', '{"a": "]"}']
    non_objects = ["[]", "0", '"text"', "null", "true"]
    malformed = [
        None,
        "",
        " ",
        "{",
        '{"a": 1',
        "{} x",
        "{}{}",
        "1, 2",
        "{}]",
        "{},0]",
        "[1,]",
        "{'a': 1}",
        "NaN",
        "01",
    ]
    parsed_df = with_parsed_json(
        values(
            spark,
            "text string",
            [(text,) for text in objects + non_objects + malformed],
        ),
        "text",
    )
    assert collect_rows(parsed_df, "text", isnotnull("json"), is_object("text")) == [
        (text, text not in malformed, text in objects)
        for text in objects + non_objects + malformed
    ]


def test_fuzzed_json_validity_matches_python_parser(spark):
    rng = Random(2)
    seed_corpus = [
        '{"a": [1, -2.5e3, "x\\u00e9\\n"], "b": {"c": null}}',
        "[true, 0]",
        '"text"',
        "10",
    ]
    mutation_tokens = [
        "",
        *"{}[]:,\"\\ \t\n\f\0\xa0\ufeff+-.0eE/#'é",
        "//",
        "\\ud800",
        "1e999",
        "9" * 50,
        "null",
    ]
    fuzzed_texts = set()
    for _ in range(20_000):
        text = rng.choice(seed_corpus)
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(mutation_tokens)
                + text[position + rng.randint(0, 1) :]
            )
        fuzzed_texts.add(text)
    parse_results = collect_rows(
        with_parsed_json(values(spark, "text string", zip(fuzzed_texts)), "text"),
        "text",
        isnotnull("json"),
    )
    assert [
        text for text, is_valid in parse_results if is_valid != _is_json(text)
    ] == []


def test_field_lookup_matches_exact_name_and_uses_last_duplicate_key(spark):
    df = values(
        spark,
        "text string",
        [('{"a": "x", "a": "y"}',), ('{"A": "x"}',), ('{"b": {"a": "x"}}',)],
    )
    assert collect_rows(
        with_parsed_json(df, "text"), get_string_field("json", "a")
    ) == [("y",), (None,), (None,)]


@pytest.mark.parametrize("dataset", [CURVE, DAILY, AGGREGATED, INVENTORY])
def test_cast_variant_nulls_only_values_with_mismatched_types(spark, dataset):
    rng, schema = Random(1), SCHEMAS[dataset]
    documents = [
        _random_value(rng, schema, mismatch_rate)
        for mismatch_rate in (0, 0.02, 0.3)
        for _ in range(300)
    ]
    df = values(
        spark, "text string", [(json.dumps(document),) for document in documents]
    )
    actual = collect_rows(
        with_parsed_json(df, "text"), cast_variant("json", schema).alias("document")
    )
    assert actual == [(_conform_to_type(document, schema),) for document in documents]


def test_merge_json_objects_preserves_members_verbatim(spark):
    bodies = [
        "{}",
        " {\n} ",
        '{"big": 1.10000000000000000001, "id": "old", "t": "}"}\n',
    ]
    df = values(spark, "text string", [(body,) for body in bodies])
    merged = [
        row[0]
        for row in collect_rows(
            df, merge_json_objects(col("text"), lit('{"id":"new"}'))
        )
    ]
    assert [json.loads(text) for text in merged] == [
        {**json.loads(body), "id": "new"} for body in bodies
    ]
    assert "1.10000000000000000001" in merged[2]


def test_rejects_sql_injection_in_field_name():
    with pytest.raises(ValueError, match="plain field name"):
        json_field_sql("json", "a') OR ('")


def _is_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def _random_value(rng, data_type, mismatch_rate):
    if rng.random() < mismatch_rate:
        return rng.choice(MIXED_TYPE_VALUES)
    if isinstance(data_type, StructType):
        included_fields = [field for field in data_type if rng.random() < 0.9]
        return {
            field.name: _random_value(rng, field.dataType, mismatch_rate)
            for field in included_fields
        }
    if isinstance(data_type, ArrayType):
        return [
            _random_value(rng, data_type.elementType, mismatch_rate)
            for _ in range(rng.randint(0, 3))
        ]
    return rng.choice([*VALID_VALUES_BY_TYPE[data_type], None])


def _conform_to_type(value, data_type):
    if isinstance(data_type, StructType):
        is_dict = isinstance(value, dict)
        return (
            {
                field.name: _conform_to_type(value.get(field.name), field.dataType)
                for field in data_type
            }
            if is_dict
            else None
        )
    if isinstance(data_type, ArrayType):
        return (
            [_conform_to_type(element, data_type.elementType) for element in value]
            if isinstance(value, list)
            else None
        )
    return value if type(value) in map(type, VALID_VALUES_BY_TYPE[data_type]) else None
