"""Fallback parsing for documents that Spark's JSON parser rejects.

A VARIANT is limited to 128 MiB, and Spark returns null for both oversized and malformed JSON.
Python's parser has no such limit. It runs only on documents for which Spark returned null.
"""

import json
import sys
from collections.abc import Callable
from itertools import accumulate, groupby
from typing import Any

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    from_json,
    get,
    pandas_udf,
    transform,
    try_parse_json,
    try_validate_utf8,
)

from playlake.functions.json_values import STRICT_JSON_OPTIONS

# Target chunk size in characters. Records are assigned to chunks by their start offset.
CHUNK_CHARS = 2**23

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def outline(text: Column) -> Column:
    """Return a skeleton VARIANT with the same JSON type and top-level field types as `text`; null if it is invalid."""
    return try_parse_json(_convert_if_valid(text, _build_json_skeleton, "string"))


def parse_json_chunks(text: Column) -> Column:
    """Parse a JSON object into VARIANT chunks: the object with `records` emptied, followed by arrays of its records.

    Returns null if `text` is not a JSON object. A chunk that is still too large for Spark is null.
    """

    def parse_chunk(chunk: Column) -> Column:
        return get(
            from_json(
                format_string("[%s]", chunk), "array<variant>", STRICT_JSON_OPTIONS
            ),
            0,
        )

    return transform(
        _convert_if_valid(text, _split_into_chunks, "array<string>"), parse_chunk
    )


def _convert_if_valid(
    text: Column, convert: Callable[[Any], Any], result_type: str
) -> Column:
    def try_convert(content: str) -> Any:
        try:
            return convert(json.loads(content, parse_constant=_reject_json_constant))
        except (ValueError, RecursionError):
            return None

    @pandas_udf(result_type)
    def convert_batch(texts: pd.Series) -> pd.Series:
        return texts.map(try_convert, na_action="ignore")

    return convert_batch(try_validate_utf8(text))


def _reject_json_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _build_json_skeleton(value: Any) -> str:
    is_object = isinstance(value, dict)
    return json.dumps(
        {name: type(field_value)() for name, field_value in value.items()}
        if is_object
        else type(value)()
    )


def _split_into_chunks(value: Any) -> list[str] | None:
    if not isinstance(value, dict):
        return None
    if not isinstance(records := value.get("records"), list):
        return [json.dumps(value)]
    serialized_records = [json.dumps(record) for record in records]
    records_with_offsets = zip(
        accumulate(map(len, serialized_records), initial=0),
        serialized_records,
        strict=False,
    )
    chunks = groupby(records_with_offsets, key=lambda pair: pair[0] // CHUNK_CHARS)
    return [
        json.dumps({**value, "records": []}),
        *(f"[{','.join(text for _, text in chunk)}]" for _, chunk in chunks),
    ]
