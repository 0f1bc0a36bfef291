"""Surrogate keys."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnotnull, sha2, when

KEY_SEPARATOR = "||"


def surrogate_key(*columns: str, strict: bool = False) -> Column:
    """Return the SHA-256 hex digest of the columns, cast to strings and joined by `||`.

    Nulls and their separators are skipped, so ("a", null) hashes like "a". With `strict`, any null makes the key null.
    """
    key = sha2(
        concat_ws(KEY_SEPARATOR, *(col(column).cast("string") for column in columns)),
        256,
    )
    if strict:
        return when(reduce(operator.and_, map(isnotnull, columns)), key)
    return key
