"""Strict JSON parsing and typed access using Spark's VARIANT type.

`from_json` is too lenient for validation and too strict for loading: it accepts trailing content and reads any
value as a string, yet one mistyped element nulls out a whole array. Here a string is valid only if it is exactly
one JSON value, and a type mismatch nulls out only the affected value.

JSON values are passed around as SQL strings: a VARIANT column name or a `json_field_sql` expression. A nested schema
thus compiles to a single expression, instead of thousands of calls from Python into the JVM.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    expr,
    format_string,
    isnotnull,
    lit,
    regexp_substr,
    schema_of_variant,
    substring,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from playlake.schemas import NUMBER, TEXT

# JSON type names, keyed by the first three letters of the `schema_of_variant` output.
JSON_TYPES = {
    "STR": "string",
    "BIG": "integer",
    "DEC": "decimal",
    "DOU": "decimal",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
    "VOI": "null",
}
NUMERIC_TYPES = ("integer", "decimal")
JSON_WHITESPACE = " \t\r\n"

# The maximum characters per string value in `parse_json`, and the `from_json` options that lift this limit.
_MAX_STRING_LENGTH = 20_000_000
STRICT_JSON_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# The JSON types accepted for each declared Spark type.
_ACCEPTED_TYPES = {
    "string": ("string",),
    "long": ("integer",),
    "double": NUMERIC_TYPES,
    "boolean": ("boolean",),
    "array": ("array",),
    "struct": ("object",),
}


def with_parsed_json(df: DataFrame, text_sql: str) -> DataFrame:
    """Parse the SQL expression `text_sql` into a VARIANT column `json`; null unless it is one complete JSON value.

    Requires the session settings from `playlake.session.apply_variant_settings`.
    """
    # The parser stops after the first value, so append a sentinel to verify that it consumed the whole input.
    sentinel = f"xxhash64({text_sql})"
    parsed_pair = f"try_parse_json(concat('[', {text_sql}, ',', {sentinel}, ']'))"
    valid_pair = f"get(filter(array({parsed_pair}), pair -> try_variant_get(pair, '$[1]', 'bigint') = {sentinel}), 0)"
    # Only `from_json` can raise the string length limit. Fall back to it for inputs long enough to have hit the limit.
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in STRICT_JSON_OPTIONS.items()
    )
    fallback_pair = f"from_json(concat('[', {text_sql}, ',', {sentinel}, ']'), 'array<variant>', map({options}))"
    fallback_value = f"get(filter(array({fallback_pair}), pair -> try_cast(get(pair, 1) AS bigint) = {sentinel}), 0)[0]"
    fallback_if_long = f"CASE WHEN octet_length({text_sql}) > {_MAX_STRING_LENGTH} THEN {fallback_value} END"
    # Wrap in a generator so the text is parsed once; a plain column would be re-evaluated for every filter.
    return df.selectExpr(
        "*",
        f"explode(array(coalesce(try_variant_get({valid_pair}, '$[0]'), {fallback_if_long}))) AS json",
    )


def is_object(text_col: str) -> Column:
    """Check whether `text_col`, parsed by `with_parsed_json`, holds one JSON object. Never null."""
    return isnotnull("json") & col(text_col).rlike(rf"^[{JSON_WHITESPACE}]*\{{")


def is_array(text_col: str) -> Column:
    """Check whether `text_col`, parsed by `with_parsed_json`, holds one JSON array. Never null."""
    return isnotnull("json") & col(text_col).rlike(rf"^[{JSON_WHITESPACE}]*\[")


def json_field_sql(value: str, name: str) -> str:
    """Build SQL for the field `name`, a case-sensitive identifier; null if missing or `value` is not an object."""
    if not name.isidentifier():
        raise ValueError(f"Not a plain field name: {name!r}")
    return f"try_variant_get({value}, '$.{name}')"


def variant_to_map(value: str) -> Column:
    """Cast a JSON object to a map of VARIANTs; null for any other value."""
    return expr(_cast_sql(value, "map<string,variant>"))


def variant_to_array(value: str) -> Column:
    """Cast a JSON array to an array of VARIANTs; null for any other value."""
    return expr(_cast_sql(value, "array<variant>"))


def json_type(value: Column) -> Column:
    """Return the value's JSON type name. Integers wider than 64 bits are stored and reported as decimals."""
    type_names = create_map(
        *(lit(item) for entry in JSON_TYPES.items() for item in entry)
    )
    return type_names[substring(schema_of_variant(value), 1, 3)]


def has_type(value: str, *names: str) -> Column:
    """Check whether the value has one of the named JSON types; null for a missing value."""
    return expr(_has_type_sql(value, *names))


def cast_variant(value: str, data_type: DataType) -> Column:
    """Cast `value` to `data_type` without coercion: each field or element of another type becomes null."""
    return expr(_strict_cast_sql(value, data_type))


def cast_variant_chunks(chunks: str, data_type: ArrayType) -> Column:
    """Cast each JSON array in `chunks` to `data_type` and flatten the results into one array."""
    return expr(
        f"flatten(transform({chunks}, piece -> {_strict_cast_sql('piece', data_type)}))"
    )


def get_string_field(value: str, name: str) -> Column:
    """Return the field `name` if it is a string, otherwise null."""
    return cast_variant(json_field_sql(value, name), TEXT)


def merge_json_objects(first: Column, second: Column) -> Column:
    """Merge two JSON object strings, preserving their fields verbatim. `second` takes precedence on duplicate keys."""

    def strip_braces(text: Column) -> Column:
        return regexp_substr(text, lit(r'(?s)".*(?=\})'))

    return format_string(
        "{%s}", concat_ws(",", strip_braces(first), strip_braces(second))
    )


def _cast_sql(value: str, data_type: str) -> str:
    return f"try_variant_get({value}, '$', '{data_type}')"


def _get_type_codes(*names: str) -> list[str]:
    return [code for code, name in JSON_TYPES.items() if name in names]


def _has_type_sql(value: str, *names: str) -> str:
    return f"left(schema_of_variant({value}), 3) IN ({', '.join(map(repr, _get_type_codes(*names)))})"


def _strict_cast_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        elementwise_cast = f"transform({_cast_sql(value, 'array<variant>')}, element -> {_strict_cast_sql('element', data_type.elementType)})"
        return f"coalesce({_fast_array_cast_sql(value, data_type)}, {elementwise_cast})"
    cast_expr = _cast_sql(value, data_type.simpleString())
    if isinstance(data_type, StructType):
        fields = (
            f"{_strict_cast_sql(json_field_sql(value, field.name), field.dataType)} AS {field.name}"
            for field in data_type
        )
        cast_expr = f"struct({', '.join(fields)})"
    return f"CASE WHEN {_has_type_sql(value, *_ACCEPTED_TYPES[data_type.typeName()])} THEN {cast_expr} END"


def _fast_array_cast_sql(value: str, data_type: ArrayType) -> str:
    """Build SQL for a whole-array cast, several times faster than per element; null on any possible type mismatch."""
    if data_type.elementType == NUMBER:
        return f"from_json(to_json({value}), 'array<double>', map('allowNonNumericNumbers', 'false'))"
    # The merged element schema looks like `ARRAY<OBJECT<id: BIGINT, name: STRING>>`; mixed types appear as VARIANT.
    mismatch_pattern = "|".join(
        _type_mismatch_patterns("^ARRAY<", data_type.elementType)
    )
    return f"CASE WHEN schema_of_variant({value}) NOT RLIKE '(?i){mismatch_pattern}' THEN {_cast_sql(value, data_type.simpleString())} END"


def _type_mismatch_patterns(prefix: str, data_type: DataType) -> Iterator[str]:
    """Yield regex patterns that match wherever a merged schema differs from the declared type."""
    yield f"{prefix}(?!{'|'.join(_get_type_codes(*_ACCEPTED_TYPES[data_type.typeName()], 'null'))})"
    if isinstance(data_type, ArrayType):
        yield from _type_mismatch_patterns(f"{prefix}ARRAY<", data_type.elementType)
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _type_mismatch_patterns(f"[< ]{field.name}: ", field.dataType)
