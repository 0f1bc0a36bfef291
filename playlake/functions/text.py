"""Helpers for comma-separated lists and percent-encoded strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    lit,
    regexp_replace,
    replace,
    split,
    transform,
    try_url_decode,
    when,
)

# All Unicode whitespace characters; the highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def list_entries(text: Column | str) -> Column:
    """Split a comma-separated list into trimmed, distinct entries, preserving order. Empty entries are kept."""
    return array_distinct(
        transform(split(text, ","), lambda entry: btrim(entry, lit(WHITESPACE)))
    )


def percent_decode(text: Column) -> Column:
    """Decode `%XX` escapes as UTF-8. Plus signs are preserved, and undecodable text is returned unchanged."""
    plus_escaped = replace(text, lit("+"), lit("%2B"))
    # Spark decodes invalid UTF-8 as U+FFFD, so mask existing U+FFFD characters before checking for one.
    masked = regexp_replace(plus_escaped, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHAR}", "_")
    is_decodable = ~text.rlike("%(?![0-9A-Fa-f]{2})") & ~try_url_decode(
        masked
    ).contains(_REPLACEMENT_CHAR)
    return when(
        text.contains("%") & is_decodable, try_url_decode(plus_escaped)
    ).otherwise(text)
