"""The layout of an account's raw zone and the partition keys encoded in its paths.

raw/DATASET/load_date=DATE/media_id=ID/NAME.json
raw/media_inventory/load_date=DATE/NAME.json
state/checkpoint.json
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sha2,
    when,
)

from playlake.functions.dates import DATE_PATTERN
from playlake.functions.text import percent_decode
from playlake.schemas import INVENTORY

RAW_PREFIX = "raw/"
CHECKPOINT_PATH = "state/checkpoint.json"

# The partition value that Spark and Hive use for a null key.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# File systems limit each path segment to 255 bytes.
MAX_ID_BYTES = 255 - len("media_id=")

# Unsafe in a path: NUL, or a segment after a slash that is empty, is `.` or `..`, or could be another id's file.
_UNSAFE_ID_PATTERN = r"\x00|/(?:\.{0,2}|[^/]*\.json)(?:/|\z)"

_DATE_PARTITION_PATTERN = f"load_date={DATE_PATTERN}"
_INVENTORY_PARTITION_PATTERN = f"{INVENTORY}/{_DATE_PARTITION_PATTERN}"
_MEDIA_PARTITION_PATTERN = (
    f"(?!{INVENTORY}/)[^/]+/{_DATE_PARTITION_PATTERN}/media_id=[^/]+"
)


def is_data_file(path: Column) -> Column:
    """Check whether `path` matches the full data file layout for any dataset."""
    return path.rlike(
        rf"^raw/(?:{_INVENTORY_PARTITION_PATTERN}|{_MEDIA_PARTITION_PATTERN})/[^/]+\.json\z"
    )


def is_in_date_partition(path: Column) -> Column:
    """Check whether `path` is under a dataset's `load_date` partition, at any depth."""
    return path.rlike(f"^raw/[^/]+/{_DATE_PARTITION_PATTERN}/")


def extract_dataset(path: Column) -> Column:
    """Extract the dataset name from the second segment of `path`."""
    return regexp_extract(path, "^[^/]*/([^/]*)", 1)


def parse_partition_keys(path: Column) -> dict[str, Column]:
    """Extract `dataset`, `load_date` and the decoded `media_id` (null if absent) from a path in a date partition."""
    encoded_media_id = regexp_extract(path, "^raw/[^/]+/[^/]+/media_id=([^/]+)/", 1)
    return {
        "dataset": extract_dataset(path),
        "load_date": regexp_extract(path, f"^raw/[^/]+/load_date=({DATE_PATTERN})/", 1),
        "media_id": when(encoded_media_id != "", percent_decode(encoded_media_id)),
    }


def parse_partition_keys_lenient(path: Column) -> dict[str, Column]:
    """Extract the first occurrence of each partition key from a path that may not follow the layout."""
    return {
        "dataset": extract_dataset(path),
        "load_date": regexp_substr(path, lit(f"(?<=load_date=){DATE_PATTERN}")),
        "media_id": percent_decode(regexp_extract(path, "media_id=([^/]*)", 1)),
    }


def build_date_partition_path(dataset: Column) -> Column:
    """Build the dataset's partition path for the row's `load_date`, with a trailing slash."""
    return concat(lit(RAW_PREFIX), dataset, lit("/load_date="), "load_date", lit("/"))


def get_parent_dir(path: Column) -> Column:
    """Return `path` without its file name."""
    return regexp_replace(path, r"/[^/]*\z", "")


def build_raw_path(dataset: Column, file_stem: Column) -> Column:
    """Build a document's raw zone path from the row's `load_date` and `media_id`. The id is not escaped.

    An id that is invalid in a path, or would traverse out of its date partition, falls back to `unplaced=<id hash>`.
    That directory is never parsed as a partition key: the manifest of landed files records the document's media id.
    """
    media_id = coalesce("media_id", lit(NULL_PARTITION_VALUE))
    is_safe_id = (octet_length(media_id) <= MAX_ID_BYTES) & ~media_id.rlike(
        _UNSAFE_ID_PATTERN
    )
    partition_dir = format_string("media_id=%s/", media_id)
    fallback_dir = format_string("unplaced=%s/", sha2(media_id, 256))
    media_dir = (
        when(dataset == INVENTORY, "")
        .when(is_safe_id, partition_dir)
        .otherwise(fallback_dir)
    )
    return concat(
        build_date_partition_path(dataset), media_dir, file_stem, lit(".json")
    )


def is_fallback_path(path: Column) -> Column:
    """Check whether `build_raw_path` used the hashed fallback directory instead of the media id."""
    return path.rlike(f"^raw/[^/]+/{_DATE_PARTITION_PATTERN}/unplaced=")
