"""Date and timestamp helpers. All are independent of the session time zone and return null for unparseable text."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    date_sub,
    lit,
    pmod,
    struct,
    substring,
    timestamp_micros,
    to_csv,
    unix_micros,
    weekday,
    when,
)

DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_CALENDAR_DATE_PATTERN = rf"(?!0000){DATE_PATTERN}"
_UTC_OFFSET_PATTERN = r"Z|[+-]\d{2}(?::?\d{2})?"
_STRICT_TIMESTAMP_PATTERN = (
    rf"^{_CALENDAR_DATE_PATTERN}T\d{{2}}:\d{{2}}:\d{{2}}(?:{_UTC_OFFSET_PATTERN})\z"
)
_ISO_DATE_PATTERN = r"(?!0000)(\d{4})-?(\d{2})-?(\d{2})"
_ISO_TIME_PATTERN = r"(\d{2})(?::?(\d{2})(?::?(\d{2}(?:[.,]\d+)?))?)?"
_ISO_TIMESTAMP_PATTERN = (
    rf"^{_ISO_DATE_PATTERN}(?:[T ]{_ISO_TIME_PATTERN}({_UTC_OFFSET_PATTERN})?)?\z"
)


def get_run_timestamp(run_at: datetime | None = None) -> Column:
    """Return a fixed timestamp for a run, defaulting to now. `current_timestamp` would differ between its writes."""
    return lit(run_at or datetime.now(UTC))


def time_bucket(instant: Column | str, bucket_micros: int) -> Column:
    """Return the index of the bucket containing `instant`, counting buckets of `bucket_micros` from the Unix epoch."""
    epoch_micros = unix_micros(instant)
    bucket_size = lit(bucket_micros)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, bucket_size), bucket_size
    )


def utc_day(instant: Column | str) -> Column:
    """Return the date of `instant` in UTC."""
    return date_from_unix_date(time_bucket(instant, MICROS_PER_DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate `instant` to the hour in UTC."""
    return timestamp_micros(time_bucket(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR)


def utc_stamp(instant: Column | str) -> Column:
    """Format `instant` as `yyyy-MM-ddTHH:mm:ssZ`. Uses `to_csv` because `date_format` does not accept a time zone."""
    return to_csv(
        struct(instant), {"timestampFormat": TIMESTAMP_FORMAT, "timeZone": "UTC"}
    )


def monday_of(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return date_sub(day, weekday(day))


def leading_day(text: Column | str) -> Column:
    """Parse the first ten characters as a `yyyy-MM-dd` date, ignoring any time or offset that follows."""
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(f"^{_CALENDAR_DATE_PATTERN}"), prefix.try_cast("date"))


def iso_timestamp_sql(column: str) -> str:
    """Build SQL that parses an ISO-8601 column as a timestamp. The time defaults to midnight and the offset to UTC."""

    def extract_group(group: int, default: str = "00") -> str:
        return f"coalesce(nullif(regexp_extract({column}, r'{_ISO_TIMESTAMP_PATTERN}', {group}), ''), '{default}')"

    # Normalize to the full format first: Spark's cast accepts many other formats and assumes the session time zone.
    day = f"regexp_replace({column}, r'{_ISO_TIMESTAMP_PATTERN}', '$1-$2-$3')"
    seconds = f"translate({extract_group(6)}, ',', '.')"
    normalized = f"format_string('%sT%s:%s:%s%s', {day}, {extract_group(4)}, {extract_group(5)}, {seconds}, {extract_group(7, 'Z')})"
    when_clauses = f"WHEN {column} RLIKE r'{_STRICT_TIMESTAMP_PATTERN}' THEN {column} WHEN {column} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {normalized}"
    return f"try_cast(CASE {when_clauses} END AS timestamp)"
