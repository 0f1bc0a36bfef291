"""CSV reader and writer for lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting, with no whitespace trimming and microsecond-precision timestamps.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write one file per partition, named in partition order, to `output_dir`, which must not exist yet.

    Nulls are written as empty fields and empty strings as `""`.
    """
    df.write.options(
        **_DIALECT, lineSep="\n", timestampFormat=_TIMESTAMP_FORMAT, timeZone="UTC"
    ).csv(output_dir)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, line_end: str = "\n"
) -> DataFrame:
    """Read CSV by position into `schema`, with or without a byte order mark. A malformed row fails the job."""
    # Use a null marker that matches no real value, so Spark reads only unquoted empty fields as null.
    reader = spark.read.schema(schema).options(
        **_DIALECT, nullValue=uuid.uuid4().hex, timeZone="UTC"
    )
    # By default, the parser treats NUL as a second escape character and drops it after a quote.
    return reader.csv(
        path,
        multiLine=True,
        lineSep=line_end,
        charToEscapeQuoteEscaping='"',
        mode="FAILFAST",
    )
