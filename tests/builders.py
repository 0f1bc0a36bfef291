"""Helpers for building test input and collecting results. Day 1 is 1 March 2025."""

import json
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playlake import Lake
from playlake.schemas import AGGREGATED, CURVE, DAILY, METADATA, SCHEMAS, STATS


def make_timestamp(day_number: int, hour: float = 0, minute: float = 0) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
        days=day_number - 1, hours=hour, minutes=minute
    )


def iso_date(day_number: int) -> str:
    return make_timestamp(day_number).date().isoformat()


def iso_timestamp(day_number: int, hour: float = 6) -> str:
    return make_timestamp(day_number, hour).strftime("%Y-%m-%dT%H:%M:%SZ")


def make_document(media_id: str, day_number: int, hour: float = 6, **fields) -> dict:
    """Build a row for one of the five per-media tables."""
    return {
        "media_id": media_id,
        "load_date": iso_date(day_number),
        "ingested_at_utc": iso_timestamp(day_number, hour),
        **fields,
    }


def listing(account_id: int, day_number: int, records: list, hour: float = 6) -> dict:
    audit_fields = {
        "load_date": iso_date(day_number),
        "ingested_at_utc": iso_timestamp(day_number, hour),
    }
    return {
        "account_id": account_id,
        **audit_fields,
        "record_count": len(records),
        "records": records,
    }


def make_run(
    run_id: int,
    media_ids: str,
    day_number: int = 1,
    hour: float = 6,
    account_id: int = 1,
) -> dict:
    return {
        "run_id": run_id,
        "account_id": account_id,
        "started_at": make_timestamp(day_number, hour),
        "media_ids": media_ids,
    }


def make_response(
    run_id: int,
    source: str,
    media_id: str | None,
    body,
    status: int | None = 200,
    page: int = 1,
) -> dict:
    request = {"run_id": run_id, "source": source, "media_id": media_id, "page": page}
    return {
        **request,
        "http_status": status,
        "body": _serialize_content(body),
        "fetched_at": make_timestamp(1, run_id / 3, page),
    }


def make_valid_bodies(media_id: str, plays: int = 10) -> dict:
    """Build a response body for each per-media source, with a three-second engagement curve and two daily records."""
    return {
        STATS: {
            "play_count": plays,
            "play_rate": 0.5,
            "engagement": 0.25,
            "hours_watched": 0,
            "visitors": 2 * plays,
        },
        METADATA: {
            "id": 7,
            "hashed_id": media_id,
            "name": f"Film {media_id}",
            "duration": 3.0,
            "type": "Video",
        },
        CURVE: {
            "engagement": 0.25,
            "engagement_data": [9, 6, 3.5],
            "rewatch_data": [1, 0],
        },
        DAILY: [
            {"date": iso_date(0), "play_count": 4},
            {"date": iso_date(1), "play_count": 1},
        ],
        AGGREGATED: {
            "id": 7,
            "hashed_id": media_id,
            "stats": {"pageLoads": 30, "plays": plays},
        },
    }


def make_valid_responses(run_id: int, media_id: str, plays: int = 10) -> list[dict]:
    return [
        make_response(run_id, source, media_id, body)
        for source, body in make_valid_bodies(media_id, plays).items()
    ]


def make_lake_file(path: str, content, account_id: int = 1, hour: float = 6) -> dict:
    return {
        "account_id": account_id,
        "path": path,
        "modified_at": make_timestamp(9, hour),
        "content": _serialize_content(content),
    }


def make_raw_file(
    dataset: str,
    day_number: int,
    folder: str | None,
    content,
    name: str = "data",
    **kwargs,
) -> dict:
    media_partition = "" if folder is None else f"media_id={folder}/"
    return make_lake_file(
        f"raw/{dataset}/load_date={iso_date(day_number)}/{media_partition}{name}.json",
        content,
        **kwargs,
    )


def make_play_event(
    event_id: int,
    occurred_at: datetime | None,
    media_id: str = "a",
    visitor_id: int | None = 1,
    **fields,
) -> dict:
    timestamps = {
        "occurred_at": occurred_at,
        "received_at": (occurred_at or make_timestamp(1)) + timedelta(seconds=5),
    }
    return {
        "event_id": event_id,
        "media_id": media_id,
        "visitor_id": visitor_id,
        **timestamps,
        **fields,
    }


def make_input_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using an input table's schema. Omitted fields are null."""
    return spark.createDataFrame(_to_arrow_table(SCHEMAS[table], rows), SCHEMAS[table])


def values(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table(
            schema, (dict(zip(schema.names, row, strict=True)) for row in rows)
        ),
        schema,
    )


def write_tables(
    folder: Path, tables: Mapping[str, list[dict]], rows_per_group: int | None = None
) -> str:
    """Write all input tables as Parquet. Those missing from `tables` are written empty."""
    folder.mkdir(exist_ok=True)
    for table, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(table, [])),
            folder / f"{table}.parquet",
            rows_per_group,
        )
    return str(folder)


def append_input_file(folder: Path, table: str, rows: list[dict]) -> None:
    """Atomically add a file to an input table, with a later modification time than all previous files."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_file = table_dir / "_draft"
    pq.write_table(_to_arrow_table(SCHEMAS[table], rows), temp_file)
    os.utime(temp_file, (make_timestamp(1, file_index).timestamp(),) * 2)
    temp_file.rename(table_dir / f"{file_index}.parquet")


def write_lake_files(lake: Lake, files: Iterable[dict]) -> None:
    """Write `make_lake_file` rows as files in the lake's raw zones."""
    for file in files:
        target = account_root(lake, file["account_id"]) / file["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(file["content"].encode())
        os.utime(target, (file["modified_at"].timestamp(),) * 2)


def account_root(lake: Lake, account_id: int = 1) -> Path:
    return Path(lake.root, f"account_id={account_id}")


def read_file_contents(folder: Path | str, pattern: str = "*") -> dict[str, bytes]:
    """Return the contents of all matching files under `folder`, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob(pattern)
        if path.is_file()
    }


def collect_rows(df: DataFrame, *columns) -> list[tuple]:
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only `columns`."""
    return sorted(
        collect_rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _serialize_content(content) -> str | None:
    return (
        content
        if content is None or isinstance(content, str)
        else json.dumps(content, indent=2)
    )


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
