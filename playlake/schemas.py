"""Names and explicit schemas of the datasets and input tables.

Schemas are never inferred: a load in which a field happens to be all null, or `0` instead of `0.5`, would
otherwise change the column's type.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATS = "media_stats"
METADATA = "media_metadata"
CURVE = "media_engagement_curve"
DAILY = "media_daily_stats"
AGGREGATED = "media_aggregated_stats"
INVENTORY = "media_inventory"

# Datasets fetched for each media item, in request order.
MEDIA_DATASETS = (STATS, METADATA, CURVE, DAILY, AGGREGATED)
DATASETS = (*MEDIA_DATASETS, INVENTORY)
VISITOR_SOURCES = ("visitors", "engagement", "events")

LAKE_FILES = "lake_files"
RUNS = "ingestion_runs"
RESPONSES = "api_responses"
EVENTS = "visitor_events"

# Key columns of a daily media snapshot.
SNAPSHOT_KEY = ("media_id", "load_date")

TEXT = StringType()
COUNT = LongType()
NUMBER = DoubleType()
FLAG = BooleanType()
INSTANT = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_IDENTITY_FIELDS = {"id": COUNT, "hashed_id": TEXT, "name": TEXT}
_DESCRIPTION_FIELDS = {
    **_IDENTITY_FIELDS,
    "duration": NUMBER,
    "created": TEXT,
    "updated": TEXT,
    "status": TEXT,
    "type": TEXT,
}
_DAY_RECORD = _struct(
    date=TEXT, load_count=COUNT, play_count=COUNT, hours_watched=NUMBER
)
_FUNNEL = _struct(
    pageLoads=COUNT,
    visitors=COUNT,
    percentOfVisitorsClickingPlay=NUMBER,
    plays=COUNT,
    averagePercentWatched=NUMBER,
)
_INVENTORY_RECORD = _struct(
    **_DESCRIPTION_FIELDS,
    archived=FLAG,
    folder=_struct(name=TEXT, hashed_id=TEXT),
    section=TEXT,
    thumbnail=_struct(url=TEXT)
)
_RUN_METADATA_FIELDS = {"load_date": TEXT, "ingested_at_utc": TEXT}
_INGESTION_METADATA_FIELDS = {"media_id": TEXT, **_RUN_METADATA_FIELDS}

SCHEMAS = {
    STATS: _struct(
        **_INGESTION_METADATA_FIELDS,
        play_count=COUNT,
        play_rate=NUMBER,
        engagement=NUMBER,
        hours_watched=NUMBER,
        visitors=COUNT
    ),
    METADATA: _struct(
        **_INGESTION_METADATA_FIELDS, **_DESCRIPTION_FIELDS, metadata_error=TEXT
    ),
    CURVE: _struct(
        **_INGESTION_METADATA_FIELDS,
        engagement=NUMBER,
        engagement_data=ArrayType(NUMBER),
        rewatch_data=ArrayType(NUMBER)
    ),
    DAILY: _struct(**_INGESTION_METADATA_FIELDS, records=ArrayType(_DAY_RECORD)),
    AGGREGATED: _struct(
        **_INGESTION_METADATA_FIELDS, **_IDENTITY_FIELDS, stats=_FUNNEL
    ),
    INVENTORY: _struct(
        account_id=COUNT,
        **_RUN_METADATA_FIELDS,
        record_count=COUNT,
        records=ArrayType(_INVENTORY_RECORD)
    ),
    LAKE_FILES: _struct(account_id=COUNT, path=TEXT, modified_at=INSTANT, content=TEXT),
    RUNS: _struct(run_id=COUNT, account_id=COUNT, started_at=INSTANT, media_ids=TEXT),
    RESPONSES: _struct(
        run_id=COUNT,
        source=TEXT,
        media_id=TEXT,
        page=IntegerType(),
        http_status=IntegerType(),
        body=TEXT,
        fetched_at=INSTANT,
    ),
    EVENTS: _struct(
        event_id=COUNT,
        media_id=TEXT,
        visitor_id=COUNT,
        occurred_at=INSTANT,
        received_at=INSTANT,
        percent_viewed=NUMBER,
        country=TEXT,
        embed_url=TEXT,
        device=_struct(platform=TEXT, mobile=FLAG),
    ),
}
