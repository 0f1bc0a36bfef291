"""Data quality checks on a directory of input tables. Checks that write use a scratch lake in the shared directory."""

from pyspark.sql import DataFrame, SparkSession

from playlake.plans.quality import audits, raw_checks
from playlake.plans.warehouse.entities import GOLD
from playlake.plans.warehouse.raw_zone import FILE_KEY
from playlake.schemas import (
    AGGREGATED,
    CURVE,
    DAILY,
    LAKE_FILES,
    MEDIA_DATASETS,
    METADATA,
    STATS,
)
from playlake.sources.inputs import read_datasets, read_input, read_inputs
from playlake.sources.lake import Lake


def raw_path_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the dataset, date and media ID from each raw file path, and flag content with a different media ID."""
    return raw_checks.extract_path_keys(read_input(spark, data_dir, LAKE_FILES))


def quarantine_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw JSON files and return those quarantined for invalid paths, corrupt content or schema violations."""
    _, rejected_table = raw_checks.validate_files(
        Lake.scratch(spark), read_input(spark, data_dir, LAKE_FILES)
    )
    return rejected_table.read().select(*FILE_KEY, "reason", "bad_field")


def raw_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in raw documents, with their first and last load dates."""
    return raw_checks.report_schemas(
        Lake.scratch(spark), read_input(spark, data_dir, LAKE_FILES)
    )


def raw_document_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently landed documents in each dataset."""
    return raw_checks.preview_documents(read_input(spark, data_dir, LAKE_FILES))


def late_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loads with late-arriving files that a same-day transform would have missed."""
    return raw_checks.find_late_arrivals(read_input(spark, data_dir, LAKE_FILES))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate keys each gold table would have without deduplication."""
    return audits.count_duplicate_keys(read_datasets(spark, data_dir, *GOLD))


def append_rerun_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much append-only reruns would inflate the main mart's rows and plays, per load date."""
    return audits.compute_rerun_fanout(*read_inputs(spark, data_dir, STATS, METADATA))


def orphan_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts excluded from the dashboard because they have no title."""
    facts = read_datasets(spark, data_dir, STATS, CURVE, DAILY)
    return audits.find_orphan_facts(facts, read_input(spark, data_dir, METADATA))


def strict_media_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return strict dimension keys, which require non-null IDs, alongside the lenient keys."""
    return audits.generate_strict_keys(
        Lake.scratch(spark), read_input(spark, data_dir, METADATA)
    )


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the media and dates with partial loads."""
    return audits.find_incomplete_loads(read_datasets(spark, data_dir, *MEDIA_DATASETS))


def curve_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curves that are incomplete or would lose data when flattened."""
    return audits.find_invalid_curves(*read_inputs(spark, data_dir, CURVE, METADATA))


def reconcile_stats_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two endpoints that report lifetime plays and visitors."""
    return audits.reconcile_totals(*read_inputs(spark, data_dir, STATS, AGGREGATED))


def daily_stats_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed days whose play counts were restated by the source in a later load."""
    return audits.find_restatements(read_input(spark, data_dir, DAILY))
