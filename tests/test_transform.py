"""Tests for the jobs that read an on-disk raw zone. Malformed files are synthetic test data."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, to_json

from playlake import Lake
from playlake.functions.json_values import cast_variant
from playlake.plans.ingestion.control import queue_table
from playlake.plans.quality import raw_checks
from playlake.plans.warehouse import archive, evolution, transform, workflow
from playlake.plans.warehouse.loads import LAYER_TIMESTAMP_COLUMNS, layer_tables
from playlake.plans.warehouse.raw_zone import NoLoadDateError, find_pending_loads
from playlake.schemas import (
    AGGREGATED,
    COUNT,
    CURVE,
    DAILY,
    INVENTORY,
    LAKE_FILES,
    METADATA,
    RESPONSES,
    RUNS,
    STATS,
)
from tests.builders import (
    account_root,
    make_response,
    make_timestamp,
    iso_date,
    read_file_contents,
    make_input_df,
    make_valid_responses,
    make_lake_file,
    write_lake_files,
    make_raw_file,
    collect_sorted_rows,
    make_run,
    values,
)
from tests.stops import stop_at

CHECKPOINT_PATH = "state/checkpoint.json"
LOAD_SCHEMA = "account_id bigint, load_date string"


def read_gold_facts(lake) -> list[tuple]:
    return collect_sorted_rows(
        layer_tables(lake, STATS)["gold"].read(),
        "account_id",
        "load_date",
        "media_id",
        "play_count",
    )


def extra_field_json(name: str):
    return to_json(col("extra_fields")[name])


def checkpoint(lake, account_id=1) -> dict:
    return json.loads((account_root(lake, account_id) / CHECKPOINT_PATH).read_text())


def test_transform_latest_raises_without_valid_load_date(lake):
    write_lake_files(
        lake,
        [
            make_lake_file(f"raw/{STATS}/load_date=latest/media_id=a/x.json", {}),
            make_raw_file(METADATA, 1, "a", {}),
        ],
    )
    with pytest.raises(NoLoadDateError):
        transform.transform_latest(lake)


def test_transform_loads_latest_date_per_account_and_is_idempotent(spark, lake):
    files = [
        make_raw_file(STATS, 1, "a", {"play_count": 1}),
        make_raw_file(
            STATS,
            2,
            "0012",
            {"play_count": 2, "media_id": "other", "load_date": iso_date(9)},
        ),
        make_raw_file(STATS, 2, "a%20b", {"play_count": 3}, name="z", hour=6),
        make_raw_file(STATS, 2, "a%20b", {"play_count": "4"}, name="newer", hour=7),
        make_raw_file(STATS, 2, "cut", '{"play_count": '),
        make_raw_file(
            CURVE, 2, "a", {"engagement_data": [5, "x", 2.5], "rewatch_data": [1]}
        ),
        make_raw_file(
            INVENTORY, 2, None, {"records": [{"hashed_id": "a", "folder": None}]}
        ),
        make_raw_file(STATS, 1, "a", {"play_count": 5}, account_id=2),
    ]
    write_lake_files(lake, files)
    transform.transform_latest(lake)
    transform.transform_loads(
        lake,
        values(spark, LOAD_SCHEMA, [(1, iso_date(2)), (2, iso_date(1))]),
        run_at=make_timestamp(3),
    )
    contents_before = read_file_contents(lake.root)
    assert (
        transform.transform_latest(lake).isEmpty()
        and read_file_contents(lake.root) == contents_before
    )

    assert read_gold_facts(lake) == [
        (1, iso_date(2), "0012", 2),
        (1, iso_date(2), "a b", None),
        (2, iso_date(1), "a", 5),
    ]
    curve_rows = collect_sorted_rows(
        layer_tables(lake, CURVE)["gold"].read(),
        "second_index",
        "engagement_value",
        "rewatch_value",
    )
    assert curve_rows == [(0, 5.0, 1.0), (1, None, None), (2, 2.5, None)]
    assert (
        sum(
            count
            for *_, count in collect_sorted_rows(transform.count_stored_rows(lake))
        )
        == 10 + 7 + 3
    )
    assert collect_sorted_rows(transform.quarantine_table(lake).read(), "content") == [
        ('{"play_count": ',)
    ]
    missing_df = lake.table("audit", "missing_datasets").read().filter("account_id = 1")
    assert collect_sorted_rows(missing_df, "dataset") == [
        (AGGREGATED,),
        (DAILY,),
        (METADATA,),
    ]
    for layer, table in layer_tables(lake, CURVE).items():
        assert set(
            collect_sorted_rows(table.read(), LAYER_TIMESTAMP_COLUMNS[layer])
        ) == {(make_timestamp(3),)}


def test_pending_dates_load_exactly_once_after_interruption(lake):
    files = [
        make_raw_file(STATS, day, "a", {"play_count": day}, account_id=account_id)
        for day in (1, 2)
        for account_id in (1, 2)
    ]
    write_lake_files(
        lake, [*files, make_lake_file(CHECKPOINT_PATH, {"last_load_date": iso_date(1)})]
    )
    with stop_at("gold/fact_media_engagement"):
        transform.transform_pending(lake)
    assert checkpoint(lake) == {"last_load_date": iso_date(1)}

    transform.transform_pending(lake)
    expected = [
        (1, iso_date(2), "a", 2),
        (2, iso_date(1), "a", 1),
        (2, iso_date(2), "a", 2),
    ]
    assert read_gold_facts(lake) == expected
    assert layer_tables(lake, STATS)["bronze"].read().count() == 3
    assert (
        checkpoint(lake)["last_load_date"]
        == checkpoint(lake, 2)["last_load_date"]
        == iso_date(2)
    )

    contents_before = read_file_contents(lake.root)
    assert transform.transform_pending(lake).isEmpty()
    assert read_file_contents(lake.root) == contents_before


def test_reprocesses_only_loads_with_late_or_modified_files(lake):
    write_lake_files(
        lake,
        [make_raw_file(STATS, day, "a", {"play_count": day}) for day in (1, 2, 3, 4)],
    )
    write_lake_files(
        lake,
        [
            make_raw_file(STATS, 5, "a", {}),
            make_lake_file(CHECKPOINT_PATH, {"last_load_date": iso_date(4)}),
        ],
    )
    transform.transform_dates(lake, [iso_date(2), iso_date(3), iso_date(4)])
    write_lake_files(
        lake,
        [
            make_raw_file(STATS, 2, "late", {"play_count": 7}),
            make_raw_file(STATS, 3, "a", "<html>", hour=9),
        ],
    )
    with stop_at("gold/fact_media_engagement"):
        transform.transform_late(lake, since=iso_date(2))

    assert collect_sorted_rows(transform.transform_late(lake, since=iso_date(2))) == [
        (1, iso_date(2)),
        (1, iso_date(3)),
    ]
    assert read_gold_facts(lake) == [
        (1, iso_date(2), "a", 2),
        (1, iso_date(2), "late", 7),
        (1, iso_date(4), "a", 4),
    ]


def test_pending_loads_ignore_checkpoint_fields_other_than_last_load_date(spark, lake):
    checkpoint_file = make_lake_file(
        CHECKPOINT_PATH,
        {"last_load_date": iso_date(5), "last_transformed_date": iso_date(1)},
    )
    files_df = make_input_df(
        spark, LAKE_FILES, [checkpoint_file, make_raw_file(STATS, 3, "a", {})]
    )
    assert (
        find_pending_loads(files_df).isEmpty()
        and transform.transform_pending(lake, files_df).isEmpty()
    )


def test_keeps_differently_encoded_id_folders_separate_and_preserves_extra_fields(
    spark, lake
):
    extra_fields = {"pageLoads": 7, **{f"field {i}": i for i in range(300)}}
    payloads = {STATS: extra_fields, DAILY: {"records": [{"date": iso_date(1)}]}}
    files = [
        make_raw_file(dataset, 1, folder, payloads[dataset])
        for dataset in payloads
        for folder in ("a+b", "a%2Bb")
    ]
    transform.transform_latest(lake, make_input_df(spark, LAKE_FILES, files))

    assert (
        collect_sorted_rows(lake.table("silver", DAILY).read(), "media_id")
        == [("a+b",)] * 2
    )
    for layer in ("bronze", "silver"):
        table = lake.table(layer, STATS)
        rows = collect_sorted_rows(
            table.read(),
            size("extra_fields"),
            extra_field_json("pageLoads"),
            extra_field_json("field 299"),
        )
        assert rows == [(301, "7", "299")] * 2
    assert "extra_fields" not in layer_tables(lake, STATS)["gold"].schema().names


def test_valid_files_exceeding_parser_limits_are_loaded_or_quarantined_as_too_large(
    spark, lake
):
    inventory = {
        "records": [
            {"hashed_id": f"m{i}", "description": "x" * 40_000} for i in range(3_400)
        ]
    }
    large_payload, oversized_payload = (
        {"name": "x" * length, "duration": "1"} for length in (20_000_001, 2**27)
    )
    files = [
        make_raw_file(INVENTORY, 1, None, inventory),
        make_raw_file(METADATA, 1, "a", large_payload),
    ]
    write_lake_files(lake, [*files, make_raw_file(STATS, 1, "a", oversized_payload)])
    transform.transform_latest(lake)
    assert layer_tables(lake, INVENTORY)["gold"].read().count() == 3_400
    assert collect_sorted_rows(
        layer_tables(lake, METADATA)["gold"].read(), F.length("media_title")
    ) == [(20_000_001,)]
    assert collect_sorted_rows(
        transform.quarantine_table(lake).read(), "dataset", "reason"
    ) == [(STATS, "too_large")]

    validated_df = raw_checks.with_rejection_reason(
        transform.quarantine_table(lake).read()
    )
    assert collect_sorted_rows(validated_df, "reason", "bad_field") == [
        ("off_schema", "duration")
    ]


def test_workflow_resumes_between_stages_and_skips_failed_runs(spark, lake):
    runs = [make_run(1, "a b"), make_run(2, "a b,gone", hour=18)]
    inventory = make_response(
        1, INVENTORY, None, [{"hashed_id": "a b"}, {"hashed_id": "c"}]
    )
    responses = [
        *make_valid_responses(1, "a b", plays=1),
        inventory,
        *make_valid_responses(2, "a b", plays=2),
    ]
    with stop_at("gold/dim_media"):
        workflow.run_workflow(
            lake,
            make_input_df(spark, RUNS, runs),
            make_input_df(spark, RESPONSES, responses),
        )
    assert checkpoint(lake)["last_load_date"] == iso_date(1) and collect_sorted_rows(
        queue_table(lake).read()
    ) == [(1, iso_date(1))]

    workflow.transform_landed(lake)
    other_account_runs_df = make_input_df(spark, RUNS, [make_run(3, "z", account_id=2)])
    workflow.run_workflow(
        lake,
        other_account_runs_df,
        make_input_df(spark, RESPONSES, make_valid_responses(3, "z", plays=3)),
    )

    mart_rows = collect_sorted_rows(
        workflow.build_workflow_mart(lake),
        "account_id",
        "run_id",
        "media_title",
        "play_count",
    )
    assert mart_rows == [(1, 1, "Film a b", 1), (2, 3, "Film z", 3)]
    assert layer_tables(lake, INVENTORY)["gold"].read().count() == 2
    assert queue_table(lake).read().isEmpty()
    assert collect_sorted_rows(
        workflow.alert_table(lake).read(), "run_id", "job", "state"
    ) == [
        (1, "transform", "FAILED"),
        (1, "transform", "SUCCEEDED"),
        (2, "ingestion", "FAILED"),
        (3, "transform", "SUCCEEDED"),
    ]


def test_bronze_schema_evolution_does_not_rewrite_existing_partitions(spark, lake):
    initial_files = [make_raw_file(STATS, 1, "a", {"hours_watched": 0})]
    new_files = [
        make_raw_file(
            STATS, 2, "a", {"hours_watched": 0.5, "shares": 4, "Odd name": 1}
        ),
        make_raw_file(STATS, 3, "a", {"shares": "many", "tags": ["x"]}),
    ]
    table = evolution.append_with_schema_evolution(
        lake, STATS, make_input_df(spark, LAKE_FILES, initial_files)
    )
    contents_before = read_file_contents(f"{table.path}/load_date={iso_date(1)}")
    evolution.append_with_schema_evolution(
        lake, STATS, make_input_df(spark, LAKE_FILES, initial_files + new_files)
    )

    rows = collect_sorted_rows(
        table.read(),
        "load_date",
        "hours_watched",
        extra_field_json("shares"),
        extra_field_json("tags"),
    )
    assert rows == [
        (iso_date(1), 0.0, None, None),
        (iso_date(2), 0.5, "4", None),
        (iso_date(3), None, '"many"', '["x"]'),
    ]
    assert table.read().filter(extra_field_json("Odd name") == "1").count() == 1
    assert (
        read_file_contents(f"{table.path}/load_date={iso_date(1)}") == contents_before
    )


@pytest.mark.parametrize("sent", [[3, 2.5, 4.0], [3, 5, 4.0], [3, 10**30, 1e3, "7"]])
def test_extra_fields_distinguish_integers_from_other_numbers(spark, lake, sent):
    files = [
        make_raw_file(STATS, 1, f"m{i}", {"shares": value})
        for i, value in enumerate(sent)
    ]
    bronze_df = evolution.append_with_schema_evolution(
        lake, STATS, make_input_df(spark, LAKE_FILES, files).coalesce(1)
    ).read()
    counts = [
        count
        for _, count in collect_sorted_rows(
            bronze_df, "media_id", cast_variant("extra_fields['shares']", COUNT)
        )
    ]
    assert counts == [value if value in (3, 5) else None for value in sent]


def test_archive_round_trip_preserves_all_data_files(spark, lake):
    payloads = {"a": {"name": "é\r\n"}, "a%20b": "", "c": "<html>"}
    write_lake_files(
        lake,
        [
            make_raw_file(STATS, 1, folder, payload)
            for folder, payload in payloads.items()
        ],
    )
    original_contents = read_file_contents(account_root(lake))
    write_lake_files(
        lake, [make_lake_file(f"raw/{STATS}/load_date={iso_date(1)}/_SUCCESS", "")]
    )
    archive.archive_raw_zone(lake)
    write_lake_files(lake, [make_raw_file(STATS, 2, "a", {})])
    table = archive.archive_raw_zone(lake, [iso_date(1)])

    assert collect_sorted_rows(
        archive.summarize_archive(table), "file_count", "archive_files"
    ) == [(3, 1)]
    target_lake = Lake.scratch(spark)
    archive.restore_files(table, target_lake)
    assert read_file_contents(account_root(target_lake)) == original_contents


def test_validation_preserves_all_files_and_contents(spark, lake):
    payloads = {
        "good": {"visitors": None},
        "cut": "{",
        "list": [],
        "typo": {"visitors": "3", "duration": []},
    }
    files_df = make_input_df(
        spark,
        LAKE_FILES,
        [
            make_raw_file(STATS, 1, folder, payload)
            for folder, payload in payloads.items()
        ],
    )
    for _ in range(2):
        accepted, rejected = raw_checks.validate_files(lake, files_df)

    expected_rejections = [
        ("corrupt", None),
        ("not_object", None),
        ("off_schema", "duration"),
    ]
    assert (
        collect_sorted_rows(rejected.read(), "reason", "bad_field")
        == expected_rejections
    )
    output_rows = collect_sorted_rows(
        accepted.read(), "path", "content"
    ) + collect_sorted_rows(rejected.read(), "path", "content")
    assert sorted(output_rows) == collect_sorted_rows(files_df, "path", "content")


def test_schema_report_infers_numeric_types_from_json_literals(spark, lake):
    payload = '{"a": 1, "b": 1.0, "c": 1e2, "d": 123456789012345678901234567890, "e": 1e30, "f": -0, "g": 1, "g": "x"}'
    files_df = make_input_df(
        spark, LAKE_FILES, [make_raw_file(STATS, 1, str(i), payload) for i in range(7)]
    )
    field_types = dict(
        collect_sorted_rows(
            raw_checks.report_schemas(lake, files_df), "field", "json_type"
        )
    )

    assert field_types == {
        **dict.fromkeys("adf", "integer"),
        **dict.fromkeys("bce", "decimal"),
        "g": "string",
    }
    assert lake.table("audit", "document_preview", []).read().count() == 5
