"""Tests for the lake output of the ingestion jobs. Error pages and malformed response bodies are synthetic."""

import json

from playlake.plans.ingestion import control, landing, pages, responses, tolerant
from playlake.plans.ingestion.checkpoints import (
    advance_transform_checkpoints,
    read_checkpoints,
)
from playlake.plans.warehouse.transform import transform_pending
from playlake.schemas import CURVE, DAILY, INVENTORY, METADATA, RESPONSES, RUNS, STATS
from tests.builders import (
    account_root,
    make_response,
    iso_date,
    read_file_contents,
    make_input_df,
    make_valid_responses,
    make_valid_bodies,
    make_lake_file,
    write_lake_files,
    collect_sorted_rows,
    make_run,
    iso_timestamp,
    values,
)
from tests.stops import stop_at

CHECKPOINT_PATH = "state/checkpoint.json"


def ingest(lake, runs, api_responses, job=landing.ingest):
    return job(
        lake,
        make_input_df(lake.spark, RUNS, runs),
        make_input_df(lake.spark, RESPONSES, api_responses),
    )


def read_landed_files(lake, account_id=1) -> dict:
    return {
        path: json.loads(text)
        for path, text in read_file_contents(account_root(lake, account_id)).items()
    }


def path_of(source, folder="a", day_number=1) -> str:
    return (
        f"raw/{source}/load_date={iso_date(day_number)}/media_id={folder}/{source}.json"
    )


def make_media_records(start, count) -> list[dict]:
    return [{"hashed_id": f"m{number}"} for number in range(start, start + count)]


def test_successful_run_writes_files_with_audit_fields_and_checkpoint(lake):
    inventory_responses = [
        make_response(
            1, INVENTORY, None, {"data": [], "medias": make_media_records(0, 100)}
        ),
        make_response(1, INVENTORY, None, make_media_records(100, 100), page=2),
        make_response(1, INVENTORY, None, [], page=3),
        make_response(1, INVENTORY, None, make_media_records(900, 5), page=4),
    ]
    ingest(
        lake,
        [make_run(1, " a/b ")],
        2 * (make_valid_responses(1, "a/b") + inventory_responses),
    )

    audit_fields = {"load_date": iso_date(1), "ingested_at_utc": iso_timestamp(1)}
    bodies = {
        **make_valid_bodies("a/b"),
        DAILY: {"records": make_valid_bodies("a/b")[DAILY]},
    }
    expected_inventory = {
        **audit_fields,
        "record_count": 200,
        "records": make_media_records(0, 200),
    }
    expected_checkpoint = {
        "last_successful_run_utc": iso_timestamp(1),
        "last_load_date": iso_date(1),
    }
    assert read_landed_files(lake) == {
        **{
            path_of(source, "a/b"): {**body, "media_id": "a/b", **audit_fields}
            for source, body in bodies.items()
        },
        f"raw/{INVENTORY}/load_date={iso_date(1)}/{INVENTORY}.json": expected_inventory,
        CHECKPOINT_PATH: expected_checkpoint,
    }


def test_run_aborts_on_first_failed_response_but_tolerates_inventory_failure(lake):
    aborted_run_responses = [
        row for row in make_valid_responses(1, "a") if row["source"] != CURVE
    ] + [make_response(1, CURVE, "a", "busy", 503)]
    completed_run_responses = [
        *make_valid_responses(2, "a"),
        make_response(2, INVENTORY, None, make_media_records(0, 100)),
    ]
    ingest(
        lake,
        [make_run(1, "a,b"), make_run(2, "a", account_id=2)],
        aborted_run_responses + make_valid_responses(1, "b") + completed_run_responses,
    )

    assert set(read_landed_files(lake)) == {path_of(STATS), path_of(METADATA)}
    assert set(read_landed_files(lake, 2)) == {
        CHECKPOINT_PATH,
        *map(path_of, make_valid_bodies("a")),
    }
    report_df = lake.table("audit", "incomplete_inventories", []).read()
    assert collect_sorted_rows(report_df, "run_id", "failed_page") == [(1, 1), (2, 2)]


def test_replaying_older_run_does_not_overwrite_latest_run(lake):
    ingest(lake, [make_run(1, "a", hour=6)], make_valid_responses(1, "a", plays=1))
    ingest(lake, [make_run(2, "a", hour=18)], make_valid_responses(2, "a", plays=2))
    files = read_landed_files(lake)
    ingest(lake, [make_run(1, "a", hour=6)], make_valid_responses(1, "a", plays=1))

    assert read_landed_files(lake) == files
    assert files[path_of(STATS)]["play_count"] == 2
    assert files[CHECKPOINT_PATH]["last_successful_run_utc"] == iso_timestamp(1, 18)
    assert (
        collect_sorted_rows(control.manifest_table(lake).read(), "run_id") == [(2,)] * 5
    )


def test_edge_case_media_ids_land_at_manifest_paths_and_reach_gold_unchanged(lake):
    media_ids = [
        "",
        "../../x",
        "50%",
        "a%20b",
        "a/b",
        "a:b",
        "x" * 246,
        "x" * 247,
        "é" * 200,
    ]
    api_responses = [
        row for media_id in media_ids for row in make_valid_responses(1, media_id)
    ]
    manifest_df = ingest(lake, [make_run(1, ",".join(media_ids))], api_responses)
    assert {
        path for (path,) in collect_sorted_rows(manifest_df, "path")
    } == read_landed_files(lake).keys() - {CHECKPOINT_PATH}
    assert {
        path_of(STATS, media_id) for media_id in ("50%", "a:b", "x" * 246)
    } < read_landed_files(lake).keys()

    transform_pending(lake)
    assert collect_sorted_rows(
        lake.table("gold", "fact_media_engagement").read(), "media_id"
    ) == list(zip(media_ids))
    assert transform_pending(lake).isEmpty()


def test_checkpoint_is_written_last(lake):
    with stop_at("ingestion_runs"):
        ingest(lake, [make_run(1, "a")], make_valid_responses(1, "a"))
    assert CHECKPOINT_PATH not in read_landed_files(lake)
    assert ingest(lake, [make_run(1, "a")], make_valid_responses(1, "a")).count() == 5
    assert len(read_landed_files(lake)) == 6


def test_invalid_checkpoint_falls_back_to_defaults_per_field(spark, lake):
    contents_by_account = {
        1: {"last_load_date": iso_date(2), "last_successful_run_utc": 7},
        2: '{"last_load',
        3: [],
    }
    file_under_checkpoint_path = make_lake_file(f"{CHECKPOINT_PATH}/x", "", 4)
    write_lake_files(
        lake,
        [
            *(
                make_lake_file(CHECKPOINT_PATH, content, account_id)
                for account_id, content in contents_by_account.items()
            ),
            file_under_checkpoint_path,
        ],
    )
    checkpoints_df = read_checkpoints(
        lake, values(spark, "account_id bigint", zip(range(1, 6)))
    )
    assert collect_sorted_rows(
        checkpoints_df, "account_id", "last_successful_run_utc", "last_load_date"
    ) == [
        (
            account_id,
            "1970-01-01T00:00:00Z",
            iso_date(2) if account_id == 1 else "1970-01-01",
        )
        for account_id in range(1, 6)
    ]


def test_invalid_date_does_not_advance_checkpoint(spark, lake):
    checkpoints_df = read_checkpoints(
        lake, values(spark, "account_id bigint", [(1,), (2,)])
    )
    loaded_df = values(
        spark,
        "account_id bigint, load_date string",
        [(1, iso_date(2)), (1, "2025-99-99"), (2, "2025-99-99")],
    )
    assert collect_sorted_rows(
        advance_transform_checkpoints(checkpoints_df, loaded_df),
        "account_id",
        "last_load_date",
    ) == [(1, iso_date(2))]


def test_incremental_ingestion_includes_late_arriving_and_same_second_runs(spark, lake):
    runs = [
        make_run(1, "a", 1),
        make_run(2, "a", 2),
        make_run(3, "a", 2, hour=6.0001),
        make_run(4, "a", 2, hour=7),
    ]
    ingest(lake, runs[1:2], make_valid_responses(2, "a"))
    responses_df = make_input_df(
        spark, RESPONSES, [make_response(run_id, STATS, "a", {}) for run_id in range(6)]
    )
    new_runs_df, new_responses_df = control.get_unprocessed_runs(
        lake, make_input_df(spark, RUNS, runs), responses_df
    )
    assert (
        collect_sorted_rows(new_runs_df, "run_id")
        == collect_sorted_rows(new_responses_df, "run_id")
        == [(1,), (3,), (4,)]
    )


def test_tolerant_run_records_errors_and_aborts_only_on_stats_failure(lake):
    api_responses = [
        make_response(run_id, STATS, "a", {"play_count": run_id}) for run_id in (1, 2)
    ]
    api_responses += [
        make_response(1, "events", "a", {"events": make_media_records(0, 2)}),
        make_response(1, "visitors", "a", "no", 404),
    ]
    for _ in range(2):
        report_df = ingest(
            lake,
            [make_run(1, "a"), make_run(2, "a,b,c", account_id=2)],
            api_responses,
            tolerant.ingest_tolerant,
        )

    assert collect_sorted_rows(report_df) == [
        (1, iso_date(1), "a", 1, True, True, 1, 2),
        (2, iso_date(1), "a", 2, False, True, 0, 0),
    ]
    files = read_landed_files(lake)
    expected_paths = set(map(path_of, (STATS, METADATA, "visitor_stats")))
    assert (
        files.keys() - {CHECKPOINT_PATH}
        == read_landed_files(lake, 2).keys()
        == expected_paths
    )
    assert (
        files[CHECKPOINT_PATH]["last_load_date"]
        == files[path_of(STATS)]["load_date"]
        == iso_date(1)
    )
    assert files[path_of(METADATA)].keys() == {
        "metadata_error",
        "media_id",
        "load_date",
        "ingested_at_utc",
    }
    visitor_log = [
        (entry["source"], entry.get("records"), "error" in entry)
        for entry in files[path_of("visitor_stats")]
    ]
    assert visitor_log == [
        ("engagement", None, True),
        ("events", make_media_records(0, 2), False),
        ("visitors", None, True),
    ]


def test_failed_metadata_fetch_writes_error_document_and_latest_run_is_kept(lake):
    api_responses = [
        make_response(1, METADATA, "a", {"name": "Early"}),
        make_response(2, METADATA, "a", {"name": "Forbidden"}, 403),
        make_response(1, METADATA, "b", None, None),
        make_response(2, METADATA, "b", {"name": "Late", "media_id": "other"}),
    ]
    ingest(
        lake,
        [make_run(1, "a,b"), make_run(2, "a,b", hour=18)],
        api_responses,
        tolerant.ingest_metadata,
    )
    ingest(lake, [make_run(1, "a,b")], api_responses, tolerant.ingest_metadata)

    files = read_landed_files(lake)
    audit_fields = {"load_date": iso_date(1), "ingested_at_utc": iso_timestamp(1, 18)}
    assert "403" in files[path_of(METADATA)].pop("metadata_error")
    assert files == {
        path_of(METADATA, "a"): {"media_id": "a", **audit_fields},
        path_of(METADATA, "b"): {"media_id": "b", "name": "Late", **audit_fields},
    }


def test_visitor_log_truncates_records_and_reports_failures(lake):
    full_pages = [
        make_response(
            1, "events", "a", {"events": make_media_records(120 * n, 120)}, page=n + 1
        )
        for n in range(5)
    ]
    api_responses = [
        make_response(1, "events", "a", [], page=6),
        *reversed(full_pages),
        make_response(1, "visitors", "a", "no", 404),
    ]
    ingest(lake, [make_run(1, "a")], api_responses, tolerant.explore_visitors)

    events, visitors = read_landed_files(lake)[
        f"raw/visitor_stats/load_date={iso_date(1)}/media_id=a/run_1.json"
    ]
    assert (events["status"], events["record_count"], events["records"]) == (
        "success",
        600,
        make_media_records(0, 500),
    )
    assert (visitors["status"], visitors["failed_page"]) == ("failed", 1)
    assert "404" in visitors["error"]


def test_offsets_accumulate_across_page_blocks(spark):
    schema = "run_id bigint, source string, media_id string, page int, record_count int"
    pages_df = values(
        spark, schema, [(1, INVENTORY, None, page, 100 + page) for page in range(1, 9)]
    )
    offsets = collect_sorted_rows(
        pages.with_offsets(pages_df, block_pages=3), "page", "records_before"
    )
    assert offsets == [(page, sum(range(101, 100 + page))) for page in range(1, 9)]


def test_records_are_deduplicated_and_malformed_pages_are_quarantined(spark, lake):
    bodies = [{"data": {"id": 1}, "items": [{"id": 2}, None]}, '{"data": [', 7]
    api_responses = [
        make_response(1, INVENTORY, None, body, page=page)
        for page, body in enumerate(bodies, start=1)
    ]
    for _ in range(2):
        pages.write_unwrapped_records(
            lake, make_input_df(spark, RESPONSES, 2 * api_responses)
        )

    bronze_df = lake.table("bronze", "page_records", ["fetch_date"]).read()
    assert collect_sorted_rows(bronze_df, "page", "position", "record") == [
        (1, 0, '{"id":2}'),
        (1, 1, "null"),
    ]
    quarantine_df = lake.table("quarantine", "pages", ["fetch_date"]).read()
    assert collect_sorted_rows(quarantine_df, "page", "reason") == [
        (1, "object_envelope"),
        (2, "invalid_json"),
    ]


def test_every_response_is_either_valid_or_quarantined(spark, lake):
    responses_by_media = {
        "a": ("7", 200),
        "b": ("", 200),
        "c": ("😀" * 1001, 500),
        "d": (None, None),
    }
    responses_df = make_input_df(
        spark,
        RESPONSES,
        2
        * [
            make_response(1, STATS, media_id, *response)
            for media_id, response in responses_by_media.items()
        ],
    )
    for _ in range(2):
        valid_table, quarantine_table = responses.split_responses(lake, responses_df)

    assert collect_sorted_rows(valid_table.read(), "media_id", "body") == [("a", "7")]
    expected_failures = [
        ("b", "invalid_json", ""),
        ("c", "http_error", "😀" * 1000),
        ("d", "no_answer", None),
    ]
    assert (
        collect_sorted_rows(quarantine_table.read(), "media_id", "reason", "response")
        == expected_failures
    )
