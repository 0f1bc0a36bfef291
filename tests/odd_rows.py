"""Small input tables in which nearly every row is an edge case.

All data is synthetic, including the malformed JSON and the error pages.
"""

from datetime import UTC, datetime, timedelta
from itertools import product
from random import Random

from playlake.schemas import (
    CURVE,
    DAILY,
    DATASETS,
    EVENTS,
    INVENTORY,
    LAKE_FILES,
    MEDIA_DATASETS,
    METADATA,
    RESPONSES,
    RUNS,
    STATS,
    VISITOR_SOURCES,
)
from tests.builders import (
    make_response,
    make_timestamp,
    iso_date,
    make_document,
    make_lake_file,
    listing,
    make_play_event,
    make_raw_file,
    make_run,
)

MEDIA_IDS = ["a", "A", "0012", "12", "a b", "a+b", "é", "～", "😀", "", "x/y", "50%"]
FOLDERS = ["a", "0012", "a%20b", "a+b", "%C3%A9", "50%", "%FF"]
TITLES = [
    *(
        None,
        "",
        " ",
        "Intro",
        "intro",
        " Intro ",
        "null",
        "\\N",
        "#1",
        "café",
        "cafe\u0301",
        "～",
        "😀",
        "x" * 5000,
    ),
    *(
        'say "hi", twice',
        '""',
        "back\\slash\\",
        "two\nlines",
        "dos\r\nline",
        "mac\rline",
        "\ufeffmarked",
    ),
]
TIMESTAMPS = [
    *(
        "2025-01-02T03:04:05+00:00",
        "2025-01-02T01:04:05-05:00",
        "2025-01-02T08:34:05+05:30",
        "2025-01-02T03:04:06Z",
    ),
    *(
        "2025-01-02T03:04:07",
        "2025-01-02",
        "2025-02-30T00:00:00+00:00",
        "unknown",
        "",
        None,
    ),
]
INVALID_DATES = [
    None,
    "",
    "2025-02-30",
    "2025-3-1",
    "yesterday",
    "20250301",
    "2025-13-01T00:00:00Z",
]
PAGE_URLS = [
    None,
    "",
    "no url",
    "https://Example.org/a?b=c",
    "http://www.example.org:80/",
    "https://blog.test",
]
DEVICES = [
    None,
    {},
    {"platform": "iOS", "mobile": True},
    {"platform": "ios", "mobile": False},
]
INVALID_JSON_OBJECTS = [
    "",
    " ",
    '{"play_count": 1',
    "<html>Bad gateway</html>",
    '{"a": 1} junk',
    "{}{}",
    "[1]",
    "7",
    "null",
]


def make_edge_case_tables(seed: int = 5) -> dict[str, list[dict]]:
    """Generate rows for all ten tables, shuffled and with 10% duplicated where a table allows it."""
    rng = Random(seed)
    tables = {dataset: _random_documents(rng, dataset) for dataset in MEDIA_DATASETS}
    tables[DAILY] += _random_long_histories(rng)
    tables[INVENTORY] = _random_listings(rng)
    tables[EVENTS] = _random_events(rng)
    runs = _random_runs(rng)
    tables[RESPONSES] = [
        row for run in [*runs, make_run(99, "a")] for row in _random_responses(rng, run)
    ]
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return {**tables, RUNS: runs, LAKE_FILES: _files(rng)}


def _random_count(rng: Random) -> int | None:
    return rng.choice([None, 0, -3, 1, 5, 5, 40, 3_000_000_000])


def _random_ratio(rng: Random) -> float | None:
    return rng.choice([None, 0.0, 0.25, 0.5, 0.5, 1.0, -0.5, 1.75])


def _random_views(rng: Random, max_views: int) -> list | None:
    length = rng.choice([None, 0, 1, 3, 16, 25, 25, 59, 60, 300])
    if length is None:
        return None
    return [
        (
            rng.choice([None, 0.0, -2.0])
            if rng.random() < 0.08
            else rng.randint(1, max_views)
        )
        for _ in range(length)
    ]


def _random_daily_record(rng: Random) -> dict | None:
    valid_date = iso_date(rng.randint(0, 4))
    date = rng.choice(
        [
            valid_date,
            valid_date,
            f"{valid_date}T23:30:00-08:00",
            rng.choice(INVALID_DATES),
        ]
    )
    record = {
        "date": date,
        "load_count": _random_count(rng),
        "play_count": _random_count(rng),
        "hours_watched": _random_ratio(rng),
    }
    return record if rng.random() < 0.9 else None


def _random_metadata(rng: Random, hashed_id: str | None) -> dict:
    return {
        "id": _random_count(rng),
        "hashed_id": hashed_id,
        "name": rng.choice([rng.choice(TITLES), "Intro"]),
        "duration": rng.choice([None, 0.0, 25.0, 25.0, 25.0, 61.5]),
        "created": rng.choice(TIMESTAMPS),
        "updated": rng.choice(TIMESTAMPS),
        "status": rng.choice(["ready"] * 5 + [None]),
        "type": rng.choice(["Video"] * 4 + ["video", "Audio", None]),
    }


def _random_inventory_record(rng: Random) -> dict | None:
    folder = {
        "name": rng.choice(TITLES),
        "hashed_id": rng.choice(["f", "f", "g", None]),
    }
    record = {
        **_random_metadata(rng, rng.choice([*MEDIA_IDS, "unplayed", None])),
        "archived": rng.choice([True, False, None]),
        "folder": rng.choice([folder, folder, None]),
        "section": rng.choice([None, "", "Basics"]),
        "thumbnail": rng.choice(
            [None, {"url": None}, {"url": ""}, {"url": "intro"}, {"url": "u"}]
        ),
    }
    return record if rng.random() < 0.95 else None


def _fields(rng: Random, dataset: str, media_id: str | None) -> dict:
    """Generate random fields for one document of `dataset`."""
    if dataset == STATS:
        ratios = {
            name: _random_ratio(rng)
            for name in ("play_rate", "engagement", "hours_watched")
        }
        return {
            "play_count": _random_count(rng),
            "visitors": _random_count(rng),
            **ratios,
        }
    if dataset == CURVE:
        return {
            "engagement": _random_ratio(rng),
            "engagement_data": _random_views(rng, 20),
            "rewatch_data": _random_views(rng, 3),
        }
    if dataset == DAILY:
        return {
            "records": (
                [_random_daily_record(rng) for _ in range(rng.randint(0, 6))]
                if rng.random() < 0.9
                else None
            )
        }
    if dataset == INVENTORY:
        return {
            "records": [
                _random_inventory_record(rng) for _ in range(rng.choice([0, 6, 12]))
            ]
        }
    metadata = _random_metadata(rng, rng.choice([media_id, media_id, "", None]))
    if dataset == METADATA:
        return rng.choice(
            [metadata] * 6
            + [{"metadata_error": "HTTP 500"}, {**metadata, "metadata_error": ""}]
        )
    counts = {name: _random_count(rng) for name in ("pageLoads", "visitors", "plays")}
    funnel = {
        **counts,
        "percentOfVisitorsClickingPlay": _random_ratio(rng),
        "averagePercentWatched": _random_ratio(rng),
    }
    return {**metadata, "stats": rng.choice([funnel] * 5 + [None])}


def _random_json_fields(rng: Random, dataset: str, media_id: str | None) -> dict:
    """Generate raw JSON fields, with occasional type mismatches and fields outside the schema."""
    fields = _fields(rng, dataset, media_id)
    if rng.random() < 0.3:
        fields[rng.choice(sorted(fields))] = rng.choice(
            ["12", 1.5, True, {"a": 1}, [7, "x", {"hashed_id": 7}]]
        )
    extra_fields = {
        "load_count": 3,
        "actions": [1, None],
        "Play_Count": "x",
        "media_id": "a b",
        "ingested_at_utc": 5,
    }
    return {
        **fields,
        **dict(rng.sample(sorted(extra_fields.items()), rng.randint(0, 2))),
    }


def _random_documents(rng: Random, dataset: str) -> list[dict]:
    runs = product(MEDIA_IDS, [1, 2, 3, 5, 6, 7, 8, 11, 12], [6, 18])
    return [
        make_document(*key, **_fields(rng, dataset, key[0]))
        for key in runs
        if rng.random() < 0.55
    ]


def _random_long_histories(rng: Random) -> list[dict]:
    def make_records() -> list[dict]:
        play_counts = [None, 0, 3, 4, 5, 6, 7, 20, 90]
        return [
            {"date": iso_date(day), "play_count": rng.choice(play_counts)}
            for day in range(-35, 5)
            if rng.random() < 0.85
        ]

    return [
        make_document(media_id, 4, records=make_records()) for media_id in MEDIA_IDS[:4]
    ]


def _random_listings(rng: Random) -> list[dict]:
    runs = [
        key for key in product([1, 2, -3], [1, 2, 3, 6], [6, 18]) if rng.random() < 0.7
    ]
    return [
        listing(account_id, day, _fields(rng, INVENTORY, None)["records"], hour)
        for account_id, day, hour in runs
    ]


def _random_events(rng: Random) -> list[dict]:
    events, event_time = [], make_timestamp(2, 22)
    for event_id in rng.sample(range(-50, 900), 400):
        event_time += timedelta(
            minutes=rng.choice([0, 0, 5, 10, 15, 30, 30.00001, 900])
        )
        delay = timedelta(hours=rng.choice([0, 0, 0, -1, 48, 48.000001, 120]))
        fields = {
            "received_at": event_time + delay,
            "percent_viewed": _random_ratio(rng),
            "country": rng.choice([None, "us", "US", "DE", " de"]),
            "embed_url": rng.choice(PAGE_URLS),
            "device": rng.choice(DEVICES),
        }
        occurred_at = event_time if rng.random() < 0.93 else None
        media_id = rng.choice(MEDIA_IDS[:6])
        visitor_id = rng.choice([None, 1, 1, 1, 2, 0])
        events.append(
            make_play_event(event_id, occurred_at, media_id, visitor_id, **fields)
        )
    pre_epoch_time = datetime(1969, 12, 31, 23, 50, tzinfo=UTC)
    year_one_event = make_play_event(903, datetime(1, 1, 9, tzinfo=UTC))
    return [
        *events,
        year_one_event,
        make_play_event(901, pre_epoch_time),
        make_play_event(902, pre_epoch_time + timedelta(minutes=20), "A"),
    ]


def _random_runs(rng: Random) -> list[dict]:
    media_id_lists = ["a", "a, A", " 0012\t,a b, 0012", "é,😀", "a,,a+b", "x/y,50%", ""]
    return [
        make_run(
            run_id,
            rng.choice(media_id_lists),
            rng.randint(1, 2),
            rng.choice([6, 23.99]),
            rng.choice([1, 2, -3, 8]),
        )
        for run_id in range(1, 25)
    ]


def _random_responses(rng: Random, run: dict) -> list[dict]:
    def simulate_response(
        source: str, media_id: str | None, body, page: int = 1
    ) -> list[dict]:
        failures = [
            (None, None),
            ("😀" * 1200, 503),
            (body, 429),
            (None, 200),
            (rng.choice(INVALID_JSON_OBJECTS), 200),
        ]
        body, status = rng.choice(failures) if rng.random() < 0.07 else (body, 200)
        return (
            [make_response(run["run_id"], source, media_id, body, status, page)]
            if rng.random() < 0.98
            else []
        )

    def simulate_pages(source: str, media_id: str | None) -> list[dict]:
        rows = []
        page_sizes = rng.choice(
            [[0], [3], [3], [100, 2], [100, 0, 5], [101, 100], [100] * 6 + [1]]
        )
        for page, size in enumerate(page_sizes, start=1):
            records = [
                rng.choice(
                    [{"hashed_id": f"m{n}", "name": 'é"\n'}, {"name": n}, None, n]
                )
                for n in range(size)
            ]
            envelope_keys = [
                "data",
                "items",
                "results",
                "medias",
                "visitors",
                "events",
                "Data",
            ]
            envelope = {
                "data": rng.choice([[], None, {"id": 1}]),
                rng.choice(envelope_keys): records,
            }
            rows += simulate_response(
                source, media_id, rng.choice([records, envelope]), page
            )
        return rows

    rows = simulate_pages(INVENTORY, None) + simulate_pages(
        rng.choice(VISITOR_SOURCES), rng.choice(["a", "x/y", None])
    )
    media_ids = dict.fromkeys(entry.strip() for entry in run["media_ids"].split(","))
    for media_id, source in [*product(media_ids, MEDIA_DATASETS), (None, METADATA)]:
        body = _random_json_fields(rng, source, media_id)
        rows += simulate_response(
            source, media_id, (body["records"] or []) if source == DAILY else body
        )
    return rows


def _files(rng: Random) -> list[dict]:
    files = []
    for account_id, dataset, day in product(
        [1, 2, -3, 4], [*DATASETS, "media_other"], [1, 2, 3]
    ):
        for folder, name in product(
            [None] if dataset == INVENTORY else FOLDERS, ["one", "two"]
        ):
            if rng.random() < 0.4:
                content = (
                    _random_json_fields(rng, dataset, folder)
                    if rng.random() < 0.85
                    else rng.choice(INVALID_JSON_OBJECTS)
                )
                file_kwargs = {"account_id": account_id, "hour": rng.randint(6, 7)}
                files.append(
                    make_raw_file(dataset, day, folder, content, name, **file_kwargs)
                )
    edge_case_paths = [
        ("raw/media_stats/load_date=2025-03-09/_SUCCESS", 2),
        ("raw/media_stats/load_date=2025-13-45/media_id=a/one.json", 5),
        ("raw/media_stats/load_date=latest/media_id=a/one.json", 1),
        ("raw/media_stats/load_date=2025-03-03/one.json", 1),
        ("raw/media_stats/load_date=2025-03-03/media_id=a/one.json.tmp", 1),
        ("raw/media_stats/load_date=2025-03-03/media_id=a/deeper/one.json", 1),
        ("raw/media_inventory/load_date=2025-03-03/media_id=a/one.json", 1),
        ("raw/media_metadata/load_date=2025-03-03/media_id=a/one.json", 6),
        ("RAW/media_stats/load_date=2025-03-03/media_id=a/one.json", 7),
    ]
    checkpoints = {
        1: {
            "last_successful_run_utc": "2025-03-01T06:00:00Z",
            "last_load_date": iso_date(1),
        },
        2: '{"last_load_date": "2025-03-0',
        4: {"last_successful_run_utc": 5, "last_load_date": iso_date(3)},
        5: {"last_successful_run_utc": "soon", "last_load_date": None},
        6: [iso_date(3)],
    }
    files += [
        make_lake_file(path, {"play_count": 1}, account_id)
        for path, account_id in edge_case_paths
    ]
    return files + [
        make_lake_file("state/checkpoint.json", text, account_id)
        for account_id, text in checkpoints.items()
    ]
