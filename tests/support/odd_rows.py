"""Synthetic edge-case tables for the tests.

Columns have low cardinality so that nulls, ties, duplicates and boundary values often coincide.
The malformed JSON is intentional.
"""

from __future__ import annotations

import datetime as dt
import json
import random

from tests.support.rows import to_epoch_ms, make_event, log_line, song

# One name in both NFC and NFD forms, and two that sort differently in UTF-16 and code point order.
UNICODE_NAMES = ["Zo\xeb", "Zoe\u0308", "\uff21", "\U0001f3b5"]
ARTISTS = ["Ann", "ann", " Ann ", "Ann / Bo", *UNICODE_NAMES, "", "Cy"]
LONG_TITLE = "Long " * 70
TITLES = [
    "One",
    "one",
    "Once",
    "On  e",
    "On e",
    'Say "Hi" \\',
    "",
    LONG_TITLE,
    LONG_TITLE[:-2],
]
LENGTHS = [100.5, 100.50001, 102.5, 98.5, 0.0, -1.0, 7300.2, 86400.5]
OTHER_PAGES = ["nextsong", "Home", "Like", "Dislike", "Upgrade", "Confirm Upgrade", ""]
PAGES = ["NextSong"] * 14 + OTHER_PAGES
# Week, month and year boundaries, a leap day, and the US Pacific daylight saving time gap.
BASE_TIMESTAMPS = [
    "2024-02-29 23:30:00",
    "2024-11-30 23:59:30",
    "2024-12-29 23:59:00",
    "2024-12-31 23:30:00",
    "2025-01-02 06:00:00",
    "2025-01-08 11:59:59",
    "2025-03-09 02:00:00",
]
OFFSETS_MS = [
    0,
    1,
    999,
    1000,
    50_249,
    50_250,
    60_000,
    60_001,
    1_800_000,
    3_600_000,
    5_400_001,
]
NEVER_PAYING_USER = 5
BATCH_DATES = [dt.date(2025, 1, 1), dt.date(2025, 1, 9)]
MALFORMED_JSON = [
    "",
    " \t",
    "null",
    "[1]",
    "7",
    '{"ts": 1',
    "timed out",
    '{"ts": 1} {"ts": 2}',
]
EDGE_CASE_NUMBERS = ["", "12", "-3", "x", 2.5, [1], True, 2**31, 2**63, " 1"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for a data folder, keyed by table name."""
    rng = random.Random(seed)
    staged_songs = _inject_duplicates(rng, [_generate_song(rng) for _ in range(70)])
    new_songs = _inject_duplicates(
        rng, [_generate_song(rng) for _ in range(40)] + staged_songs[:5]
    )
    catalogue = staged_songs + new_songs
    staged_events = _inject_duplicates(
        rng, [_generate_event(rng, catalogue) for _ in range(900)]
    )
    redelivered_events = staged_events[:30]
    new_events = _inject_duplicates(
        rng, [_generate_event(rng, catalogue) for _ in range(150)] + redelivered_events
    )
    lines = [
        log_line(_maybe_corrupt_field(rng, row)) for row in staged_events[:300]
    ] + MALFORMED_JSON
    documents = [
        json.dumps(_maybe_corrupt_field(rng, row), indent=1) for row in staged_songs
    ] + MALFORMED_JSON
    return {
        "staging_events": staged_events,
        "staging_songs": staged_songs,
        "incoming_events": [
            {"batch_date": rng.choice(BATCH_DATES), **row} for row in new_events
        ],
        "incoming_songs": [
            {"batch_date": rng.choice(BATCH_DATES), **row} for row in new_songs
        ],
        "log_lines": [
            {
                "file_path": f"log_data/2024/12/{n // 10}.json",
                "line_no": n % 10 + 1,
                "body": body,
            }
            for n, body in enumerate(lines)
        ],
        "song_files": [
            {"file_path": f"song_data/A/{n}.json", "body": body}
            for n, body in enumerate(documents)
        ],
    }


def _generate_song(rng: random.Random) -> dict:
    row = song(
        song_id=f"S{rng.randrange(45)}",
        artist_id=f"A{rng.randrange(30)}",
        artist_latitude=rng.choice([-0.1, 5.0, 90.0, 91.0]),
        artist_longitude=rng.choice([-180.0, 0.0, 4.99, 181.0]),
        artist_location=rng.choice(["", "Here", "here"]),
        artist_name=rng.choice(ARTISTS),
        duration=rng.choice(LENGTHS),
        title=rng.choice(TITLES),
        year=rng.choice([0, -5, 1999, 2000, 2019]),
    )
    return _inject_nulls(rng, row)


def _generate_event(rng: random.Random, catalogue: list[dict]) -> dict:
    played_song = rng.choice(catalogue) if rng.random() < 0.85 else _generate_song(rng)
    in_hot_session = rng.random() < 0.3
    row = make_event(
        artist=played_song["artist_name"],
        song=played_song["title"],
        length=played_song["duration"],
        iteminsession=rng.choice([-1, 0, 1, 2, 5, 2**31 - 1]),
        lastname=rng.choice(["Vale", "vale", ""]),
        level=rng.choice(["free", "free", "paid", "paid", "Paid", ""]),
        location=rng.choice(["Town, AA", "Ville, BB", ""]),
        page=rng.choice(PAGES),
        sessionid=1 if in_hot_session else rng.randrange(4),
        status=rng.choice([200, 200, 200, 399, 400, 503]),
        ts=to_epoch_ms(rng.choice(BASE_TIMESTAMPS)) + rng.choice(OFFSETS_MS),
        userid=1 if in_hot_session else rng.choice([-1, 0, 1, 2, 3, 4, 5, 2**40]),
    )
    if row["userid"] == NEVER_PAYING_USER:
        row["level"] = "free"
    return _inject_nulls(rng, row)


def _inject_nulls(rng: random.Random, row: dict) -> dict:
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 6)
    rng.shuffle(rows)
    return rows


def _maybe_corrupt_field(rng: random.Random, row: dict) -> dict:
    return (
        {**row, rng.choice(list(row)): rng.choice(EDGE_CASE_NUMBERS)}
        if rng.random() < 0.3
        else row
    )
