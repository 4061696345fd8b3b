"""Test how the song folder sync tracks ingested files. All documents are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

from playmart.streaming import song_files
from playmart.streaming.song_files import SONG_FILE_LOADS, sync_songs, read_synced_files
from tests.support.rows import song


def write_song_files(root: Path, *names: str) -> str:
    root.mkdir(exist_ok=True)
    for name in names:
        (root / name).write_text(json.dumps(song()))
    return str(root)


def test_files_are_ingested_in_batches_and_not_listed_in_checkpoint(
    warehouse, tmp_path
):
    names = [f"track-{number}.json" for number in range(3)]
    sync_songs(warehouse, write_song_files(tmp_path / "songs"))
    sync_songs(
        warehouse, write_song_files(tmp_path / "songs", *names), files_per_batch=2
    )
    synced_files = read_synced_files(warehouse)["file_path", "run_no"].collect()
    assert sorted(synced_files) == [(name, 2) for name in names]
    loads_table = warehouse.table(SONG_FILE_LOADS)
    assert (
        max(loads_table.read_load(load.name).count() for load in loads_table.loads())
        <= 2
    )

    source_logs = list(
        (tmp_path / "warehouse").glob("stream_progress/*/sources/0/[0-9]*")
    )
    assert source_logs and not any("track-" in log.read_text() for log in source_logs)


def test_files_ingested_by_file_source_are_not_reingested(
    warehouse, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(song_files, "mounted_folder", lambda spark, location: None)
        sync_songs(warehouse, write_song_files(tmp_path / "songs", "a.json"))
    sync_songs(warehouse, write_song_files(tmp_path / "songs", "b.json"))
    synced_files = read_synced_files(warehouse)["file_path", "run_no"].collect()
    assert sorted(synced_files) == [("a.json", 1), ("b.json", 2)]
