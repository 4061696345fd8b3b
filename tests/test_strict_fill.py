"""Test the outcome report of a strict-mode load. All rows are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

from playmart.plans.outcomes import fill_strictly_and_report
from playmart.star import rows
from tests.support.rows import make_event, events, song, songs


def test_plays_are_matched_once_for_insert_and_report(spark, warehouse, monkeypatch):
    songplays_spy = Mock(wraps=rows.offered_songplays)
    monkeypatch.setattr(rows, "offered_songplays", songplays_spy)
    events_df = events(spark, make_event(), make_event(), make_event(userid=2))
    songs_df = songs(spark, song(), song(song_id="S2", title=None))
    assert sorted(
        fill_strictly_and_report(warehouse, events_df, songs_df).collect()
    ) == [
        (1, "songplays", 2, 0, "committed", 2),
        (2, "users", 2, 0, "committed", 2),
        (3, "songs", 2, 1, "failed", 0),
        (4, "artists", 1, 0, "skipped", 0),
        (5, "time", 1, 0, "skipped", 0),
    ]
    assert songplays_spy.call_count == 1
