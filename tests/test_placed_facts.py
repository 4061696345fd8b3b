"""Test colocated reads of a bucketed star schema's fact table. All rows are synthetic."""

from __future__ import annotations

from playmart.incremental.queries import maintain_star_layout
from tests.support.plans import get_final_plan
from tests.support.rows import make_event, song, write_data_folder


def test_artist_rows_are_counted_without_shuffling_facts(shuffling_spark, tmp_path):
    song_rows = [
        song(song_id=f"S{n}", artist_id=f"A{n}", title=str(n)) for n in range(200)
    ]
    song_rows.append(song(artist_id="A0", artist_name="Ann & Bob"))
    plays = [make_event(song=str(n)) for n in range(200)]
    folder = write_data_folder(tmp_path, staging_events=plays, staging_songs=song_rows)
    facts_df = maintain_star_layout(shuffling_spark, folder)
    assert "Exchange" not in get_final_plan(facts_df)
    expected = [(f"A{n}", 1 if n else 2) for n in range(200)] * 2
    assert sorted(facts_df["artist_id", "artist_rows"].collect()) == sorted(expected)
