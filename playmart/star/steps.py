"""Individual steps of the star schema build, run against a data directory.

Use these to debug a table by inspecting intermediate results between staging and the star schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.events import filter_plays
from playmart.functions.times import SECOND_MS, calendar_parts, utc_time
from playmart.operators import ranking, relational
from playmart.operators.numbering import with_sequential_ids
from playmart.schemas import SONGPLAYS, USERS
from playmart.sources.dataset import Dataset
from playmart.star import questions, rows
from playmart.star.layout import StarLayout
from playmart.star.reading import StarReader
from playmart.storage.inserts import insert
from playmart.storage.tables import INITIAL_LOAD
from playmart.storage.warehouse import Warehouse


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user columns from all events, renamed to match the warehouse schema."""
    return relational.select_and_rename(
        Dataset(spark, data_dir).events(), rows.USER_COLUMNS
    )


def filter_song_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the song play events."""
    return filter_plays(Dataset(spark, data_dir).events())


def filter_key_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays with a non-null user id, which feed the user dimension."""
    return relational.drop_null_keys(filter_song_plays(spark, data_dir), "userid")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged songs on all columns, treating nulls as equal."""
    return Dataset(spark, data_dir).songs().distinct()


def match_events_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join play events to matching staged song records, without deduplication."""
    events, songs = Dataset(spark, data_dir).staging()
    id_columns = {"song_id": "song_id", "artist_id": "artist_id"}
    tracks = relational.select_and_rename(songs, rows.TRACK_COLUMNS | id_columns)
    return rows.match_plays(rows.extract_plays(events), tracks)


def assign_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts with sequential ids starting at 0, without writing them to a warehouse."""
    return with_sequential_ids(
        rows.songplay_facts(*Dataset(spark, data_dir).staging()), SONGPLAYS.identity
    )


def join_plays_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to all matching artist dimension rows."""
    return StarReader(spark, data_dir).plays_with_artists()


def join_plays_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each fact to all matching song dimension rows."""
    reader = StarReader(spark, data_dir)
    return questions.plays_with_songs(reader.facts(without=()), reader.songs())


def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count play events per artist name, before song matching and deduplication."""
    return relational.count_by(
        filter_song_plays(spark, data_dir), "artist", name="plays"
    )


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top eight artist names by play events, to compare with the star schema ranking."""
    return ranking.top_k(count_by(spark, data_dir), "plays", "artist")


def epoch_ms_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's ``ts`` with its UTC ``start_time``, truncated to the second."""
    events = Dataset(spark, data_dir).events()
    return events.select("ts", utc_time("ts", SECOND_MS).alias("start_time"))


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and hour (0 to 23)."""
    return _with_calendar_part(spark, data_dir, "hour")


def extract_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and day of the month."""
    return _with_calendar_part(spark, data_dir, "day")


def extract_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and ISO week."""
    return _with_calendar_part(spark, data_dir, "week")


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and month (1 to 12)."""
    return _with_calendar_part(spark, data_dir, "month")


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and calendar year."""
    return _with_calendar_part(spark, data_dir, "year")


def extract_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and weekday (0 = Sunday, 6 = Saturday)."""
    return _with_calendar_part(spark, data_dir, "weekday")


def append_table(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append the initial and incoming loads to the user dimension and return it.

    Duplicates across loads are kept.
    """
    dataset = Dataset(spark, data_dir)
    users = Warehouse(spark, location).table(USERS)
    insert(users, rows.user_rows(dataset.events()), INITIAL_LOAD)
    insert(users, rows.user_rows(dataset.incoming_events()), "deliveries")
    return users.read()


def write_with_layout(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the read-optimised layout, then reopen it and return the facts joined to artists."""
    warehouse = Warehouse(spark, location)
    StarLayout.write(warehouse, StarReader(spark, data_dir).tables())
    return StarLayout.open(warehouse).plays_with_artists().drop(SONGPLAYS.identity)


def _with_calendar_part(spark: SparkSession, data_dir: str, part: str) -> DataFrame:
    timestamps = epoch_ms_to_timestamp(spark, data_dir)
    return timestamps.select(
        "start_time", calendar_parts("start_time")[part].alias(part)
    )
