"""Shared activity log definitions: play and error predicates, track and session keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from playmart.functions.nulls import all_not_null
from playmart.operators.relational import select_with_fingerprint

PLAY_PAGE = "NextSong"
FREE = "free"
PAID = "paid"
MIN_ERROR_STATUS = 400

# The log has no song IDs, so these three columns form a track's natural key.
TRACK_KEY = ("artist", "song", "length")
# Session IDs are only unique within a user.
SESSION_KEY = ("userid", "sessionid")


def is_play() -> Column:
    """Return whether an event is a song play."""
    return col("page") == PLAY_PAGE


def is_error() -> Column:
    """Return whether an event is a failed request."""
    return col("status") >= MIN_ERROR_STATUS


def played_seconds() -> Column:
    """Return ``length`` for plays with a positive length, and 0 for all other events."""
    return when(is_play() & (col("length") > 0), col("length")).otherwise(0.0)


def filter_plays(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return plays with no nulls in ``required_cols``, including duplicates."""
    return events.filter(is_play() & all_not_null(required_cols))


def deduplicate_events(
    events: DataFrame, *required_cols: str, also: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct event with no nulls in ``required_cols``.

    Events are deduplicated on all columns, but only ``required_cols`` and ``also`` are returned.
    """
    output_cols = [*required_cols, *also]
    return (
        select_with_fingerprint(events.filter(all_not_null(required_cols)), output_cols)
        .distinct()
        .select(*output_cols)
    )


def deduplicate_plays(
    events: DataFrame, *required_cols: str, also: Sequence[str] = ()
) -> DataFrame:
    """Filter to plays and apply :func:`deduplicate_events`."""
    return deduplicate_events(filter_plays(events), *required_cols, also=also)
