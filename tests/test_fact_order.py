"""Tests for the ordering and partitioning of fact rows. All plays are synthetic."""

from __future__ import annotations

from itertools import groupby

from playmart.star.rows import offered_songplays, track_ids
from tests.support.plans import largest_partition_share
from tests.support.rows import make_event, events, song, songs


def test_facts_are_contiguous_per_session(spark):
    plays = [make_event(userid=n % 20, ts=1000 * (n % 400)) for n in range(800)]
    facts = offered_songplays(
        events(spark, *plays), track_ids(songs(spark, song()))
    ).collect()
    assert [len(list(group)) for _, group in groupby(row.user_id for row in facts)] == [
        20
    ] * 20


def test_long_session_does_not_skew_partitions(spark):
    no_aqe_spark = spark.newSession()
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", "false")
    plays_df = events(no_aqe_spark, *(make_event(ts=600_000 * n) for n in range(3000)))
    facts_df = offered_songplays(plays_df, track_ids(songs(no_aqe_spark, song())))
    assert largest_partition_share(facts_df) < 0.2
