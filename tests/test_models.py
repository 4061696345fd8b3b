"""Tests that the models beat simple baselines on held-out data without leaking future data."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from playmart.functions.times import DAY_MS, HOUR_MS, start_of_day_ms
from playmart.models import (
    forecast,
    propensity,
    queries,
    recommendations,
    release_years,
    scenes,
)
from playmart.plain_sql import load_sql
from playmart.sources.dataset import Dataset
from playmart.star.rows import songplay_facts
from playmart.storage.warehouse import Warehouse
from tests.support.background import started_ahead
from tests.support.compare import assert_same_rows, run_sql
from tests.support.rows import make_event, events, song, songs, table


def area_under_curve(positives, negatives):
    differences = np.subtract.outer(np.asarray(positives), np.asarray(negatives))
    return np.mean(differences > 0) + np.mean(differences == 0) / 2


@pytest.fixture(scope="module")
def awkward_runs(request, spark, shuffling_spark, odd_dir, empty_dir):
    def check(model: str) -> None:
        run_query = getattr(queries, model)
        edge_case_df = run_query(shuffling_spark, odd_dir)
        empty_input_df = run_query(spark, empty_dir)
        assert edge_case_df.dtypes == empty_input_df.dtypes
        assert empty_input_df.count() == (
            336 if model == "forecast_hourly_plays" else 0
        )
        rows = edge_case_df.collect()
        assert rows and all(
            math.isfinite(v) for row in rows for v in row if isinstance(v, float)
        )

    with started_ahead(request, check) as futures:
        yield futures


def test_recommendations_beat_popularity_baseline(spark, large_data_dir, tmp_path):
    train_songs = defaultdict(set)
    holdout_songs = defaultdict(set)
    for start_time, user, _, song_id, *_ in run_sql(
        load_sql("songplay_facts"), large_data_dir
    ):
        (
            train_songs
            if start_time.date() < queries.RECOMMENDATION_CUTOFF
            else holdout_songs
        )[user].add(song_id)
    listener_counts = Counter(
        song_id for history in train_songs.values() for song_id in history
    )
    popular_songs = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    baseline_hits = sum(
        len(
            holdout_songs[user].intersection(
                [s for s in popular_songs[: len(history) + 10] if s not in history][:10]
            )
        )
        for user, history in train_songs.items()
    )

    recs_by_user = defaultdict(list)
    recommendations_df = queries.recommend_songs(spark, large_data_dir, str(tmp_path))
    for row in recommendations_df.sort("place").collect():
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() == train_songs.keys()
    for user, rows in recs_by_user.items():
        assert [row.place for row in rows] == list(range(1, 11))
        assert all(prev.score >= curr.score for prev, curr in zip(rows, rows[1:]))
        assert (
            len(
                {row.song_id for row in rows if row.song_id in listener_counts}
                - train_songs[user]
            )
            == 10
        )
    hits = sum(
        row.song_id in holdout_songs[user]
        for user, rows in recs_by_user.items()
        for row in rows
    )
    assert hits > 2 * baseline_hits
    assert (tmp_path / "song_model_links").is_dir()


def test_recommendations_are_limited_to_unplayed_songs(spark, warehouse):
    plays = [(1, "a"), (1, "b"), (1, "c"), (2, "b"), (3, "a"), (3, "b")]
    facts_df = table(spark, plays, user_id="bigint", song_id="string")
    history_df = facts_df.withColumn(
        "first_heard", expr("TIMESTAMP_NTZ '2024-12-01 00:00:00'")
    )
    recommendations_df = recommendations.recommend(
        recommendations.train(warehouse, history_df), history_df
    )
    assert_same_rows(
        recommendations_df.drop("score").collect(),
        [(2, 1, "a"), (2, 2, "c"), (3, 1, "c")],
    )


@pytest.mark.parametrize(
    ("question", "least_area"),
    [(propensity.CHURN, 0.65), (propensity.UPGRADE, 0.6)],
    ids=["churn", "upgrade"],
)
def test_propensity_scores_meet_min_auc_without_leakage(
    spark, warehouse, large_data_dir, question, least_area
):
    cutoff = queries.PROPENSITY_CUTOFF
    events_df = Dataset(spark, large_data_dir).events()
    outcomes_sql = load_sql(f"{question.name}_outcomes")
    scores = (
        propensity.predict(warehouse, events_df, question, cutoff)
        .sort("user_id")
        .collect()
    )
    assert_same_rows([row[:2] for row in scores], run_sql(outcomes_sql, large_data_dir))

    _, labels, probabilities = map(np.array, zip(*scores))
    assert area_under_curve(probabilities[labels], probabilities[~labels]) >= least_area
    assert abs(probabilities.mean() - labels.mean()) < 0.05

    pre_cutoff_df = events_df.where(col("ts") < start_of_day_ms(cutoff))
    pre_cutoff_scores = (
        propensity.predict(warehouse, pre_cutoff_df, question, cutoff)
        .sort("user_id")
        .collect()
    )
    assert [row.probability for row in pre_cutoff_scores] == pytest.approx(
        probabilities, abs=1e-9
    )


def test_segments_have_low_within_cluster_variance_and_exact_shares(
    spark, data_dir, tmp_path
):
    result_df = queries.listener_segments(spark, data_dir, str(tmp_path))
    shares_sql = load_sql("listening_habits")
    assert_same_rows(result_df.drop("segment").collect(), run_sql(shares_sql, data_dir))

    features_pdf = result_df.drop("user_id").toPandas().set_index("segment")
    within_cluster_sse = (
        ((features_pdf - features_pdf.groupby("segment").transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert set(features_pdf.index) == set(range(6))
    assert (
        within_cluster_sse
        <= 0.45 * ((features_pdf - features_pdf.mean()) ** 2).sum().sum()
    )
    assert spark.read.parquet(str(tmp_path / "segment_centres")).count() == 6


def test_forecast_beats_seasonal_naive_baseline(spark, large_data_dir):
    hourly_rows = run_sql(load_sql("hourly_plays_by_level"), large_data_dir)
    play_counts = Counter(
        {(level, hour_start): count for level, hour_start, count in hourly_rows}
    )
    rows = queries.forecast_hourly_plays(spark, large_data_dir).collect()
    actual = [play_counts[row.level, row.hour_start] for row in rows]
    last_week = [
        play_counts[row.level, row.hour_start - dt.timedelta(days=7)] for row in rows
    ]
    assert len(rows) == 336 and [row.actual_plays for row in rows] == actual
    error = math.dist([row.forecast_plays for row in rows], actual)
    assert error <= 0.8 * math.dist(last_week, actual)


def test_forecast_reproduces_daily_pattern_and_ignores_target_week_events(spark):
    monday = dt.date(2025, 1, 20)
    noon_timestamps = [
        start_of_day_ms(monday) + day * DAY_MS + 12 * HOUR_MS for day in range(-10, 0)
    ]
    events_df = events(
        spark,
        *(make_event(ts=ts) for ts in [*noon_timestamps, start_of_day_ms(monday)]),
    )
    for row in forecast.forecast_week(events_df, monday).collect():
        expected = row.level == "free" and row.hour_start.hour == 12
        assert row.forecast_plays == pytest.approx(float(expected))


def test_release_year_estimates_beat_median_baseline(spark, data_dir):
    result_df = queries.estimate_release_year(spark, data_dir)
    years_sql = load_sql("known_release_years")
    assert_same_rows(
        result_df.drop("estimated_year").collect(), run_sql(years_sql, data_dir)
    )
    result_pdf = result_df.toPandas()
    known_years = result_pdf.known_year
    assert result_pdf.estimated_year.between(known_years.min(), known_years.max()).all()
    mae = (result_pdf.estimated_year - known_years).abs().mean()
    assert mae <= 0.4 * (known_years - known_years.median()).abs().mean()


def test_release_year_estimate_ignores_own_year_and_duplicates(spark):
    other_songs = [
        song(song_id="S2", year=1990),
        song(song_id="S3", year=2020, artist_id=None, artist_name=None),
    ]

    def estimate(*records):
        estimates_df = release_years.estimate_release_years(songs(spark, *records))
        return estimates_df.where("song_id = 'S1'").first().estimated_year

    assert estimate(song(year=1900), *other_songs) == estimate(
        song(year=2050), *other_songs, other_songs[0]
    )
    assert estimate(song(year=1900)) is None


def test_detects_planted_communities_despite_hub_artist(spark):
    rng = random.Random(5)
    plays = []
    for user in range(240):
        plays += [(user, "star")] * 8 + [
            (user, f"{rng.randrange(4)}-{rng.randrange(12)}")
        ]
        plays += [
            (user, f"{user % 4}-{int(12 * rng.random() ** 2)}") for _ in range(16)
        ]
    communities_df = scenes.detect_artist_communities(
        table(spark, plays, user_id="bigint", artist_id="string")
    )
    artists = communities_df.where("artist_id != 'star'").collect()
    assert len(artists) == 48
    assert len({row.community_id for row in artists}) == 4
    assert len({(row.artist_id[0], row.community_id) for row in artists}) == 4


def test_artist_communities_have_high_modularity(spark, data_dir):
    artists_pdf = queries.artist_communities(spark, data_dir).toPandas()
    num_edges = artists_pdf.listeners.sum()
    internal_share = (
        artists_pdf.inside_share * artists_pdf.listeners
    ).sum() / num_edges
    random_baseline = (
        (artists_pdf.groupby("community_id").listeners.sum() / num_edges) ** 2
    ).sum()
    assert artists_pdf.artist_id.is_unique
    assert internal_share - random_baseline > 0.5


def test_recommendations_match_brute_force_scoring(spark, warehouse):
    rng = random.Random(2)
    histories = [
        {f"{int(150 * rng.random() ** 2):03d}" for _ in range(12)} for _ in range(300)
    ]
    rows = [
        (user, song_id, rng.random())
        for user, history in enumerate(histories)
        for song_id in history
    ]
    history_df = table(
        spark, rows, user_id="bigint", song_id="string", first_heard="double"
    )
    model = recommendations.train(warehouse, history_df)
    links = model.links.collect()
    ranking = model.ranking.collect()
    assert {link.weight > 0 for link in links} == {True}

    expected = []
    for user, history in enumerate(histories[:40]):
        scores = {
            row.song_id: recommendations.POPULARITY_WEIGHT / row.rank for row in ranking
        }
        for song_id, linked_song_id, weight in links:
            scores[linked_song_id] += weight * (song_id in history)
        top_songs = sorted(scores.keys() - history, key=scores.get, reverse=True)[:10]
        expected += [
            (user, rank, song_id, scores[song_id])
            for rank, song_id in enumerate(top_songs, start=1)
        ]
    recommendations_df = recommendations.recommend(model, history_df).where(
        "user_id < 40"
    )
    assert_same_rows(recommendations_df.collect(), expected)


def test_low_support_links_from_popular_songs_keep_full_weight(
    shuffling_spark, tmp_path
):
    rng = random.Random(3)
    samples = (
        [f"{int(200 * rng.random() ** 4):03d}" for _ in range(1 + n % 9)]
        for n in range(600)
    )
    histories = [list(dict.fromkeys(sample)) for sample in samples]
    listener_counts = Counter(song_id for history in histories for song_id in history)
    popular_songs = sorted(
        listener_counts, key=lambda song_id: (-listener_counts[song_id], song_id)
    )
    weights = Counter()
    for history in histories:
        for (source_pos, source), (target_pos, target) in itertools.permutations(
            enumerate(history), 2
        ):
            if abs(source_pos - target_pos) <= recommendations.DISCOVERY_SPAN:
                discount = (
                    listener_counts[target] ** recommendations.POPULARITY_DISCOUNT
                )
                share = 1 / (listener_counts[source] + recommendations.PRIOR_LISTENERS)
                weights[source, target] += share / discount

    expected = []
    for user, history in enumerate(histories):
        scores = {
            song_id: sum(weights[source, song_id] for source in history)
            + recommendations.POPULARITY_WEIGHT / rank
            for rank, song_id in enumerate(popular_songs, start=1)
        }
        top_songs = sorted(scores.keys() - history, key=scores.get, reverse=True)[:10]
        expected += [
            (user, rank, song_id, scores[song_id])
            for rank, song_id in enumerate(top_songs, start=1)
        ]
    rows = [
        (user, song_id, time)
        for user, history in enumerate(histories)
        for time, song_id in enumerate(history)
    ]
    history_df = table(
        shuffling_spark, rows, user_id="bigint", song_id="string", first_heard="int"
    )
    model = recommendations.train(Warehouse(shuffling_spark, str(tmp_path)), history_df)
    assert_same_rows(recommendations.recommend(model, history_df).collect(), expected)


def test_release_year_estimates_are_leave_one_out_medians_robust_to_outliers(spark):
    rng = random.Random(4)
    artist_years = [
        (f"A{rng.randrange(12)}", rng.choice([0, *range(1990, 1996)]))
        for _ in range(60)
    ]
    artist_years += [("big", year) for year in (2000, 2001, 2002, 2003, 9999)]
    records = [
        song(song_id=str(n), artist_id=a, year=year)
        for n, (a, year) in enumerate(artist_years)
    ]
    for row in release_years.estimate_release_years(songs(spark, *records)).collect():
        song_index = int(row.song_id)
        other_years = [
            y
            for n, (a, y) in enumerate(artist_years)
            if y and a == artist_years[song_index][0] and n != song_index
        ]
        assert row.estimated_year < 2004
        if other_years:
            low = statistics.median_low(other_years)
            high = statistics.median_high(other_years)
            assert low <= row.estimated_year <= high
