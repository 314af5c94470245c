"""Recommendations against a brute-force ranking, and forecasts on held-out time."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from riverbed.operators.filters import song_plays
from riverbed.plans import listeners
from riverbed.sources.tables import read_table


def test_one_group_gives_the_commonest_unplayed_songs(spark):
    """Made-up plays: listener u<i> has played the first i of 12 songs, one listener all."""
    played = {f"u{i}": {(f"s{n:02}", f"a{n % 5}") for n in range(i)} for i in range(1, 13)}
    rows = [(u, *s) for u, songs in played.items() for s in songs] * 2
    rows += [("", "s00", "a0"), (None, "s00", "a0"), ("u1", None, "a0"), ("u1", "s09", None)]
    got = listeners.recommend_songs(spark.createDataFrame(rows, "userId string, song string, artist string"), groups=1)
    heard = Counter(s for songs in played.values() for s in songs)
    ranking = sorted(heard, key=lambda s: (-heard[s], s))
    expected = {(u, i, *s) for u, songs in played.items()
                for i, s in enumerate([s for s in ranking if s not in songs][:10], 1)}
    assert {(r.user_id, r.rank, r.song, r.artist) for r in got.collect()} == expected


def test_groups_prefer_what_like_listeners_play(spark):
    """Made-up plays of two circles that share no artist; each has a song that one member lacks."""
    rows = [(f"{c}{u}", f"{c}-song{n}", f"{c}-artist{n}") for c in "xy" for u in range(30) for n in range(8) if u or n]
    plays = spark.createDataFrame(rows, "userId string, song string, artist string")
    best = listeners.recommend_songs(plays, per_user=1, groups=2, prior_listeners=5).where("user_id IN ('x0', 'y0')")
    assert {(r.user_id, r.song) for r in best.collect()} == {("x0", "x-song0"), ("y0", "y-song0")}


def test_no_plays_no_recommendations(spark):
    assert listeners.recommend_songs(spark.createDataFrame([], "userId string, song string, artist string")).isEmpty()


def test_recommendations_meet_later_plays(spark, sf001):
    log = song_plays(read_table(spark, sf001, "log_events")).where("userId <> '' AND song IS NOT NULL AND artist IS NOT NULL")
    pairs = lambda part: {tuple(r) for r in log.where(part).select("userId", "song", "artist").distinct().collect()}
    before, after = pairs(F.col("ts") < listeners.CUTOFF_MS), pairs(F.col("ts") >= listeners.CUTOFF_MS)
    got = listeners.song_recommendations_job(spark, sf001).collect()
    assert not {(r.user_id, r.song, r.artist) for r in got} & before
    heard = Counter((s, a) for _, s, a in before)
    ranking = sorted(heard, key=lambda s: (-heard[s], s))
    popular = sum((u, *s) in after for u in {u for u, *_ in before}
                  for s in [s for s in ranking[:2000] if (u, *s) not in before][:10])
    assert sum((r.user_id, r.song, r.artist) in after for r in got) >= popular / 2


def test_forecast_learns_from_the_past_alone(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "log_events")
    past = log.where(F.col("ts") < listeners.CUTOFF_MS)

    def forecast(events, name):
        model = listeners.train_return_model(events, listeners.CUTOFF_MS, f"{tmp_path}/{name}")
        return {r.userId: r.return_probability for r in
                listeners.forecast_returns(model, events, listeners.CUTOFF_MS).collect()}

    whole = forecast(log, "whole")
    assert whole == pytest.approx(forecast(past, "past")) and all(0 <= p <= 1 for p in whole.values())
    rows = listeners.listener_return_forecast_job(spark, sf001)
    errors = listeners.forecast_errors(rows).first()
    assert errors.listeners == len(whole) and errors.forecast_error < errors.constant_share_error


def test_forecast_of_an_empty_log(spark, odd, tmp_path):
    nothing = read_table(spark, odd, "log_events").limit(0)
    model = listeners.train_return_model(nothing, listeners.CUTOFF_MS, f"{tmp_path}/model")
    assert listeners.forecast_returns(model, nothing, listeners.CUTOFF_MS).isEmpty()
