"""Sketch-based reports stay within their error bounds of the exact answers,
and the distance model beats the mean predictor on held-out rows."""

import pytest
from pyspark.sql import functions as F

from riverbed.operators.sketches import heavy_hitters, misra_gries_summaries
from riverbed.plans import approx, lake, lake_sql, model, reports_sql
from conftest import duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_song_listeners_within_error(spark, request, which):
    root = request.getfixturevalue(which)
    exact = {(s, a): (n, p) for s, a, n, p in duck(root, """
        SELECT song, artist, count(DISTINCT userId), count(*) FROM log_events
        WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL
          AND userId IS NOT NULL AND userId <> '' GROUP BY 1, 2""")}
    got = {(r.song, r.artist): (r.listeners, r.plays)
           for r in approx.song_listeners_approx_job(spark, root).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[k][0] - exact[k][0]) / exact[k][0] for k in exact]
    assert all(got[k][1] == exact[k][1] for k in exact)
    assert max(errs) <= 0.15
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_daily_active_users_within_error(spark, sf001):
    exact = {r[0]: r[1] for r in duck(sf001, reports_sql.DAILY_ACTIVE_USERS_SQL)}
    got = {r.day: r.active_users for r in approx.daily_active_users_approx_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_session_quantiles_rank_error(spark, sf001):
    sessions = duck(sf001, reports_sql.SESSION_SUMMARY_SQL)
    by_level = {}
    for s in sessions:
        if s[0] == "":
            continue
        by_level.setdefault(s[8], []).append((s[5], (s[3] - s[2]) / 60000.0))
    for r in approx.session_length_quantiles_job(spark, sf001).collect():
        vals = by_level[r.level]
        assert r.sessions == len(vals)
        n = len(vals)
        for v, idx in ((r.plays_q, 0), (r.minutes_q, 1)):
            xs = sorted(x[idx] for x in vals)
            lo = sum(x < v for x in xs)
            hi = sum(x <= v for x in xs)
            target = r.q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_hitters_bounds(spark, sf001):
    plays = spark.read.parquet(f"{sf001}/log_events.parquet").where(
        "page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL")
    exact = {(s, a): c for s, a, c in duck(sf001, """
        SELECT song, artist, count(*) FROM log_events WHERE page = 'NextSong'
          AND song IS NOT NULL AND artist IS NOT NULL GROUP BY 1, 2""")}
    n = sum(exact.values())
    # A small counter budget per task forces decrements, exercising the bound.
    got = {(r.song, r.artist): r["count"]
           for r in heavy_hitters(plays.repartition(4), ["song", "artist"], 0.001, k=300).collect()}
    for key, c in exact.items():
        if c > 0.001 * n:
            assert key in got
    for key, est in got.items():
        assert est >= exact[key]
        assert est - exact[key] <= n / 301 * 1.0001 + 1
    full = {(r.song, r.artist): r.plays for r in approx.top_songs_approx_job(spark, sf001).collect()}
    for key, est in full.items():
        assert exact[key] <= est <= exact[key] + 0.0001 * n
        assert exact[key] >= 0.0005 * n


def test_distance_model_beats_mean(spark, sf001, tmp_path):
    examples = model.training_examples(lake.machine_learning_curated_same_user_job(spark, sf001))
    _, preds, metrics = model.train_distance_model(examples, str(tmp_path / "m"))
    assert metrics["test_mae"] <= 0.6 * metrics["baseline_mae"]
    test_rows = duck(sf001, f"SELECT count(*) FROM ({lake_sql.MACHINE_LEARNING_CURATED_SAME_USER_SQL}) q "
                            "WHERE distancefromobject IS NOT NULL AND sensorreadingtime % 10 = 0")[0][0]
    assert preds.count() == test_rows
    dup = preds.groupBy("serialnumber", "sensorreadingtime", "label").agg(
        F.countDistinct("prediction").alias("k"))
    assert dup.where("k > 1").count() == 0


def test_counters_are_cut_once_for_many_batches(spark):
    """Ten common items and a rare one per 10,000 rows: going through the counters for each
    batch of rows would cut them three times."""
    items = spark.range(0, 30_000, 1, 1).selectExpr(
        "if(id % 10000 = 0, concat('rare ', id), concat('common ', id % 10)) AS item")
    rows = misra_gries_summaries(items, ["item"], 10).collect()
    assert [(r.item, r._cnt, r._dec) for r in rows if r._meta] == [(None, 30_000, 1)]
    assert {r.item: r._cnt for r in rows if not r._meta} == {
        f"common {i}": 2999 - 3 * (i == 0) for i in range(10)}
