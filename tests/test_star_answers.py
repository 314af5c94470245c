"""Star tables, filters, joins and checks give the answers worked out by hand for a few rows."""

import datetime as dt
import hashlib

import pytest

from conftest import as_bag
from riverbed import schemas
from riverbed.operators.filters import outside_navigation
from riverbed.operators.joins import match_songs
from riverbed.plans import quality, star

# A Sunday's last seconds and the Monday after it, which begins the ISO year 2025.
SUNDAY, MONDAY = dt.datetime(2024, 12, 29, 23, 59, 58), dt.datetime(2024, 12, 30)
SUNDAY_MS, MONDAY_MS = 1735516798000, 1735516800000
SUNDAY_PARTS, MONDAY_PARTS = (SUNDAY, 23, 29, 52, 12, 2024, 0), (MONDAY, 0, 30, 1, 12, 2024, 1)


def _frame(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


@pytest.fixture(scope="module")
def events(spark):
    """Made-up log lines: a repeated play of two catalogue songs, a play whose length is off,
    one without a song, and three lines that are no plays."""
    ann = {"userId": "1", "firstName": "Ann", "lastName": "Ash", "gender": "F", "level": "free",
           "location": "Ely, MN", "userAgent": "web"}
    play = ann | {"page": "NextSong", "song": "One", "artist": "Abe", "length": 100.5, "sessionId": 7,
                  "ts": SUNDAY_MS + 900}
    return _frame(spark, schemas.STAGING_EVENTS, [
        play, play,
        play | {"userId": "2", "firstName": "Bo", "gender": "M", "length": 100.6, "sessionId": 8, "ts": MONDAY_MS},
        {"page": "NextSong", "userId": "", "level": "free", "sessionId": 9, "ts": MONDAY_MS + 1},
        ann | {"page": "Upgrade", "level": "paid", "sessionId": 7, "ts": MONDAY_MS + 999},
        {"page": "Home", "userId": "3", "level": "free", "sessionId": 10, "ts": SUNDAY_MS},
        {"page": None, "userId": "4", "level": "free", "sessionId": 11, "ts": None}])


@pytest.fixture(scope="module")
def songs(spark):
    """Made-up catalogue: one song delivered twice, its namesake, and a song without a title."""
    one = {"num_songs": 1, "song_id": "S1", "title": "One", "duration": 100.5, "year": 1999,
           "artist_id": "A1", "artist_name": "Abe", "artist_location": "Rome"}
    return _frame(spark, schemas.STAGING_SONGS, [
        one, one, one | {"song_id": "S2", "artist_location": "", "year": 0},
        {"num_songs": 1, "song_id": "S3", "artist_id": "A2", "artist_name": "Cy", "duration": 1.0, "year": 0}])


def _check(df, want):
    assert as_bag(tuple(r) for r in df.collect()) == as_bag(want)


def test_navigation_and_unknown_pages_are_left_out(events):
    _check(outside_navigation(events).select("page"), [("NextSong",)] * 4 + [("Upgrade",)])


def test_plays_match_songs_on_all_three_keys(events, songs):
    plays = events.where("page = 'NextSong'")
    matched = [(7, "S1")] * 4 + [(7, "S2")] * 2
    _check(match_songs(plays, songs, "inner").select("sessionId", "song_id"), matched)
    _check(match_songs(plays, songs, "left").select("sessionId", "song_id"), matched + [(8, None), (9, None)])


def test_fact_of_all_plays(events, songs):
    key = lambda session, start: hashlib.md5(f"{session}{start}".encode()).hexdigest()
    ann = lambda song: (key(7, "2024-12-29 23:59:58"), SUNDAY, "1", "free", song, "A1", 7, "Ely, MN", "web")
    _check(star.songplays_all(events, songs), [ann("S1")] * 4 + [ann("S2")] * 2 + [
        (key(8, "2024-12-30 00:00:00"), MONDAY, "2", "free", None, None, 8, "Ely, MN", "web"),
        (key(9, "2024-12-30 00:00:00"), MONDAY, "", "free", None, None, 9, None, None)])


def test_fact_of_matched_plays(events, songs):
    _check(star.songplays_matched(events, songs, start=5), [
        (5, SUNDAY, "1", "free", "S1", "A1", 7, "Ely, MN", "web"),
        (6, SUNDAY, "1", "free", "S2", "A1", 7, "Ely, MN", "web")])


def test_dimensions(events, songs):
    listeners = [("1", "Ann", "Ash", "F", "free"), ("2", "Bo", "Ash", "M", "free"), ("", None, None, None, "free")]
    _check(star.users_listeners(events), listeners)
    _check(star.users_active(events), listeners + [("1", "Ann", "Ash", "F", "paid")])
    _check(star.songs_dim(songs), [("S1", "One", "A1", 1999, 100.5), ("S2", "One", "A1", 0, 100.5),
                                   ("S3", None, "A2", 0, 1.0)])
    _check(star.artists_dim(songs), [("A1", "Abe", "Rome", None, None), ("A1", "Abe", "", None, None),
                                     ("A2", "Cy", None, None, None)])


def test_time_tables(events, songs):
    _check(star.time_from_events(events), [SUNDAY_PARTS, MONDAY_PARTS])
    _check(star.time_from_fact(star.songplays_all(events, songs)), [SUNDAY_PARTS] * 6 + [MONDAY_PARTS] * 2)


def test_repeated_keys_are_reported(events, songs):
    _check(quality.key_uniqueness(events, songs), [
        ("users_active", "1", 2), ("artists_dim", "A1", 2),
        ("time_from_fact", "2024-12-29 23:59:58", 6), ("time_from_fact", "2024-12-30 00:00:00", 2)])


def test_zone_counts_pass_only_when_equal(spark):
    _check(quality.zone_counts(spark, {"landing": 9, "trusted": 4, "curated": 0}, {"landing": 9, "trusted": 5}),
           [("landing", 9, 9, True), ("trusted", 4, 5, False), ("curated", 0, None, None)])
