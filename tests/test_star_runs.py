"""Lasting star tables: incremental refreshes and reloaded days."""

import datetime as dt
import uuid
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from conftest import as_bag
from riverbed import schemas
from riverbed.plans import star, star_runs
from riverbed.plans.quality import EmptyTableError
from riverbed.sources.tables import read_table


def _rows(df):
    return as_bag(tuple(r) for r in df.collect())


def _expected(log, songs):
    fact = star.songplays_all(log, songs)
    return {"songplays": fact, "users": star.users_listeners(log), "songs": star.songs_dim(songs),
            "artists": star.artists_dim(songs), "time": star.time_from_fact(fact)}


def _same(tables, log, songs):
    for table, want in _expected(log, songs).items():
        assert _rows(tables.read(table)) == _rows(want), table
        assert tables.rows(table) == want.count()


def _fresh(spark, tmp_path):
    return star_runs.star_tables(spark, f"{tmp_path}/star", f"star_{uuid.uuid4().hex[:8]}")


@pytest.fixture(scope="module")
def inputs(spark, odd):
    """Three days of the log, and all songs."""
    log = read_table(spark, odd, "log_events").where(F.col("src_file").rlike("2024-12-(09|10|11)"))
    return log, read_table(spark, odd, "song_files")


def test_loads_in_any_split_equal_one_load(spark, inputs, tmp_path):
    log, songs = inputs
    tables = _fresh(spark, tmp_path)
    for run in range(3):
        mine = F.pmod(F.xxhash64("src_file", F.lit(5)), F.lit(3)) == run
        star_runs.load_new(tables, log.where(mine), songs.where(mine), run)
    star_runs.load_new(tables, log, songs, 2)  # a batch that was loaded before
    _same(star_runs.star_tables(spark, tables.root, tables.database), log, songs)
    assert _rows(spark.table(f"{tables.database}.songplays").drop("part")) == _rows(star.songplays_all(log, songs))


def test_late_songs_replace_and_add_rows(spark, tmp_path):
    """Made-up plays of two titles; their songs come later, one of them twice more."""
    def play(song, ts):
        return ("art", None, "f", None, 1, "l", 1.5, "free", "x", "PUT", "NextSong", 1.0, 7, song, 200, ts, "ua", "8",
                "2024-12-09-events.json")

    def song(song_id, title):
        return (1, "ar", None, None, "", "art", song_id, title, 1.5, 0)

    log = spark.createDataFrame([play("a", 1000), play("a", 1000), play("b", 5000), play(None, 9000)],
                                StructType([*schemas.STAGING_EVENTS, StructField("src_file", StringType())]))
    tables, nothing, arrived = _fresh(spark, tmp_path), log.limit(0), []
    for new in ([], [song("s1", "a")], [song("s1", "a"), song("s2", "a")], [song("s3", "b")]):
        songs = spark.createDataFrame(new, schemas.STAGING_SONGS)
        star_runs.load_new(tables, nothing if arrived else log, songs)
        arrived.append(songs)
        _same(tables, log, reduce(DataFrame.unionByName, arrived))


def test_reloaded_days_replace_only_their_plays(spark, inputs, tmp_path):
    log, songs = inputs
    days, tables = [dt.date(2024, 12, 10), dt.date(2024, 12, 11), dt.date(2024, 12, 12)], _fresh(spark, tmp_path)
    past = F.col("src_file").rlike("2024-12-1")
    star_runs.load_new(tables, log.where(~past | (F.col("itemInSession") < 3)), songs)
    before = dict(tables.parts["songplays"])
    for _ in range(2):
        star_runs.reload_days(tables, log.where(past), days)
        _same(tables, log, songs)
    kept = {p: x for p, x in before.items() if p.startswith("2024-12-09")}
    assert kept and kept.items() <= tables.parts["songplays"].items()


def test_refresh_takes_files_once_and_fails_without_songs(spark, inputs, tmp_path):
    log, songs = inputs
    args = (spark, f"{tmp_path}/landing", f"{tmp_path}/star", f"star_{uuid.uuid4().hex[:8]}")
    log.drop("src_file").write.json(f"{tmp_path}/landing/log_data/2024-12-09")
    spark.range(0).write.json(f"{tmp_path}/landing/song_data/none")
    with pytest.raises(EmptyTableError, match="songs"):
        star_runs.refresh_star(*args)
    songs.drop("src_file").write.json(f"{tmp_path}/landing/song_data/all")
    for _ in range(2):
        _same(star_runs.refresh_star(*args), log, songs)


def test_gathered_rows_are_written_as_they_lie(spark, tmp_path):
    """Rows that already lie by part are not shuffled again, so every task writes its own file."""
    tables = _fresh(spark, tmp_path)
    rows = spark.range(0, 40, 1, 4).selectExpr(
        "cast(id AS string) AS userid", "'f' AS firstname", "'l' AS lastname", "'F' AS gender", "'free' AS level", "'a' AS part")
    written = tables.write_split("users", rows, "part", gathered=True)
    assert written.count() == 40 and len(written.inputFiles()) == 4
