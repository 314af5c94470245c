"""Keyed tables: agreement with DuckDB, quarantine of unparseable rows,
idempotent reloads and lookups."""

import pytest
from pyspark.sql import functions as F

from riverbed.plans import keyed, keyed_sql
from riverbed.session import work_dir
from conftest import assert_same_rows, duck

CASES = [
    (keyed.event_csv_consolidation_job, keyed_sql.EVENT_CSV_CONSOLIDATION_SQL),
    (keyed.csv_rows_typed_job, keyed_sql.CSV_ROWS_TYPED_SQL),
    (keyed.songs_by_session_job, keyed_sql.SONGS_BY_SESSION_SQL),
    (keyed.songs_by_user_session_job, keyed_sql.SONGS_BY_USER_SESSION_SQL),
    (keyed.listeners_by_song_job, keyed_sql.LISTENERS_BY_SONG_SQL),
    (keyed.lookup_session_item_job, keyed_sql.LOOKUP_SESSION_ITEM_SQL),
    (keyed.lookup_user_session_job, keyed_sql.LOOKUP_USER_SESSION_SQL),
    (keyed.lookup_song_listeners_job, keyed_sql.LOOKUP_SONG_LISTENERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root), duck(root, sql))


def _lines(spark, rows):
    cols = ["src_file"] + keyed.schemas.EVENT_CSV_COLUMNS
    full = []
    for r in rows:
        d = {c: "" for c in cols}
        d.update(r)
        full.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def test_quarantine_keeps_bad_rows_aside(spark):
    lines = _lines(spark, [
        dict(src_file="a.csv", artist="A", sessionId=" 7 ", itemInSession="1", userId="3", length="1.50"),
        dict(src_file="a.csv", artist="B", sessionId="7", itemInSession="2", userId="12a", length="2"),
        dict(src_file="a.csv", artist="C", sessionId="7", itemInSession="3", userId="3", length="n/a"),
        dict(src_file="a.csv", artist="D", sessionId="", itemInSession="4", userId="3", length=""),
        dict(src_file="a.csv", artist="E", sessionId="7", itemInSession="5", userId="3", length=""),
        dict(src_file="a.csv", artist="", sessionId="x", itemInSession="x", userId="x", length="x"),
    ])
    path = work_dir(spark, "quarantine_test")
    good = keyed.type_rows(lines, path)
    assert sorted(r.artist for r in good.collect()) == ["A", "E"]
    row_a = good.where("artist = 'A'").first()
    assert (row_a.sessionId, row_a.length) == (7, 1.5)
    assert good.where("artist = 'E'").first().length is None
    bad = spark.read.parquet(path).where(F.col("status") == "quarantine")
    reasons = {r.artist: r.reason for r in bad.collect()}
    assert set(reasons) == {"B", "C", "D"}
    assert "userId" in reasons["B"] and "length" in reasons["C"] and "sessionId" in reasons["D"]


def test_last_write_wins_and_rerun_is_idempotent(spark):
    # Two files carry the same key; the later file name wins.
    lines = _lines(spark, [
        dict(src_file="event_data/2024-12-01.csv", artist="Old", song="s", sessionId="5",
             itemInSession="0", userId="1", length="1"),
        dict(src_file="event_data/sub/2024-12-02.csv", artist="New", song="s", sessionId="5",
             itemInSession="0", userId="2", length="1"),
    ])
    wd = work_dir(spark, "keyed_test")
    keyed.use_namespace(spark, "keyed_idem_test", f"{wd}/_catalog")
    table = keyed.keyed_tables(spark, wd, "keyed_idem_test")["songs_by_session_id"]
    typed = keyed.typed_with_reason(lines).where("reason IS NULL").select(*keyed.TYPED_COLUMNS)
    first = keyed.songs_by_session_view(table.upsert(keyed.songs_by_session_rows(typed))).collect()
    second = keyed.songs_by_session_view(table.upsert(keyed.songs_by_session_rows(typed))).collect()
    assert [r.artist for r in first] == ["New"]
    assert first == second
    spark.sql("USE default")


def test_keyed_build_counts_and_rerun(spark, sf001):
    out = {r.output_name: r.row_count for r in keyed.keyed_tables_build_job(spark, sf001).collect()}
    exp = {
        "event_datafile": len(duck(sf001, keyed_sql.EVENT_CSV_CONSOLIDATION_SQL)),
        "songs_by_session_id": len(duck(sf001, keyed_sql.SONGS_BY_SESSION_SQL)),
        "songs_by_user_id": len(duck(sf001, keyed_sql.SONGS_BY_USER_SESSION_SQL)),
        "songs_by_song_title": len(duck(sf001, keyed_sql.LISTENERS_BY_SONG_SQL)),
    }
    assert out == exp
    spark.sql("USE default")


def test_upserts_keep_all_keys_when_the_partition_count_changes(spark):
    wd = work_dir(spark, "keyed_counts")
    keyed.use_namespace(spark, "keyed_count_test", f"{wd}/_catalog")
    rows = spark.range(600).selectExpr("CAST(id % 97 AS INT) AS k", "CAST(id AS INT) AS c", "id AS v")
    for buckets in (4, 16, 7):
        table = keyed.KeyedTable(spark, "keyed_count_test.t", wd, ["k"], ["c"], ["v"], buckets=buckets)
        stored = table.upsert(rows)
        assert stored.groupBy("k").count().agg(F.sum("count")).first()[0] == 600
        assert all(stored.where(F.col("k") == k).count() == len(range(k, 600, 97)) for k in (0, 5, 96))
    spark.sql("USE default")


def test_keyed_build_answers_lookups_before_its_tables_go(spark):
    # Made-up plays.
    play = dict(src_file="a.csv", artist="A", song="s", length="1.5", sessionId="5", firstName="F", lastName="L")
    lines = _lines(spark, [play | dict(itemInSession="1", userId="3"), play | dict(itemInSession="0", userId="3"),
                           play | dict(itemInSession="2", userId="4", song="other")])
    wd = work_dir(spark, "keyed_answers")
    keyed.build_keyed_tables(spark, lines, wd, "keyed_answer_test", drop_at_end=True, questions={
        "songs_by_session_id": (5, 2), "songs_by_user_id": (3, 5), "songs_by_song_title": ("s",)})
    answer = lambda name: [tuple(r) for r in spark.read.parquet(f"{wd}/answers/{name}").collect()]
    assert answer("songs_by_session_id") == [("A", "other", 1.5)]
    assert sorted(answer("songs_by_user_id")) == [(0, "A", "s", "F", "L"), (1, "A", "s", "F", "L")]
    assert answer("songs_by_song_title") == [(3, "F", "L")]
    assert not spark.catalog.tableExists("keyed_answer_test.songs_by_user_id")
    spark.sql("USE default")
