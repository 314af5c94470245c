"""Scans and sinks on hand-written files: key case, malformed lines, JSON
paths, quoted CSV, key prefixes and the JSON zone round trip."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riverbed import schemas
from riverbed.session import work_dir
from riverbed.sources.files import (csv_dir_scan, json_load_declared, json_load_paths, json_scan_recursive,
                                    prefix_scan_json)
from riverbed.sources.sinks import write_csv_quote_all, write_json_zone
from riverbed.sources.catalog import use_namespace


def _local(p):
    return p[len("file:"):] if p.startswith("file:") else p


def _write(root, rel, text):
    path = os.path.join(_local(root), rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


SMALL = StructType.fromJson({"type": "struct", "fields": [
    {"name": "userId", "type": "string", "nullable": True, "metadata": {}},
    {"name": "sessionId", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "length", "type": "double", "nullable": True, "metadata": {}}]})


def test_declared_load_matches_keys_case_insensitively(spark):
    root = work_dir(spark, "json_case")
    _write(root, "log_data/2024/12/a.json",
           '{"userId": "7", "sessionId": 3, "length": 1.5, "extra": 1}\n{"userid": "8", "SESSIONID": 4}\n')
    _write(root, "log_data/2025/01/b.json", '{"length": 2.25}\n')
    rows = sorted(json_load_declared(spark, f"{root}/log_data", SMALL).collect(), key=str)
    assert [tuple(r) for r in rows] == sorted([("7", 3, 1.5), ("8", 4, None), (None, None, 2.25)], key=str)


@pytest.mark.parametrize("bad", ['{"userId": "7", "sessionId": "three"}\n', '{"userId": "7"\n'])
def test_declared_load_fails_on_bad_lines(spark, bad):
    root = work_dir(spark, "json_bad")
    _write(root, "log_data/a.json", '{"userId": "1", "sessionId": 1}\n' + bad)
    with pytest.raises(Exception):
        json_load_declared(spark, f"{root}/log_data", SMALL, key_spellings=["userId", "sessionId"]).collect()


def test_json_paths_fill_columns_by_position(spark):
    root = work_dir(spark, "json_paths")
    _write(root, "d/a.json", '{"a": "x", "b": "y", "n": 5}\n{"a": "p"}\n')
    schema = StructType.fromDDL("first string, second string, num int")
    rows = json_load_paths(spark, f"{root}/d", schema, ["$['a']", "$['b']", "$['n']"]).collect()
    assert sorted((tuple(r) for r in rows), key=repr) == sorted([("p", None, None), ("x", "y", 5)], key=repr)
    swapped = json_load_paths(spark, f"{root}/d", schema, ["$['b']", "$['a']", "$['n']"]).collect()
    assert sorted((tuple(r) for r in swapped), key=repr) == sorted([(None, "p", None), ("y", "x", 5)], key=repr)


def test_csv_scan_keeps_text_exactly(spark):
    # Made-up rows: a quoted comma, a doubled quote, padding, non-ASCII text,
    # a number in scientific notation and an empty field.
    root = work_dir(spark, "csv_scan")
    header = ",".join(schemas.EVENT_CSV_COLUMNS) + "\n"
    vals = ['Faithless, "Live"', "Logged In", " Zoë ", "F", "4", "Café", "495.3073", "free",
            "Town, NY-NJ", "PUT", "NextSong", "1.54111E+12", "338", "日本の歌", "200", "1.54111E+12", ""]
    line = ",".join('"' + v.replace('"', '""') + '"' for v in vals) + "\n"
    _write(root, "event_data/2024-12-01-events.csv", header + line)
    _write(root, "event_data/more/2024-12-02-events.csv", header + line + line)
    df = csv_dir_scan(spark, f"{root}/event_data", schemas.EVENT_CSV, relative_to=root)
    rows = df.collect()
    assert len(rows) == 3
    assert {r.src_file for r in rows} == {"event_data/2024-12-01-events.csv",
                                          "event_data/more/2024-12-02-events.csv"}
    assert [rows[0][c] for c in schemas.EVENT_CSV_COLUMNS] == vals


def test_quoted_csv_round_trip(spark):
    root = work_dir(spark, "csv_round")
    df = spark.createDataFrame([(' a, "b" ', "", "ü")], "x string, y string, z string")
    write_csv_quote_all(df, f"{root}/out")
    text = "".join(open(os.path.join(_local(root), "out", f)).read()
                   for f in sorted(os.listdir(os.path.join(_local(root), "out"))) if f.endswith(".csv"))
    lines = text.splitlines()
    assert lines.count('" a, ""b"" ","","ü"') == 1
    assert set(lines) == {'"x","y","z"', '" a, ""b"" ","","ü"'}
    back = csv_dir_scan(spark, f"{root}/out", df.schema, file_column=None).collect()
    assert [tuple(r) for r in back] == [(' a, "b" ', "", "ü")]


def test_prefix_scan_reads_matching_files_only(spark):
    root = work_dir(spark, "prefix")
    row = '{"song_id": "S%d", "num_songs": 1, "title": "t", "duration": 1.5, "year": 0}\n'
    _write(root, "song_data/A/B/C/TR1.json", row % 1)
    _write(root, "song_data/A/BX/C/TR2.json", row % 2)
    _write(root, "song_data/B/A/C/TR3.json", row % 3)
    got = {r.song_id: r.src_file for r in prefix_scan_json(spark, root, "song_data/A/B", schemas.SONG_FILE).collect()}
    assert got == {"S1": "song_data/A/B/C/TR1.json", "S2": "song_data/A/BX/C/TR2.json"}
    only = prefix_scan_json(spark, root, "song_data/A/B/", schemas.SONG_FILE).collect()
    assert [r.song_id for r in only] == ["S1"]


def test_json_zone_appends_and_keeps_floats(spark):
    root = work_dir(spark, "zone")
    use_namespace(spark, "zone_test_db", f"{root}/_catalog")
    df = spark.createDataFrame([("a@x", 1, 0.1, -1.0850000381469727, 3.4028234663852886e38)],
                               "user string, timestamp bigint, x float, y float, z float")
    write_json_zone(df, "zone_test_db.acc", f"{root}/accelerometer/trusted")
    write_json_zone(df.withColumn("extra", F.lit("e")), "zone_test_db.acc", f"{root}/accelerometer/trusted")
    back = spark.table("zone_test_db.acc")
    assert back.count() == 2
    assert "extra" in back.columns
    rows = back.select("x", "y", "z").distinct().collect()
    assert len(rows) == 1 and tuple(rows[0]) == tuple(df.select("x", "y", "z").first())
    spark.sql("USE default")


def test_json_paths_reach_nested_values(spark):
    root = work_dir(spark, "json_nested")
    _write(root, "d/a.json", '{"o": {"k": 7}, "a": "x"}\n{"a": "y"}\n')
    schema = StructType.fromDDL("k int, a string")
    rows = json_load_paths(spark, f"{root}/d", schema, ["$.o.k", "$.a"]).collect()
    assert sorted((tuple(r) for r in rows), key=repr) == sorted([(7, "x"), (None, "y")], key=repr)


@pytest.mark.parametrize("bad", ["\n", "  \n", '{"a": \n', "text\n"])
def test_json_loads_fail_on_blank_and_malformed_lines(spark, bad):
    root = work_dir(spark, "json_lines")
    _write(root, "d/a.json", '{"userId": "x"}\n' + bad + '{"userId": "y"}\n')
    with pytest.raises(Exception):
        json_load_paths(spark, f"{root}/d", StructType.fromDDL("a string"), ["$.userId"]).collect()
    with pytest.raises(Exception):
        json_load_declared(spark, f"{root}/d", SMALL).collect()


def test_declared_load_fails_on_an_unlisted_spelling(spark):
    root = work_dir(spark, "json_spelling")
    _write(root, "d/a.json", '{"USERID": "x"}\n')
    with pytest.raises(Exception):
        json_load_declared(spark, f"{root}/d", SMALL, key_spellings=["userId"]).collect()


def test_file_names_and_prefixes_are_plain_text(spark):
    root = work_dir(spark, "plain_names")
    names = ["song_data/é x+1%20.json", "song_data/[a]{b}.json", "song_data/a.json"]
    for name in names:
        _write(root, name, '{"song_id": "S", "title": "t"}\n')
    scan = lambda prefix: {r.src_file for r in prefix_scan_json(spark, root, prefix, schemas.SONG_FILE).collect()}
    assert scan("song_data/") == set(names)
    assert scan("song_data/[a]{") == {"song_data/[a]{b}.json"}


def test_csv_keeps_quoted_line_breaks(spark):
    root = work_dir(spark, "csv_breaks")
    df = spark.createDataFrame([("one\ntwo", "x"), ("three", "y")], "a string, b string")
    write_csv_quote_all(df, f"{root}/out")
    back = csv_dir_scan(spark, f"{root}/out", df.schema, file_column=None)
    assert back.count() == 2
    assert sorted(tuple(r) for r in back.collect()) == [("one\ntwo", "x"), ("three", "y")]


def test_new_partitions_of_a_zone_are_visible(spark):
    root = work_dir(spark, "zone_parts")
    use_namespace(spark, "zone_parts_db", f"{root}/_catalog")
    for day in ("d1", "d2"):
        df = spark.createDataFrame([(1, day)], "v int, day string")
        write_json_zone(df, "zone_parts_db.t", f"{root}/t", partition_by=["day"])
    assert spark.table("zone_parts_db.t").count() == 2
    spark.sql("USE default")


def test_nested_json_scan_infers_and_fills(spark, tmp_path):
    # Made-up records at two depths, with a blank line and an empty file.
    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "one.json").write_text('{"userName": " É ", "phone": "0123"}\n\n{"userName": "b", "at": 5}\n')
    (tmp_path / "a" / "b" / "two.json").write_text('{"userName": "c", "phone": "7"}\n')
    (tmp_path / "a" / "empty.json").write_text("")
    expected = StructType.fromDDL("userName string, phone string, at bigint, gone bigint")
    got = json_scan_recursive(spark, str(tmp_path), expected=expected)
    assert got.columns == ["userName", "phone", "at", "gone"]
    assert sorted(map(tuple, got.collect())) == [(" É ", "0123", None, None), ("b", None, 5, None), ("c", "7", None, None)]
    (tmp_path / "bad.json").write_text('{"userName": \n')
    with pytest.raises(Exception):
        json_scan_recursive(spark, str(tmp_path), expected=expected).collect()
