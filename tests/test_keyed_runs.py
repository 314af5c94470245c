"""Keyed tables that deliveries are merged into."""

import uuid

from pyspark.sql import functions as F

from conftest import as_bag
from riverbed.plans import keyed, keyed_runs
from riverbed.sources.tables import read_table


def _rows(df):
    return as_bag(tuple(r) for r in df.collect())


def test_deliveries_in_any_order_equal_one_load(spark, odd, tmp_path):
    lines = read_table(spark, odd, "event_csv_lines")
    tables = keyed_runs.keyed_run_tables(spark, str(tmp_path), f"keyed_{uuid.uuid4().hex[:8]}")
    turn, before = F.pmod(F.xxhash64("src_file"), F.lit(3)), {t: {} for t in keyed_runs.TABLES}
    few = lines.where(F.col("src_file") == lines.agg(F.min("src_file")).first()[0])  # late and repeated
    for part, so_far in ((lines.where(turn > 0), lines.where(turn > 0)), (lines.where(turn == 0), lines), (few, lines)):
        parts = dict(tables.parts)
        changes = keyed_runs.merge_delivery(tables, part)
        typed, _ = keyed.split_typed(keyed.typed_with_reason(so_far))
        for table in keyed_runs.TABLES:
            rows = keyed.VIEWS[table](keyed.ROW_BUILDERS[table](typed)).collect()
            size = len(keyed_runs.KEYS[table][1])
            now = {tuple(r)[:size]: tuple(r)[size:] for r in rows}
            assert _rows(keyed_runs.stored_view(tables, table)) == as_bag(tuple(r) for r in rows)
            old = before[table]
            assert changes[table] == (len(now.keys() - old.keys()), sum(now[k] != v for k, v in old.items()))
            before[table] = now
    assert parts == tables.parts and set(changes.values()) == {(0, 0)}


def test_few_keys_leave_other_parts_untouched(spark, odd, tmp_path):
    lines = read_table(spark, odd, "event_csv_lines")
    tables = keyed_runs.keyed_run_tables(spark, str(tmp_path), f"keyed_{uuid.uuid4().hex[:8]}")
    keyed_runs.merge_delivery(tables, lines)
    before = tables.parts["songs_by_session_id"]
    one = (lines.where("artist <> '' AND sessionId RLIKE '^[0-9]+$' AND userId RLIKE '^[0-9]+$'").limit(1)
           .withColumn("itemInSession", F.lit("9999")).withColumn("src_file", F.lit("event_data/2099-01-01.csv")))
    assert keyed_runs.merge_delivery(tables, one)["songs_by_session_id"] == (1, 0)
    after = tables.parts["songs_by_session_id"]
    assert sum(before[p] != after[p] for p in before) == 1
