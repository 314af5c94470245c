"""Column profiles of zone tables, and rules over them."""

from riverbed.operators.profile import ColumnRule, check_rules
from riverbed.plans import lake


def test_profiles_match_the_tables(spark, odd):
    landing = lake._landing(spark, odd)
    trusted = lake.customer_trusted(landing[0])
    readings, steps = lake.accelerometer_trusted(landing[1], trusted), lake.step_trainer_trusted(landing[2], trusted)
    tables = {"customer_trusted": trusted, "accelerometer_trusted": readings, "step_trainer_trusted": steps,
              "customer_curated": lake.customer_curated(trusted, landing[1]),
              "machine_learning_curated": lake.machine_learning_curated(steps, readings)}
    profile = {(r.table_name, r.column_name): r for r in lake.zone_column_profile_job(spark, odd).collect()}
    assert profile.keys() == {(t, c) for t, df in tables.items() for c in df.columns}
    for table in ("customer_trusted", "accelerometer_trusted", "step_trainer_trusted"):
        rows = tables[table].collect()
        for column, kind in tables[table].dtypes:
            values, got = [r[column] for r in rows if r[column] is not None], profile[table, column]
            number = kind != "string" and values
            assert (got.rows, got.nulls) == (len(rows), len(rows) - len(values))
            assert (got.min_value, got.max_value) == ((min(values), max(values)) if number else (None, None))
            assert abs(got.distinct_values - len(set(values))) <= max(2, 0.05 * len(set(values)))


def test_empty_tables_and_rules(spark, tmp_path):
    zones = lake.ZoneWriter(spark, str(tmp_path), profiled=True)
    zones.write(spark.createDataFrame([(1, None), (5, "a")], "n int, t string"), "e", "trusted", "some")
    zones.write(spark.createDataFrame([], "n int, t string"), "e", "curated", "none")
    profile = zones.profile_frame()
    assert {tuple(r) for r in profile.collect()} == {
        ("some", "n", 2, 0, 1.0, 5.0, 2), ("some", "t", 2, 1, None, None, 1),
        ("none", "n", 0, 0, None, None, 0), ("none", "t", 0, 0, None, None, 0)}
    rules = {ColumnRule("some", "n", "min_value", 0, 3): True, ColumnRule("some", "n", "max_value", at_most=4): False,
             ColumnRule("some", "t", "null_share", at_most=0.5): True, ColumnRule("some", "t", "distinct_values", 2): False,
             ColumnRule("none", "n", "null_share"): False, ColumnRule("some", "gone", "null_share", 0): False}
    assert {ColumnRule(*r[:5]): r.passed for r in check_rules(spark, profile, rules).collect()} == rules
