"""Operators against brute-force versions on generated rows, including a hot
key holding a third of the rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from riverbed.operators.graph import bipartite_components
from riverbed.operators.identity import dense_ids, next_id
from riverbed.operators.latest import latest_per_key, merge_latest
from riverbed.operators.sequence import with_previous, with_running_sum
from riverbed.operators.topk import top_k_with_ties


def _events(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "hot" if i % 3 == 0 else f"u{rnd.randint(1, 40)}"
        rows.append((user, rnd.randint(0, 10 * 86_400_000), rnd.choice(["free", "paid", None])))
    return spark.createDataFrame(rows, "user string, ts bigint, level string")


def test_with_previous_matches_plain_window(spark):
    df = _events(spark).dropDuplicates(["user", "ts"]).withColumn("day", F.expr("ts DIV 86400000"))
    got = with_previous(df, ["user"], ["ts"], "day", ["ts", "level"])
    w = Window.partitionBy("user").orderBy("ts")
    exp = df.withColumn("prev_ts", F.lag("ts").over(w)).withColumn("prev_level", F.lag("level").over(w))
    cols = ["user", "ts", "prev_ts", "prev_level"]
    assert sorted(got.select(*cols).collect()) == sorted(exp.select(*cols).collect())
    nxt = with_previous(df, ["user"], ["ts"], "day", ["ts"], prefix="next_", ascending=False)
    exp2 = df.withColumn("next_ts", F.lead("ts").over(w))
    assert sorted(nxt.select("user", "ts", "next_ts").collect()) == \
        sorted(exp2.select("user", "ts", "next_ts").collect())


def test_running_sum_matches_plain_window(spark):
    df = (_events(spark).dropDuplicates(["user", "ts"]).withColumn("day", F.expr("ts DIV 86400000"))
          .withColumn("v", (F.col("ts") % 3).cast("long")))
    got = with_running_sum(df, ["user"], ["ts"], "day", "v", "run")
    w = Window.partitionBy("user").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    exp = df.withColumn("run", F.sum("v").over(w))
    assert sorted(got.select("user", "ts", "run").collect()) == sorted(exp.select("user", "ts", "run").collect())


def test_latest_per_key_orders_nulls_lowest_and_breaks_ties(spark):
    df = spark.createDataFrame([
        ("k", 1, None, "a"), ("k", 1, "x", "b"), ("k", 1, "x", "c"), ("j", None, "z", "q"), ("j", 0, None, "r")],
        "key string, ts int, s string, v string")
    got = {r.key: (r.ts, r.s, r.v, r.n) for r in latest_per_key(df, ["key"], ["ts", "s"], "n").collect()}
    assert got == {"k": (1, "x", "c", 3), "j": (0, None, "r", 2)}


def test_merge_in_batches_equals_one_pass(spark):
    df = _events(spark, 600).withColumn("seq", F.monotonically_increasing_id())
    one = latest_per_key(df, ["user"], ["ts", "seq"], "n")
    half = F.col("seq") % 2 == 0
    first = latest_per_key(df.where(half), ["user"], ["ts", "seq"], "n")
    merged = merge_latest(first, df.where(~half), ["user"], ["ts", "seq"], count_col="n")
    assert sorted(merged.collect()) == sorted(one.select(*merged.columns).collect())


def test_dense_ids_are_dense_ordered_and_continue(spark):
    df = spark.createDataFrame([(i % 17, None if i % 5 == 0 else f"s{i}") for i in range(500)],
                               "a int, b string").distinct()
    ids = dense_ids(df, ["a", "b"], "id", num_ranges=6)
    rows = sorted(ids.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == list(range(df.count()))
    keys = [(r.a, (0, "") if r.b is None else (1, r.b)) for r in rows]
    assert keys == sorted(keys)
    assert next_id(ids, "id") == len(rows)
    more = dense_ids(df.limit(3), ["a", "b"], "id", start=len(rows))
    assert sorted(r.id for r in more.collect()) == [len(rows), len(rows) + 1, len(rows) + 2]


def test_top_k_with_ties_matches_rank(spark):
    rnd = random.Random(3)
    rows = [(d, f"song{i}", rnd.randint(1, 8)) for d in range(5) for i in range(60)]
    df = spark.createDataFrame(rows, "day int, song string, plays int")
    got = top_k_with_ties(df, ["day"], ["song"], "plays", 10)
    w = Window.partitionBy("day").orderBy(F.col("plays").desc())
    exp = df.withColumn("rank", F.rank().over(w)).where("rank <= 10")
    assert sorted(got.collect()) == sorted(exp.select(*got.columns).collect())


def test_components_follow_long_chains(spark):
    # a-b share s1, b-c share s2, ... a path of 12 emails; x stands alone.
    pairs = []
    names = [f"e{i:02d}" for i in range(12)]
    for i, n in enumerate(names):
        pairs.append((n, f"s{i}"))
        if i:
            pairs.append((n, f"s{i - 1}"))
    pairs.append(("x", "solo"))
    df = spark.createDataFrame(pairs, "email string, serial string")
    comp = {r.email: r.component for r in bipartite_components(df, "email", "serial").collect()}
    assert all(comp[n] == "e00" for n in names)
    assert comp["x"] == "x"


def test_star_components_match_brute_force_on_random_graphs(spark):
    from riverbed.operators.graph import connected_components
    rnd = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    # A long chain and a hub, the shapes that need many rounds or skew.
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    edges += [("hub", f"h{i:03d}") for i in range(50)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for a, b in edges:
        for x in (a, b):
            members.setdefault(find(x), set()).add(x)
    expected = {x: min(group) for group in members.values() for x in group
                if len(group) > 1}
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == expected


def test_merge_order_does_not_matter(spark):
    from hypothesis import given, settings, strategies as st

    row = st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 3)),
                    st.one_of(st.none(), st.sampled_from(["x", "y"])))

    @settings(max_examples=6, deadline=None)
    @given(st.lists(row, min_size=1, max_size=12), st.integers(1, 11))
    def check(rows, cut):
        df = spark.createDataFrame(rows, "k string, t int, v string")
        one = sorted(latest_per_key(df, ["k"], ["t"], "n").collect())
        first = spark.createDataFrame(rows[:cut], "k string, t int, v string")
        rest = spark.createDataFrame(rows[cut:], "k string, t int, v string")
        start = latest_per_key(first, ["k"], ["t"], "n")
        merged = sorted(merge_latest(start, rest, ["k"], ["t"], count_col="n").collect())
        assert merged == one

    check()
