"""Reusable operators against brute-force versions on hand-made rows."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.operators import (
    broadcast_if_small, distinct_flag_counts, earliest_per_key, latest_per_key, top_k_per_group, union_padded,
)
from carelens.operators import joins
from carelens.operators.components import connected_components


def test_latest_per_key_orders_nulls_lowest_and_keeps_null_key(spark):
    rows = [("a", None, "x"), ("a", 5, "y"), ("a", 5, "z"), ("b", None, "p"), ("b", None, "q"),
            (None, 1, "n1"), (None, 2, "n2")]
    df = spark.createDataFrame(rows, "k string, t int, p string")
    got = {r.k: (r.t, r.p) for r in latest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {"a": (5, "z"), "b": (None, "q"), None: (2, "n2")}
    first = {r.k: (r.t, r.p) for r in earliest_per_key(df, ["k"], ["t"]).collect()}
    assert first == {"a": (None, "x"), "b": (None, "p"), None: (1, "n1")}


def test_latest_per_key_hot_key_matches_brute_force(spark):
    # Made-up rows for the test: one key holds a third of them.
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(200)}"
        rows.append((key, rnd.choice([None, *range(20)]), rnd.randrange(1000)))
    df = spark.createDataFrame(rows, "k string, t int, v int").repartition(8)
    best = {}
    for k, t, v in rows:
        cand = ((t is not None, t if t is not None else 0), v)
        if k not in best or cand > best[k][0]:
            best[k] = (cand, (t, v))
    got = {r.k: (r.t, r.v) for r in latest_per_key(df, ["k"], ["t"], ["v"]).collect()}
    assert got == {k: tv for k, (_, tv) in best.items()}


def test_distinct_flag_counts_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["g1", "g2", None]), rnd.choice([None, *range(30)]), rnd.choice([None, 1, 4, 6]),
             rnd.choice([None, 1, 2])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, id int, score int, w int")
    got = distinct_flag_counts(df, ["g"], "id", {"high": F.col("score") > 3, "low": F.col("score") < 6},
                               row_sums={"w_sum": F.col("w")}, distinct_name="ids").collect()
    expected = defaultdict(lambda: [set(), set(), set(), None])
    for g, i, score, w in rows:
        e = expected[g]
        if i is not None:
            e[0].add(i)
            if score is not None and score > 3:
                e[1].add(i)
            if score is not None and score < 6:
                e[2].add(i)
        if w is not None:
            e[3] = (e[3] or 0) + w
    assert {r.g: (r.ids, r.high, r.low, r.w_sum) for r in got} == {
        g: (len(a), len(b), len(c), s) for g, (a, b, c, s) in expected.items()}


def test_top_k_per_group_breaks_ties(spark):
    rows = [("w", "x", 5), ("w", "a", 5), ("w", "b", 3), ("w", "c", 9), ("v", "z", 1)]
    df = spark.createDataFrame(rows, "g string, item string, n int")
    got = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("item").asc()], 2).orderBy("g", "rank").collect()
    assert [(r.g, r.rank, r.item) for r in got] == [("v", 1, "z"), ("w", 1, "c"), ("w", 2, "a")]


def test_union_padded_fills_missing_measures_with_null(spark):
    a = spark.createDataFrame([("d", 1)], "k string, x long")
    b = spark.createDataFrame([("d", 2)], "k string, y long")
    out = union_padded([a, b], [("k", T.StringType()), ("x", T.LongType()), ("y", T.LongType())])
    assert sorted((tuple(r) for r in out.collect()), key=repr) == sorted([("d", 1, None), ("d", None, 2)], key=repr)


def test_broadcast_if_small_checks_the_size(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert "broadcast" in str(broadcast_if_small(small, 50)._jdf.queryExecution().logical()).lower()
    assert "broadcast" not in str(broadcast_if_small(big, 50)._jdf.queryExecution().logical()).lower()


def test_left_join_spreading_nulls_is_an_exact_left_join(spark):
    from carelens.operators import left_join_spreading_nulls
    # Made-up rows for the test: a third of the left keys are NULL, and the right side has a NULL key too.
    left = spark.createDataFrame([(f"c{i}", None if i % 3 == 0 else str(i % 7)) for i in range(300)],
                                 "cid string, k string")
    right = spark.createDataFrame([("1", "a"), ("1", "b"), ("3", "c"), (None, "never"), ("0", "z")],
                                  "rk string, v string")
    got = left_join_spreading_nulls(left, right, "k", "rk", "cid")
    expected = left.join(right, left.k == right.rk, "left")
    key = lambda r: repr(tuple(r))
    assert sorted(got.collect(), key=key) == sorted(expected.select(*got.columns).collect(), key=key)
    assert got.columns == ["cid", "k", "rk", "v"]


def test_spread_key_puts_null_keys_in_many_partitions(spark):
    from carelens.operators import with_spread_key
    df = spark.createDataFrame([(f"c{i}", None) for i in range(2000)], "cid string, k string")
    spread = with_spread_key(df, "k", "cid", "jk", buckets=64).repartition(16, "jk")
    sizes = spread.rdd.glom().map(len).collect()
    assert max(sizes) < 2000 / 4 and sum(1 for s in sizes if s) >= 12


def test_lookup_join_salts_beyond_the_broadcast_bound(spark):
    from carelens.operators import lookup_join
    # Made-up rows for the test: partner 1 is hot, partner 9 is unknown to the dimension.
    orders = spark.createDataFrame([(i, 1 if i % 2 else (i % 5) or 9) for i in range(400)], "order_id long, pid long")
    dim = spark.createDataFrame([(p, p % 2 == 0) for p in range(1, 6)], "partner_id long, flag boolean")
    plain = orders.join(dim, orders.pid == dim.partner_id, "left")
    salted = lookup_join(orders, dim, orders.pid == dim.partner_id, "left", max_broadcast_rows=2,
                         salt_by="order_id", left_key="pid", dim_key="partner_id", replicas=4)
    key = lambda r: repr(tuple(r))
    assert salted.columns == plain.columns
    assert sorted(salted.collect(), key=key) == sorted(plain.collect(), key=key)


def test_components_settle_in_few_rounds_or_raise(spark):
    nodes = spark.range(300).selectExpr("id as node")
    edges = spark.range(299).selectExpr("id as a", "id + 1 as b")
    assert {r.label for r in connected_components(nodes, edges, max_rounds=12).collect()} == {0}
    with pytest.raises(RuntimeError):
        connected_components(nodes, edges, max_rounds=3)


def test_portions_bound_the_rows_of_a_task_through_a_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 1000)
    left = joins.in_portions(spark.range(20_000), "id")
    right = spark.range(0, 20_000, 2).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    joined = left.join(right.hint("merge"), "id", "left")
    per_task = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[1] == 20_000
    assert per_task[0] < 3000
