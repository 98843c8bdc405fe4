"""Incremental, orchestrated, iterative and approximate jobs against their laws."""

import datetime as dt
import math
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.operators.components import connected_components
from carelens.plans import contacts, journeys, risk, sessions
from carelens.sources import ReportStore, Tables
from carelens.window import DateWindow
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)



@pytest.fixture()
def store(spark):
    return ReportStore(spark, tempfile.mkdtemp(prefix="jobs-store-"))


def _keep_latest_brute_force(spark, base):
    f = Tables(spark, base).read("order_failures")
    from carelens.functions.keys import parse_order_id
    rows = f.withColumn("order_id_num", parse_order_id("order_id")).where("order_id_num is not null").collect()
    best = {}
    for r in rows:
        key = r.order_id_num
        rank = ((r.rejected_at is not None, r.rejected_at or dt.datetime.min), r.registered_date)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return {k: (v[1].rejected_at, v[1].registered_date) for k, v in best.items()}


def _union_find_components(base):
    """Brute-force components of the journey graph, read straight from the files."""
    def col(table, name):
        return pq.read_table(f"{base}/{table}.parquet").column(name).to_pylist()

    def order_key(text):
        if text is None:
            return None
        t = text.strip(" ")
        if t.isdigit():
            t = t.lstrip("0") or "0"
        return "order:" + t

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        for node in (a, b):
            if node is not None:
                find(node)
        if a is None or b is None:
            return
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def sid(v):
        return None if v is None else "session:" + v

    def cid(v):
        return None if v is None else "contact:" + v

    for s, o, c in zip(col("help_sessions", "session_id"), col("help_sessions", "order_id"),
                       col("help_sessions", "first_contact_id")):
        find(sid(s))
        union(sid(s), order_key(o))
        union(sid(s), cid(c))
    for c, o in zip(col("contacts", "contact_id"), col("contacts", "order_id")):
        find(cid(c))
        union(cid(c), order_key(o))
    for s, created in zip(col("navigation_steps", "session_id"), col("navigation_steps", "contacts_created")):
        union(sid(s), None)
        for item in created or []:
            union(sid(s), cid(item and item.get("contact_id")))
    for s, o in zip(col("csat_responses", "session_id"), col("csat_responses", "order_id")):
        union(sid(s), order_key(o))
    return {node: find(node) for node in list(parent)}


def test_journeys_shuffle_numbers_instead_of_ids_in_each_round(spark, monkeypatch):
    seen = []

    def components(nodes, edges):
        seen.extend([*nodes.dtypes, *edges.dtypes])
        return connected_components(nodes, edges)

    monkeypatch.setattr(journeys, "connected_components", components)
    nodes = spark.createDataFrame([("b",), ("a",), ("d",), ("c",)], "node string")
    edges = spark.createDataFrame([("d", "b"), ("c", "d")], "a string, b string")
    got = {tuple(r) for r in journeys.journeys_of(nodes, edges).collect()}
    assert got == {("a", "a", 1), ("b", "b", 3), ("c", "b", 3), ("d", "b", 3)}
    assert {kind for _, kind in seen} == {"bigint"}


def test_issue_journeys_match_union_find(spark):
    base = data_dir("sf0.001")
    got = {r.node_key: (r.journey_id, r.component_size, r.node_type)
           for r in journeys.issue_journey_components(spark, base).collect()}
    expected = _union_find_components(base)
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert set(got) == set(expected)
    for node, root in expected.items():
        assert got[node] == (root, sizes[root], node.split(":", 1)[0])


def test_approx_distinct_sessions_within_five_percent(spark):
    base = data_dir("sf0.1")
    window = DateWindow("2024-07-01", "2025-01-27")
    approx = sessions.approx_distinct_sessions(spark, base, window)
    s = Tables(spark, base).read("help_sessions").where(
        (F.col("stakeholder") == "Customer") & window.instant_in("created_at"))
    from carelens.functions.text import country_from_entity
    from carelens.functions.time import utc_date
    truth = s.groupBy(utc_date("created_at").alias("created_date"),
                      country_from_entity("global_entity_id").alias("country_name")).agg(
        F.count_distinct("session_id").alias("s"), F.count_distinct("order_id").alias("o"))
    joined = approx.join(truth, [approx.created_date.eqNullSafe(truth.created_date),
                                 approx.country_name.eqNullSafe(truth.country_name)]).collect()
    assert len(joined) == truth.count() == approx.count()

    def ok(est, real):
        return real == 0 and est == 0 or real > 0 and abs(est - real) <= 0.05 * real
    good = sum(ok(r.sessions, r.s) and ok(r.orders, r.o) for r in joined)
    assert good >= 0.95 * len(joined)


def test_contact_time_percentiles_rank_error(spark):
    base = data_dir("sf0.01")
    window = DateWindow("2024-07-01", "2025-01-27")
    got = contacts.contact_time_percentiles(spark, base, window).collect()
    c = contacts.customer_contacts(Tables(spark, base).read("contacts"), window)
    from carelens.functions.text import country_from_entity
    from carelens.functions.time import iso_week_start
    values = {}
    for r in c.select(iso_week_start("created_date").alias("w"),
                      country_from_entity("global_entity_id").alias("k"),
                      "handling_time_secs", "first_reply_time_secs").collect():
        values.setdefault((r.w, r.k), ([], []))
        if r.handling_time_secs is not None:
            values[(r.w, r.k)][0].append(r.handling_time_secs)
        if r.first_reply_time_secs is not None:
            values[(r.w, r.k)][1].append(r.first_reply_time_secs)
    assert len(got) == len(values)
    for r in got:
        aht, frt = values[(r.week, r.country_name)]
        assert r.n == len(aht)
        for vals, p50, p90 in ((aht, r.aht_p50, r.aht_p90), (frt, r.frt_p50, r.frt_p90)):
            if not vals:
                assert p50 is None and p90 is None
                continue
            ordered = sorted(vals)
            for q, v in ((0.5, p50), (0.9, p90)):
                target = math.ceil(q * len(ordered))
                ranks = [i + 1 for i, x in enumerate(ordered) if x == v]
                assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * len(ordered))


def test_contacts_far_apart_start_a_new_chain(spark):
    # Contacts made up for the test: order 1 has two chains, the second still open; c2 is repeated.
    day = lambda d, h=0: dt.datetime(2024, 9, d, h)
    rows = [("1", "c1", day(1), day(1, 6)), ("1", "c2", day(2), day(3)), ("1", "c2", day(2), day(3)),
            ("1", "c3", day(20), day(21)), ("1", "c4", day(20, 12), None), ("2", "c5", None, day(5, 2))]
    made = spark.createDataFrame([(o, c, at, end, (at or day(5)).date()) for o, c, at, end in rows],
                                 "order_id string, contact_id string, creation_timestamp timestamp, "
                                 "resolution_timestamp timestamp, created_date date")
    got = journeys.chained_contacts(made).orderBy("contact_id").collect()
    assert [(r.contact_id, r.chain, r.position, r.hours_since_previous, r.chain_hours_to_resolution) for r in got] == [
        ("c1", 1, 1, None, 48.0), ("c2", 1, 2, 24.0, 48.0), ("c3", 2, 1, None, None), ("c4", 2, 2, 12.0, None),
        ("c5", 1, 1, None, 2.0)]


def test_recontact_chains_match_brute_force(spark):
    base = data_dir("sf0.001")
    window = DateWindow("2024-07-01", "2025-01-27")
    got = {(r.order_id, r.contact_id): r for r in journeys.recontact_chains(spark, base, window).collect()}
    c = contacts.customer_contacts(Tables(spark, base).read("contacts"), window).where("order_id is not null")
    per_order = {}
    for r in c.collect():
        per_order.setdefault(r.order_id, {})[r.contact_id] = r
    assert set(got) == {(order, contact) for order, rows in per_order.items() for contact in rows}
    for order, rows in per_order.items():
        chain, position, before = 0, 0, None
        for r in sorted(rows.values(), key=lambda r: (r.creation_timestamp, r.contact_id)):
            if before is None or r.creation_timestamp - before > dt.timedelta(days=journeys.CHAIN_GAP_DAYS):
                chain, position = chain + 1, 0
            position, before = position + 1, r.creation_timestamp
            assert (got[order, r.contact_id].chain, got[order, r.contact_id].position) == (chain, position)


def _log_loss(scored, rate):
    """Mean log loss of the scores and of the constant ``rate``."""
    loss = lambda p: F.avg(-F.log(F.when(F.col("is_rejected") == 1, p).otherwise(1 - p)))
    return tuple(scored.agg(loss(F.col("rejection_risk")), loss(F.lit(rate))).first())


def test_rejection_model_finds_a_planted_signal(spark):
    # Order outcomes made up for the test: online payments are rejected far more often.
    orders = Tables(spark, data_dir("sf0.01")).read("order_facts")
    draw = F.pmod(F.xxhash64("order_id"), F.lit(100))
    limit = F.when(F.col("is_online_payment"), 60).otherwise(5)
    planted = orders.withColumn("order_status", F.when(draw < limit, F.lit(rules.REJECTED)).otherwise("CONFIRMED"))
    scored = risk.score_orders(planted).cache()
    constant = scored.agg(F.avg("is_rejected")).first()[0]
    model, base = _log_loss(scored, constant)
    assert model < 0.9 * base


def test_rejection_model_beats_or_matches_the_base_rate_on_held_out_orders(spark):
    base = data_dir("sf0.1")
    scored = risk.rejection_risk_model(spark, base).cache()
    train_rate = (risk.order_features(Tables(spark, base).read("order_facts"))
                  .where(F.col("registered_date") < F.lit(risk.DEFAULT_CUTOFF)).agg(F.avg("label")).first()[0])
    eps = 1e-9
    model_loss = F.avg(-(F.col("is_rejected") * F.log(F.col("rejection_risk") + eps)
                         + (1 - F.col("is_rejected")) * F.log(1 - F.col("rejection_risk") + eps)))
    base_loss = F.avg(-(F.col("is_rejected") * F.log(F.lit(train_rate))
                        + (1 - F.col("is_rejected")) * F.log(F.lit(1 - train_rate))))
    row = scored.agg(model_loss.alias("m"), base_loss.alias("b"), F.min("rejection_risk").alias("lo"),
                     F.max("rejection_risk").alias("hi"), F.count(F.lit(1)).alias("n"),
                     F.count_distinct("order_id").alias("ids")).first()
    assert row.n == row.ids > 0
    assert 0.0 <= row.lo <= row.hi <= 1.0
    assert row.m <= row.b + 0.005
