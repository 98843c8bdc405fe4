"""Invariants of the reports and checks on their physical plans."""

import re

import pytest

from carelens.operators import joins
from carelens.plans import contacts, csat, failures, overall, sessions
from carelens.sources import Tables
from carelens.window import FAIL_RATE_WINDOW, REPORT_WINDOW, DateWindow
from tests.conftest import data_dir


def test_top1_outputs_have_unique_keys(spark):
    base = data_dir("sf0.01")
    latest = failures.latest_failure_per_order(spark, base)
    expected = (Tables(spark, base).read("order_failures").where(FAIL_RATE_WINDOW.contains("registered_date"))
                .select("order_id").distinct().count())
    assert latest.count() == expected == latest.select("order_id").distinct().count()
    agent = contacts.latest_agent_metric_per_contact(spark, base)
    assert agent.count() == agent.select("contact_id").distinct().count()
    first = failures.earliest_notification_per_order(spark, base)
    assert first.count() == first.select("raw_order_id").distinct().count()


def test_overview_rows_are_the_sum_of_its_branches(spark):
    base = data_dir("sf0.01")
    total = overall.overall_performance(spark, base).count()
    parts = [overall.overall_orders(spark, base), overall.overall_sessions(spark, base),
             overall.overall_csat(spark, base), overall.overall_contacts(spark, base)]
    assert total == sum(p.count() for p in parts)


def test_survey_attribute_counters_are_zero_or_one(spark):
    df = csat.csat_attributes(spark, data_dir("sf0.01"))
    for name in csat.CSAT_COUNTERS:
        assert {r[0] for r in df.select(name).distinct().collect()} <= {0, 1}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_results_do_not_depend_on_the_shuffle_partition_count(spark):
    base = data_dir("sf0.01")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((_rows(failures.fail_rate_frame(spark, base)),
                            _rows(contacts.contact_performance_frame(spark, base))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, b: failures.fail_rate_frame(s, b),
    lambda s, b: contacts.contact_performance_frame(s, b),
    lambda s, b: sessions.session_level_frame(s, b),
    lambda s, b: overall.overall_csat(s, b),
    lambda s, b: csat.csat_attributes_frame(s, b),
])
def test_plans_stay_in_the_jvm_and_push_filters(spark, build):
    plan = _plan(build(spark, data_dir("sf0.01")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan
    assert "PushedFilters: [IsNotNull(" in plan


def test_report_window_prunes_the_order_scan(spark):
    plan = _plan(sessions.session_level_frame(spark, data_dir("sf0.01")))
    lo = REPORT_WINDOW.padded().start.isoformat()
    assert f"GreaterThanOrEqual(registered_date,{lo})" in plan


def test_period_totals_count_their_orders_in_portions(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)
    orders = spark.range(500).union(spark.range(500)).selectExpr(
        "id as order_id", "date'2024-07-02' as registered_date", "timestamp_ntz'2024-07-02 10:00:00' as registered_at",
        "struct('CL' as country_code, 'Chile' as country_name_en) as country")
    totals = failures.build_period_order_totals(orders, DateWindow("2024-07-02", "2024-07-02"))
    assert [r.o_day for r in totals.collect()] == [500]
    # One shuffle of the orders, into a hundred portions of ten rows.
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*order_id#[^)]*)\)", _plan(totals).split("Initial Plan")[-1])
    assert [s.split(", ")[1:] for s in shuffles] == [["100"]]
