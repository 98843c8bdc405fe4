"""Forecast, reorders, alerts, order histories and reconciliation, worked out by hand or held out."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from carelens.plans import csat, customers, forecast, monitoring, overall
from carelens.sources import ReportStore, Tables
from carelens.window import DateWindow
from tests.conftest import data_dir
from tests.rows import at, day, order, rows_of, write_tables

WINDOW = DateWindow("2024-07-01", "2024-07-31")


# ---------------------------------------------------------------- forecast
def squared_errors(contacts, cut: dt.date) -> tuple[float, float]:
    """Of the forecast, and of repeating each hour's mean of the last 28 days."""
    hour = F.date_trunc("hour", "creation_timestamp")
    c = contacts.where("stakeholder = 'Customer'").groupBy(hour.alias("hour"), F.right("global_entity_id", F.lit(2)).alias("country_name")).count()
    counts = {(r["country_name"], r["hour"]): r["count"] for r in c.collect()}
    mine = plain = 0.0
    for r in forecast.build_contact_forecast(contacts, cut).collect():
        actual = counts.get((r["country_name"], r["hour"]), 0)
        first = dt.datetime.combine(cut - dt.timedelta(days=27), dt.time(r["hour"].hour))
        usual = sum(counts.get((r["country_name"], first + dt.timedelta(days=i)), 0) for i in range(28)) / 28
        mine, plain = mine + (r["forecast"] - actual) ** 2, plain + (usual - actual) ** 2
    return mine, plain


@pytest.mark.parametrize("cut", ["2024-11-03", "2025-01-27"])
def test_forecast_is_no_worse_than_the_mean_hour_on_held_out_weeks(spark, cut):
    mine, plain = squared_errors(Tables(spark, data_dir("sf0.1")).read("contacts"), day(cut))
    assert mine <= 1.05 * plain


def test_forecast_learns_hours_and_weekdays(spark, tmp_path):
    rng, rows = random.Random(4), []
    for i in range(84 * 24):  # twelve weeks with busy noons and quiet Sundays, then four to predict
        hour = at("2024-01-01T00:00") + dt.timedelta(hours=i)
        mean = (6 if hour.hour in (11, 12) else 1) * (0.2 if hour.weekday() == 6 else 1)
        rows += [{"contact_id": f"{i}-{k}", "stakeholder": "Customer", "global_entity_id": "DL_PE", "creation_timestamp": hour}
                 for k in range(sum(rng.random() < mean / 12 for _ in range(12)))]
    rows += [{"contact_id": "x", "stakeholder": "Customer", "creation_timestamp": at("2024-01-05T00:00")},
             {"contact_id": "y", "stakeholder": "Rider", "global_entity_id": "DL_UY", "creation_timestamp": at("2024-01-05T00:00")}]
    contacts = Tables(spark, write_tables(tmp_path, contacts=rows)).read("contacts")
    cut = day("2024-02-25")
    mine, plain = squared_errors(contacts, cut)
    assert mine < 0.9 * plain
    got = rows_of(forecast.build_contact_forecast(contacts, cut), "country_name", "hour", "forecast")
    assert len(got) == 672 and {r[0] for r in got} == {"PE"} and all(r[2] >= 0 for r in got)
    hours = [r[1] for r in got]
    assert (min(hours), max(hours)) == (at("2024-02-26T00:00"), at("2024-03-24T23:00"))
    before = contacts.where(F.col("creation_timestamp") < F.lit("2024-02-26T00:00:00Z").cast("timestamp"))
    again = rows_of(forecast.build_contact_forecast(before, cut), "country_name", "hour", "forecast")
    assert [r[2] for r in again] == pytest.approx([r[2] for r in got])
    assert forecast.build_contact_forecast(contacts.limit(0), cut).count() == 0


# ---------------------------------------------------------------- reorders
def test_reorders_follow_the_strictly_later_order(spark, tmp_path):
    base = write_tables(
        tmp_path,
        order_facts=[
            order(1, "2024-07-02T10:00", "REJECTED"), order(1, "2024-07-02T10:00", "REJECTED"),
            order(2, "2024-07-02T10:00", "CONFIRMED"),  # at the same moment: neither is the other's next
            order(3, "2024-07-02T22:00", "CANCELLED", "PE"),  # any status and country counts as the next order
            order(4, "2024-07-30T22:00", "CONFIRMED"),  # exactly 28 days after the last
            order(5, "2024-07-03T10:00", "REJECTED", None), order(6, "2024-07-31T10:00:01", "CONFIRMED"),
            order(7, "2024-07-04T10:00", "REJECTED"),  # a guest
            order(8, "2024-08-20T10:00", "CONFIRMED")],
        order_context=[{"order_id": i, "customer_id": c} for i, c in
                       [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (6, 2), (7, None), (8, 3)]])
    got = rows_of(customers.reorder_after_rejection(spark, base, DateWindow("2024-07-01", "2024-08-31")), "week",
                  "country_name", "order_status", "orders", "reordered", "reorder_share", "hours_to_next")
    week = day("2024-07-01")
    assert got == sorted([(week, "CL", "REJECTED", 1, 1, 1.0, 12.0), (week, "CL", "CONFIRMED", 1, 1, 1.0, 12.0),
                          (week, None, "REJECTED", 1, 0, 0.0, None)], key=repr)


def test_next_order_matches_a_plain_search_for_busy_customers(spark):
    rng = random.Random(2)
    day_long = 24 * customers.MICROS_PER_HOUR
    rows = [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(12) * day_long // 3 + rng.choice([0, 1, 5]), i) for i in range(150)]
    got = customers.with_next_order(spark.createDataFrame(rows, "customer_id long, at long, n int")).collect()
    assert sorted((r["n"], r["next_at"]) for r in got) == [
        (n, min((b for d, b, _ in rows if d == c and b > a), default=None)) for c, a, n in rows]


# ---------------------------------------------------------------- alerts
def test_alerts_skip_missing_days(spark):
    start, rows = day("2024-06-01"), []
    for i in range(30):  # every second day; the value alternates around 10
        if i % 2 == 0:
            rows.append((start + dt.timedelta(days=i), "CL", "cpo", 9.0 if i % 4 else 11.0))
            rows.append((start + dt.timedelta(days=i), "PE", "csat_share", 0.5))
    rows += [(day("2024-07-01"), "CL", "cpo", 14.0), (day("2024-07-01"), "PE", "csat_share", 0.1),
             (day("2024-07-02"), "CL", "cpo", 2.0), (day("2024-07-02"), None, "cpo", 9.0), (day("2024-07-03"), "CL", "cpo", None),
             (day("2024-09-01"), "CL", "cpo", 1.0)]
    values = spark.createDataFrame(rows, "day date, country_name string, indicator string, value double")
    got = monitoring.flag_unusual_days(values, DateWindow("2024-07-01", "2024-09-30"))
    got = {(r["day"], r["country_name"]): r for r in got.collect()}
    assert len(got) == 4
    first = got[day("2024-07-01"), "CL"]  # sees 3 to 29 June: 7 values of 9 and 7 of 11
    assert (first["days"], first["usual"], first["is_alert"]) == (14, 10.0, True)
    assert first["spread"] == pytest.approx((14 / 13) ** 0.5)
    assert not got[day("2024-07-01"), "PE"]["is_alert"]  # all earlier values are equal
    assert not got[day("2024-07-02"), "CL"]["is_alert"]  # a lower contact rate is no harm
    last = got[day("2024-09-01"), "CL"]
    assert (last["days"], last["usual"], last["spread"], last["is_alert"]) == (0, None, None, False)


def test_alerts_cover_all_three_indicators(spark):
    got = monitoring.care_kpi_alerts(spark, data_dir("sf0.01"))
    assert {r["indicator"] for r in got.select("indicator").distinct().collect()} == {"fail_rate", "cpo", "csat_share"}
    assert got.where("value is null or country_name is null or is_alert is null").count() == 0
    assert got.groupBy("day", "country_name", "indicator").count().where("count > 1").count() == 0


# ---------------------------------------------------------------- order histories
def test_matches_in_one_table_never_multiply_another(spark, tmp_path):
    own = {"stakeholder": "Customer"}
    base = write_tables(
        tmp_path, order_facts=[order(7, "2024-07-01T23:00", "REJECTED"), order(7, "2024-07-01T23:00", "REJECTED"),
                               order(8, "2024-07-02T10:00"), order(9, "2024-08-01T00:00")],
        order_failures=[{"order_id": i, "registered_date": day("2024-07-01")} for i in ("7", "7", " 007 ", "ORD-7", None)],
        delivery_notifications=[{"command_id": c, "timestamp": at("2024-07-01T10:00"), "content": {"order_id": "7"}} for c in "aab"],
        help_sessions=[{"session_id": "s", "order_id": "7", "created_at": at("2024-07-02T09:00"), **own},
                       {"session_id": "t", "order_id": "7", "created_at": at("2024-07-01T09:00"), "stakeholder": "Rider"}],
        contacts=[{"contact_id": c, "order_id": "07", "handling_time_secs": n, "creation_timestamp": at("2024-07-02T08:00"), **own}
                  for c, n in (("c", 30), ("d", 40), ("e", None))],
        csat_responses=[{"response_id": r, "order_id": "7", "csat": n, **own} for r, n in (("r", 5), ("r", 5), ("q", 6), ("p", None))])
    got = customers.order_care_history(spark, base, WINDOW, ReportStore(spark, str(tmp_path / "store")))
    assert rows_of(got, *customers.HISTORY_COLUMNS) == [
        (7, day("2024-07-01"), "CL", "REJECTED", 3, 2, 1, 3, 70, 1, 2, at("2024-07-02T08:00")),
        (8, day("2024-07-02"), "CL", "CONFIRMED", 0, 0, 0, 0, None, 0, 0, None)]


# ---------------------------------------------------------------- reconciliation
def test_reconciliation_shows_doubled_and_lost_rows(spark, tmp_path):
    own = {"stakeholder": "Customer", "global_entity_id": "DL_CL", "created_date": day("2024-07-02")}
    base = write_tables(
        tmp_path, order_facts=[order(1, "2024-07-02T10:00"), order(2, "2024-07-02T11:00"), order(3, "2024-07-03T11:00"), order(3, "2024-07-03T11:00")],
        help_sessions=[own | {"session_id": "s", "created_at": at("2024-07-02T10:00")}],
        contacts=[own | {"contact_id": c, "contact_resolution_skill": k} for c, k in (("a", "chat"), ("b", None), ("c", "courier-business"))],
        csat_responses=[own | {"response_id": r, "csat": n} for r, n in (("r", 5), ("r", 5), ("q", 6))])
    columns = ["created_date", "measure", "reported", "expected", "difference"]
    got = rows_of(monitoring.report_reconciliation(spark, base, WINDOW, ReportStore(spark, str(tmp_path / "store"))), *columns)
    d2, d3 = day("2024-07-02"), day("2024-07-03")
    assert got == [(d2, "contacts", 1, 1, 0), (d2, "csat_response_all", 1, 1, 0), (d2, "orders", 2, 2, 0),
                   (d2, "sessions", 1, 1, 0), (d3, "orders", 2, 1, 1)]  # the repeated order row
    t = Tables(spark, base)
    raw = monitoring.daily_ids(t.order_facts, t.help_sessions, t.csat_responses, t.contacts, WINDOW)
    lost = overall.overall_performance(spark, base, WINDOW, ReportStore(spark, str(tmp_path / "store"))).where("sessions is null")
    assert (d2, "sessions", 0, 1, -1) in rows_of(monitoring.reconcile(lost, raw), *columns)


# ---------------------------------------------------------------- satisfaction by queue
def test_satisfaction_takes_the_latest_agent_row(spark, tmp_path):
    def agent(contact, time, queue, lob, service="Customer"):
        return {"contact_id": contact, "created_at_Mvd": at(time), "queue_time": queue, "lob": lob, "service": service}

    base = write_tables(
        tmp_path,
        agent_metrics=[agent("a", "2024-07-01T10:00", 500, "Z"), agent("a", "2024-07-01T11:00", 10, "Z"),  # the latest
                       agent("a", "2024-07-01T11:00", 30, "A"), agent("a", "2024-07-01T11:00", 30, "B"),  # longest, then last
                       agent("a", "2024-07-01T12:00", 5, "Z", "Rider"), agent("b", "2024-07-01T10:00", None, "B")],
        survey_contacts=[{"response_id": r, "contact_id": c} for r, c in
                         [("1", "a"), ("1", "a"), ("2", "a"), ("3", "b"), ("4", "unknown"), ("5", None)]],
        csat_responses=[{"response_id": r, "csat": n, "stakeholder": "Customer", "created_date": day("2024-07-02")}
                        for r, n in [("1", 5), ("1", 5), ("2", 3), ("3", 6), ("4", 4), ("5", 4), ("6", 4)]])
    assert rows_of(csat.csat_by_queue(spark, base, WINDOW), "lob", "queue_band", "valid", "positive_valid", "csat_share") == [
        ("B", "2. 30 to 59", 2, 1, 0.5), ("B", None, 0, 0, None), (None, None, 1, 1, 1.0)]
