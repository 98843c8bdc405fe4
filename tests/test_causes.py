"""Contact triggers, fail-rate drivers, open contacts, partner outages and erasure, worked out by hand or by a plain search."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from carelens.plans import causes, stretches
from carelens.window import DateWindow
from tests.conftest import data_dir
from tests.rows import at, day, order, rows_of, write_tables

WINDOW = DateWindow("2024-07-01", "2024-07-31")


# ---------------------------------------------------------------- contact triggers
def test_trigger_is_the_last_event_before_the_contact(spark, tmp_path):
    def contact(name, order_id, time, stakeholder="Customer", created="2024-07-01"):
        return {"contact_id": name, "order_id": order_id, "creation_timestamp": at(time), "stakeholder": stakeholder,
                "created_date": day(created)}

    def note(order_id, time, kind):
        return {"command_id": f"{order_id}{time}{kind}", "timestamp": at(time),
                "content": {"order_id": order_id, "customer_notification_type": kind}}

    base = write_tables(
        tmp_path,
        order_facts=[order(7, "2024-07-01T10:00"), order(7, "2024-07-01T10:00"), order(8, "2024-07-01T10:00")],  # 13:00 UTC
        delivery_notifications=[note("007", "2024-07-01T14:00", "delay"), note("7", "2024-07-01T14:00", None),
                                note("7", "2024-07-01T15:00", "late"), note("9", "2024-07-01T10:00", "delay")],
        order_failures=[{"order_id": " 7", "registered_date": day("2024-07-01"), "rejected_at": r, "reject_reason": why}
                        for r, why in ((at("2024-07-01T12:00"), "closed"), (None, "unknown"))],  # 15:00 UTC
        contacts=[contact("a", "7", "2024-07-01T12:59"), contact("b", "07", "2024-07-01T13:00"),
                  contact("c", "7", "2024-07-01T14:00:30"), contact("d", "7", "2024-07-01T15:00"),
                  contact("e", "8", "2024-07-02T13:00"), contact("f", "9", "2024-07-01T15:00"),  # no such order
                  contact("g", None, "2024-07-01T15:00"), contact("h", "ORD-7", "2024-07-01T15:00"),
                  contact("i", "7", "2024-07-01T15:00", "Rider"), contact("j", "7", "2024-07-01T15:00", created="2024-08-01")])
    none = (None, None, None)
    assert rows_of(causes.contact_triggers(spark, base, WINDOW), "contact_id", "trigger", "detail", "minutes_since") == [
        ("a", *none), ("b", "placed", None, 0.0), ("c", "notification", "delay", 0.5), ("d", "rejection", "closed", 0.0),
        ("e", "placed", None, 1440.0), ("f", *none), ("g", *none), ("h", *none)]


# ---------------------------------------------------------------- fail-rate drivers
def test_drivers_split_the_change_into_rate_and_mix(spark, tmp_path):
    def orders(first, when, **counts):
        return [order(first + i, when, status, country)
                for i, (country, status) in enumerate((c[:2], s) for c, n in counts.items()
                                                      for s in ["REJECTED"] * n[1] + ["CONFIRMED"] * (n[0] - n[1]))]

    rows = orders(0, "2024-07-07T23:59", CL=(6, 3), PE=(2, 0)) + orders(100, "2024-07-08T00:00", CL=(2, 2), UY=(2, 1))
    rows += rows[:3] + orders(200, "2024-07-29T10:00", CL=(1, 1))  # copies, and a week without one before it
    got = causes.fail_rate_change_drivers(spark, write_tables(tmp_path, order_facts=rows), WINDOW)
    columns = ["week", "value", "orders", "rejected", "orders_before", "rejected_before", "rate_effect", "mix_effect"]
    week = day("2024-07-08")
    assert rows_of(got.where("dimension = 'country_name'"), *columns) == [
        (week, "CL", 2, 2, 6, 3, 0.25, -0.25 * 0.125), (week, "PE", 0, 0, 2, 0, 0.0, -0.25 * -0.375),
        (week, "UY", 2, 1, 0, 0, 0.5 * 0.125, 0.0)]
    assert rows_of(got.where("dimension = 'partner'"), *columns) == [(week, None, 4, 3, 8, 3, 0.375, 0.0)]


def test_effects_add_up_to_the_change(spark):
    got = causes.fail_rate_change_drivers(spark, data_dir("sf0.01"))
    sums = got.groupBy("week", "dimension").agg(
        F.sum(F.col("rate_effect") + F.col("mix_effect")).alias("effect"),
        (F.sum("rejected") / F.sum("orders") - F.sum("rejected_before") / F.sum("orders_before")).alias("change")).collect()
    assert len(sums) > 100
    for r in sums:
        assert r["effect"] == pytest.approx(r["change"], abs=1e-9)


# ---------------------------------------------------------------- open contacts
def test_open_contacts_match_a_plain_count(spark, tmp_path):
    rng, rows = random.Random(3), []
    for i in range(120):
        opened = at("2024-06-29T00:00") + dt.timedelta(minutes=30 * rng.randrange(48 * 5))
        closed = rng.choice([None, opened, opened - dt.timedelta(hours=1)] + [opened + dt.timedelta(minutes=30 * rng.randrange(1, 80))] * 9)
        rows.append({"contact_id": str(i), "stakeholder": rng.choice(["Customer"] * 5 + ["Rider", None]), "creation_timestamp": opened,
                     "resolution_timestamp": closed, "global_entity_id": rng.choice(["DL_CL", "DL_PE", None])})
    window, half = DateWindow("2024-06-30", "2024-07-04"), dt.timedelta(minutes=30)
    want = []
    for d in window.days():
        for country in ("CL", "PE", None):
            spans = [(r["creation_timestamp"], r["resolution_timestamp"]) for r in rows
                     if r["stakeholder"] == "Customer" and r["resolution_timestamp"] and (r["global_entity_id"] or "")[3:] == (country or "")]
            moments = [dt.datetime.combine(d, dt.time()) + i * half for i in range(48)]
            heights = [sum(a <= m < b for a, b in spans) for m in moments]
            if max(heights):
                want.append((d, country, max(heights), moments[heights.index(max(heights))], sum(heights) / 2))
    got = stretches.open_contacts_peak(spark, write_tables(tmp_path, contacts=rows), window)
    assert rows_of(got, "day", "country_name", "peak", "peak_at", "open_hours") == sorted(want, key=repr)


# ---------------------------------------------------------------- partner outages
def test_outages_match_a_plain_walk_over_the_orders(spark, tmp_path):
    rng, rows = random.Random(5), []
    for i in range(400):
        placed = at("2024-07-01T00:00") + dt.timedelta(hours=rng.randrange(24 * 12))
        status = rng.choice(["REJECTED"] * 5 + ["CONFIRMED", None])
        rows.append(order(i, placed.isoformat(), status, restaurant={"id": rng.choice([1, 1, 1, 2, 3, None])}))
    by_partner, want = defaultdict(list), []
    for r in rows:
        by_partner[r["restaurant"]["id"]].append(r)
    by_partner.pop(None)
    for partner, own in by_partner.items():
        run = []
        for r in [*sorted(own, key=lambda r: (r["registered_at_utc"], r["order_id"])), None]:
            if r and r["order_status"] == "REJECTED":
                run.append(r)
                continue
            if len(run) >= 3:
                want.append((run[0]["order_id"], partner, {1: "one"}.get(partner), run[0]["registered_at_utc"],
                             run[-1]["registered_at_utc"], len(run), r and r["registered_at_utc"]))
            run = []
    base = write_tables(tmp_path, order_facts=rows + rows[:50], partners=[{"partner_id": 1, "partner_name": "one", "country_code": "CL"}])
    got = rows_of(stretches.partner_outages(spark, base), "first_order_id", "partner_id", "partner_name", "started_at",
                  "last_rejected_at", "rejected", "back_at")
    assert got == sorted(want, key=repr)
    assert any((r[4] - r[3]).days >= 2 for r in got) and any(r[6] is None for r in got)
