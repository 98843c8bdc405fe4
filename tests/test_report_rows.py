"""The reports over a few input rows, with results worked out by hand.

The rows hold what the reports must get right: ids with leading zeros, repeated
orders, two failures, details and resolutions for one key, unknown reasons, scores
beyond the scale, and rows at either edge of the window.
"""

import pytest

from carelens.plans import blocks, contacts, failures, orders, overall, sessions
from carelens.sources import ReportStore
from carelens.window import DateWindow
from tests.rows import at, day, order, rows_of, write_tables

WINDOW = DateWindow("2024-07-02", "2024-07-03")
D2, D3 = day("2024-07-02"), day("2024-07-03")
FOOD = {"business_type": {"business_type_name": "Food"}, "business_type_id": 1}


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    own = {**FOOD, "restaurant": {"id": 1}, "is_take_out": 0, "with_logistics": True, "delivery_type": "own"}
    taken = {**FOOD, "restaurant": {"id": 2}, "is_take_out": 1, "delivery_type": "taken"}
    courier = {**FOOD, "business_type_id": 9, "restaurant": {"id": None}, "is_take_out": 1, "delivery_type": "taken"}
    session = {"stakeholder": "Customer", "global_entity_id": "DL_CL", "created_date": D2}
    contact = {"stakeholder": "Customer", "global_entity_id": "DL_CL", "created_date": D2,
               "creation_timestamp": at("2024-07-02T10:00"), "contact_resolution_skill": "chat"}
    agent = {"contact_id": "c1", "service": "Customer", "created_date_Mvd": D2, "lob": "Food", "payment_method": "card"}
    answer = {"stakeholder": "Customer", "global_entity_id": "DL_CL", "created_date": D2, "session_id": "s1",
              "order_id": "7", "survey_type": "After Contact", "global_ccr_code": "R1"}
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        partners=[{"partner_id": 1, "is_darkstore": True}, {"partner_id": 2, "is_darkstore": False}],
        order_facts=[
            order(7, "2024-07-02T10:00", "REJECTED", **own),
            order(8, "2024-07-02T23:30", **taken),  # the next day in UTC
            order(9, "2024-07-03T12:00", "REJECTED", **courier), order(9, "2024-07-03T12:00", "REJECTED", **courier),
            order(10, "2024-07-01T12:00", **taken),
            order(11, "2024-07-03T23:00", **taken) | {"registered_date": day("2024-07-04")}],
        order_failures=[
            {"order_id": "7", "registered_date": D2, "rejected_at": at("2024-07-02T10:30"), "reject_reason": "late",
             "accionador_level1": "USER", "accionador_level2": "USER SELF MANAGED", "rider_status": "accepted",
             "minutes_to_cancel": 30, "customer_request_cancel": True, "vendor_accepted_before_reject": True,
             "cancel_moment_customer_facing": "2-After pickup", "rejected_pdt_state": "2.On time"},
            {"order_id": "7", "registered_date": D3, "rejected_at": at("2024-07-02T10:10"), "reject_reason": "early",
             "accionador_level2": "CUSTOMER SERVICE", "cancel_tool": "OM_AUTOCANCELLATION", "rider_status": "Accepted",
             "minutes_to_cancel": 10},
            {"order_id": "009", "registered_date": D3, "rejected_at": at("2024-07-03T12:05"), "rider_status": "cancelled",
             "accionador_level2": "CUSTOMER SERVICE", "minutes_to_cancel": 5},
            {"order_id": "ORD-8", "registered_date": D3, "rejected_at": at("2024-07-03T12:05"), "rider_status": "queued"}],
        delivery_notifications=[
            {"command_id": str(i), "timestamp": at(f"2024-07-02T{14 + i}:00"),
             "content": {"order_id": "7", "customer_notification_type": t}} for i, t in enumerate(["delay", "missing"])],
        contact_reasons=[
            {"global_cr_code": "R1", "contact_category": c, "contact_reason_l1": c, "contact_reason_l2": "B"}
            for c in ("Customer", "Vendor")],
        help_sessions=[
            session | {"session_id": "s1", "created_at": at("2024-07-02T12:00"), "order_id": "7", "last_leaf_ccr": "R1"},
            session | {"session_id": "s2", "created_at": at("2024-07-03T01:00"), "order_id": "007", "last_leaf_ccr": "?"},
            session | {"session_id": "s3", "created_at": at("2024-07-04T01:00"), "created_date": D3},
            session | {"session_id": "s4", "created_at": at("2024-07-02T12:00"), "stakeholder": "Rider"}],
        session_details=[{"session_id": "s1", "created_date": D2, "csat_trigger": n} for n in (0, 1)],
        contacts=[
            contact | {"contact_id": "c1", "order_id": "7", "resolution_timestamp": at("2024-07-02T11:00"),
                       "contact_reason_l1": "Contact without CR", "contact_reason_l2": "B", "handling_time_secs": 60},
            contact | {"contact_id": "c2", "contact_resolution_skill": None},
            contact | {"contact_id": "c3", "contact_resolution_skill": "courier-business"},
            contact | {"contact_id": "c4", "created_date": D3, "contact_reason_l1": "A"},
            contact | {"contact_id": "c5", "created_date": day("2024-07-04")}],
        agent_metrics=[agent | {"created_at_Mvd": at("2024-07-02T08:00"), "queue_time": 500},
                       agent | {"created_at_Mvd": at("2024-07-02T09:00"), "queue_time": 5},
                       agent | {"created_at_Mvd": at("2024-07-02T10:00"), "queue_time": 7, "service": "Rider"}],
        resolutions=[{"ticket_id": "c1", "partition_date": D2, "is_fcr": 1, "ranking_recontact": 0},
                     {"ticket_id": "c1", "partition_date": D3, "is_fcr": 0, "ranking_recontact": 2}],
        csat_responses=[answer | {"response_id": "r1", "csat": 6}, answer | {"response_id": "r2", "csat": 5},
                        answer | {"response_id": "r2", "csat": 5}, answer | {"response_id": "r3", "csat": None},
                        answer | {"response_id": "r4", "csat": 2, "survey_type": "Self Service", "created_date": D3,
                                  "session_id": None, "order_id": None, "global_ccr_code": None}])


def test_orders_with_their_partner(spark, base):
    got = rows_of(orders.orders_with_partner(spark, base, WINDOW), "order_id", "order_text", "vertical", "isDmart", "utc_date", "local_date")
    d1, d4 = day("2024-07-01"), day("2024-07-04")
    assert got == sorted([(7, "7", "Food", "Yes", D2, D2), (8, "8", "Food", "No", D3, D2), (9, "9", "Food", "No", D3, D3),
                          (9, "9", "Food", "No", D3, D3), (10, "10", "Food", "No", d1, d1), (11, "11", "Food", "No", d4, D3)], key=repr)


def test_delivery_class_of_each_order(spark, base):
    assert rows_of(orders.order_delivery_class(spark, base), "order_id", "delivery_class") == [
        (10, "PICK_UP"), (11, "PICK_UP"), (7, "OWN_DELIVERY"), (8, "PICK_UP"), (9, "COURIER")]


def test_rider_state_labels(spark, base):
    assert rows_of(failures.rider_status_label(spark, base), "order_id", "rider_status_at_reject") == [
        ("009", "l. cancelled"), ("7", "f. accepted"), ("7", None), ("ORD-8", "c. queued")]
    assert rows_of(failures.rider_status_daily(spark, base, WINDOW), "order_date", "country_name", "rider_status_at_reject", "orders") == [
        (D2, "CL", "f. accepted", 1), (D3, "CL", "l. cancelled", 1)]


def test_cancellation_time_of_every_order_and_failure_row(spark, base):
    assert rows_of(failures.cancel_time_bucket(spark, base), "order_id", "created_to_reject_bk") == [
        (10, None), (11, None), (7, "3. 10 to 20 min"), (7, "5. 30 to 40 min"), (8, None),
        (9, "2. 05 to 10 min"), (9, "2. 05 to 10 min")]


def test_failure_counters_count_rows(spark, base):
    got = rows_of(failures.failure_counters_daily(spark, base, WINDOW), "order_date", "country_name", "fail_order",
                  "cus_fail_rate", "cus_self_fail_rate", "hc_autocancel", "agent_fail_rate", "otp_fail_rate")
    assert got == [(D2, "CL", 2, 1, 1, 0, 1, 1), (D3, "CL", 2, 0, 0, 0, 2, 0)]


def test_fail_rate_takes_the_latest_failure_and_notification(spark, base, tmp_path):
    got = rows_of(failures.fail_rate(spark, base, WINDOW, ReportStore(spark, str(tmp_path))),
                  "order_date", "order_status", "vertical_type", "delivery_type", "reject_reason", "rider_status_at_reject",
                  "created_to_reject_bk", "customer_issue", "has_customer_issue", "customer_cancellation_type", "total_orders")
    assert got == sorted([
        (D2, "REJECTED", "FOOD", "OWN_DELIVERY", "late", "f. accepted", "5. 30 to 40 min", "missing", True,
         "self_cancel_af_vendor_acceptance", 1),
        (D2, "CONFIRMED", "FOOD", "PICK_UP", None, None, None, None, False, None, 1),
        (D3, "REJECTED", "FOOD", "COURIER", None, "l. cancelled", "2. 05 to 10 min", None, False, None, 1)], key=repr)


def test_fail_rate_periods_keeps_every_failure_and_the_earliest_notification(spark, base, tmp_path):
    got = rows_of(failures.fail_rate_periods(spark, base, WINDOW, ReportStore(spark, str(tmp_path))),
                  "order_date", "status", "reject_reason", "customer_issue", "total_orders", "fail_order", "cus_fail_rate",
                  "agent_fail_rate", "otp_fail_rate", "o_day", "o_week", "o_month", "fr_day", "fr_week_c")
    assert got == sorted([
        (D2, "REJECTED", "late", "delay", 1, 1, 1, 0, 0, 2, 5, 5, 0.5, 0.2),
        (D2, "REJECTED", "early", "delay", 1, 1, 0, 1, 1, 2, 5, 5, 0.5, 0.2),
        (D2, "CONFIRMED", None, None, 1, 0, 0, 0, 0, 2, 5, 5, 0.0, 0.0),
        (D3, "REJECTED", None, None, 1, 2, 0, 2, 0, 2, 5, 5, 1.0, 0.4),
        (D3, "CONFIRMED", None, None, 1, 0, 0, 0, 0, 2, 5, 5, 0.0, 0.0)], key=repr)


def test_session_level_repeats_sessions_per_detail(spark, base, tmp_path):
    got = rows_of(sessions.session_level(spark, base, WINDOW, ReportStore(spark, str(tmp_path))), "session_id", "created_date",
                  "country_name", "CCR1", "CCR2", "CCR3", "csat_trigger", "oorder", "vertical", "order_status", "isDmart")
    assert got == sorted([
        *(("s1", D2, "CL", "Customer", "B", "NULL", n, 7, "Food", "REJECTED", "Yes") for n in (0, 1)),
        ("s2", D3, "CL", "NULL", "NULL", "NULL", None, None, None, None, None)], key=repr)


def test_contact_performance_repeats_contacts_per_resolution(spark, base, tmp_path):
    got = rows_of(contacts.contact_performance(spark, base, WINDOW, ReportStore(spark, str(tmp_path))), "contact_id", "created_date",
                  "CCR1", "CCR2", "AHT", "queue_time", "lob", "frc_base", "is_fcr", "recontact", "vertical", "isDmart",
                  "rejected_in_this_chat")
    assert got == sorted([
        ("c1", D2, "NULL", "B", 60, 5, "card", 1, 1, 0, "Food", "Yes", True),
        ("c1", D2, "NULL", "B", 60, 5, "card", 1, 0, 1, "Food", "Yes", True),
        ("c4", D3, "A", None, None, None, None, 0, None, None, None, None, False)], key=repr)


BRANCHES = {
    "orders": [(D2, "Yes", 1), (D3, "No", 3)],
    "sessions": [(D2, "Yes", 1), (D3, None, 1)],
    "contacts": [(D2, "Yes", 1), (D3, None, 1)],
}


def test_branches_of_the_overview(spark, base):
    assert rows_of(overall.overall_orders(spark, base, WINDOW), "created_date", "isDmart", "orders") == BRANCHES["orders"]
    assert rows_of(blocks.project_constants(spark, base, WINDOW), "created_date", "isDmart", "orders") == BRANCHES["orders"]
    assert rows_of(overall.overall_sessions(spark, base, WINDOW), "created_date", "isDmart", "order_related", "sessions",
                   "csat_triggered_ssf") == [(D2, "Yes", "Order related", 1, 1), (D3, None, "Order related", 1, None)]
    assert rows_of(overall.overall_contacts(spark, base, WINDOW), "created_date", "isDmart", "order_related", "contacts",
                   "Fcr_contacts", "Fcr", "Recontact") == [
        (D2, "Yes", "Order related", 1, 2, 1, 1), (D3, None, "Non order related", 1, 0, None, None)]
    # A 6 is positive but not valid; repeated answers and the session's two rows count once.
    assert rows_of(overall.overall_csat(spark, base, WINDOW), "created_date", "isDmart", *overall.CSAT_MEASURES) == [
        (D2, "Yes", 2, 1, 1, 0, 2, 0), (D3, None, 0, 1, 0, 1, 0, 0)]


def test_overview_stacks_its_branches(spark, base, tmp_path):
    got = overall.overall_performance(spark, base, WINDOW, ReportStore(spark, str(tmp_path)))
    for measure, rows in BRANCHES.items():
        assert rows_of(got.where(f"{measure} is not null"), "created_date", "isDmart", measure) == rows
    assert got.count() == 8
