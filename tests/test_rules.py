"""Business rules and column helpers on hand-made rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.keys import parse_order_id
from carelens.functions.text import country_from_entity, split_attributes
from carelens.functions.time import iso_week_start, utc_date, utc_hour, wallclock_epoch_second
from carelens.plans.contacts import rejected_in_chat
from carelens.window import DateWindow


def one_column(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_order_id(spark):
    texts = [(" 007",), ("+7",), ("-3",), ("7 ",), ("12.0",), ("1e3",), ("ORD-7",), ("",), (None,),
             ("n/a#5",), ("99999999999999999999",), ("0x1F",)]
    got = one_column(spark, texts, "t string", parse_order_id("t"))
    assert got == [7, 7, -3, 7, None, None, None, None, None, None, None, None]


def test_rider_status_label(spark):
    ts = dt.datetime(2024, 7, 1, 10)
    rows = [(s, ts) for s in rules.RIDER_STATES] + [("Accepted", ts), ("unknown", ts), (None, ts), ("queued", None)]
    got = one_column(spark, rows, "rider_status string, rejected_at timestamp_ntz", rules.rider_status_label())
    letters = "abcdefghijkl"
    assert got[:12] == [f"{letters[i]}. {s}" for i, s in enumerate(rules.RIDER_STATES)]
    assert got[12:] == [None, None, None, None]


@pytest.mark.parametrize("status,moment,minutes,expected", [
    ("CONFIRMED", "6-After dropoff", 3, None),
    ("REJECTED", "6-After dropoff", 3, "9. delivered"),
    (None, None, 12, "3. 10 to 20 min"),
    ("REJECTED", None, -4, "1. 00 to 05 min"),
    ("REJECTED", "1-Before pickup", 4, "1. 00 to 05 min"),
    ("REJECTED", "1-Before pickup", 5, "2. 05 to 10 min"),
    ("REJECTED", None, 59, "7. 50 to 60 min"),
    ("REJECTED", None, 60, "8. over 60 min"),
    ("REJECTED", None, None, None),
])
def test_cancel_time_bucket(spark, status, moment, minutes, expected):
    got = one_column(spark, [(status, moment, minutes)],
                     "order_status string, cancel_moment_customer_facing string, minutes_to_cancel long",
                     rules.cancel_time_bucket())
    assert got == [expected]


@pytest.mark.parametrize("request_cancel,actor,accepted,moment,state,expected", [
    (None, "USER SELF MANAGED", False, None, None, None),
    (False, "USER SELF MANAGED", False, None, None, None),
    (True, "USER SELF MANAGED", False, None, None, "self_cancel_bf_vendor_acceptance"),
    (True, "USER SELF MANAGED", True, "6-After dropoff", None, "self_cancel_delivered"),
    (True, "USER SELF MANAGED", True, "2-At pickup", "1.Early", "self_cancel_af_vendor_acceptance"),
    (True, "USER SELF MANAGED", True, "2-At pickup", "3.Late", "self_cancel_delay"),
    (True, "CUSTOMER SERVICE", True, "2-At pickup", "4.Late more than 10", "cs_cancel_delay"),
    (True, "CUSTOMER SERVICE", False, None, None, "cs_cancel_bf_vendor_acceptance"),
    (True, "CUSTOMER SERVICE", True, "6-After dropoff", None, "cs_cancel_delivered"),
    (True, "CUSTOMER SERVICE", True, "2-At pickup", "2.On time", "cs_cancel_af_vendor_acceptance"),
    (True, None, False, None, None, "other"),
    (True, "CUSTOMER SERVICE", None, "2-At pickup", "3.Late", "other"),
    (True, "CUSTOMER SERVICE", True, None, "3.Late", "other"),
    (True, "CUSTOMER SERVICE", True, "2-At pickup", None, "other"),
])
def test_customer_cancellation_type(spark, request_cancel, actor, accepted, moment, state, expected):
    schema = ("customer_request_cancel boolean, accionador_level2 string, vendor_accepted_before_reject boolean, "
              "cancel_moment_customer_facing string, rejected_pdt_state string")
    got = one_column(spark, [(request_cancel, actor, accepted, moment, state)], schema,
                     rules.customer_cancellation_type())
    assert got == [expected]


def test_delivery_class(spark):
    rows = [(9, 1, True), (11, None, None), (3, 1, False), (3, 0, True), (3, 0, False), (3, 0, None),
            (None, None, None), (3, 2, True)]
    got = one_column(spark, rows, "business_type_id long, is_take_out long, with_logistics boolean",
                     rules.delivery_class())
    assert got == ["COURIER", "COURIER", "PICK_UP", "OWN_DELIVERY", "VENDOR_DELIVERY", None, None, None]


def test_reason_and_flag_rules(spark):
    rows = [("Contact without CR",), (None,), ("Live Order Process",), ("x",)]
    schema = "r string"
    assert one_column(spark, rows, schema, rules.reason_fill_null("r")) == [
        "Contact without CR", "NULL", "Live Order Process", "x"]
    assert one_column(spark, rows, schema, rules.reason_replace_placeholder("r")) == [
        "NULL", None, "Live Order Process", "x"]
    assert one_column(spark, rows, schema, rules.live_contact_flag("r")) == [
        "Non Live Contact", "Non Live Contact", "Live Contact", "Non Live Contact"]
    flags = one_column(spark, [(True,), (False,), (None,)], "d boolean", rules.darkstore_flag("d"))
    assert flags == ["Yes", "No", "No"]


def test_text_helpers(spark):
    rows = [("DL_AR",), ("dl_uy ",), ("X",), (None,)]
    assert one_column(spark, rows, "e string", country_from_entity("e")) == ["AR", "y ", "X", None]
    pieces = one_column(spark, [("a, b,,c,",), ("",), (None,)], "q string", split_attributes("q"))
    assert pieces == [["a", " b", "", "c", ""], [""], None]


def test_time_helpers_ignore_session_zone(spark):
    instant = dt.datetime(2024, 7, 1, 1, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Montevideo")
        row = df.select(utc_date("ts").alias("d"), iso_week_start(utc_date("ts")).alias("w"),
                        F.unix_micros(utc_hour("ts")).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2024, 7, 1)
    assert row.w == dt.date(2024, 7, 1)
    assert row.h == int(dt.datetime(2024, 7, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_window_filters(spark):
    w = DateWindow("2024-07-01", "2024-07-02")
    assert w.padded() == DateWindow("2024-06-30", "2024-07-03")
    rows = [(dt.datetime(2024, 6, 30, 23, 59, 59), dt.datetime(2024, 6, 30, 23, 59, tzinfo=dt.timezone.utc)),
            (dt.datetime(2024, 7, 2, 23, 59, 59), dt.datetime(2024, 7, 1, 0, 0, tzinfo=dt.timezone.utc)),
            (dt.datetime(2024, 7, 3, 0, 0, 0), dt.datetime(2024, 7, 3, 0, 0, tzinfo=dt.timezone.utc))]
    df = spark.createDataFrame(rows, "local timestamp_ntz, instant timestamp")
    got = df.select(w.wallclock_in("local").alias("a"), w.instant_in("instant").alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(False, False), (True, True), (False, False)]


def test_rejected_in_chat_whole_seconds(spark):
    utc = dt.timezone.utc
    created = dt.datetime(2024, 7, 1, 10, 0, 0, 900000, tzinfo=utc)
    resolved = dt.datetime(2024, 7, 1, 10, 5, 0, 100000, tzinfo=utc)
    rows = [
        ("CUSTOMER SERVICE", dt.datetime(2024, 7, 1, 10, 0, 0, 100000), created, resolved),  # same second
        ("CUSTOMER SERVICE", dt.datetime(2024, 7, 1, 10, 5, 0, 800000), created, resolved),  # same second
        ("CUSTOMER SERVICE", dt.datetime(2024, 7, 1, 9, 59, 59, 999999), created, resolved),
        ("CUSTOMER SERVICE", dt.datetime(2024, 7, 1, 10, 5, 1), created, resolved),
        ("SYSTEM", dt.datetime(2024, 7, 1, 10, 2), created, resolved),
        ("CUSTOMER SERVICE", dt.datetime(2024, 7, 1, 10, 2), created, None),
        ("CUSTOMER SERVICE", None, created, resolved),
        (None, None, created, None),
    ]
    schema = ("accionador_level2 string, rejected_at timestamp_ntz, creation_timestamp timestamp, "
              "resolution_timestamp timestamp")
    assert one_column(spark, rows, schema, rejected_in_chat()) == [True, True, False, False, False, False,
                                                                   False, False]


def test_wallclock_seconds(spark):
    got = one_column(spark, [(dt.datetime(1970, 1, 1, 0, 1, 1, 500000),)], "t timestamp_ntz",
                     wallclock_epoch_second("t"))
    assert got == [61]
