"""The building blocks of the reports, each as a small query over the inputs.

Every report is composed of a handful of recurring steps: window scans,
aliased projections, lookups of the reason taxonomy, key casts between text
and integer order ids, date functions and the label rules.  Each function here
runs one such step on the real tables with the report's semantics, using the
same operators and rules the reports use, so a step can be inspected, tested
and reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.keys import order_text, parse_order_id
from carelens.functions.text import country_from_entity, split_attributes
from carelens.functions.time import (
    instant_epoch_second, iso_week_start, local_date, month_start, utc_date, utc_wallclock,
    wallclock_epoch_second,
)
from carelens.operators import left_join_spreading_nulls, union_padded
from carelens.plans import csat as csat_plans
from carelens.plans import orders as order_plans
from carelens.plans import sessions as session_plans
from carelens.plans.contacts import customer_contacts, with_latest_failure
from carelens.plans.overall import OVERALL_COLUMNS, build_overall_orders
from carelens.sources import ReportStore, Tables
from carelens.window import CSAT_ATTRIBUTES_WINDOW, REPORT_WINDOW, DateWindow


# ---------------------------------------------------------------- scans and sinks
def scan_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A named input read with its declared schema: the partner dimension."""
    return Tables(spark, base_dir).read("partners")


def scan_derived_table(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Another job's output read back from the report store: the session-level table."""
    store = ReportStore.for_inputs(spark, base_dir)
    session_plans.session_level(spark, base_dir, window, store)
    return store.read("session_level").select(*session_plans.SESSION_LEVEL_COLUMNS)


def date_window_params(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Order rows per registration day, for each day of the run's window that has orders."""
    o = Tables(spark, base_dir).read("order_facts").where(window.contains("registered_date"))
    return o.groupBy("registered_date").agg(F.count(F.lit(1)).alias("orders"))


def scan_date_range(spark: SparkSession, base_dir: str, window: DateWindow = CSAT_ATTRIBUTES_WINDOW) -> DataFrame:
    """Survey responses created in the window, both ends inclusive."""
    r = Tables(spark, base_dir).read("csat_responses").where(window.contains("created_date"))
    return r.select("response_id", "created_date", "survey_type", "csat")


def scan_padded_range(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Orders stored in the window widened by a day, trimmed on their UTC day."""
    o = Tables(spark, base_dir).read("order_facts").where(
        window.padded().contains("registered_date") & window.instant_in("registered_at_utc"))
    return o.select("order_id", "registered_date", utc_date("registered_at_utc").alias("utc_date"))


def sink_replace_partitioned(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Replace a date-partitioned table twice; the second, narrower run is all that remains.

    The table is the daily fail rate by country, first for the window widened
    by a week, then for the window itself.
    """
    store = ReportStore.for_inputs(spark, base_dir, namespace="blocks")
    for w in (window.padded(7), window):
        store.publish("daily_fail_rate", order_plans.daily_fail_rate_by_country(spark, base_dir, w),
                      partition_col="order_date")
    return store.read("daily_fail_rate")


def sink_clustered(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """A date-partitioned table sorted within each date by its cluster columns."""
    store = ReportStore.for_inputs(spark, base_dir, namespace="blocks")
    commit = store.publish("csat_daily_counts", csat_plans.csat_daily_counts(spark, base_dir, window),
                           partition_col="created_date", sort_cols=["country", "survey_type"])
    return store.read_run(commit)


# ---------------------------------------------------------------- projections and filters
def project_alias(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Customer contacts projected and renamed as the contact report names them."""
    c = customer_contacts(Tables(spark, base_dir).read("contacts"), window)
    return c.select("contact_id", "created_date", country_from_entity("global_entity_id").alias("country_name"),
                    F.col("creation_timestamp").alias("created_at_utc"),
                    F.col("resolution_timestamp").alias("resolution_at_utc"),
                    F.col("local_contact_reason").alias("CCR4"), F.col("handling_time_secs").alias("AHT"),
                    F.col("first_reply_time_secs").alias("FRT"))


def project_star(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Every column of the session details of the window."""
    return Tables(spark, base_dir).read("session_details").where(window.contains("created_date")).select("*")


def project_struct_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nested fields of the order facts: country, business type and partner id."""
    return Tables(spark, base_dir).read("order_facts").select(
        "order_id", F.col("country.country_code").alias("country_code"),
        F.col("country.country_name_en").alias("country_name_en"),
        F.col("business_type.business_type_name").alias("business_type_name"),
        F.col("restaurant.id").alias("partner_id"))


def project_constants(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """The orders branch with the literal dimensions and typed NULL measures of the overview."""
    t = Tables(spark, base_dir)
    return union_padded([build_overall_orders(t.read("order_facts"), t.read("partners"), window)], OVERALL_COLUMNS)


def filter_equals(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Help-center sessions whose stakeholder is exactly 'Customer', stored in the window."""
    s = Tables(spark, base_dir).read("help_sessions").where(
        (F.col("stakeholder") == F.lit(rules.CUSTOMER)) & window.contains("created_date"))
    return s.select("session_id", "created_date", "stakeholder")


def filter_not_equals(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Customer contacts not resolved by the courier-business skill; a NULL skill is excluded too."""
    c = customer_contacts(Tables(spark, base_dir).read("contacts"), window).where(
        F.col("contact_resolution_skill") != F.lit(rules.COURIER_BUSINESS_SKILL))
    return c.select("contact_id", "contact_resolution_skill")


def predicate_compare(spark: SparkSession, base_dir: str, window: DateWindow = CSAT_ATTRIBUTES_WINDOW) -> DataFrame:
    """Survey validity and positivity as three-valued comparisons (NULL score gives NULL)."""
    r = Tables(spark, base_dir).read("csat_responses").where(window.contains("created_date"))
    return r.select("response_id", "csat", rules.csat_valid().alias("is_valid"),
                    rules.csat_positive().alias("is_positive"))


def predicate_in_list(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Failure rows tested against literal lists; a NULL input gives NULL."""
    f = Tables(spark, base_dir).read("order_failures").where(window.contains("registered_date"))
    return f.select("order_id", "cancel_tool", "rejected_pdt_state",
                    F.col("cancel_tool").isin(*rules.HC_AUTOCANCEL_TOOLS).alias("help_center_autocancel"),
                    (~F.col("rejected_pdt_state").isin(*rules.LATE_STATES)).alias("not_late"))


def predicate_null_test(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Sessions flagged by whether they name an order and a first contact."""
    s = session_plans.customer_sessions(Tables(spark, base_dir).read("help_sessions"), window)
    return s.select("session_id", F.col("order_id").isNotNull().alias("has_order"),
                    F.col("first_contact_id").isNull().alias("no_contact"))


# ---------------------------------------------------------------- joins
def join_filtered_dimension(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Sessions with their customer reason levels; unmatched codes keep NULL levels."""
    t = Tables(spark, base_dir)
    s = session_plans.customer_sessions(t.read("help_sessions"), window)
    return session_plans.with_reasons(s, t.read("contact_reasons"), "last_leaf_ccr").select(
        "session_id", "last_leaf_ccr", "contact_reason_l1", "contact_reason_l2", "contact_reason_l3")


def join_date_bounded(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Sessions with the detail rows dated in the window; repeated details multiply rows."""
    t = Tables(spark, base_dir)
    s = session_plans.customer_sessions(t.read("help_sessions"), window).select("session_id")
    d = t.read("session_details").where(window.contains("created_date")).select(
        F.col("session_id").alias("detail_session_id"), "csat_trigger", "template")
    return s.join(d, F.col("session_id") == F.col("detail_session_id"), "left").drop("detail_session_id")


def join_nested_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders joined to their partner on the nested ``restaurant.id``."""
    t = Tables(spark, base_dir)
    return order_plans.with_partner(t.read("order_facts"), t.read("partners"),
                                    ("partner_id", "partner_name", "is_darkstore")).select(
        "order_id", F.col("restaurant.id").alias("restaurant_id"), "partner_id", "partner_name", "is_darkstore")


def join_string_cast_key(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Sessions matched to orders by the decimal text of the order id; '007' matches nothing."""
    t = Tables(spark, base_dir)
    s = session_plans.customer_sessions(t.read("help_sessions"), window).select("session_id", "order_id")
    o = t.read("order_facts").where(window.padded().contains("registered_date")).select(
        F.col("order_id").alias("matched_order_id"), order_text("order_id").alias("order_text"))
    return left_join_spreading_nulls(s, o, "order_id", "order_text", "session_id").drop("order_text")


def join_safe_cast_key(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Failure rows matched to orders by the id their text reads as; junk matches nothing."""
    t = Tables(spark, base_dir)
    f = t.read("order_failures").where(window.contains("registered_date")).select(
        "order_id", parse_order_id("order_id").alias("order_id_num"))
    o = t.read("order_facts").select(F.col("order_id").alias("matched_order_id")).distinct()
    return f.join(o, F.col("order_id_num") == F.col("matched_order_id"), "left")


# ---------------------------------------------------------------- grouping and ordering
def group_by_array(spark: SparkSession, base_dir: str, window: DateWindow = CSAT_ATTRIBUTES_WINDOW) -> DataFrame:
    """Distinct customer responses per survey type and attribute list (the list itself is the key)."""
    r = csat_plans.customer_responses(Tables(spark, base_dir).read("csat_responses"), window)
    return (r.groupBy("survey_type", split_attributes("qneutral").alias("atributo_individual"))
            .agg(F.count_distinct("response_id").alias("responses")))


def sort_desc(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Distinct orders per local day, newest day first."""
    o = order_plans.local_orders(Tables(spark, base_dir).read("order_facts"), window)
    return (o.groupBy(local_date("registered_at").alias("order_date"))
            .agg(F.count_distinct("order_id").alias("orders")).orderBy(F.col("order_date").desc()))


# ---------------------------------------------------------------- scalar functions
def fn_right(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country codes as the last two characters of the sessions' entity ids."""
    return Tables(spark, base_dir).read("help_sessions").select(
        "session_id", "global_entity_id", country_from_entity("global_entity_id").alias("country_name"))


def fn_upper(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upper-cased vertical names of the orders."""
    return Tables(spark, base_dir).read("order_facts").select(
        "order_id", F.upper(F.col("business_type.business_type_name")).alias("vertical_type"))


def fn_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey attribute answers split at every comma, pieces untrimmed."""
    return Tables(spark, base_dir).read("csat_responses").select(
        "response_id", "qneutral", split_attributes("qneutral").alias("pieces"))


def fn_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Local day of the order's wall-clock time and UTC day of its instant."""
    return Tables(spark, base_dir).read("order_facts").select(
        "order_id", local_date("registered_at").alias("local_date"),
        utc_date("registered_at_utc").alias("utc_date"))


def fn_to_datetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact creation and resolution instants as UTC wall-clock times."""
    c = Tables(spark, base_dir).read("contacts")
    return c.select("contact_id", utc_wallclock("creation_timestamp").alias("created_at_wallclock"),
                    utc_wallclock("resolution_timestamp").alias("resolved_at_wallclock"))


def fn_date_offset(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Agent rows of the padded window with the day before and after their local day."""
    a = Tables(spark, base_dir).read("agent_metrics").where(
        F.col("created_date_Mvd").between(F.date_sub(F.lit(window.start), 1), F.date_add(F.lit(window.end), 1)))
    return a.select("contact_id", "created_date_Mvd", F.date_sub("created_date_Mvd", 1).alias("day_before"),
                    F.date_add("created_date_Mvd", 1).alias("day_after"))


def fn_trunc_isoweek(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monday of the ISO week of each order's local day."""
    return Tables(spark, base_dir).read("order_facts").select(
        "order_id", iso_week_start(local_date("registered_at")).alias("week"))


def fn_trunc_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """First day of the month of each order's local day."""
    return Tables(spark, base_dir).read("order_facts").select(
        "order_id", month_start(local_date("registered_at")).alias("month"))


def fn_datetime_diff(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Whole seconds from contact creation to its order's rejection, and from rejection to resolution."""
    t = Tables(spark, base_dir)
    c = with_latest_failure(customer_contacts(t.read("contacts"), window), t.read("order_failures"), window)
    rej = wallclock_epoch_second("rejected_at")
    return c.select("contact_id", (rej - instant_epoch_second("creation_timestamp")).alias("secs_after_creation"),
                    (instant_epoch_second("resolution_timestamp") - rej).alias("secs_before_resolution"))


def fn_cast_string(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer order ids as the decimal text other tables compare with."""
    return Tables(spark, base_dir).read("order_facts").select("order_id", order_text("order_id").alias("order_text"))


def fn_safe_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Notification order id texts read as integers, NULL when they are not one."""
    return Tables(spark, base_dir).read("delivery_notifications").select(
        "command_id", F.col("content.order_id").alias("raw_order_id"),
        parse_order_id("content.order_id").alias("order_id_num"))


# ---------------------------------------------------------------- label rules
def reason_fill_null(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Session reason levels with the text 'NULL' for a missing level."""
    df = join_filtered_dimension(spark, base_dir, window)
    return df.select("session_id", *[rules.reason_fill_null(f"contact_reason_l{i}").alias(f"CCR{i}")
                                     for i in (1, 2, 3)])


def reason_replace_placeholder(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Contact reason levels with the agent tool's placeholder turned into 'NULL'."""
    c = customer_contacts(Tables(spark, base_dir).read("contacts"), window)
    return c.select("contact_id", *[rules.reason_replace_placeholder(f"contact_reason_l{i}").alias(f"CCR{i}")
                                    for i in (1, 2, 3)])


def darkstore_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """'Yes' for orders of a known dark store, else 'No' (unknown partners included)."""
    t = Tables(spark, base_dir)
    o = order_plans.with_partner(t.read("order_facts"), t.read("partners"))
    return o.select("order_id", F.col("restaurant.id").alias("partner_id"),
                    rules.darkstore_flag("is_darkstore").alias("isDmart"))


def order_related_flag(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Sessions labelled by whether they name an order."""
    s = session_plans.customer_sessions(Tables(spark, base_dir).read("help_sessions"), window)
    return s.select("session_id", rules.order_related_flag("order_id").alias("order_related"))


def live_contact_flag(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Customer contacts labelled by whether their first reason level is the live-order one."""
    c = customer_contacts(Tables(spark, base_dir).read("contacts"), window)
    return c.select("contact_id", F.col("contact_reason_l1").alias("CCR1"),
                    rules.live_contact_flag("contact_reason_l1").alias("live_contact"))
