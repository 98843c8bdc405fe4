"""The combined daily overview: orders, sessions, survey and contacts branches.

Each branch aggregates to the same ten dimensions with its own measures, and
the overview stacks the four without merging rows.  The sessions and contacts
branches read the published session-level and contact-performance tables, so
those are built first and read back from the store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.functions import rules
from carelens.functions.text import country_from_entity
from carelens.functions.time import utc_date
from carelens.operators import distinct_flag_counts, left_join_spreading_nulls, union_padded
from carelens.plans import contacts as contact_plans
from carelens.plans import sessions as session_plans
from carelens.plans.csat import customer_responses
from carelens.plans.orders import with_partner
from carelens.sources import ReportStore, Tables
from carelens.window import REPORT_WINDOW, DateWindow

DIMENSIONS = ["created_date", "country_name", "vertical", "delivery_type", "isDmart",
              "order_related", "live_contact", "CCR1", "CCR2", "CCR3"]
CSAT_MEASURES = ["csat_positive_response_all", "csat_response_all", "csat_response_ac",
                 "csat_response_ssf", "csat_positive_response_ac", "csat_positive_response_ssf"]
OVERALL_COLUMNS: list[tuple[str, T.DataType]] = (
    [("created_date", T.DateType())] + [(d, T.StringType()) for d in DIMENSIONS[1:]]
    + [(m, T.LongType()) for m in ["orders", "sessions", "contacts", *CSAT_MEASURES,
                                   "csat_triggered_ssf", "Fcr_contacts", "Fcr", "Recontact"]])


def _utc_orders(orders: DataFrame, window: DateWindow) -> DataFrame:
    """Orders stored in the padded window whose UTC day lies in the window."""
    return orders.where(window.padded().contains("registered_date") & window.instant_in("registered_at_utc"))


def build_overall_orders(orders: DataFrame, partners: DataFrame, window: DateWindow) -> DataFrame:
    """Order rows (repeats included) per UTC day, country, vertical, delivery type and dark-store flag."""
    o = with_partner(_utc_orders(orders, window), partners)
    return (o.groupBy(utc_date("registered_at_utc").alias("created_date"),
                      F.col("country.country_code").alias("country_name"),
                      F.col("business_type.business_type_name").alias("vertical"),
                      "delivery_type", rules.darkstore_flag("is_darkstore").alias("isDmart"))
            .agg(F.count("order_id").alias("orders"))
            .select("created_date", "country_name", "vertical", "delivery_type", "isDmart",
                    F.lit("Order related").alias("order_related"),
                    *[F.lit(rules.NULL_LABEL).alias(c) for c in ("live_contact", "CCR1", "CCR2", "CCR3")],
                    "orders"))


def build_overall_sessions(session_level: DataFrame, window: DateWindow) -> DataFrame:
    """Distinct sessions and summed survey triggers (fan-out repeats included)."""
    s = session_level.where(window.contains("created_date")).select(
        "created_date", "country_name", "vertical", "delivery_type", "isDmart",
        rules.order_related_flag("order_id").alias("order_related"),
        rules.live_contact_flag("CCR1").alias("live_contact"), "CCR1", "CCR2", "CCR3",
        "session_id", "csat_trigger")
    counted = distinct_flag_counts(s, DIMENSIONS, "session_id", {},
                                   row_sums={"csat_triggered_ssf": F.col("csat_trigger")},
                                   distinct_name="sessions")
    return counted.select(*DIMENSIONS, "sessions", "csat_triggered_ssf")


def build_overall_csat(responses: DataFrame, contact_reasons: DataFrame, session_level: DataFrame,
                       orders: DataFrame, partners: DataFrame, window: DateWindow) -> DataFrame:
    """Six distinct-response counts with session and order context.

    Vertical, delivery type and order relation come from the response's
    session row; the dark-store flag comes from the response's own order.
    """
    r = session_plans.with_reasons(customer_responses(responses, window), contact_reasons, "global_ccr_code")
    ss = session_level.where(window.padded().contains("created_date")).select(
        F.col("session_id").alias("ss_session_id"), "vertical", "delivery_type",
        F.col("order_id").alias("ss_order_id"))
    r = left_join_spreading_nulls(r, ss, "session_id", "ss_session_id", "response_id")
    o = with_partner(_utc_orders(orders, window), partners).select(
        F.col("order_id").cast("string").alias("o_text"), rules.darkstore_flag("is_darkstore").alias("isDmart"))
    r = left_join_spreading_nulls(r, o, "order_id", "o_text", "response_id")
    df = r.select(
        "created_date", country_from_entity("global_entity_id").alias("country_name"), "vertical",
        "delivery_type", "isDmart", rules.order_related_flag("ss_order_id").alias("order_related"),
        rules.live_contact_flag("contact_reason_l1").alias("live_contact"),
        rules.reason_fill_null("contact_reason_l1").alias("CCR1"),
        rules.reason_fill_null("contact_reason_l2").alias("CCR2"),
        rules.reason_fill_null("contact_reason_l3").alias("CCR3"),
        "response_id", "csat", "survey_type")
    counted = distinct_flag_counts(df, DIMENSIONS, "response_id", rules.csat_conditions())
    return counted.select(*DIMENSIONS, *CSAT_MEASURES)


def build_overall_contacts(contact_performance: DataFrame, window: DateWindow) -> DataFrame:
    """Distinct contacts and sums of the FCR flags over all rows."""
    c = contact_performance.where(window.contains("created_date")).select(
        "created_date", "country_name", "vertical", "delivery_type", "isDmart",
        rules.order_related_flag("order_id").alias("order_related"),
        rules.live_contact_flag("CCR1").alias("live_contact"), "CCR1", "CCR2", "CCR3",
        "contact_id", "frc_base", "is_fcr", "recontact")
    counted = distinct_flag_counts(
        c, DIMENSIONS, "contact_id", {},
        row_sums={"Fcr_contacts": F.col("frc_base"), "Fcr": F.col("is_fcr"), "Recontact": F.col("recontact")},
        distinct_name="contacts")
    return counted.select(*DIMENSIONS, "contacts", "Fcr_contacts", "Fcr", "Recontact")


def build_overall_performance(branches: list[DataFrame]) -> DataFrame:
    return union_padded(branches, OVERALL_COLUMNS)


# ---------------------------------------------------------------- runners
def overall_orders(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    t = Tables(spark, base_dir)
    return build_overall_orders(t.read("order_facts"), t.read("partners"), window)


def overall_sessions(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    return build_overall_sessions(session_plans.session_level_frame(spark, base_dir, window), window)


def overall_csat(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    t = Tables(spark, base_dir)
    return build_overall_csat(t.read("csat_responses"), t.read("contact_reasons"),
                              session_plans.session_level_frame(spark, base_dir, window),
                              t.read("order_facts"), t.read("partners"), window)


def overall_contacts(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    return build_overall_contacts(contact_plans.contact_performance_frame(spark, base_dir, window), window)


def overall_performance_frame(spark: SparkSession, base_dir: str, window: DateWindow,
                              store: ReportStore, session_level: DataFrame | None = None,
                              contact_performance: DataFrame | None = None) -> DataFrame:
    """The overview over the stored session-level and contact-performance tables."""
    t = Tables(spark, base_dir)
    sessions = session_level if session_level is not None else store.read("session_level")
    contacts = contact_performance if contact_performance is not None else store.read("contact_performance")
    return build_overall_performance([
        build_overall_sessions(sessions, window),
        build_overall_orders(t.read("order_facts"), t.read("partners"), window),
        build_overall_csat(t.read("csat_responses"), t.read("contact_reasons"), sessions,
                           t.read("order_facts"), t.read("partners"), window),
        build_overall_contacts(contacts, window),
    ])


OVERALL_LAYOUT = {"partition_col": "created_date", "sort_cols": ["country_name", "CCR1", "CCR2"]}


def overall_performance(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW,
                        store: ReportStore | None = None) -> DataFrame:
    """Build session-level and contact-performance, then the overview; return the overview.

    The overview reads the two tables as published, not the plans that built
    them, so the stored tables are the single source of its rows.
    """
    store = store or ReportStore.for_inputs(spark, base_dir)
    sessions = session_plans.session_level(spark, base_dir, window, store)
    contacts = contact_plans.contact_performance(spark, base_dir, window, store)
    frame = overall_performance_frame(spark, base_dir, window, store, sessions, contacts)
    commit = store.publish("overall_performance", frame, **OVERALL_LAYOUT)
    return store.read_run(commit).select(*[name for name, _ in OVERALL_COLUMNS])
