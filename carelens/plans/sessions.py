"""Help-center sessions: the session-level report and containment queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.text import country_from_entity
from carelens.functions.time import utc_date
from carelens.operators import distinct_flag_counts, left_join_spreading_nulls, lookup_join
from carelens.plans.orders import order_dimension
from carelens.sources import ReportStore, Tables
from carelens.window import REPORT_WINDOW, DateWindow

SESSION_LEVEL_COLUMNS = [
    "session_id", "created_date", "country_name", "CCR1", "CCR2", "CCR3", "device_type",
    "first_order_status", "last_order_status", "time_between_order_and_session_sec", "session_type",
    "session_segmentation_l1", "session_segmentation_l2", "session_experience_l1", "session_experience_l2",
    "order_id", "first_contact_id", "csat_trigger", "template", "oorder", "vertical", "delivery_type",
    "order_status", "isDmart",
]


def customer_reasons(contact_reasons: DataFrame) -> DataFrame:
    """The customer branch of the reason taxonomy: a small, fixed-size dimension."""
    return contact_reasons.where(F.col("contact_category") == F.lit(rules.CUSTOMER)).select(
        "global_cr_code", "contact_reason_l1", "contact_reason_l2", "contact_reason_l3")


def with_reasons(df: DataFrame, contact_reasons: DataFrame, code_col: str) -> DataFrame:
    """Left lookup of the customer reason levels; unmatched codes keep NULL levels."""
    reasons = customer_reasons(contact_reasons)
    return lookup_join(df, reasons, F.col(code_col) == reasons["global_cr_code"], "left").drop("global_cr_code")


def customer_sessions(sessions: DataFrame, window: DateWindow) -> DataFrame:
    """Customer sessions whose UTC creation day lies in the window.

    The stored local date is filtered on the padded window first, which prunes
    the scan; the UTC day is then the session's date.
    """
    s = sessions.where((F.col("stakeholder") == F.lit(rules.CUSTOMER))
                       & window.padded().contains("created_date"))
    return s.withColumn("created_date", utc_date("created_at")).where(window.contains("created_date"))


def build_session_level(sessions: DataFrame, contact_reasons: DataFrame, details: DataFrame,
                        orders: DataFrame, partners: DataFrame, window: DateWindow) -> DataFrame:
    """Customer sessions with reason, survey trigger and order attributes.

    Sessions with two detail rows or a repeated order row appear once per match.
    Sessions without an order (about a third) have their NULL keys spread over
    the cluster in the order join.
    """
    s = with_reasons(customer_sessions(sessions, window), contact_reasons, "last_leaf_ccr")
    d = details.where(window.contains("created_date")).select(
        F.col("session_id").alias("detail_session_id"), "csat_trigger", "template")
    s = s.join(d, F.col("session_id") == F.col("detail_session_id"), "left")
    o = order_dimension(orders, partners, window).select(
        F.col("order_id").alias("oorder"), "order_text", "vertical",
        F.col("delivery_type").alias("order_delivery_type"),
        F.col("order_status").alias("order_order_status"), "isDmart")
    s = left_join_spreading_nulls(s, o, "order_id", "order_text", "session_id")
    return s.select(
        "session_id", "created_date", country_from_entity("global_entity_id").alias("country_name"),
        rules.reason_fill_null("contact_reason_l1").alias("CCR1"),
        rules.reason_fill_null("contact_reason_l2").alias("CCR2"),
        rules.reason_fill_null("contact_reason_l3").alias("CCR3"),
        "device_type", "first_order_status", "last_order_status", "time_between_order_and_session_sec",
        "session_type", "session_segmentation_l1", "session_segmentation_l2", "session_experience_l1",
        "session_experience_l2", "order_id", "first_contact_id", "csat_trigger", "template", "oorder",
        "vertical", F.col("order_delivery_type").alias("delivery_type"),
        F.col("order_order_status").alias("order_status"), "isDmart")


def session_level_frame(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    t = Tables(spark, base_dir)
    return build_session_level(t.read("help_sessions"), t.read("contact_reasons"), t.read("session_details"),
                               t.read("order_facts"), t.read("partners"), window)


def session_level(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW,
                  store: ReportStore | None = None) -> DataFrame:
    """Rebuild the session-level table for ``window`` and return its content."""
    store = store or ReportStore.for_inputs(spark, base_dir)
    commit = store.publish("session_level", session_level_frame(spark, base_dir, window), partition_col="created_date")
    return store.read_run(commit).select(*SESSION_LEVEL_COLUMNS)


def session_contact_funnel(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Customer sessions, sessions that led to a contact, and the contact rate."""
    t = Tables(spark, base_dir)
    s = t.read("help_sessions").where((F.col("stakeholder") == F.lit(rules.CUSTOMER))
                                      & window.instant_in("created_at"))
    s = with_reasons(s, t.read("contact_reasons"), "last_leaf_ccr").select(
        utc_date("created_at").alias("created_date"),
        country_from_entity("global_entity_id").alias("country_name"),
        rules.reason_fill_null("contact_reason_l1").alias("CCR1"), "session_id", "first_contact_id")
    counted = distinct_flag_counts(s, ["created_date", "country_name", "CCR1"], "session_id",
                                   {"with_contact": F.col("first_contact_id").isNotNull()},
                                   distinct_name="sessions")
    return counted.select("created_date", "country_name", "CCR1", "sessions", "with_contact",
                          F.try_divide(F.col("with_contact"), F.col("sessions")).alias("contact_rate"))


def approx_distinct_sessions(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW,
                             relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct customer sessions and linked orders per UTC day and country.

    HyperLogLog++ sketches merge on the map side and hold a fixed few
    kilobytes per group whatever the data size.
    """
    s = Tables(spark, base_dir).read("help_sessions").where(
        (F.col("stakeholder") == F.lit(rules.CUSTOMER)) & window.instant_in("created_at"))
    return (s.groupBy(utc_date("created_at").alias("created_date"),
                      country_from_entity("global_entity_id").alias("country_name"))
            .agg(F.approx_count_distinct("session_id", relative_sd).alias("sessions"),
                 F.approx_count_distinct("order_id", relative_sd).alias("orders")))
