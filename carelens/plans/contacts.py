"""Agent contacts: the contact performance report and contact-level queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.text import country_from_entity
from carelens.functions.time import instant_epoch_second, iso_week_start, utc_date, utc_hour, wallclock_epoch_second
from carelens.operators import (
    distinct_flag_counts, latest_per_key, left_join_spreading_nulls, lookup_join, top_k_per_group, with_match_key,
    with_spread_key,
)
from carelens.plans.failures import latest_failures_by_registered_date
from carelens.plans.orders import order_dimension
from carelens.sources import ReportStore, Tables
from carelens.window import REPORT_WINDOW, DateWindow

AGENT_MEASURES = ["lob", "payment_method", "queue_time", "avg_r_time", "is_sla30_fa_ind", "is_fcr_ind",
                  "is_transf_chat_ind", "ga_ind", "sat_comment"]


def customer_contacts(contacts: DataFrame, window: DateWindow) -> DataFrame:
    return contacts.where((F.col("stakeholder") == F.lit(rules.CUSTOMER)) & window.contains("created_date"))


# ---------------------------------------------------------------- building blocks
def latest_agent_metrics(agent_metrics: DataFrame, window: DateWindow,
                         measures: list[str] = AGENT_MEASURES) -> DataFrame:
    """Per contact, ``measures`` of its latest customer-service agent row in the padded window."""
    a = agent_metrics.where((F.col("service") == F.lit(rules.CUSTOMER))
                            & window.padded().contains("created_date_Mvd"))
    return latest_per_key(a, ["contact_id"], ["created_at_Mvd"], measures).select(
        "contact_id", "created_at_Mvd", *measures)


def latest_agent_metric_per_contact(spark: SparkSession, base_dir: str,
                                    window: DateWindow = REPORT_WINDOW) -> DataFrame:
    return latest_agent_metrics(Tables(spark, base_dir).read("agent_metrics"), window)


def resolution_flags(resolutions: DataFrame, window: DateWindow) -> DataFrame:
    """Resolution rows of the padded window with the recontact flag (not deduplicated)."""
    return (resolutions.where(window.padded().contains("partition_date"))
            .select("ticket_id", "is_fcr", rules.recontact_flag().alias("recontact")))


def with_fcr_flags(contacts: DataFrame, resolutions: DataFrame, window: DateWindow) -> DataFrame:
    """Left-join resolutions: one output row per matching resolution row."""
    r = resolution_flags(resolutions, window)
    joined = contacts.join(r, F.col("contact_id") == F.col("ticket_id"), "left")
    return joined.withColumn("frc_base", F.col("ticket_id").isNotNull().cast("long")).drop("ticket_id")


def fcr_flags(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Customer contacts with their first-contact-resolution flags."""
    t = Tables(spark, base_dir)
    c = customer_contacts(t.read("contacts"), window).select("contact_id")
    return with_fcr_flags(c, t.read("resolutions"), window).select("contact_id", "frc_base", "is_fcr", "recontact")


def rejected_in_chat(accionador_level2="accionador_level2", rejected_at="rejected_at",
                     created="creation_timestamp", resolved="resolution_timestamp"):
    """Customer service rejected the order while the contact was open.

    Compared in whole seconds on the UTC wall clock, both ends inclusive;
    anything unknown gives false.
    """
    rej = wallclock_epoch_second(rejected_at)
    cond = ((F.col(accionador_level2) == F.lit(rules.CUSTOMER_SERVICE_ACTOR))
            & (rej >= instant_epoch_second(created)) & (rej <= instant_epoch_second(resolved)))
    return F.coalesce(cond, F.lit(False))


def with_latest_failure(contacts: DataFrame, failures: DataFrame, window: DateWindow,
                        order_key: str | None = None) -> DataFrame:
    """Each contact with the failure registered last for its order id text.

    ``order_key`` names a key column made by ``with_spread_key`` on the
    contact's order id; without it the join makes its own.
    """
    f = latest_failures_by_registered_date(failures, window).select(
        F.col("order_id").alias("failure_order_id"), "rejected_at", "accionador_level2")
    if order_key is None:
        return left_join_spreading_nulls(contacts, f, "order_id", "failure_order_id", "contact_id").drop(
            "failure_order_id")
    f = with_match_key(f, "failure_order_id", "_failure_key")
    return (contacts.join(f, F.col(order_key) == F.col("_failure_key"), "left")
            .drop("failure_order_id", "_failure_key"))


def rejected_during_contact(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    t = Tables(spark, base_dir)
    c = customer_contacts(t.read("contacts"), window)
    return with_latest_failure(c, t.read("order_failures"), window).select(
        "contact_id", rejected_in_chat().alias("rejected_in_this_chat"))


# ---------------------------------------------------------------- contact_performance
CONTACT_PERFORMANCE_COLUMNS = [
    "contact_id", "created_date", "country_name", "created_at_utc", "resolution_at_utc", "case_origin",
    "CCR1", "CCR2", "CCR3", "CCR4", "AHT", "FRT", "queue_time", "is_sla30_fa_ind", "avg_r_time",
    "frc_base", "is_fcr", "recontact", "is_transf_chat_ind", "ga_ind", "sat_comment", "lob",
    "delivery_type", "is_preorder", "vertical", "order_id", "stakeholder_entry_point", "isDmart",
    "rejected_in_this_chat",
]


def build_contact_performance(contacts: DataFrame, agent_metrics: DataFrame, failures: DataFrame,
                              orders: DataFrame, partners: DataFrame, resolutions: DataFrame,
                              window: DateWindow) -> DataFrame:
    """Customer contacts with agent timings, order attributes, FCR and in-chat rejection.

    Left joins never drop a contact; a contact with two resolution rows, or
    whose order has a repeated row, appears once per match.  The joins on the
    contact id run first and those on the order id after, so the contacts are
    shuffled once per key.  About a third of contacts have no order; their
    NULL keys are spread over many partitions instead of one.
    """
    c = customer_contacts(contacts, window).where(
        F.col("contact_resolution_skill") != F.lit(rules.COURIER_BUSINESS_SKILL))
    agent = latest_agent_metrics(agent_metrics, window).select(
        F.col("contact_id").alias("agent_contact_id"), "queue_time", "is_sla30_fa_ind", "avg_r_time",
        "is_transf_chat_ind", "ga_ind", "sat_comment", F.col("payment_method").alias("lob"))
    df = c.join(agent, F.col("contact_id") == F.col("agent_contact_id"), "left")
    df = with_fcr_flags(df, resolutions, window)
    # Both order joins use one key column, so the contacts are shuffled by it once.
    df = with_spread_key(df, "order_id", "contact_id", "_order_key")
    df = with_latest_failure(df, failures, window, order_key="_order_key")
    o = order_dimension(orders, partners, window).select(
        "order_text", "vertical", F.col("delivery_type").alias("order_delivery_type"), "isDmart")
    o = with_match_key(o, "order_text", "_dim_key")
    df = df.join(o, F.col("_order_key") == F.col("_dim_key"), "left")
    return df.select(
        "contact_id", "created_date",
        country_from_entity("global_entity_id").alias("country_name"),
        F.col("creation_timestamp").alias("created_at_utc"),
        F.col("resolution_timestamp").alias("resolution_at_utc"),
        "case_origin",
        rules.reason_replace_placeholder("contact_reason_l1").alias("CCR1"),
        rules.reason_replace_placeholder("contact_reason_l2").alias("CCR2"),
        rules.reason_replace_placeholder("contact_reason_l3").alias("CCR3"),
        F.col("local_contact_reason").alias("CCR4"),
        F.col("handling_time_secs").alias("AHT"), F.col("first_reply_time_secs").alias("FRT"),
        "queue_time", "is_sla30_fa_ind", "avg_r_time", "frc_base", "is_fcr", "recontact",
        "is_transf_chat_ind", "ga_ind", "sat_comment", "lob",
        F.col("order_delivery_type").alias("delivery_type"), "is_preorder", "vertical", "order_id",
        "stakeholder_entry_point", "isDmart", rejected_in_chat().alias("rejected_in_this_chat"))


def contact_performance_frame(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    t = Tables(spark, base_dir)
    return build_contact_performance(t.read("contacts"), t.read("agent_metrics"), t.read("order_failures"),
                                     t.read("order_facts"), t.read("partners"), t.read("resolutions"), window)


def contact_performance(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW,
                        store: ReportStore | None = None) -> DataFrame:
    """Rebuild the contact performance table for ``window`` and return its content."""
    store = store or ReportStore.for_inputs(spark, base_dir)
    commit = store.publish("contact_performance", contact_performance_frame(spark, base_dir, window),
                           partition_col="created_date")
    return store.read_run(commit).select(*CONTACT_PERFORMANCE_COLUMNS)


# ---------------------------------------------------------------- contact KPIs
def recontact_rate(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Share of customer contacts with a resolution record that were recontacts."""
    t = Tables(spark, base_dir)
    c = customer_contacts(t.read("contacts"), window)
    per_ticket = (t.read("resolutions").groupBy("ticket_id")
                  .agg(F.max(F.col("ranking_recontact") > 0).alias("is_recontact"),
                       F.max(F.col("is_fcr") == 1).alias("is_resolved")))
    df = c.join(per_ticket, F.col("contact_id") == F.col("ticket_id"), "left").select(
        "created_date", country_from_entity("global_entity_id").alias("country_name"),
        F.col("contact_reason_l1").alias("CCR1"), "contact_id", "ticket_id", "is_recontact", "is_resolved")
    counted = distinct_flag_counts(
        df, ["created_date", "country_name", "CCR1"], "contact_id",
        {"with_resolution": F.col("ticket_id").isNotNull(),
         "recontacts": F.col("is_recontact") == F.lit(True),
         "fcr": F.col("is_resolved") == F.lit(True)},
        distinct_name="contacts")
    return counted.select("created_date", "country_name", "CCR1", "contacts", "with_resolution", "recontacts",
                          "fcr", F.try_divide(F.col("recontacts"), F.col("with_resolution")).alias("recontact_rate"))


def contact_handling_times(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Average handling and first-reply seconds per day, country and channel."""
    c = customer_contacts(Tables(spark, base_dir).read("contacts"), window)
    return (c.groupBy("created_date", country_from_entity("global_entity_id").alias("country_name"), "case_origin")
            .agg(F.count(F.lit(1)).alias("contacts"),
                 F.avg("handling_time_secs").alias("aht_avg"),
                 F.avg("first_reply_time_secs").alias("frt_avg"),
                 F.count(F.when(F.col("resolution_timestamp").isNull(), 1)).alias("open_contacts")))


def agent_kpis_daily(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Daily SLA, transfer and agent-assist indicators from each contact's latest agent row."""
    t = Tables(spark, base_dir)
    c = customer_contacts(t.read("contacts"), window)
    # The comments are long and not needed here, so they are not shuffled.
    a = latest_agent_metrics(t.read("agent_metrics"), window, AGENT_MEASURES[:-1]).withColumnRenamed(
        "contact_id", "agent_contact_id")
    df = c.join(a, F.col("contact_id") == F.col("agent_contact_id"), "left").withColumn(
        "country_name", country_from_entity("global_entity_id"))
    counted = distinct_flag_counts(
        df, ["created_date", "country_name"], "contact_id",
        {"with_agent_row": F.col("agent_contact_id").isNotNull()},
        row_sums={"sla30": F.col("is_sla30_fa_ind"), "transfers": F.col("is_transf_chat_ind"),
                  "ga": F.col("ga_ind"), "queue_sum": F.col("queue_time"),
                  "queue_n": F.when(F.col("queue_time").isNotNull(), 1)},
        distinct_name="contacts")
    return counted.select(
        "created_date", "country_name", "contacts", "with_agent_row",
        F.coalesce("sla30", F.lit(0)).cast("long").alias("sla30"),
        F.coalesce("transfers", F.lit(0)).cast("long").alias("transfers"),
        F.coalesce("ga", F.lit(0)).cast("long").alias("ga"),
        F.try_divide(F.col("queue_sum").cast("double"), F.col("queue_n")).alias("queue_time_avg"))


def contacts_by_hour(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Customer contacts per UTC hour, country and channel."""
    c = customer_contacts(Tables(spark, base_dir).read("contacts"), window)
    return (c.groupBy(utc_hour("creation_timestamp").alias("hour"),
                      country_from_entity("global_entity_id").alias("country_name"), "case_origin")
            .agg(F.count_distinct("contact_id").alias("contacts")))


def orders_with_repeat_contacts(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Orders (by exact id text) that drew two or more customer contacts."""
    c = customer_contacts(Tables(spark, base_dir).read("contacts"), window).where(F.col("order_id").isNotNull())
    return (c.groupBy("order_id")
            .agg(F.count_distinct("contact_id").alias("contacts"),
                 F.min("creation_timestamp").alias("first_contact_at"),
                 F.max("creation_timestamp").alias("last_contact_at"))
            .where(F.col("contacts") >= 2))


def contact_time_percentiles(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of handling and first-reply seconds.

    ``percentile_approx`` keeps a mergeable sketch per group, so it combines on
    the map side; ``accuracy`` bounds the rank error at 1/accuracy of the group.
    """
    c = customer_contacts(Tables(spark, base_dir).read("contacts"), window)
    q = F.array(F.lit(0.5), F.lit(0.9))
    df = (c.groupBy(iso_week_start("created_date").alias("week"),
                    country_from_entity("global_entity_id").alias("country_name"))
          .agg(F.count("handling_time_secs").alias("n"),
               F.percentile_approx("handling_time_secs", q, accuracy).alias("aht"),
               F.percentile_approx("first_reply_time_secs", q, accuracy).alias("frt")))
    return df.select("week", "country_name", "n",
                     F.col("aht")[0].cast("long").alias("aht_p50"), F.col("aht")[1].cast("long").alias("aht_p90"),
                     F.col("frt")[0].cast("long").alias("frt_p50"), F.col("frt")[1].cast("long").alias("frt_p90"))


def top_contact_reasons(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW,
                        k: int = 5) -> DataFrame:
    """The k most frequent level-3 reasons per country and ISO week."""
    c = customer_contacts(Tables(spark, base_dir).read("contacts"), window).where(
        F.col("contact_reason_l3").isNotNull()
        & (F.col("contact_reason_l3") != F.lit(rules.NO_REASON_PLACEHOLDER)))
    counted = (c.groupBy(iso_week_start("created_date").alias("week"),
                         country_from_entity("global_entity_id").alias("country_name"),
                         F.col("contact_reason_l3").alias("reason"))
               .agg(F.count_distinct("contact_id").alias("contacts")))
    ranked = top_k_per_group(counted, ["week", "country_name"],
                             [F.col("contacts").desc(), F.col("reason").asc()], k)
    return ranked.select("week", "country_name", "rank", "reason", "contacts")


def contacts_per_order(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Customer contacts per hundred orders, per UTC day and country."""
    t = Tables(spark, base_dir)
    orders = (t.read("order_facts").where(window.instant_in("registered_at_utc"))
              .groupBy(utc_date("registered_at_utc").alias("o_date"),
                       F.col("country.country_code").alias("o_country"))
              .agg(F.count_distinct("order_id").alias("orders")))
    contacts = (customer_contacts(t.read("contacts"), window)
                .groupBy(F.col("created_date").alias("c_date"),
                         country_from_entity("global_entity_id").alias("c_country"))
                .agg(F.count_distinct("contact_id").alias("contacts")))
    both = orders.join(contacts, F.col("o_date").eqNullSafe(F.col("c_date"))
                       & F.col("o_country").eqNullSafe(F.col("c_country")), "full_outer")
    n_orders = F.coalesce("orders", F.lit(0)).cast("long")
    n_contacts = F.coalesce("contacts", F.lit(0)).cast("long")
    return both.select(
        F.coalesce("o_date", "c_date").alias("created_date"),
        F.when(F.col("o_date").isNotNull(), F.col("o_country")).otherwise(F.col("c_country")).alias("country_name"),
        n_orders.alias("orders"), n_contacts.alias("contacts"),
        F.try_divide(n_contacts * 100.0, n_orders).alias("cpo"))


# ---------------------------------------------------------------- navigation
def unnest_navigation(steps: DataFrame, window: DateWindow) -> DataFrame:
    """One row per contact a help-center step created; steps without any keep one row."""
    s = steps.where((F.col("stakeholder") == F.lit(rules.CUSTOMER)) & window.padded().contains("created_date"))
    return (s.select("session_id", "page_id", "contact_reason_level_3", "created_date",
                     F.explode_outer("contacts_created").alias("created"))
            .select("session_id", "page_id", "contact_reason_level_3", "created_date",
                    F.col("created.contact_id").alias("contact_id")))


def navigation_contacts_unnest(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    return unnest_navigation(Tables(spark, base_dir).read("navigation_steps"), window)


def reason_retyping(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Flag contacts whose agent-typed level-3 reason differs from the help center's."""
    t = Tables(spark, base_dir)
    c = customer_contacts(t.read("contacts"), window).where(
        F.col("contact_resolution_skill") != F.lit(rules.COURIER_BUSINESS_SKILL))
    reasons = (t.read("contact_reasons").where(F.col("contact_category") == F.lit(rules.CUSTOMER))
               .select("global_cr_code", F.col("contact_reason_l3").alias("hc_ccr3")))
    steps = unnest_navigation(t.read("navigation_steps"), window).where(F.col("contact_id").isNotNull())
    steps = lookup_join(steps, reasons, F.col("contact_reason_level_3") == F.col("global_cr_code"), "left")
    steps = steps.select(F.col("contact_id").alias("step_contact_id"), "session_id", "page_id", "hc_ccr3")
    df = c.join(steps, F.col("contact_id") == F.col("step_contact_id"), "left")
    differs = (F.col("hc_ccr3").isNotNull() & F.col("contact_reason_l3").isNotNull()
               & (F.col("hc_ccr3") != F.col("contact_reason_l3")))
    return df.select("contact_id", "session_id", "page_id", "hc_ccr3",
                     F.col("contact_reason_l3").alias("contact_ccr3"),
                     F.when(differs, 1).otherwise(0).cast("long").alias("retyped"))


def reason_pair_weekly(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Per ISO week and country, contacts by (help-center level-3 reason, agent-typed level-3 reason).

    Built on :func:`reason_retyping`: a contact without a matching help-center
    step has no help-center reason and forms the NULL pair member.  ``retyped``
    counts the contacts of the pair whose two reasons differ.
    """
    t = Tables(spark, base_dir)
    contacts_df = t.read("contacts").select("contact_id", "created_date", "global_entity_id")
    pairs = reason_retyping(spark, base_dir, window).join(contacts_df, "contact_id")
    df = pairs.select(iso_week_start("created_date").alias("week"),
                      country_from_entity("global_entity_id").alias("country_name"),
                      "hc_ccr3", "contact_ccr3", "contact_id", "retyped")
    counted = distinct_flag_counts(df, ["week", "country_name", "hc_ccr3", "contact_ccr3"], "contact_id",
                                   {"retyped": F.col("retyped") == 1}, distinct_name="contacts")
    return counted.select("week", "country_name", "hc_ccr3", "contact_ccr3", "contacts", "retyped")
