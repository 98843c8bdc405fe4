"""Watching the reports: sudden changes of daily indicators, and totals that don't add up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.text import country_from_entity
from carelens.functions.time import utc_date
from carelens.plans import contacts, csat, orders, overall
from carelens.sources import ReportStore, Tables
from carelens.window import REPORT_WINDOW, DateWindow

USUAL_DAYS = 28
LEAST_DAYS = 14
SPREADS = 3
# Indicators for which a lower value is the worse one; for all others it is a higher value.
LOWER_IS_WORSE = ("csat_share",)


def flag_unusual_days(values: DataFrame, window: DateWindow) -> DataFrame:
    """Compare each ``day, country_name, indicator, value`` with the 28 calendar days before.

    Days without a value are left out of the comparison.  An alert needs at least
    14 days that aren't all equal, and a value worse than usual by more than three
    standard deviations.
    """
    before = (Window.partitionBy("country_name", "indicator").orderBy(F.unix_date("day"))
              .rangeBetween(-USUAL_DAYS, -1))
    known = values.where(F.col("country_name").isNotNull() & F.col("value").isNotNull())
    seen = known.select(
        "day", "country_name", "indicator", "value", F.count("value").over(before).alias("days"),
        F.avg("value").over(before).alias("usual"), F.stddev_samp("value").over(before).alias("spread"),
        (F.min("value").over(before) < F.max("value").over(before)).alias("varies"))
    worse = F.when(F.col("indicator").isin(*LOWER_IS_WORSE), F.col("usual") - F.col("value")).otherwise(
        F.col("value") - F.col("usual"))
    alert = (F.col("days") >= LEAST_DAYS) & F.col("varies") & (worse > SPREADS * F.col("spread"))
    return seen.where(window.contains("day")).select(
        "day", "country_name", "indicator", "value", "days", "usual",
        F.when(F.col("days") > 1, F.col("spread")).alias("spread"), F.coalesce(alert, F.lit(False)).alias("is_alert"))


def care_kpi_alerts(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Days on which a country's fail rate, contact rate or satisfaction was far worse than usual."""
    wide = DateWindow(window.padded(USUAL_DAYS).start, window.end)
    answers = csat.customer_responses(Tables(spark, base_dir).read("csat_responses"), wide).withColumn(
        "country_name", country_from_entity("global_entity_id"))
    share = F.try_divide(F.col("positive_valid"), F.col("valid"))
    daily = [
        ("fail_rate", orders.daily_fail_rate_by_country(spark, base_dir, wide), "order_date", F.col("fail_rate")),
        ("cpo", contacts.contacts_per_order(spark, base_dir, wide), "created_date", F.col("cpo")),
        ("csat_share", csat.daily_counts(answers, ["created_date", "country_name"]), "created_date", share)]
    return flag_unusual_days(reduce(DataFrame.unionByName, [
        rows.select(F.col(day).alias("day"), "country_name", F.lit(name).alias("indicator"), value.alias("value"))
        for name, rows, day, value in daily]), window)


MEASURES = ["orders", "sessions", "csat_response_all", "contacts"]


def daily_ids(orders: DataFrame, sessions: DataFrame, responses: DataFrame, contacts: DataFrame,
              window: DateWindow) -> DataFrame:
    """``created_date, measure, expected``: distinct ids per day, counted in the raw tables."""
    def ids(rows: DataFrame, measure: str, own_id: str, day) -> DataFrame:
        return rows.select(day.alias("created_date"), F.lit(measure).alias("measure"), F.col(own_id).cast("string").alias("id"))

    customer = F.col("stakeholder") == F.lit(rules.CUSTOMER)
    stacked = reduce(DataFrame.unionByName, [
        ids(orders.where(window.instant_in("registered_at_utc")), "orders", "order_id", utc_date("registered_at_utc")),
        ids(sessions.where(customer & window.instant_in("created_at")), "sessions", "session_id", utc_date("created_at")),
        ids(responses.where(customer & rules.csat_valid() & window.contains("created_date")),
            "csat_response_all", "response_id", F.col("created_date")),
        ids(contacts.where(customer & (F.col("contact_resolution_skill") != rules.COURIER_BUSINESS_SKILL)
                           & window.contains("created_date")), "contacts", "contact_id", F.col("created_date"))])
    return stacked.distinct().groupBy("created_date", "measure").agg(F.count("id").alias("expected"))


def reconcile(report: DataFrame, expected: DataFrame) -> DataFrame:
    """Set the overview's daily totals against the counts of the raw tables.

    ``difference`` is above 0 where rows were counted twice and below 0 where some were lost.
    """
    totals = report.groupBy("created_date").agg(*(F.sum(m).alias(m) for m in MEASURES)).unpivot(
        "created_date", MEASURES, "measure", "reported")
    both = totals.join(expected, ["created_date", "measure"], "full_outer").fillna(0, ["reported", "expected"])
    return both.where((F.col("reported") > 0) | (F.col("expected") > 0)).select(
        "created_date", "measure", "reported", "expected", (F.col("reported") - F.col("expected")).alias("difference"))


def report_reconciliation(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW,
                          store: ReportStore | None = None) -> DataFrame:
    """Rebuild the overview and show where its totals differ from the raw tables."""
    t = Tables(spark, base_dir)
    raw = (t.read(name) for name in ("order_facts", "help_sessions", "csat_responses", "contacts"))
    return reconcile(overall.overall_performance(spark, base_dir, window, store), daily_ids(*raw, window))
