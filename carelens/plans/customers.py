"""What support costs and loses: order histories and customers who come back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.keys import parse_order_id
from carelens.functions.time import iso_week_start, local_date
from carelens.sources import ReportStore, Tables
from carelens.window import REPORT_WINDOW, DateWindow

MICROS_PER_HOUR = 3_600_000_000
REORDER_HOURS = 28 * 24
CONFIRMED = "CONFIRMED"


def with_next_order(orders: DataFrame) -> DataFrame:
    """Add ``next_at``, the time of the same customer's next strictly later order; times are in ``at``.

    Orders are compared within the customer's day first, and the first orders of
    days with each other.  A customer with very many orders is thus split by day.
    """
    day = F.floor(F.col("at") / (24 * MICROS_PER_HOUR))
    # From the latest order backwards, so that the frame only grows.
    later = Window.partitionBy("customer_id", "day").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    rows = orders.withColumn("day", day).withColumn("same_day", F.min("at").over(later))
    days = rows.groupBy("customer_id", "day").agg(F.min("at").alias("first"))
    following = days.select("customer_id", "day", F.lead("first").over(
        Window.partitionBy("customer_id").orderBy("day")).alias("next_day"))
    return (rows.join(following, ["customer_id", "day"])
            .withColumn("next_at", F.coalesce("same_day", "next_day")).drop("day", "same_day", "next_day"))


def build_reorders(orders: DataFrame, order_context: DataFrame, window: DateWindow) -> DataFrame:
    """Per week, country and status: orders, and how many of their customers ordered again within 28 days.

    Orders whose 28 days aren't over at the latest order of the table are left out.
    """
    at = F.unix_micros("registered_at_utc")
    latest = orders.agg(F.max(at)).first()[0]
    known = order_context.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    placed = (orders.select("order_id", at.alias("at"), "registered_at", "order_status",
                            F.col("country.country_code").alias("country_name"))
              .dropDuplicates(["order_id"]).join(known, "order_id"))
    counted = with_next_order(placed).where(
        window.wallclock_in("registered_at") & F.col("order_status").isin(rules.REJECTED, CONFIRMED)
        & (F.col("at") <= F.lit(latest) - REORDER_HOURS * MICROS_PER_HOUR))
    wait = F.col("next_at") - F.col("at")
    back = wait <= REORDER_HOURS * MICROS_PER_HOUR
    return (counted.groupBy(iso_week_start(local_date("registered_at")).alias("week"), "country_name", "order_status")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_if(back).alias("reordered"),
                 F.avg(F.when(back, wait)).alias("wait"))
            .select("week", "country_name", "order_status", "orders", "reordered",
                    (F.col("reordered") / F.col("orders")).alias("reorder_share"),
                    (F.col("wait") / MICROS_PER_HOUR).alias("hours_to_next")))


def reorder_after_rejection(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    t = Tables(spark, base_dir)
    return build_reorders(t.read("order_facts"), t.read("order_context"), window)


HISTORY_COLUMNS = ["order_id", "order_date", "country_name", "order_status", "failures", "notifications", "sessions",
                   "contacts", "handling_secs", "valid", "positive", "first_help_at"]


def care_per_order(order_failures: DataFrame, notifications: DataFrame, sessions: DataFrame, contacts: DataFrame,
                   responses: DataFrame) -> DataFrame:
    """What happened around each order id, over all five tables, in one row.

    The tables are stacked, so matches in one never multiply those in another and
    all of them take one shuffle.  Repeated rows of an id count once, except
    failures, which have no id.
    """
    def events(rows: DataFrame, kind: str, order_id: str, own_id: str | None = None, **measures: Column) -> DataFrame:
        missing = {"secs": "long", "score": "long", "at": "timestamp"}
        return rows.select(parse_order_id(order_id).alias("order_id"), F.lit(kind).alias("kind"),
                           (F.col(own_id) if own_id else F.lit(None).cast("string")).alias("own_id"),
                           *(measures.get(c, F.lit(None)).cast(t).alias(c) for c, t in missing.items()))

    def customers(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("stakeholder") == F.lit(rules.CUSTOMER))

    stacked = reduce(DataFrame.unionByName, [
        events(order_failures, "failure", "order_id"),
        events(notifications, "notification", "content.order_id", "command_id"),
        events(customers(sessions), "session", "order_id", "session_id", at=F.col("created_at")),
        events(customers(contacts), "contact", "order_id", "contact_id",
               secs=F.col("handling_time_secs"), at=F.col("creation_timestamp")),
        events(customers(responses), "response", "order_id", "response_id", score=F.col("csat"))])
    each = stacked.where(F.col("order_id").isNotNull()).groupBy("order_id", "kind", "own_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("secs").alias("secs"), F.min("at").alias("at"),
        F.bool_or(rules.csat_valid("score")).alias("valid"), F.bool_or(rules.csat_positive("score")).alias("positive"))
    kind = F.col("kind")
    return each.groupBy("order_id").agg(
        F.sum(F.when(kind == "failure", F.col("rows"))).alias("failures"),
        F.count_if(kind == "notification").alias("notifications"), F.count_if(kind == "session").alias("sessions"),
        F.count_if(kind == "contact").alias("contacts"), F.sum("secs").alias("handling_secs"),
        F.count_if("valid").alias("valid"), F.count_if("positive").alias("positive"), F.min("at").alias("first_help_at"))


def build_order_history(orders: DataFrame, care: DataFrame, window: DateWindow) -> DataFrame:
    """One row per order placed in the window, with what its care took."""
    placed = (orders.where(window.wallclock_in("registered_at"))
              .select("order_id", local_date("registered_at").alias("order_date"),
                      F.col("country.country_code").alias("country_name"), "order_status").dropDuplicates(["order_id"]))
    counts = ["failures", "notifications", "sessions", "contacts", "valid", "positive"]
    return placed.join(care, "order_id", "left").fillna(0, counts).select(*HISTORY_COLUMNS)


def order_care_history(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW,
                       store: ReportStore | None = None) -> DataFrame:
    """Rebuild the table of orders with their care, partitioned by order date, and return its content."""
    store = store or ReportStore.for_inputs(spark, base_dir)
    t = Tables(spark, base_dir)
    care = care_per_order(*(t.read(name) for name in (
        "order_failures", "delivery_notifications", "help_sessions", "contacts", "csat_responses")))
    commit = store.publish("order_care_history", build_order_history(t.read("order_facts"), care, window),
                           partition_col="order_date")
    return store.read_run(commit).select(*HISTORY_COLUMNS)
