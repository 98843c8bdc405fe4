"""Why customers write and why the fail rate moves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.keys import parse_order_id
from carelens.functions.time import iso_week_start, local_date, wallclock_micros
from carelens.sources import Tables
from carelens.window import REPORT_WINDOW, DateWindow

MICROS_PER_MINUTE = 60_000_000
# At equal times the later one in this list is the trigger.
EVENTS = ("placed", "notification", "rejection")
PLACED, NOTIFICATION, REJECTION = range(3)
# Contacts without an order have no key in common; they are spread over this many groups.
SPREAD = 1024


def build_contact_triggers(contacts: DataFrame, orders: DataFrame, notifications: DataFrame, failures: DataFrame,
                           window: DateWindow) -> DataFrame:
    """One row per customer contact with the last event of its order before it.

    All tables are stacked and shuffled once by order id.  A running maximum over
    each order's rows finds the event of every contact, so many contacts and many
    events of one order never multiply each other.
    """
    columns = {"order_id": "long", "contact_id": "string", "event": "int", "detail": "string", "at": "long", "ahead": "long"}

    def rows(df: DataFrame, **values: Column) -> DataFrame:
        return df.select(*(values.get(c, F.lit(None)).cast(t).alias(c) for c, t in columns.items()))

    customers = contacts.where((F.col("stakeholder") == F.lit(rules.CUSTOMER)) & window.contains("created_date"))
    placed_at = F.unix_micros("registered_at_utc")
    events = reduce(DataFrame.unionByName, [
        rows(orders, order_id=F.col("order_id"), event=F.lit(PLACED), at=placed_at,
             ahead=placed_at - wallclock_micros("registered_at")),
        rows(notifications, order_id=parse_order_id("content.order_id"), event=F.lit(NOTIFICATION),
             detail=F.col("content.customer_notification_type"), at=F.unix_micros("timestamp")),
        rows(failures, order_id=parse_order_id("order_id"), event=F.lit(REJECTION), detail=F.col("reject_reason"),
             at=wallclock_micros("rejected_at"))]).where(F.col("order_id").isNotNull())
    asked = rows(customers, order_id=parse_order_id("order_id"), contact_id=F.col("contact_id"),
                 at=F.unix_micros("creation_timestamp"))
    spread = F.when(F.col("order_id").isNull(), F.pmod(F.xxhash64("contact_id"), F.lit(SPREAD)))
    order = Window.partitionBy("order_id", "spread")
    # Rejections have a local time; their order knows how far that is from UTC.
    timed = (asked.unionByName(events).withColumn("spread", spread)
             .withColumn("ahead", F.max("ahead").over(order))
             .withColumn("is_known", F.bool_or(F.col("event") == PLACED).over(order))
             .withColumn("at", F.when(F.col("event") == REJECTION, F.col("at") + F.col("ahead")).otherwise(F.col("at"))))
    event = F.when(F.col("event").isNotNull() & F.col("at").isNotNull() & F.col("is_known"), F.struct("at", "event", "detail"))
    last = F.max(event).over(order.orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (timed.withColumn("last", last).where(F.col("event").isNull())
            .select("contact_id", F.get(F.array(*map(F.lit, EVENTS)), F.col("last.event")).alias("trigger"),
                    F.col("last.detail").alias("detail"),
                    ((F.col("at") - F.col("last.at")) / MICROS_PER_MINUTE).alias("minutes_since")))


def contact_triggers(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """What last happened to the order before its customer contacted support."""
    t = Tables(spark, base_dir)
    return build_contact_triggers(t.read("contacts"), t.read("order_facts"), t.read("delivery_notifications"),
                                  t.read("order_failures"), window)


DIMENSIONS = ("country_name", "vertical", "delivery_type", "online_payment", "partner")


def beside_week_before(counts: DataFrame, keys: list[str]) -> DataFrame:
    """``orders`` and ``rejected`` per week and key, beside those of the week before; 0 where there are none."""
    now = counts.select("week", *keys, "orders", "rejected", F.lit(0).alias("orders_before"), F.lit(0).alias("rejected_before"))
    before = counts.select(F.date_add("week", 7).alias("week"), *keys, F.lit(0).alias("orders"), F.lit(0).alias("rejected"),
                           F.col("orders").alias("orders_before"), F.col("rejected").alias("rejected_before"))
    measures = ("orders", "rejected", "orders_before", "rejected_before")
    return now.unionByName(before).groupBy("week", *keys).agg(*(F.sum(m).alias(m) for m in measures))


def build_change_drivers(orders: DataFrame, window: DateWindow) -> DataFrame:
    """Split each weekly change of the fail rate into what every value of five dimensions added to it.

    ``rate_effect`` is the change of the value's own fail rate, ``mix_effect`` that of
    its share of all orders.  Within a week and dimension all effects add up to the
    change.  Orders are counted by all dimensions together before they are listed
    under each of them.
    """
    placed = (orders.where(window.wallclock_in("registered_at"))
              .select("order_id", iso_week_start(local_date("registered_at")).alias("week"),
                      (F.col("order_status") == F.lit(rules.REJECTED)).alias("is_rejected"),
                      F.col("country.country_code").alias("country_name"),
                      F.col("business_type.business_type_name").alias("vertical"), "delivery_type",
                      F.col("is_online_payment").cast("string").alias("online_payment"),
                      F.col("restaurant.id").cast("string").alias("partner"))
              .dropDuplicates(["order_id"]))
    together = placed.groupBy("week", *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("is_rejected").alias("rejected"))
    each = (together.unpivot(["week", "orders", "rejected"], list(DIMENSIONS), "dimension", "value")
            .groupBy("week", "dimension", "value").agg(F.sum("orders").alias("orders"), F.sum("rejected").alias("rejected")))
    weeks = beside_week_before(together.groupBy("week").agg(F.sum("orders").alias("orders"), F.sum("rejected").alias("rejected")), [])
    # One row per week of the window.
    weeks = F.broadcast(weeks.where((F.col("orders") > 0) & (F.col("orders_before") > 0)).select(
        "week", F.col("orders").alias("all_orders"), F.col("orders_before").alias("all_before"),
        (F.col("rejected_before") / F.col("orders_before")).alias("total_before")))
    share, share_before = F.col("orders") / F.col("all_orders"), F.col("orders_before") / F.col("all_before")
    rate = F.try_divide("rejected", "orders")
    rate_before = F.coalesce(F.try_divide("rejected_before", "orders_before"), F.col("total_before"))
    return beside_week_before(each, ["dimension", "value"]).join(weeks, "week").select(
        "week", "dimension", "value", "orders", "rejected", "orders_before", "rejected_before",
        F.coalesce(share * (rate - rate_before), F.lit(0.0)).alias("rate_effect"),
        ((share - share_before) * (rate_before - F.col("total_before"))).alias("mix_effect"))


def fail_rate_change_drivers(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """What each country, vertical, delivery type, payment kind and partner added to the change of the weekly fail rate."""
    return build_change_drivers(Tables(spark, base_dir).read("order_facts"), window)
