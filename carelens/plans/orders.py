"""Order-level queries: the shared order dimension and order status reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.keys import order_text
from carelens.functions.time import iso_week_start, local_date, month_start, utc_date
from carelens.operators import distinct_flag_counts, lookup_join, top_k_per_group
from carelens.sources import Tables
from carelens.window import REPORT_WINDOW, DateWindow


def partner_flags(partners: DataFrame) -> DataFrame:
    return partners.select("partner_id", "is_darkstore")


def with_partner(orders: DataFrame, partners: DataFrame, cols=("partner_id", "is_darkstore")) -> DataFrame:
    """Left-join orders to their partner on ``restaurant.id``.

    Partners grow with the business, so the dimension is broadcast only after
    a size check; beyond the bound the join is salted by order id, so the hot
    dark-store partner is spread over several tasks.
    """
    dim = partners.select(*cols)
    return lookup_join(orders, dim, F.col("restaurant.id") == dim["partner_id"], "left",
                       salt_by="order_id", left_key=F.col("restaurant.id"), dim_key="partner_id")


def order_dimension(orders: DataFrame, partners: DataFrame, window: DateWindow) -> DataFrame:
    """Orders registered in the padded window, enriched with partner attributes.

    One row per order row (exact copies stay repeated).  ``order_text`` is the
    decimal text other tables are compared with; ``isDmart`` is 'Yes' only for
    a known dark store.
    """
    padded = window.padded()
    o = orders.where(padded.contains("registered_date"))
    return (with_partner(o, partners)
            .select(
                F.col("order_id"),
                order_text("order_id").alias("order_text"),
                F.col("business_type.business_type_name").alias("vertical"),
                F.col("delivery_type"),
                F.col("order_status"),
                rules.darkstore_flag("is_darkstore").alias("isDmart"),
                utc_date("registered_at_utc").alias("utc_date"),
                local_date("registered_at").alias("local_date"),
            ))


def orders_with_partner(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    t = Tables(spark, base_dir)
    return order_dimension(t.read("order_facts"), t.read("partners"), window)


def delivery_classes(orders: DataFrame) -> DataFrame:
    """One row per distinct order id with its delivery mode.

    Repeated order rows are exact copies, so any copy gives the same class.
    """
    return (orders.select("order_id", rules.delivery_class().alias("delivery_class"))
            .dropDuplicates(["order_id"]))


def order_delivery_class(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery_classes(Tables(spark, base_dir).read("order_facts"))


def local_orders(orders: DataFrame, window: DateWindow) -> DataFrame:
    """Orders whose stored date and local order date both lie in the window."""
    return orders.where(window.contains("registered_date") & window.wallclock_in("registered_at"))


def order_status_daily(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Distinct orders and all rows per local day, country, vertical and status."""
    o = Tables(spark, base_dir).read("order_facts").where(window.contains("registered_date"))
    return (o.select(local_date("registered_at").alias("order_date"),
                     F.col("country.country_code").alias("country_name"),
                     F.col("business_type.business_type_name").alias("vertical"),
                     "order_status", "order_id")
            .groupBy("order_date", "country_name", "vertical", "order_status")
            .agg(F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("rows")))


def _fail_rate(df: DataFrame, group_cols) -> DataFrame:
    counted = distinct_flag_counts(
        df, group_cols, "order_id", {"rejected": F.col("order_status") == F.lit(rules.REJECTED)},
        distinct_name="orders")
    return counted.withColumn("fail_rate", F.try_divide(F.col("rejected"), F.col("orders")))


def daily_fail_rate_by_country(spark: SparkSession, base_dir: str,
                               window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Share of distinct orders rejected per local day and country."""
    o = local_orders(Tables(spark, base_dir).read("order_facts"), window)
    df = o.select(local_date("registered_at").alias("order_date"),
                  F.col("country.country_code").alias("country_name"), "order_id", "order_status")
    return _fail_rate(df, ["order_date", "country_name"]).select(
        "order_date", "country_name", "orders", "rejected", "fail_rate")


def fail_rate_by_period(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Fail rate per country by ISO week and by calendar month.

    An order lives on one day, so its periods' counts are sums of daily counts, and
    order rows are shuffled once.
    """
    daily = daily_fail_rate_by_country(spark, base_dir, window)
    periods = F.array(
        F.struct(F.lit("week").alias("period_type"), iso_week_start(F.col("order_date")).alias("period_start")),
        F.struct(F.lit("month").alias("period_type"), month_start(F.col("order_date")).alias("period_start")))
    return (daily.select(F.inline(periods), "country_name", "orders", "rejected")
            .groupBy("period_type", "period_start", "country_name")
            .agg(F.sum("orders").alias("orders"), F.sum("rejected").alias("rejected"))
            .withColumn("fail_rate", F.try_divide("rejected", "orders")))


def darkstore_order_share(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Orders and dark-store orders per UTC day and country; every row counts."""
    t = Tables(spark, base_dir)
    o = (t.read("order_facts").where(window.instant_in("registered_at_utc"))
         .withColumn("created_date", utc_date("registered_at_utc")))
    df = with_partner(o, t.read("partners"))
    return (df.groupBy("created_date", F.col("country.country_code").alias("country_name"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(F.col("is_darkstore") == F.lit(True), 1)).alias("darkstore_orders"))
            .withColumn("share", F.try_divide(F.col("darkstore_orders"), F.col("orders"))))


def top_failing_partners(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW,
                         k: int = 10) -> DataFrame:
    """The k partners with the most rejected orders per country and ISO week."""
    t = Tables(spark, base_dir)
    o = t.read("order_facts").where(window.contains("registered_date"))
    df = o.select(iso_week_start(local_date("registered_at")).alias("week"),
                  F.col("country.country_code").alias("country_name"),
                  F.col("restaurant.id").alias("partner_id"), "order_id", "order_status")
    per_partner = _fail_rate(df.where(F.col("partner_id").isNotNull()),
                             ["week", "country_name", "partner_id"]).where(F.col("rejected") > 0)
    ranked = top_k_per_group(per_partner, ["week", "country_name"],
                             [F.col("rejected").desc(), F.col("partner_id").asc()], k)
    names = t.read("partners").select("partner_id", "partner_name")
    return (lookup_join(ranked, names, "partner_id", "left")
            .select("week", "country_name", "rank", "partner_id", "partner_name",
                    "orders", "rejected", "fail_rate"))


def partner_fail_rate_daily(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """Fail rate per partner and local day, with the partner's dark-store flag.

    Orders are aggregated per (day, country, partner) first; the partner
    attributes are looked up on that much smaller result.
    """
    t = Tables(spark, base_dir)
    o = local_orders(t.read("order_facts"), window).where(F.col("restaurant.id").isNotNull())
    df = o.select(local_date("registered_at").alias("order_date"),
                  F.col("country.country_code").alias("country_name"),
                  F.col("restaurant.id").alias("partner_id"), "order_id", "order_status")
    per_partner = _fail_rate(df, ["order_date", "country_name", "partner_id"])
    flags = t.read("partners").select("partner_id", "is_darkstore")
    return (lookup_join(per_partner, flags, "partner_id", "left")
            .select("order_date", "country_name", "partner_id", rules.darkstore_flag("is_darkstore").alias("isDmart"),
                    "orders", "rejected", "fail_rate"))
