"""Stretches of time: contacts open at once, and partners that reject order after order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.text import country_from_entity
from carelens.functions.time import utc_date
from carelens.operators import in_portions
from carelens.sources import Tables
from carelens.window import REPORT_WINDOW, DateWindow

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
LEAST_REJECTED = 3


def build_open_peaks(contacts: DataFrame, window: DateWindow) -> DataFrame:
    """Per UTC day and country: the most customer contacts open at one moment, when that was, and all open hours.

    Each contact is cut at midnight.  Openings and closings are added up by moment,
    then by hour, so that a busy day is worked on hour by hour, and only its 24
    sums meet in one place.
    """
    opened, closed = F.unix_micros("creation_timestamp"), F.unix_micros("resolution_timestamp")
    first = F.greatest(utc_date("creation_timestamp"), F.lit(window.start))
    last = F.least(utc_date(F.timestamp_micros(closed - 1)), F.lit(window.end))
    days = (contacts.where((F.col("stakeholder") == F.lit(rules.CUSTOMER)) & (closed > opened) & (first <= last))
            .select(opened.alias("opened"), closed.alias("closed"), country_from_entity("global_entity_id").alias("country_name"),
                    F.explode(F.sequence(first, last)).alias("day")))
    midnight = F.unix_date("day").cast("long") * MICROS_PER_DAY
    parts = days.select("day", "country_name", F.greatest("opened", midnight).alias("start"),
                        F.least("closed", midnight + MICROS_PER_DAY).alias("end"))
    moves = parts.select("day", "country_name", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("open")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("open")))).alias("move"))
    # What closes at midnight belongs to the day's last hour.
    hour = F.least(F.floor((F.col("move.at") - midnight) / MICROS_PER_HOUR), F.lit(23))
    moments = moves.groupBy("day", "country_name", hour.alias("hour"), F.col("move.at").alias("at")).agg(
        F.sum("move.change").alias("change"), F.sum("move.open").alias("open"))
    within = Window.partitionBy("day", "country_name", "hour").orderBy("at")
    hours = (moments.withColumn("height", F.sum("change").over(within))
             .groupBy("day", "country_name", "hour").agg(
                 F.sum("change").alias("change"), F.sum("open").alias("open"),
                 F.max(F.struct("height", (-F.col("at")).alias("before"))).alias("top")))
    earlier = Window.partitionBy("day", "country_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    base = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    top = F.struct((base + F.col("top.height")).alias("height"), F.col("top.before").alias("before"))
    return (hours.withColumn("top", top).groupBy("day", "country_name").agg(F.max("top").alias("top"), F.sum("open").alias("open"))
            .select("day", "country_name", F.col("top.height").alias("peak"),
                    F.timestamp_micros(-F.col("top.before")).alias("peak_at"),
                    (F.col("open") / MICROS_PER_HOUR).alias("open_hours")))


def open_contacts_peak(spark: SparkSession, base_dir: str, window: DateWindow = REPORT_WINDOW) -> DataFrame:
    """The most customer contacts open at the same moment, per day and country."""
    return build_open_peaks(Tables(spark, base_dir).read("contacts"), window)


def build_partner_outages(orders: DataFrame, partners: DataFrame, least: int = LEAST_REJECTED) -> DataFrame:
    """Runs of at least ``least`` orders of a partner that were rejected one after the other.

    Orders are cut into stretches that start at each order which was not rejected.
    This is done per partner and day, so a partner with very many orders is split.
    Only the first and the last stretch of a day can go on in another day; only
    these are then put together over all days of the partner.
    """
    day = F.floor(F.unix_micros("registered_at_utc") / MICROS_PER_DAY)
    # Copies of an order share its partner and day, so they can be dropped after the shuffle that the windows need.
    placed = (orders.select(F.col("restaurant.id").alias("partner_id"), day.alias("day"), F.col("registered_at_utc").alias("at"),
                            "order_id", F.coalesce(F.col("order_status") == F.lit(rules.REJECTED), F.lit(False)).alias("is_rejected"))
              .where(F.col("partner_id").isNotNull()))
    rows = orders.count()
    placed = in_portions(placed, "partner_id", "day", rows=rows).dropDuplicates(["partner_id", "day", "order_id"])
    in_day = Window.partitionBy("partner_id", "day")
    rejected = F.col("is_rejected")
    stretches = (placed.withColumn("stretch", F.count_if(~rejected).over(in_day.orderBy("at", "order_id")))
                 .groupBy("partner_id", "day", "stretch").agg(
                     F.min(F.when(rejected, F.struct("at", "order_id"))).alias("first"),
                     F.max(F.when(rejected, F.col("at"))).alias("last_at"), F.count_if(rejected).alias("rejected"),
                     F.min(F.when(~rejected, F.col("at"))).alias("head_at"))
                 .withColumn("back_at", F.lead("head_at").over(in_day.orderBy("stretch")))
                 .withColumn("is_edge", (F.col("stretch") == F.min("stretch").over(in_day))
                             | (F.col("stretch") == F.max("stretch").over(in_day))))
    over_days = Window.partitionBy("partner_id").orderBy("day", "stretch")
    edges = (in_portions(stretches.where("is_edge"), "partner_id", rows=rows)
             .withColumn("back_at", F.coalesce("back_at", F.lead("head_at").over(over_days)))
             .withColumn("run", F.count("head_at").over(over_days))
             .groupBy("partner_id", "run").agg(
                 F.min("first").alias("first"), F.max("last_at").alias("last_at"), F.sum("rejected").alias("rejected"),
                 F.max("back_at").alias("back_at")).drop("run"))
    runs = edges.unionByName(stretches.where(~F.col("is_edge")).select(*edges.columns)).where(F.col("rejected") >= least)
    names = partners.groupBy("partner_id").agg(F.max("partner_name").alias("partner_name"))
    return runs.join(names, "partner_id", "left").select(
        F.col("first.order_id").alias("first_order_id"), "partner_id", "partner_name", F.col("first.at").alias("started_at"),
        F.col("last_at").alias("last_rejected_at"), "rejected", "back_at")


def partner_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches in which a partner's orders were all rejected: partners that are closed or offline but still get orders."""
    t = Tables(spark, base_dir)
    return build_partner_outages(t.read("order_facts"), t.read("partners"))
