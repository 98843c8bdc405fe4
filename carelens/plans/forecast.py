"""Contact volume forecast for staffing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.text import country_from_entity
from carelens.session import checkpoint_dir
from carelens.sources import Tables

HORIZON_DAYS = 28
# A week counts this much less than the week after it (half after eight weeks).
WEEKLY_DECAY = 0.5 ** (1 / 8)
# Days' worth of the common daily curve that are mixed into each country's own.
COMMON_DAYS = 14


def build_contact_forecast(contacts: DataFrame, cut_date: dt.date) -> DataFrame:
    """Expected customer contacts per country and UTC hour of the 28 days after ``cut_date``.

    forecast = the country's mean for that hour of day x the weekday's factor.
    Means weigh recent weeks more.  A country's daily curve leans on the curve of
    all countries together, the less the more contacts it has; the weekday
    factors come from all countries.  Weights change from week to week only, so
    every weekday and hour has the same total weight.  All history is reduced to
    counts per country, week, weekday and hour in one aggregation.
    """
    checkpoint_dir(contacts.sparkSession)
    end = F.lit(f"{cut_date + dt.timedelta(days=1)}T00:00:00Z").cast("timestamp")
    past = contacts.where((F.col("stakeholder") == F.lit(rules.CUSTOMER)) & (F.col("creation_timestamp") < end))
    hours_ago = F.floor((F.unix_micros(end) - 1 - F.unix_micros("creation_timestamp")) / 3_600_000_000)
    slots = (past.select(country_from_entity("global_entity_id").alias("country_name"), hours_ago.alias("ago"))
             .where(F.col("country_name").isNotNull())
             # Hours and days are counted backwards from the cut-off: 0 is the last one.
             .groupBy("country_name", F.floor(F.col("ago") / 168).alias("week"),
                      (F.floor(F.col("ago") / 24) % 7).alias("day"), (F.col("ago") % 24).alias("hour"))
             .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    weighted = F.sum(F.col("n") * F.pow(F.lit(WEEKLY_DECAY), F.col("week")))
    by_hour = slots.groupBy("country_name", "hour").agg(weighted.alias("n"))
    weeks = F.max("week") + 1
    countries = slots.groupBy("country_name").agg(
        weighted.alias("total"), (7 * (1 - F.pow(F.lit(WEEKLY_DECAY), weeks)) / (1 - WEEKLY_DECAY)).alias("days"))
    all_hours = slots.groupBy("hour").agg(weighted.alias("common"))
    all_days = slots.groupBy("day").agg(weighted.alias("on_day"))
    everything = F.lit(slots.agg(weighted).first()[0])

    ahead = F.explode(F.sequence(F.lit(0), F.lit(24 * HORIZON_DAYS - 1))).alias("ahead")
    grid = countries.select("*", ahead)
    grid = grid.withColumn("hour", 23 - F.col("ahead") % 24).withColumn("day", 6 - F.floor(F.col("ahead") / 24) % 7)
    grid = grid.join(by_hour, ["country_name", "hour"], "left").join(all_hours, "hour", "left").join(all_days, "day", "left")
    share = F.coalesce("common", F.lit(0.0)) / everything
    mean = (F.coalesce("n", F.lit(0.0)) + COMMON_DAYS * share * F.col("total") / F.col("days")) / (F.col("days") + COMMON_DAYS)
    factor = 7 * F.coalesce("on_day", F.lit(0.0)) / everything
    return grid.select(F.timestamp_micros(F.unix_micros(end) + F.col("ahead") * 3_600_000_000).alias("hour"),
                       "country_name", (mean * factor).alias("forecast"))


def contact_volume_forecast(spark: SparkSession, base_dir: str, cut_date: dt.date | str = "2025-01-27") -> DataFrame:
    if isinstance(cut_date, str):
        cut_date = dt.date.fromisoformat(cut_date)
    return build_contact_forecast(Tables(spark, base_dir).read("contacts"), cut_date)
