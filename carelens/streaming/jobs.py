"""The streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.keys import parse_order_id
from carelens.functions.text import country_from_entity
from carelens.functions.time import local_date, utc_hour
from carelens.sources import BatchedState, ReportStore, Tables
from carelens.streaming.runner import StreamHome, batch_tag, once_per_batch, run_until_drained


def _publish_snapshot(store: ReportStore, table: str, partition_col: str | None = None):
    """Sink for complete-mode aggregates: every batch carries the whole result."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        store.publish(table, batch, partition_col=partition_col, tag=batch_tag(batch_id))
    return once_per_batch(store, table, apply)


def _complete_aggregate(home: StreamHome, table: str, aggregated: DataFrame, partition_col: str | None = None):
    writer = (aggregated.writeStream.outputMode("complete")
              .option("checkpointLocation", home.checkpoint)
              .foreachBatch(_publish_snapshot(home.store, table, partition_col)))
    run_until_drained(writer)


# ---------------------------------------------------------------- survey counts
def csat_stream_daily(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid and positive customer responses per day and survey type, as responses arrive.

    Redelivered responses (same response id) are dropped by the stream's
    de-duplication state, so each response counts once.  The aggregate state
    holds one row per day and survey type.
    """
    home = StreamHome.for_job(spark, base_dir, "csat_stream_daily")
    r = (Tables(spark, base_dir).stream("csat_responses", max_files_per_trigger)
         .where(F.col("stakeholder") == F.lit(rules.CUSTOMER))
         .dropDuplicates(["response_id"]))
    valid, positive = rules.csat_valid(), rules.csat_positive()
    agg = r.groupBy("created_date", "survey_type").agg(
        F.count(F.when(valid, 1)).alias("valid"),
        F.count(F.when(positive, 1)).alias("positive"),
        F.count(F.when(valid & positive, 1)).alias("positive_valid"))
    _complete_aggregate(home, "csat_stream_daily", agg)
    return home.store.read("csat_stream_daily").select("created_date", "survey_type", "valid", "positive",
                                                       "positive_valid")


# ---------------------------------------------------------------- session monitor
def session_stream_hourly(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Customer sessions per UTC hour and country; late sessions still count."""
    home = StreamHome.for_job(spark, base_dir, "session_stream_hourly")
    s = (Tables(spark, base_dir).stream("help_sessions", max_files_per_trigger)
         .where(F.col("stakeholder") == F.lit(rules.CUSTOMER))
         .dropDuplicates(["session_id"]))
    agg = s.groupBy(utc_hour("created_at").alias("hour"),
                    country_from_entity("global_entity_id").alias("country_name")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("order_id").isNotNull(), 1)).alias("with_order"))
    _complete_aggregate(home, "session_stream_hourly", agg)
    return home.store.read("session_stream_hourly").select("hour", "country_name", "sessions", "with_order")


# ---------------------------------------------------------------- failure counters
def failure_stream_counts(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rejected-order counters per order day and country, as failure rows arrive.

    Each failure row joins the (static) order facts on its parsed id; the
    counters count joined rows of rejected orders, so a late failure row still
    counts for its order's day.  Rejected orders that no failure row names count
    once in ``fail_order``.  They are known only when all rows have arrived, so
    they are added to the stream's result, not to its state.
    """
    home = StreamHome.for_job(spark, base_dir, "failure_stream_counts")
    t = Tables(spark, base_dir)
    f = (t.stream("order_failures", max_files_per_trigger)
         .withColumn("order_id_num", parse_order_id("order_id"))
         .where(F.col("order_id_num").isNotNull())
         .drop("order_id", "registered_date"))
    orders = t.read("order_facts").select(
        "order_id", "order_status", local_date("registered_at").alias("order_date"),
        F.col("country.country_code").alias("country_name"))
    joined = f.join(orders, F.col("order_id_num") == F.col("order_id"), "inner")
    agg = joined.groupBy("order_date", "country_name").agg(
        *[F.count(F.when(cond, F.col("order_id"))).alias(name)
          for name, cond in rules.failure_cause_conditions().items()])
    _complete_aggregate(home, "failure_stream_counts", agg)
    counted = home.store.read("failure_stream_counts")
    named = t.read("order_failures").select(parse_order_id("order_id").alias("order_id")).distinct()
    unnamed = (orders.where(rules.failure_cause_conditions()["fail_order"]).join(named, "order_id", "left_anti")
               .groupBy(F.col("order_date").alias("day"), F.col("country_name").alias("country"))
               .agg(F.count("order_id").alias("unnamed")))
    same = counted["order_date"].eqNullSafe(unnamed["day"]) & counted["country_name"].eqNullSafe(unnamed["country"])
    return (counted.join(unnamed, same, "left")
            .withColumn("fail_order", F.col("fail_order") + F.coalesce("unnamed", F.lit(0)))
            .select("order_date", "country_name", *rules.FAILURE_COUNTER_NAMES))


# ---------------------------------------------------------------- latest notification per order
def _latest_notification(rows: DataFrame) -> DataFrame:
    """Per order, the latest notification and the number of all."""
    return rows.groupBy("order_id_num").agg(
        F.max(F.struct("last_timestamp", "customer_issue")).alias("last"),
        F.sum("notifications").alias("notifications")).select(
        "order_id_num", "last.last_timestamp", "last.customer_issue", "notifications")


def notification_stream_latest(spark: SparkSession, base_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per order, the latest customer notification and the number of distinct commands.

    Each micro-batch is added to the stored per-order state under its batch id, so
    a batch that is replayed after a failure counts once.  The stream's own state
    only remembers command ids already seen.
    """
    home = StreamHome.for_job(spark, base_dir, "notification_stream_latest")
    state = BatchedState(home.store, "notification_stream_latest", _latest_notification)
    n = (Tables(spark, base_dir).stream("delivery_notifications", max_files_per_trigger)
         .select("command_id", parse_order_id("content.order_id").alias("order_id_num"),
                 F.col("timestamp").alias("last_timestamp"),
                 F.col("content.customer_notification_type").alias("customer_issue"),
                 F.lit(1).cast("long").alias("notifications"))
         .where(F.col("order_id_num").isNotNull())
         .dropDuplicates(["command_id"]))
    writer = (n.writeStream.outputMode("append").option("checkpointLocation", home.checkpoint)
              .foreachBatch(state.add))
    run_until_drained(writer)
    return state.read()
