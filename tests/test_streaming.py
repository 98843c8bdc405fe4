"""Streaming jobs: several micro-batches, redelivered rows and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from carelens import streaming
from carelens.functions.keys import parse_order_id
from carelens.functions.time import local_date, utc_hour
from carelens.functions.text import country_from_entity
from carelens.sources import Tables
from tests.conftest import data_dir


def _write_parts(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files appended one after another."""
    chunks = df.randomSplit([1.0] * parts, seed=11)
    for i, chunk in enumerate(chunks):
        chunk.coalesce(1).write.mode("append").parquet(folder)
    return chunks


def _fresh_store(spark, tables):
    base = tempfile.mkdtemp(prefix="stream-inputs-")
    source = Tables(spark, data_dir("sf0.001"))
    for name in tables:
        source.read(name).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def _as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csat_stream_counts_each_response_once_across_batches_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-inputs-")
    folder = os.path.join(base, "csat_responses.parquet")
    responses = Tables(spark, data_dir("sf0.001")).read("csat_responses")
    first, second = responses.randomSplit([1.0, 1.0], seed=5)
    first.coalesce(1).write.mode("append").parquet(folder)
    first.coalesce(1).write.mode("append").parquet(folder)  # the first half is delivered twice
    streaming.csat_stream_daily(spark, base, max_files_per_trigger=1)
    second.coalesce(1).write.mode("append").parquet(folder)  # arrives after a restart
    got = streaming.csat_stream_daily(spark, base, max_files_per_trigger=1)
    r = responses.where(F.col("stakeholder") == "Customer")
    expected = (r.groupBy("created_date", "survey_type").agg(
        F.count_distinct(F.when(F.col("csat") < 6, F.col("response_id"))).alias("valid"),
        F.count_distinct(F.when(F.col("csat") > 3, F.col("response_id"))).alias("positive"),
        F.count_distinct(F.when((F.col("csat") > 3) & (F.col("csat") < 6), F.col("response_id")))
        .alias("positive_valid")))
    assert _as_set(got) == _as_set(expected)
    # A restart with nothing new changes nothing.
    assert _as_set(streaming.csat_stream_daily(spark, base)) == _as_set(expected)


def test_session_stream_hourly_matches_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-inputs-")
    sessions = Tables(spark, data_dir("sf0.001")).read("help_sessions")
    _write_parts(sessions, os.path.join(base, "help_sessions.parquet"), 3)
    got = streaming.session_stream_hourly(spark, base, max_files_per_trigger=1)
    s = sessions.where(F.col("stakeholder") == "Customer")
    expected = s.groupBy(utc_hour("created_at").alias("hour"),
                         country_from_entity("global_entity_id").alias("country_name")).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("order_id").isNotNull(), F.col("session_id"))).alias("with_order"))
    assert _as_set(got) == _as_set(expected)


def test_failure_stream_counts_match_the_batch_counters(spark):
    base = _fresh_store(spark, ["order_facts"])
    failures = Tables(spark, data_dir("sf0.001")).read("order_failures")
    _write_parts(failures, os.path.join(base, "order_failures.parquet"), 3)
    got = streaming.failure_stream_counts(spark, base, max_files_per_trigger=1)
    orders = Tables(spark, base).read("order_facts")
    joined = orders.join(failures.withColumn("n", parse_order_id("order_id")).drop("order_id", "registered_date"),
                         F.col("n") == F.col("order_id"), "left")
    assert joined.where("n is null and order_status = 'REJECTED'").count() > 0
    rejected = F.col("order_status") == "REJECTED"
    expected = joined.groupBy(local_date("registered_at").alias("order_date"),
                              F.col("country.country_code").alias("country_name")).agg(
        F.count(F.when(rejected, 1)).alias("fail_order"),
        F.count(F.when(rejected & (F.col("accionador_level1") == "USER"), 1)).alias("cus_fail_rate"),
        F.count(F.when(rejected & (F.col("accionador_level2") == "USER SELF MANAGED"), 1)).alias("cus_self_fail_rate"),
        F.count(F.when(rejected & F.col("cancel_tool").isin("HC_DEEPLINK_AUTOCANCELLATION", "HC_AUTOCANCELLATION"),
                       1)).alias("hc_autocancel"),
        F.count(F.when(rejected & (F.col("accionador_level2") == "CUSTOMER SERVICE"), 1)).alias("agent_fail_rate"),
        F.count(F.when(rejected & (F.col("cancel_tool") == "OM_AUTOCANCELLATION"), 1)).alias("otp_fail_rate"),
        F.count("n").alias("named")).where("named > 0").drop("named")
    assert _as_set(got) == _as_set(expected)


def test_notification_state_upserts_late_and_redelivered_commands(spark):
    base = tempfile.mkdtemp(prefix="stream-inputs-")
    folder = os.path.join(base, "delivery_notifications.parquet")
    notes = Tables(spark, data_dir("sf0.001")).read("delivery_notifications")
    newest_first = notes.orderBy(F.col("timestamp").desc())
    late, early = newest_first.randomSplit([1.0, 1.0], seed=2)
    late.coalesce(1).write.mode("append").parquet(folder)
    streaming.notification_stream_latest(spark, base, max_files_per_trigger=1)
    early.coalesce(1).write.mode("append").parquet(folder)
    late.coalesce(1).write.mode("append").parquet(folder)  # redelivered
    got = streaming.notification_stream_latest(spark, base, max_files_per_trigger=1)
    n = notes.select(parse_order_id("content.order_id").alias("order_id_num"), "timestamp", "command_id",
                     F.col("content.customer_notification_type").alias("t")).where("order_id_num is not null")
    expected = n.groupBy("order_id_num").agg(F.max("timestamp").alias("last_timestamp"),
                                             F.count_distinct("command_id").alias("notifications"))
    assert _as_set(got.select("order_id_num", "last_timestamp", "notifications")) == _as_set(expected)
    # The issue type is one of the types at the latest timestamp.
    at_latest = n.join(expected, "order_id_num").where(F.col("timestamp") == F.col("last_timestamp"))
    allowed = {(r.order_id_num, r.t) for r in at_latest.collect()}
    assert all((r.order_id_num, r.customer_issue) in allowed for r in got.collect())
