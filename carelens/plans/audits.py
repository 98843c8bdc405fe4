"""Data-quality audits over the raw inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions import rules
from carelens.functions.keys import parse_order_id
from carelens.operators import lookup_join, with_match_key, with_spread_key
from carelens.sources import Tables

AUDITED_TABLES = ["order_facts", "order_failures", "delivery_notifications", "help_sessions", "session_details",
                  "csat_responses", "contacts", "agent_metrics", "resolutions", "navigation_steps", "partners",
                  "contact_reasons"]


def table_duplicates(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows, distinct first-column values and repeated first-column values.

    Distinct rows compare every column, NULLs equal and nested values by
    content.  Both counts are two-step aggregations, so a value repeated in a
    third of the rows is pre-counted on the map side.
    """
    key = df.columns[0]
    by_row = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                   F.lit(None).cast("long").alias("key_values"), F.lit(None).cast("long").alias("repeated_keys")))
    by_key = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.lit(None).cast("long").alias("rows"), F.lit(None).cast("long").alias("distinct_rows"),
                   F.count(F.lit(1)).alias("key_values"),
                   F.count(F.when(F.col("n") > 1, 1)).alias("repeated_keys")))
    # Two one-row summaries with complementary columns, folded into one row.
    return by_row.unionByName(by_key).agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.max("rows"), F.lit(0)).cast("long").alias("rows"),
        F.max("distinct_rows").cast("long").alias("distinct_rows"),
        F.max("key_values").cast("long").alias("key_values"),
        F.max("repeated_keys").cast("long").alias("repeated_keys"))


def duplicate_row_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows and repeated keys in each raw input, over the whole tables."""
    t = Tables(spark, base_dir)
    parts = [table_duplicates(t.read(name), name) for name in AUDITED_TABLES]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _order_key_sources() -> list[tuple[str, str, str, list[str]]]:
    """Source name, table, order id column and the columns that tell its rows apart."""
    return [
        ("order_failures.order_id", "order_failures", "order_id", ["registered_date", "rejected_at"]),
        ("delivery_notifications.content.order_id", "delivery_notifications", "content.order_id", ["command_id"]),
        ("help_sessions.order_id", "help_sessions", "order_id", ["session_id"]),
        ("contacts.order_id", "contacts", "order_id", ["contact_id"]),
        ("csat_responses.order_id", "csat_responses", "order_id", ["response_id"]),
    ]


def order_key_match_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """How text order ids match the order facts under exact-text and parsed rules.

    All sources are stacked first, so each matching rule is one join against
    the distinct order ids, whatever the number of sources.  Many rows have no
    order id; their NULL keys are spread by a hash of the row's own columns so
    no join task receives all of them.
    """
    t = Tables(spark, base_dir)
    ids = [t.read(table).select(F.lit(source).alias("source"), F.col(col).alias("raw_id"),
                                F.xxhash64(F.lit(source), *[F.col(c) for c in ref]).alias("row_ref"))
           for source, table, col, ref in _order_key_sources()]
    stacked = reduce(lambda a, b: a.unionByName(b), ids).withColumn("parsed_id", parse_order_id("raw_id"))
    order_ids = t.read("order_facts").select("order_id").distinct()
    by_text = with_match_key(order_ids.select(F.col("order_id").cast("string").alias("text_key"),
                                              F.lit(True).alias("text_hit")), "text_key", "_text_key")
    by_num = with_match_key(order_ids.select(F.col("order_id").alias("num_key"), F.lit(True).alias("num_hit")),
                            "num_key", "_num_key")
    keyed = (with_spread_key(stacked, "raw_id", "row_ref", "_raw_key")
             .transform(lambda df: with_spread_key(df, "parsed_id", "row_ref", "_parsed_key")))
    joined = (keyed.join(by_text, F.col("_raw_key") == F.col("_text_key"), "left")
              .join(by_num, F.col("_parsed_key") == F.col("_num_key"), "left"))
    text_hit = F.coalesce("text_hit", F.lit(False))
    num_hit = F.coalesce("num_hit", F.lit(False))
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("raw_id").isNull(), 1)).alias("null_ids"),
        F.count(F.when(text_hit, 1)).alias("text_matches"),
        F.count(F.when(num_hit, 1)).alias("parsed_matches"),
        F.count(F.when(F.col("raw_id").isNotNull() & ~text_hit & ~num_hit, 1)).alias("unmatched"))


def reason_code_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of sessions and responses whose reason code is missing or unknown."""
    t = Tables(spark, base_dir)
    codes = (t.read("contact_reasons").where(F.col("contact_category") == F.lit(rules.CUSTOMER))
             .select(F.col("global_cr_code").alias("known_code")).distinct())
    stacked = t.read("help_sessions").select(F.lit("help_sessions").alias("source"), "created_date",
                                             F.col("last_leaf_ccr").alias("code")).unionByName(
        t.read("csat_responses").select(F.lit("csat_responses").alias("source"), "created_date",
                                        F.col("global_ccr_code").alias("code")))
    joined = lookup_join(stacked, codes, F.col("code") == F.col("known_code"), "left")
    return joined.groupBy("source", "created_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("code").isNull(), 1)).alias("null_code"),
        F.count(F.when(F.col("code").isNotNull() & F.col("known_code").isNull(), 1)).alias("unknown_code"),
        F.count(F.when(F.col("known_code").isNotNull(), 1)).alias("known"))
