"""Joins on keys of very different frequency, against Spark's plain join."""

from collections import Counter

from pyspark.sql import functions as F

from carelens.llm.hot_keys import join_counted


def test_rows_of_frequent_and_rare_keys_meet_their_lookup_row_once(spark):
    # A third of the rows share key 0, some keys have up to four rows, and some are null or unknown.
    rows = spark.range(6000).select("id", F.expr(
        "case when id % 3 = 0 then 0 when id % 101 = 0 then null when id % 3 = 1 then id div 9 else id end").alias("key"))
    counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"), F.max("id").alias("last"))
    lookup = counts.where("copies > 1 or key % 2 = 0")
    got = join_counted(rows, lookup, ["key"])
    assert sorted(got.columns) == ["id", "key", "last"]
    wanted = rows.join(lookup, "key").select("id", "key", "last")
    assert Counter(map(tuple, got.select("id", "key", "last").collect())) == Counter(map(tuple, wanted.collect()))


def test_frequent_rows_are_not_gathered_in_one_task(spark):
    rows = spark.range(0, 8000, 1, 8).select("id", F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key"))
    lookup = rows.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    sizes = join_counted(rows, lookup, ["key"]).where("key = -1").groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in sizes) <= 1000 and sum(r["count"] for r in sizes) == 4000


def test_without_rows_nothing_comes_back(spark):
    none = spark.createDataFrame([], "id long, key long")
    lookup = none.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    assert join_counted(none, lookup, ["key"]).count() == 0
