"""The report store replaces tables atomically, or single partitions of them."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carelens.sources import ReportStore


def _rows(spark, days, tag):
    return spark.createDataFrame([(dt.date(2024, 7, d), tag, d) for d in days], "day date, tag string, n long")


def _content(df):
    return sorted((r.day.day, r.tag) for r in df.collect())


def test_replace_drops_dates_outside_the_new_run(spark):
    store = ReportStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish("t", _rows(spark, [1, 2, 3], "old"), partition_col="day")
    version = store.publish("t", _rows(spark, [2, 3], "new"), partition_col="day")
    assert _content(store.read("t")) == [(2, "new"), (3, "new")]
    assert store.read("t").columns == ["day", "tag", "n"]
    assert _content(store.read_run(version)) == [(2, "new"), (3, "new")]


def test_only_the_given_partitions_are_replaced(spark):
    store = ReportStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish("t", _rows(spark, [1, 2, 3], "base"), partition_col="day")
    store.replace_partitions("t", _rows(spark, [4], "daily"), ["2024-07-04", "2024-07-05"])
    assert len(store.versions("t")) == 1  # in place
    store.replace_partitions("t", _rows(spark, [1], "again"), ["2024-07-01", "2024-07-03"])  # the third has no rows left
    assert _content(store.read("t")) == [(1, "again"), (2, "base"), (4, "daily")]
    both = store.read("t").where("n = 2").unionByName(_rows(spark, [2], "more"))
    store.replace_partitions("t", both, ["2024-07-02"])  # made from the rows that it replaces
    assert _content(store.read("t")) == [(1, "again"), (2, "base"), (2, "more"), (4, "daily")]


def test_expiry_deletes_only_replaced_versions_of_this_process(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="store-")
    store = ReportStore(spark, root)
    earlier = store.publish("t", _rows(spark, [1], "earlier"), partition_col="day")
    monkeypatch.setattr("carelens.sources.store._written", set())
    for n in (2, 3, 4):
        store.publish("t", _rows(spark, [n], "own"), partition_col="day")
    store.publish("other", _rows(spark, [1], "other"))
    open(f"{root}/t/notes.txt", "w").close()  # sorts behind all versions, like one that is being written
    assert store.stored_rows("t") == 4
    for _ in range(2):
        assert store.expire("t") == [earlier.path]
        assert _content(store.read("t")) == [(4, "own")] and store.stored_rows("t") == 2
    assert os.path.exists(f"{root}/t/notes.txt") and store.read("other").count() == 1


def test_failed_publish_leaves_previous_table_readable(spark):
    store = ReportStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish("t", _rows(spark, [1, 2], "good"), partition_col="day")
    broken = _rows(spark, [5, 6], "bad").withColumn(
        "n", F.when(F.col("n") == 6, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("n")))
    with pytest.raises(Exception):
        store.publish("t", broken, partition_col="day")
    assert len(store.versions("t")) == 1
    assert _content(store.read("t")) == [(1, "good"), (2, "good")]


def test_empty_result_is_an_empty_table(spark):
    store = ReportStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish("t", _rows(spark, [1], "x").where("false"), partition_col="day")
    assert store.read("t").count() == 0


def test_null_partitions_outlive_a_partition_publish(spark):
    store = ReportStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish("t", spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "n int, part string"), partition_col="part")
    store.replace_partitions("t", spark.createDataFrame([(4, "a")], "n int, part string"), ["a"])
    assert sorted((r.n, r.part) for r in store.read("t").collect()) == [(2, None), (3, "b"), (4, "a")]


def test_publish_computes_rows_once_and_splits_a_large_day(spark):
    store = ReportStore(spark, tempfile.mkdtemp(prefix="store-"))
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.range(200_000).selectExpr("id", "uuid() as noise", "date'2024-07-01' as day")
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        commit = store.publish("t", rows.mapInPandas(count, rows.schema), partition_col="day", sort_cols=["id"])
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size or "64m")
    assert seen.value == 200_000
    files = store.read_run(commit).select("id", F.input_file_name().alias("f")).groupBy("f").count().count()
    assert files > 1
