"""State that batches add to."""

import pytest
from pyspark.sql import functions as F

from carelens.operators.joins import fits_broadcast
from carelens.sources import BatchedState, ReportStore
from carelens.session import checkpoint_dir


def _sums(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


@pytest.fixture()
def state(spark, tmp_path):
    checkpoint_dir(spark)
    return BatchedState(ReportStore(spark, str(tmp_path)), "sums", _sums, max_parts=2)


def _content(state):
    return {r.key: r.n for r in state.read().collect()}


def test_batches_add_up_and_older_parts_are_combined(spark, state):
    assert not state.exists()
    for number in range(6):
        state.add(spark.createDataFrame([("a", 1), ("a", 1), (f"k{number}", 5)], "key string, n long"), number)
        assert len(state.store.partition_values(state.store.latest("sums"))) <= 3
    assert _content(state) == {"a": 12} | {f"k{i}": 5 for i in range(6)}


def test_a_repeated_batch_counts_once_wherever_the_failure_was(spark, state):
    for number in range(6):
        rows = spark.createDataFrame([("a", 1), (None, 2)], "key string, n long")
        state.add(rows, number)
        state.add(rows, number)
        assert _content(state) == {"a": number + 1, None: 2 * number + 2}


def test_an_empty_batch_changes_nothing(spark, state):
    none = spark.createDataFrame([], "key string, n long")
    state.add(none)
    assert _content(state) == {}
    state.add(spark.createDataFrame([("a", 1)], "key string, n long"))
    state.add(none)
    assert _content(state) == {"a": 1}


def test_wide_rows_count_against_the_broadcast_bound(spark):
    rows = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("name"))
    assert fits_broadcast(rows.select("id"), 100, 10_000)
    assert not fits_broadcast(rows, 100, 10_000)
    assert not fits_broadcast(rows.select("id"), 99, 10_000)
