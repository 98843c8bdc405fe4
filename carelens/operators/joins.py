"""Lookup joins against dimension tables.

A dimension is broadcast only after its size has been checked, in rows and in
bytes.  The check looks at ``max_rows + 1`` rows at most, so it stops early on a
large table, and its result is remembered for a few minutes per session and plan,
so a job that looks the same dimension up several times measures it once.  Beyond
the bounds the join is salted or stays shuffled; adaptive execution may still turn
it into a broadcast when the runtime size allows it.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 256 << 20
SIZE_CHECK_TTL_SECONDS = 600.0
_size_checks: dict[tuple, tuple[float, bool]] = {}
_size_lock = threading.Lock()


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and, written as JSON, ``max_bytes`` bytes.

    The answer is remembered per session and plan for a few minutes.
    """
    key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), max_rows, max_bytes)
    now = time.monotonic()
    with _size_lock:
        hit = _size_checks.get(key)
    if hit is not None and now - hit[0] < SIZE_CHECK_TTL_SECONDS:
        return hit[1]
    size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()
    fits = size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes
    with _size_lock:
        _size_checks[key] = (now, fits)
    return fits


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it is small enough for one."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def salt_copies(spark: SparkSession) -> int:
    """Over how many tasks a hot key is spread: a tenth of the shuffle partitions, from 8 to 64."""
    return max(8, min(64, int(spark.conf.get("spark.sql.shuffle.partitions")) // 10))


def lookup_join(left: DataFrame, dim: DataFrame, on: Column | list | str, how: str = "left",
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, salt_by: str | None = None,
                left_key: str | Column | None = None, dim_key: str | None = None,
                replicas: int | None = None) -> DataFrame:
    """Join ``left`` to a dimension, broadcasting the dimension if it is small.

    Beyond the broadcast bound, and when ``salt_by``, ``left_key`` and
    ``dim_key`` are given, the join is salted so that a hot key (one partner
    holding a tenth of all orders) is spread over ``replicas`` tasks
    (default: :func:`salt_copies`): each
    dimension row is copied once per salt value, and each left row, salted by
    a hash of ``salt_by``, meets exactly one copy.  Results equal the plain join.
    """
    if fits_broadcast(dim, max_broadcast_rows):
        return left.join(F.broadcast(dim), on, how)
    if salt_by is None or left_key is None or dim_key is None:
        return left.join(dim, on, how)
    replicas = replicas or salt_copies(left.sparkSession)
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    salted_left = left.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_by)), F.lit(replicas)).cast("int"))
    salted_dim = dim.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))))
    cond = (lk == salted_dim[dim_key]) & (salted_left["_salt"] == salted_dim["_salt"])
    return salted_left.join(salted_dim, cond, how).drop(salted_left["_salt"]).drop(salted_dim["_salt"])


ROWS_PER_TASK = 250_000


def in_portions(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` shuffled by ``keys`` so that each task gets about :data:`ROWS_PER_TASK` rows, however many there are.

    Adaptive execution joins shuffle partitions by their compressed size, so tasks
    that sort and group wide rows would need more memory the more rows there are.
    A given number of partitions stays as it is, and a join on ``keys`` takes it
    over.  ``rows`` is the number of rows, if known.
    """
    rows = df.count() if rows is None else rows
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    # With fewer partitions than the session's number, a join would shuffle again.
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, -(-rows // ROWS_PER_TASK)), *keys)


DEFAULT_NULL_BUCKETS = 1024


def with_spread_key(df: DataFrame, key: str, spread_by: str, name: str,
                    buckets: int = DEFAULT_NULL_BUCKETS) -> DataFrame:
    """Add ``name``, a join key equal to ``key`` that spreads NULL keys over the cluster.

    A NULL key never matches, but hash partitioning sends every NULL-key row
    to one partition: with optional ids (a third of contacts and sessions have
    no order) that one task would receive a third of the rows.  The key is the
    pair (key is NULL, key or filler), where the filler is a hash bucket of
    ``spread_by``: NULL-key rows land in ``buckets`` partitions and still match
    nothing, because their first field differs from every right row's
    (:func:`with_match_key`).  Non-NULL keys compare exactly as before.
    Computing the key once lets several joins on it share one shuffle.
    """
    key_type = df.schema[key].dataType
    filler = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets)).cast(key_type)
    return df.withColumn(name, F.struct(F.col(key).isNull().alias("missing"),
                                        F.coalesce(F.col(key), filler).alias("key")))


def with_match_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """The right-hand counterpart of :func:`with_spread_key`; NULL keys, which match nothing, are dropped."""
    return df.where(F.col(key).isNotNull()).withColumn(
        name, F.struct(F.lit(False).alias("missing"), F.col(key).alias("key")))


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                              spread_by: str, buckets: int = DEFAULT_NULL_BUCKETS) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` with NULL left keys spread (see :func:`with_spread_key`)."""
    lhs = with_spread_key(left, left_key, spread_by, "_join_key", buckets)
    rhs = with_match_key(right, right_key, "_join_key_r")
    return lhs.join(rhs, F.col("_join_key") == F.col("_join_key_r"), "left").drop("_join_key", "_join_key_r")
