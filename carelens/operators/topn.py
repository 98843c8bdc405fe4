"""Top-1 per key and top-k per group.

``latest_per_key`` keeps one row per key as an aggregation, not a window: the
row is the maximum of a struct whose leading fields are the ordering columns
and whose remaining fields are the carried columns.  Spark combines it on the
map side, so each task ships at most one row per key to the shuffle and a key
that holds a third of all rows costs no more than any other.  Struct ordering
puts NULL fields lowest, which is exactly "latest first, NULLs last"; ties on
the ordering columns are broken by the carried columns in the order given, so
the choice is deterministic.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  carry: Sequence[str] | None, pick) -> DataFrame:
    keys, order_by = list(keys), list(order_by)
    if carry is None:
        carry = [c for c in df.columns if c not in keys and c not in order_by]
    carry = [c for c in carry if c not in keys and c not in order_by]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)] + \
             [F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)]
    picked = df.groupBy(*keys).agg(pick(F.struct(*fields)).alias("_top"))
    out = [F.col(k) for k in keys]
    out += [F.col(f"_top._o{i}").alias(c) for i, c in enumerate(order_by)]
    out += [F.col(f"_top._c{i}").alias(c) for i, c in enumerate(carry)]
    return picked.select(*out)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   carry: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the greatest ``order_by`` values, NULLs ranking lowest.

    ``carry`` lists the other columns to keep (default: all); they also break
    ties, in order.  A NULL key is one group.
    """
    return _pick_per_key(df, keys, order_by, carry, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                     carry: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the smallest ``order_by`` values, NULLs ranking first."""
    return _pick_per_key(df, keys, order_by, carry, F.min)


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order_by`` (a strict total order).

    Spark plans the ``rank <= k`` filter as a group limit on both sides of the
    shuffle, so each task sends at most k rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("long"))
            .where(F.col(rank_col) <= k))
