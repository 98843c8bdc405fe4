"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 1000


def join_counted(rows: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with the one row that ``lookup`` has for their key; rows without one go.

    ``copies`` in ``lookup`` counts the key's rows and isn't returned.  Fewer than
    ``HOT_KEYS`` keys can hold more than one row in ``HOT_KEYS``.  Those are
    broadcast, so their rows stay where they are; only the others are shuffled by key.
    Both tables are read more than once and should be stored ones.  Null keys match nothing.
    """
    hot = F.col("copies") > F.lit(rows.count() / HOT_KEYS)
    frequent = F.broadcast(lookup.where(hot).drop("copies"))
    others = rows.join(F.broadcast(lookup.where(hot).select(*keys)), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(others.join(lookup.where(~hot).drop("copies"), keys))
