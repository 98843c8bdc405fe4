"""Stacking branches with different measures."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_padded(parts: Sequence[DataFrame], columns: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """Stack ``parts`` by name into ``columns``; a column a part lacks is NULL.

    Rows are never merged, so the row count is the sum of the parts.  A
    union is a narrow operation: it adds no shuffle.
    """
    aligned = []
    for part in parts:
        have = set(part.columns)
        aligned.append(part.select(*[
            (F.col(name) if name in have else F.lit(None)).cast(typ).alias(name)
            for name, typ in columns]))
    return reduce(lambda a, b: a.unionByName(b), aligned)
