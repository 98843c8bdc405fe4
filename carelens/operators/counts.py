"""Conditional distinct counts.

``COUNT(DISTINCT CASE WHEN cond THEN id END)`` for several conditions makes
Spark expand every row once per distinct expression.  ``distinct_flag_counts``
computes the same numbers in two ordinary aggregations instead: first one row
per (group, id) holding, for each condition, whether any row of that id met
it; then a sum of those flags per group.  Both steps combine on the map side,
so a hot group never lands in one task as raw rows.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_flag_counts(df: DataFrame, group_cols: Sequence[str], id_col: str,
                         conditions: Mapping[str, Column],
                         row_sums: Mapping[str, Column] | None = None,
                         distinct_name: str | None = None) -> DataFrame:
    """Per group: distinct ``id_col`` values meeting each condition.

    ``distinct_name`` adds the plain distinct count of ``id_col``.  ``row_sums``
    adds sums over all rows (not distinct), NULL when every value is NULL.
    NULL ids count nowhere, but their groups still appear with zero counts.
    """
    row_sums = dict(row_sums or {})
    has_id = F.col(id_col).isNotNull()
    first = []
    if distinct_name:
        first.append(F.max(F.when(has_id, 1).otherwise(0)).alias(distinct_name))
    for name, cond in conditions.items():
        first.append(F.max(F.when(has_id & cond, 1).otherwise(0)).alias(name))
    for name, expr in row_sums.items():
        first.append(F.sum(expr).alias(name))
    per_id = df.groupBy(*group_cols, id_col).agg(*first)
    second = []
    if distinct_name:
        second.append(F.sum(distinct_name).cast("long").alias(distinct_name))
    second += [F.sum(name).cast("long").alias(name) for name in conditions]
    second += [F.sum(name).cast("long").alias(name) for name in row_sums]
    return per_id.groupBy(*group_cols).agg(*second)
