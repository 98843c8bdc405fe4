"""Columns and readers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a maximal run of characters other than the six ASCII blanks.
# ``bytes.split()`` without arguments cuts at exactly the same characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """The rows of ``docs`` as one struct ``doc``, next to the given columns.

    Working columns then never clash with the columns a caller brings along,
    whatever their names.
    """
    return docs.select(F.struct("*").alias("doc"),
                       *(c.alias(name) for name, c in columns.items()))


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def settled(column: Column) -> Column:
    """The same value, in a form that the optimizer does not copy into later filters.

    A filter on a column is otherwise moved below the projection that makes it,
    with the column's expression in place of every mention.  For chains of array
    functions that multiplies both the plan and the work.
    """
    return F.when(F.spark_partition_id() >= 0, column)


class Codes(dict):
    """Numbers strings 0, 1, 2, ... as they are first seen, and lists the new ones in ``fresh``."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, item: str) -> int:
        code = self[item] = len(self)
        self.fresh.append(item)
        return code

    def of(self, items: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, items), np.int64, len(items))


def in_portions(texts: list[str], budget: int) -> Iterator[list[str]]:
    """The texts in order, about ``budget`` characters at a time; a longer text comes alone."""
    portion, size = [], 0
    for text in texts:
        if portion and size + len(text) > budget:
            yield portion
            portion, size = [], 0
        portion.append(text)
        size += len(text)
    if portion:
        yield portion
