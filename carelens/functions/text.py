"""Text helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def country_from_entity(entity_id: Column | str) -> Column:
    """Country code as the last two characters of a platform entity id.

    Case and blanks are kept as stored; NULL stays NULL.
    """
    return F.right(_c(entity_id), F.lit(2))


def split_attributes(text: Column | str) -> Column:
    """Split at every comma: pieces are not trimmed and empty pieces are kept."""
    return F.split(_c(text), ",", -1)
