"""Order keys.

Order ids are 64-bit integers in the order facts but text everywhere else, and
the reports match them three ways:

* exact text: two text columns compared as stored (``'007'`` is not ``'7'``);
* decimal text: the integer id printed in base 10 compared with the text, so
  ``'007'`` matches nothing;
* parsed: the text read as an integer after trimming surrounding blanks, with
  an optional sign and leading zeros, so ``' 007'`` matches order 7 and junk
  such as ``'ORD-7'`` or ``'12.0'`` matches nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_order_id(text: Column | str) -> Column:
    """The order id a text holds, or NULL when it is not a base-10 integer.

    Out-of-range values give NULL as well.
    """
    trimmed = F.trim(_c(text))
    return F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("long"))


def is_integer_text(text: Column | str) -> Column:
    """True when :func:`parse_order_id` yields an id; false for NULL text."""
    return F.coalesce(parse_order_id(text).isNotNull(), F.lit(False))


def order_text(order_id: Column | str) -> Column:
    """Decimal text of an integer order id, as text columns are compared with it."""
    return _c(order_id).cast("string")
