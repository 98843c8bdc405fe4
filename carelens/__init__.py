"""carelens: support and fulfilment reporting for a delivery marketplace, on Spark.

The package rebuilds a support team's reporting tables (help-center sessions,
agent contacts, satisfaction surveys, order failure rates and a combined daily
overview) as declarative Spark jobs.  Every job is a composition of DataFrame
operators, so Catalyst prunes columns, pushes filters into the Parquet scans
and picks join strategies, and adaptive execution re-plans shuffles at run time.

Layout:

* ``sources``   - declared input schemas, table readers and the report store.
* ``functions`` - column-level helpers: time, order keys and business rules.
* ``operators`` - reusable DataFrame operators (top-1 per key, lookups,
  conditional distinct counts, period totals, padded unions).
* ``plans``     - the report jobs and analytical queries.
* ``streaming`` - Structured Streaming versions of the incremental counters.
"""

from carelens.window import DateWindow

__all__ = ["DateWindow"]
__version__ = "0.1.0"
