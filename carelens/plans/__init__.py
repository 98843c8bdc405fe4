"""Report jobs and analytical queries.

Every query has a pure builder over DataFrames and a runner with the signature
``(spark, base_dir, window=...)`` that reads the inputs under ``base_dir``.
Runners of the report tables publish them to the report store and return the
published content.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what query ``name`` returns for its default window.

    The statements read the raw inputs as views named after the tables.  They
    are written independently of the Spark plans and serve as their check.
    """
    path = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
