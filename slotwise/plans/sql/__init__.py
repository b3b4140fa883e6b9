"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the named query directly from the landed
tables, registered as views under their table names. The test suite runs
them with DuckDB and compares the results with the Spark queries.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
