"""Reference SQL that states what a query returns, for checking the Spark jobs.

Each ``<query>.sql`` file here is plain SQL over the stored tables, registered as
views under their own names (``trade_records``, ``trade_lines`` ...).  It is
written for DuckDB, which the tests run side by side with Spark.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
