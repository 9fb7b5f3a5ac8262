"""Named jobs: each takes ``(spark, folder)`` and returns a DataFrame.

Where a job's result can be stated in SQL, the statement lives beside the
job as ``<job>.sql`` (DuckDB dialect, over the tables registered as views
under their names); the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement of the named job, read from ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
