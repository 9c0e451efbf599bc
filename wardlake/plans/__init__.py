"""Runnable jobs: each binds operators to their parameters and reads a table folder.

Every job has the signature ``job(spark, source) -> DataFrame`` where ``source`` is
the folder holding the hospital tables as ``<name>.parquet``.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states what the job ``name`` returns, over views named as the tables."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
