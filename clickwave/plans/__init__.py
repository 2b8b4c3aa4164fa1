"""Runnable jobs over a folder of tables, one function per product query.

Each job takes ``(spark, tables)``, where ``tables`` is a folder holding one
Parquet file per table, and returns a DataFrame. Next to the jobs, a
``<job>.sql`` file states the same result in plain SQL over the same tables
(as views named after them); the test suite runs it on DuckDB and compares.
``{job}`` in such a file stands for the statement of another job.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """The plain-SQL statement of job ``name``'s result, if there is one."""
    path = _HERE / f"{name}.sql"
    if not path.exists():
        return None
    return re.sub(r"\{([a-z_]+)\}", lambda job: f"({reference_sql(job[1])})", path.read_text(encoding="utf-8"))


def reference_sql_all() -> dict[str, str]:
    return {p.stem: reference_sql(p.stem) for p in sorted(_HERE.glob("*.sql"))}
