"""End-to-end jobs: each binds operators to named tables in a data folder.

Jobs take ``(spark, folder)`` plus optional parameters and return a
DataFrame. ``reference_sql(name)`` returns the SQL in ``plans/sql/`` that
states, for DuckDB over the same tables, what a job computes; the tests
compare jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
