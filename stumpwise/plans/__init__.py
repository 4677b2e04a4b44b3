"""Jobs: each public function takes a session and a tables folder and returns a DataFrame.

Some jobs have a DuckDB statement of the same result beside their code
(``<job>.sql``); the tests run it over the same tables to check the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql_names() -> list[str]:
    """Names of the jobs that carry a SQL statement of their result."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def sql_text(name: str) -> str:
    """The DuckDB statement of a job's result, over views named after the tables."""
    return (_HERE / f"{name}.sql").read_text()
