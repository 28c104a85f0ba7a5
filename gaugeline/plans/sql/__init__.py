"""Reference DuckDB SQL queries for each job, over views named after the tables.

The queries favour clarity over scalability and define the expected results in tests.
A ``$name`` placeholder expands to the fragment in ``common/name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def statement(job: str) -> str:
    return expand_includes((_SQL_DIR / f"{job}.sql").read_text(encoding="utf-8"))


def list_sql_jobs() -> list[str]:
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def expand_includes(sql: str) -> str:
    return re.sub(
        r"\$([a-z_]+)", lambda match: statement(f"common/{match[1]}"), sql
    ).strip()
