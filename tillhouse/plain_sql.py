"""Reference SQL that defines each query's expected result, written for DuckDB over the input tables.

Each statement is stored next to the query's module as ``<query>.sql``. The library never runs it; tests compare
against it. A ``${name}`` placeholder refers to the shared statement ``<name>.sql`` in the ``plans`` package.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans"


def get_plain_sql(query: Callable[..., object]) -> str | None:
    """Return the reference SQL for a query function, or ``None`` if it has none (e.g. estimates and models)."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return expand_shared_sql(path.read_text()) if path.exists() else None


def expand_shared_sql(sql: str) -> str:
    """Recursively replace the ``${name}`` placeholders in ``sql`` with their shared statements."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: expand_shared_sql(
            (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text()
        ),
        sql,
    )
