"""Reference DuckDB SQL that defines the expected output of a report, dry run or replay.

The SQL shares no code with the Spark jobs, so each validates the other. A query's SQL file is named after the query
and lives in the `sql` directory next to its module. Shared CTEs live in `fleet/sql`; a file declares the ones it
depends on with a `-- uses: a, b` line.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "fleet" / "sql"


def build_crosscheck_sql(query: Callable[..., object]) -> str | None:
    """Return a self-contained statement over views named after the tables, or None if the query has no SQL file."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    body = path.read_text(encoding="utf-8")
    ctes = [f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(body).items()]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the CTEs that `sql` transitively depends on, keyed by name, in topological order."""
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            cte_sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            ctes |= {**_resolve_dependencies(cte_sql), name: cte_sql}
    return ctes
