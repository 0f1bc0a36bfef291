"""Reference implementations of the queries in DuckDB SQL, so that tests can compare two independent results.

A query's SQL is in `sql/<query name>.sql` next to its module and references the input tables by name. It may also
reference the views in `plans/sql`, which are prepended as common table expressions.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_DIR = Path(__file__).parent / "plans" / "sql"


def build_spec_sql(query: Callable) -> str | None:
    """Build the full reference SQL for `query`. Return None for model-based or approximate queries, which have none."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    body = sql_path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{view_sql})"
        for name, view_sql in _resolve_view_dependencies(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_view_dependencies(sql: str) -> dict[str, str]:
    """Return the shared views that `sql` transitively depends on, in dependency order."""
    views: dict[str, str] = {}
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql):
        view_path = _SHARED_VIEWS_DIR / f"{name}.sql"
        if view_path.exists():
            view_sql = view_path.read_text(encoding="utf-8")
            views |= {**_resolve_view_dependencies(view_sql), name: view_sql}
    return views
