"""Equivalent DuckDB SQL for queries, used as documentation and as a reference in tests.

A query's SQL is stored in ``sql/<function name>.sql`` next to its module. It may select from the
input tables and from the parsed record views defined in ``records/sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_RECORD_VIEWS_DIR = Path(__file__).parent / "records" / "sql"


def equivalent_sql(query: Callable) -> str | None:
    """Return self-contained SQL for `query`, or None for approximate or model-based queries."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_record_views(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def with_record_views(statement: str) -> str:
    """Prepend a CTE for each parsed record view that the statement references."""
    ctes = [
        f"{view_path.stem} AS (\n{with_record_views(view_path.read_text(encoding='utf-8'))})"
        for view_path in sorted(_RECORD_VIEWS_DIR.glob("*.sql"))
        if re.search(rf"\b(FROM|JOIN) {view_path.stem}\b", statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )
