"""Independent DuckDB SQL reference implementations of the queries.

Each query's reference SQL is in its package's ``sql`` directory, in a file named after the query.
It reads a dataset's tables as views and may use the CTEs in ``shared_tables.sql``. The tests
compare each query with its reference SQL; no job depends on it.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_TABLES_PATH = Path(__file__).with_name("shared_tables.sql")


def get_reference_sql(query: Callable) -> str | None:
    """Return a query function's reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    if not path.exists():
        return None
    ctes, query_sql = (
        file.read_text(encoding="utf-8") for file in (_SHARED_TABLES_PATH, path)
    )
    return f"{ctes}SELECT * FROM (\n{query_sql})"
