"""Reference implementations of the queries in plain DuckDB SQL, for verifying results in tests.

`<query>.sql` reads the views `trips`, `trip_lines` and `trip_messages`. A `$name` placeholder
expands to the parenthesized contents of another file in this folder or in `shared`. The statements
use self-joins and unpartitioned windows freely: they favor obvious correctness over scalability.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    names = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in names if name.endswith(".sql"))


def load_sql(name: str) -> str:
    query_path = _SQL_DIR / f"{name}.sql"
    template = (
        query_path if query_path.is_file() else _SQL_DIR / "shared" / f"{name}.sql"
    ).read_text()
    return re.sub(r"\$(\w+)", lambda match: f"(\n{load_sql(match[1])})", template)
