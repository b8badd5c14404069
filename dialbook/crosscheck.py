"""DuckDB reference queries for cross-checking job results on a second engine.

Each query is a ``.sql`` file next to the job's code. A ``${name}`` placeholder expands to the query
in ``name.sql``.
"""

import re
from pathlib import Path


def duckdb_sql(name: str) -> str:
    """Load query ``name`` and expand its placeholders recursively. It expects the source tables as views."""
    (sql_file,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{duckdb_sql(match[1])})",
        sql_file.read_text(encoding="utf-8"),
    )
