"""Reference DuckDB SQL that defines the expected results of the exact queries."""

import re
from importlib.resources import files


def list_sql_queries() -> list[str]:
    """List the queries that have reference SQL, excluding shared fragments prefixed with ``_``."""
    names = (
        entry.name.removesuffix(".sql")
        for entry in (files(__package__) / "sql").iterdir()
    )
    return sorted(name for name in names if not name.startswith("_"))


def render_sql(name: str) -> str:
    """Load the named statement, recursively expanding ``{{other}}`` references into subqueries."""
    template = (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
