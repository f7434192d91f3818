"""Reference DuckDB SQL for the queries whose results can be fully expressed in SQL."""

from importlib.resources import files


def get_reference_sql(name: str) -> str:
    """Return the SQL statement that defines the expected result of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
