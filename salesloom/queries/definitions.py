"""Reference DuckDB SQL for the queries, written independently of the Spark implementations.

Each statement is stored in `sql/` under its query's name and reads the data folder's tables as
views. It may also use the CTEs in `sql/_shared.sql`. Tests compare the DuckDB and Spark results.
"""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_DIR.iterdir())
    return sorted(name for name in names if not name.startswith("_"))


def load_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement for the named query."""
    shared_ctes, body = (
        (_SQL_DIR / f"{stem}.sql").read_text("utf-8") for stem in ("_shared", name)
    )
    return f"{shared_ctes}SELECT * FROM (\n{body})"
