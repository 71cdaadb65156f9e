"""Plain DuckDB SQL that states what some corpus queries return. The tests run both and compare."""

from importlib import resources


def get_sql_definition(query: str) -> str:
    """The statement for the function of this name in `queries`, over the tables as views."""
    return (resources.files(__package__) / "sql" / f"{query}.sql").read_text("utf-8")
