"""DuckDB reference implementations of the text jobs that can be expressed in SQL."""

from importlib.resources import files


def load_sql_definitions() -> dict[str, str]:
    """Load the statements in the ``sql`` directory, keyed by job name."""
    sql_files = (files(__package__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
