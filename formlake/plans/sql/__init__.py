"""DuckDB SQL equivalents of the relational jobs, written against views named after the tables."""

from importlib import resources


def get_statements() -> dict[str, str]:
    """Return the SQL statements keyed by job name."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
