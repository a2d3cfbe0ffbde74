"""Brute-force DuckDB reference implementations of corpus queries, each in a file named after its query."""

from importlib.resources import files


def get_sql_statements() -> dict[str, str]:
    """Return the available SQL statements, keyed by query name."""
    scripts = (
        entry for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }
