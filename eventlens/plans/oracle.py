"""DuckDB statements of the results, kept beside the queries in ``sql/``.

Each ``sql/<name>.sql`` file states what the query ``<name>`` returns over the
raw log tables, registered as views under their table names.  They are
independent formulations (plain window functions, exploded windows,
recursive CTEs), used to test the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def statement(name: str) -> str:
    """The DuckDB statement for query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
