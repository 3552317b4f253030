"""Reference SQL (DuckDB dialect) stating what the exact jobs return.

Each ``<job>.sql`` file here is one SELECT over the review tables registered
as views under their table names.  The tests run these statements with
DuckDB and compare the result with the Spark job of the same name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL, for every job that has one."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
