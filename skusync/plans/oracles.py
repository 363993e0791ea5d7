"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each ``<query>.sql`` file beside this module computes what the job of the
same name returns, over the tables registered as views under their names.
The tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """{query name: SQL text} for every .sql file beside this module."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
