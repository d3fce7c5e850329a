"""DuckDB SQL that states what a query returns, one ``<query>.sql`` file each.

The files are independent restatements of the queries over the raw tables
(registered as views under their table names); the tests run both engines
and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Map of query name to its SQL text."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
