"""Reference SQL for DuckDB, one file per query beside the code that computes it.

Each ``<query>.sql`` states in plain SQL what the query of that name returns,
over views named after the tables (``stored_matches``, ``match_pages`` ...).
They serve as independent checks of the Spark jobs; queries whose result
SQL cannot state (least-squares ratings, sketches, streams of free-form
reasons) have none.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(PACKAGE.rglob("*.sql"))}
