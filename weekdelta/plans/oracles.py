"""Reference SQL for DuckDB, one ``<query>.sql`` file beside the job code.

Each file states, over views named after the tables, what the job of the
same name returns for its default parameters; tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
