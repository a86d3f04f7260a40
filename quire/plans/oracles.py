"""DuckDB statements of what some jobs return, kept beside the jobs as ``sql/<job>.sql``.

Each statement reads the tables as views under their own names. They state results
independently of the Spark plans and serve as test oracles.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
