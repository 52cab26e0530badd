"""DuckDB statements that restate what each query returns, used to check the Spark jobs.

Each ``sql/<query>.sql`` file is one self-contained statement over the warehouse tables registered
as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
