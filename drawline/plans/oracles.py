"""DuckDB SQL stating what results return, written independently of the Spark code, for tests.

Each ``sql/<name>.sql`` file computes the result of the job of the same name over the lending tables registered as
views under their own names. Reporting dates are written into the SQL as the jobs' defaults.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Definitions that several results share; {name} in a file stands for shared/name.sql.
SHARED: dict[str, str] = {p.stem: p.read_text() for p in (SQL_DIR / "shared").glob("*.sql")}


def _whole(text: str) -> str:
    for name, definition in SHARED.items():
        text = text.replace(f"{{{name}}}", f"\n{definition}")
    return text


ORACLES: dict[str, str] = {p.stem: _whole(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}

# Results whose row order is part of the result.
ORDERED = {"top_loans_by_entries"}
