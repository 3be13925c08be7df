"""DuckDB SQL that states what a query returns, for checking the Spark plans.

Each query's SQL lives in ``sql/<query>.sql`` and may use the shared stages
of ``sql/order_line_stages.sql`` (parsed fields, clean lines, facts, KPIs,
typed rows, cohorts, the stored forecast) as named subqueries.  Tables are
read as views named after the data folder's tables.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
STAGES_FILE = "order_line_stages.sql"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
        return f.read()


def _stages() -> str:
    text = _read(STAGES_FILE)
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def oracle_query(name: str) -> str:
    """Complete DuckDB SQL for one query, shared stages included."""
    body = _read(f"{name}.sql").strip()
    if re.match(r"(?is)^\s*with\s", body):
        body = re.sub(r"(?is)^\s*with\s", "", body, count=1)
        return f"WITH {_stages()},\n{body}"
    return f"WITH {_stages()}\n{body}"


def oracle_queries() -> dict[str, str]:
    """SQL per query name for every query that has one."""
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f != STAGES_FILE)
    return {n: oracle_query(n) for n in names}
