"""Reference SQL (DuckDB dialect) stating what several queries return.

Each `sql/<query>.sql` file is the body of one query over the warehouse
tables registered as views under their own names; `sql/report_rows.sql` holds
the shared CTEs (decoded assessments, scored rows matched to the roster). The
test suite runs these in DuckDB and compares them with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "report_rows"


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one query, shared CTEs included."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"WITH {shared}\n{body}"
