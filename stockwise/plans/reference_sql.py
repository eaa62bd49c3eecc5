"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``sql/<query>.sql`` file holds the body of one query; it may use the
common table expressions of ``sql/_clean_tables.sql`` (clean catalogue E,
locations L, demand fact F, snapshot S, dense panel P, baseline forecasts
BF and holdout H), which are prepended when the text is loaded.  The tests
run these statements in DuckDB over the raw tables and compare the results
with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "_clean_tables.sql"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    prelude = (SQL_DIR / PRELUDE).read_text().strip().rstrip(",")
    if body.upper().startswith("WITH "):
        return f"{prelude},\n{body[5:]}"
    return f"{prelude}\n{body}"
