"""Compare a Spark job's result with its reference SQL run in DuckDB."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

from stockwise.plans.reference_sql import reference_sql
from stockwise.sources.raw import RAW_TABLES, raw_path


def duck_rows(source_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_path(source_dir, t)}')")
    rel = con.execute(reference_sql(name))
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def compare(spark_df, source_dir: str, name: str, ordered: bool = False) -> list[str]:
    """Differences between the Spark result and the DuckDB reference, as text."""
    cols, expected = duck_rows(source_dir, name)
    got_cols = spark_df.columns
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return [f"columns differ: spark {got_cols} vs sql {cols}"]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        problems.append(f"row count {len(got)} vs {len(exp)}")
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    g, e = (got, exp) if ordered else (sorted(got, key=key), sorted(exp, key=key))
    for a, b in zip(g, e):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs: spark {a} vs sql {b}")
            if len(problems) > 5:
                break
    return problems
