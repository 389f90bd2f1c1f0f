"""Compare a Spark DataFrame with the result of reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb

LEDGER_TABLES = ("blocks", "txs", "tx_in", "tx_out", "chain_events")


def duck_connection(ledger_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in LEDGER_TABLES:
        path = os.path.join(ledger_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def _close(a, b, rel=1e-9, abs_tol=1e-12) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return _norm(a) == _norm(b)


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(_norm(v))))
                 for v in row)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], columns: list[str]) -> None:
    """Rows must match as multisets, floats to a relative tolerance."""
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    left = sorted(spark_rows, key=_key)
    right = sorted(duck_rows, key=_key)
    for a, b in zip(left, right):
        for col, x, y in zip(columns, a, b):
            assert _close(x, y), f"column {col}: {x!r} != {y!r}\n spark {a}\n duck  {b}"


def compare_with_sql(df, sql: str, ledger_dir: str) -> int:
    """Run ``sql`` over the ledger in DuckDB and compare with ``df``; returns the row count."""
    con = duck_connection(ledger_dir)
    rel = con.sql(sql)
    duck_cols = list(rel.columns)
    assert duck_cols == df.columns, f"columns {df.columns} != {duck_cols}"
    duck_rows = [tuple(r) for r in rel.fetchall()]
    spark_rows = [tuple(r) for r in df.collect()]
    assert_same_rows(spark_rows, duck_rows, duck_cols)
    return len(spark_rows)
