"""Bag comparison of a Spark result with DuckDB's answer to reference SQL."""

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("trade_records", "trade_lines", "trade_revisions", "commodity_codes", "country_areas", "inbox_lines", "partner_trades")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Values that both engines give alike; NaN stays apart from null."""
    if isinstance(v, Decimal):
        return float(v)
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, float(f"{v:.6g}")))
        elif isinstance(v, bool):
            out.append((1, float(v)))
        elif isinstance(v, int):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel=1e-7):
    if a is None or b is None:
        return a is None and b is None
    if "NaN" in (a, b):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def assert_same_rows(got: list, expected: list, rel: float = 1e-7) -> None:
    got, expected = (sorted((tuple(map(_norm, row)) for row in rows), key=_sort_key) for rows in (got, expected))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert all(_close(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"


def assert_matches_sql(spark_df, sql: str, tables_dir: str, rel: float = 1e-7) -> None:
    answer = duck(tables_dir).execute(sql)
    assert spark_df.columns == [c[0] for c in answer.description]
    assert_same_rows(spark_df.collect(), answer.fetchall(), rel)
