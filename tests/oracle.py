"""Compare a Spark result with a DuckDB statement over the same Parquet
tables, as multisets of rows (order-insensitive) with a float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("games", "game_updates", "fetch_runs", "review_pages", "reviews", "lexicon")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    # Floats are rounded for ordering only, so that values equal up to
    # summation-order noise sort to the same place; they are compared with
    # a tolerance afterwards.
    return tuple((x is None, repr(float(f"{x:.6g}")) if isinstance(x, float) else repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9):
    a = normalise(spark_rows)
    b = normalise(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool) and not isinstance(y, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (ra, rb)
            else:
                assert x == y, (ra, rb)


def compare(df, sql: str, data_dir: str, rel: float = 1e-9):
    """Assert that ``df`` and ``sql`` give the same rows and column names."""
    con = duck(data_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert df.columns == names, (df.columns, names)
    assert_same_rows([tuple(r) for r in df.collect()], duck_rows, rel)
