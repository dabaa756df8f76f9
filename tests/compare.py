"""Row-set comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ["feed_pages", "feeds", "silver_movies", "silver_series"]


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 9) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def diff(spark_df, con, sql: str, ordered: bool = False, digits: int = 9) -> str | None:
    """None when both sides hold the same rows (as a multiset, or in order), else a summary."""
    names, drows = duck_rows(con, sql)
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs duckdb {names}"
    a = normalise(spark_rows(spark_df), digits)
    b = normalise(drows, digits)
    if ordered:
        if a == b:
            return None
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"row {i} differs: spark {x} vs duckdb {y}"
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return (f"spark {len(a)} rows, duckdb {len(b)} rows; only in spark {only_a}; "
            f"only in duckdb {only_b}")
