"""Compare query results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

TABLES = ["account_live", "account_versions", "batch_files", "account_changes", "landing_files",
          "column_specs", "table_requests", "account_limits"]


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duck_rows(sql: str, data_dir: str, columns: list[str]):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(norm(r[i]) for i in idx) for r in rel.fetchall()]


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def compare(df, sql: str, data_dir: str) -> tuple[bool, str]:
    cols = df.columns
    a = sorted(spark_rows(df), key=key)
    b = sorted(duck_rows(sql, data_dir, cols), key=key)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a, only_b = list(sa - sb)[:3], list(sb - sa)[:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark {only_a}; only sql {only_b}"
