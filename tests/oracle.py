"""Compare a DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["edit_events", "text_lines", "metric_messages", "product_messages", "user_messages",
          "app_users", "wide_cells", "metric_rules", "sale_messages", "metric_redelivery",
          "documents"]
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=datetime.timezone.utc)
        return ("ts", (v - EPOCH) // datetime.timedelta(microseconds=1))
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


def duck_rows(sql: str, data_dir: str | None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES if data_dir else []:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_matches_sql(df, sql: str, data_dir: str | None):
    """``data_dir`` holds the tables; without it, the statement names its files itself."""
    cols, expected = duck_rows(sql, data_dir)
    assert df.columns == cols
    got = [tuple(_norm(x) for x in r) for r in df.collect()]
    want = [tuple(_norm(x) for x in r) for r in expected]
    assert len(got) == len(want)
    def key(r):
        return repr(tuple(x for x in r if not isinstance(x, float)))
    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), (g, w)
