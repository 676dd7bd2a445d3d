"""Comparison helpers: a DataFrame against DuckDB SQL over the same tables."""

import datetime
import decimal
import math
import os

import duckdb

TABLE_NAMES = ("feed_listings", "listing_polls", "snapshot_envelopes", "snapshot_records", "region_abbrevs",
               "region_counts")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(tables_dir: str, sql: str, columns=None):
    con = duck(tables_dir)
    rel = con.sql(sql)
    cols = rel.columns
    data = rel.fetchall()
    if columns is not None:
        idx = [cols.index(c) for c in columns]
        data = [tuple(r[i] for i in idx) for r in data]
    return sorted((tuple(_norm(v) for v in r) for r in data), key=_key)


def assert_same_rows(df, tables_dir: str, sql: str):
    got = rows_of(df)
    want = sql_rows(tables_dir, sql, columns=df.columns)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in result: {only_got}; "
            f"only expected: {only_want}")
