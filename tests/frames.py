"""Comparing a Spark result with a DuckDB result, row for row."""

from __future__ import annotations

import json
import math
import os
from decimal import Decimal
from datetime import datetime, timezone

import duckdb
import pandas as pd


def _norm(v, ndigits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return round(v, ndigits)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict) and set(v) == {"key", "value"} and isinstance(v["key"], list):
        v = dict(zip(v["key"], v["value"]))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, ndigits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, ndigits) for x in v)
    if isinstance(v, Decimal):
        return round(float(v), ndigits)
    return v


def _rows(pdf: pd.DataFrame, cols: list[str], ndigits: int) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, dict, tuple)) and not hasattr(x, "tolist")
                                        and pd.isna(x)) else x, ndigits) for x in rec))
    return sorted(out, key=lambda r: json.dumps(r, default=str))


def _parse_json_cols(rows: list[tuple], cols: list[str], json_cols: tuple[str, ...]) -> list[tuple]:
    if not json_cols:
        return rows
    idx = [cols.index(c) for c in json_cols]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(tuple(r))
    return sorted(out, key=lambda r: json.dumps(r, default=str))


def spark_rows(df, ndigits: int = 6, json_cols: tuple[str, ...] = ()) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    out = [tuple(_norm(r[c], ndigits) for c in cols) for r in rows]
    return cols, _parse_json_cols(sorted(out, key=lambda r: json.dumps(r, default=str)), cols, json_cols)


def duck_rows(con, sql: str, cols: list[str], ndigits: int = 6, json_cols: tuple[str, ...] = ()) -> list[tuple]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    raw = rel.fetchall()
    out = [tuple(_norm(dict(zip(names, r))[c], ndigits) for c in cols) for r in raw]
    out = sorted(out, key=lambda r: json.dumps(r, default=str))
    return _parse_json_cols(out, cols, json_cols)


def assert_same(df, con, sql: str, ndigits: int = 6, json_cols: tuple[str, ...] = ()):
    cols, got = spark_rows(df, ndigits, json_cols)
    want = duck_rows(con, sql, cols, ndigits, json_cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


TABLES = [
    "raw_orders", "raw_orders_v2", "crawl_inventory", "resources", "backup_requests",
    "backup_jobs", "job_states", "recovery_points", "backup_plans", "plan_selections",
    "tasks", "request_envelopes",
]


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection in UTC with each test table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


