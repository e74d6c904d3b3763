"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["quote_responses", "price_history", "wallet_ledger", "ledger_uploads"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _flat(v, out: list) -> list:
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(v.isoformat())
    elif isinstance(v, dict):
        out.append(("[", len(v)))
        for x in v.values():
            _flat(x, out)
    elif hasattr(v, "asDict") or isinstance(v, (list, tuple)):
        out.append(("[", len(v)))
        for x in v:
            _flat(x, out)
    else:
        out.append(v)
    return out


def _key(row: list):
    """Sort key: exact fields as they are, floats coarsely rounded, nulls first."""
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((1, "nan") if math.isnan(v) else (1, f"{v:.5g}"))
        else:
            key.append((0, "") if v is None else (2, repr(v)))
    return key


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return float(a) == float(b)
    return a == b


def rows_of(df) -> list:
    return sorted((_flat(tuple(r), []) for r in df.collect()), key=_key)


def sql_rows(data_dir: str, sql: str) -> list:
    return sorted((_flat(tuple(r), []) for r in duck(data_dir).sql(sql).fetchall()), key=_key)


def assert_same(df, data_dir: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(data_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(a, b) for a, b in zip(g, w)), f"Spark {g}\nDuckDB {w}"
