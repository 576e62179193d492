"""Compare a Spark DataFrame with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["instruments", "daily_bars", "bar_exports", "news_responses", "search_phrases", "vocabulary",
          "exchange_calendar", "sentiment_model_files"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "", round(v, 6)))
        elif v is None:
            out.append((0, "", 0.0))
        else:
            out.append((2, repr(v), 0.0))
    return out


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(x) for x in r) for r in df.collect()]
    return df.columns, rows


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = [tuple(_norm(x) for x in r) for r in res.fetchall()]
    return cols, rows


def _close(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff(spark_df, con, sql: str, key: list[str] | None = None, max_report: int = 5, rel: float = 1e-7) -> list[str]:
    """Differences between the two results (empty when they agree); numbers may differ by ``rel``."""
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s_rows) != len(d_rows):
        problems.append(f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}")
    if key:
        idx = [s_cols.index(k) for k in key]
        s_map = {tuple(r[i] for i in idx): r for r in s_rows}
        d_map = {tuple(r[i] for i in idx): r for r in d_rows}
        for k in sorted(set(s_map) | set(d_map), key=repr):
            a, b = s_map.get(k), d_map.get(k)
            if a is None or b is None or not all(_close(x, y, rel) for x, y in zip(a, b)):
                problems.append(f"key {k}: spark {a} vs sql {b}")
                if len(problems) >= max_report:
                    break
        return problems
    s_sorted = sorted(s_rows, key=_sort_key)
    d_sorted = sorted(d_rows, key=_sort_key)
    for a, b in zip(s_sorted, d_sorted):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"spark {a} vs sql {b}")
            if len(problems) >= max_report:
                break
    return problems
