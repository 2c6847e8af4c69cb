"""Compare a Spark result with a DuckDB result as bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "abstracts_train", "abstracts_test", "condition_names", "teacher_outputs",
    "pseudolabel_checkpoint", "backend_predictions", "api_requests",
)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value, digits: int = 9):
    """A hashable, order-free form of a value; floats rounded for sorting."""
    if hasattr(value, "asDict"):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted((str(k), normalize(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if hasattr(value, "item"):
        return normalize(value.item(), digits)
    return value


def close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, sql: str, tables_dir: str, rel: float = 1e-9, abs_: float = 1e-9, sort_digits: int = 6):
    """Same columns (by name) and the same bag of rows, floats within tolerance."""
    cols_d, rows_d = duckdb_rows(sql, tables_dir)
    cols_s = spark_df.columns
    assert sorted(cols_s) == sorted(cols_d), f"columns differ: spark={cols_s} duckdb={cols_d}"
    order = sorted(cols_s)
    s_rows = [tuple(normalize(r[c]) for c in order) for r in spark_df.collect()]
    idx = {c: i for i, c in enumerate(cols_d)}
    d_rows = [tuple(normalize(r[idx[c]]) for c in order) for r in rows_d]
    assert len(s_rows) == len(d_rows), f"row counts differ: spark={len(s_rows)} duckdb={len(d_rows)}"

    def key(row):
        return tuple(normalize(v, sort_digits) if isinstance(v, float) else (str(type(v)), str(v)) for v in row)

    s_sorted = sorted(s_rows, key=lambda r: str(key(r)))
    d_sorted = sorted(d_rows, key=lambda r: str(key(r)))
    for a, b in zip(s_sorted, d_sorted):
        assert close(a, b, rel, abs_), f"row differs:\n spark ={a}\n duckdb={b}\n columns={order}"
