"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``folder``."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return str(int(f)) if f.is_integer() and abs(f) < 1e15 else f
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return str(sorted((k, _cell(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return str(sorted((k, _cell(x)) for k, x in v.items()))
    if hasattr(v, "__len__") and not isinstance(v, str):
        return str([_cell(x) for x in list(v)])
    return str(v)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_cell(x) for x in r) for r in df[columns].astype(object).values.tolist()]
    return sorted(rows, key=lambda r: tuple((x is not None, f"{x:.5g}" if isinstance(x, float) else (x or ""))
                                            for x in r))


def _close(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            try:
                if not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9):
                    return False
            except (TypeError, ValueError):
                return False
        elif x != y:
            return False
    return True


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    got = spark_df.toPandas()
    exp = con.sql(sql).df()
    cols = list(got.columns)
    assert set(cols) <= set(exp.columns), (cols, list(exp.columns))
    a, b = rows_of(got, cols), rows_of(exp, cols)
    diffs = [(x, y) for x, y in zip(a, b) if not _close(x, y)][:3]
    assert len(a) == len(b) and not diffs, f"{len(a)} vs {len(b)} rows; first differences: {diffs}"
