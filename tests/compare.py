"""Compare a Spark result with an SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        import datetime as dt
        if isinstance(v, dt.datetime):
            if v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            return v
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    recs = [tuple(_norm_value(v) for v in r) for r in sdf.collect()]
    return cols, sorted(recs, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(sdf, sql: str, tables_dir: str) -> int:
    cols, got = spark_rows(sdf)
    expected_df = duckdb_result(sql, tables_dir)
    assert list(expected_df.columns) == cols, (list(expected_df.columns), cols)
    want = rows_of(expected_df, cols)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in Spark: {only_got}; "
            f"only in SQL: {only_want}")
    return len(got)
