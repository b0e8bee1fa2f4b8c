"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pandas as pd


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 3)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return ts.value // 1000
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if pd.isna(v) if not isinstance(v, (tuple, str)) else False:
        return None
    return v


def rows(frame: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm_value(v) for v in r) for r in frame.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(df, columns=None) -> list[tuple]:
    columns = columns or df.columns
    data = [tuple(r[c] for c in columns) for r in df.collect()]
    return rows(pd.DataFrame(data, columns=columns, dtype=object))


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    frame = con.execute(sql).df()
    frame = frame.astype(object).where(frame.notna(), None)
    for c in frame.columns:
        frame[c] = [v.date().isoformat() if isinstance(v, pd.Timestamp) and c == "day" else v for v in frame[c]]
    return list(frame.columns), rows(frame)
