"""Comparing a Spark query with reference SQL run by DuckDB over the same Parquet feeds."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

FEEDS = ("schedule", "rosters", "box_scores", "play_events")


def data_dir(sf: str) -> str:
    """Folder of one scale of the test feeds, below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_frame(sql: str, feed_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(feed_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def mismatch(spark_df, sql: str, feed_dir: str, limit: int = 5) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows (SQL's columns)."""
    expected = duckdb_frame(sql, feed_dir)
    cols = list(expected.columns)
    actual = spark_df.select(*cols).toPandas()
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    if a == e:
        return None
    only_a = [r for r in a if r not in e][:limit]
    only_e = [r for r in e if r not in a][:limit]
    return f"{len(a)} vs {len(e)} rows; only in Spark: {only_a}; only in SQL: {only_e}"
