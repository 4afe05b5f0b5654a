"""Comparison of a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("apis", "endpoints", "snapshots", "schema_rows", "catalog_files", "responses")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple)) and pd.isna(x)) else x)
                         for x in rec))
    return sorted(out, key=repr)


def compare(spark_df, folder: str, sql: str) -> tuple[int, list, list]:
    """(rows, only_in_spark, only_in_duckdb) over the Spark result's columns."""
    s = spark_df.toPandas()
    d = duckdb_result(folder, sql)
    cols = list(s.columns)
    a, b = rows(s, cols), rows(d, cols)
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    return len(a), list((ca - cb).elements())[:5], list((cb - ca).elements())[:5]
