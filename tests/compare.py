"""Helpers that compare a Spark result with a DuckDB statement as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "risk_extract", "legacy_output", "exposure_extract", "extract_lines", "mapping_rules",
    "driver_list", "code_map", "run_log", "legacy_exposure", "sheet_keys",
)


def data_folder(scale: str) -> str:
    """The folder of one scale of the test tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"spark {len(spark_rows)} rows, sql {len(duck_rows)} rows; only spark: {only_spark}; only sql: {only_duck}"
