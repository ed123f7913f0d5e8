"""Compare a Spark result with a DuckDB statement over the same landed tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("sensor_messages", "cars", "car_colors", "car_models", "alert_window_log", "events", "customer")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def multiset(rows, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_df, root: str, sql: str, digits: int = 12, show: int = 5) -> str:
    """Empty string when the multisets agree, else a short description."""
    cols, expected = duck_rows(root, sql)
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: {spark_df.columns} vs {cols}"
    got, want = multiset(spark_rows(spark_df), digits), multiset(expected, digits)
    if got == want:
        return ""
    extra, missing = list((got - want).elements()), list((want - got).elements())
    return (f"{len(extra)} unexpected, {len(missing)} missing rows; "
            f"unexpected {extra[:show]}; missing {missing[:show]}")
