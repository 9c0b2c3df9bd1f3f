"""Helpers shared by the tests: table folders and row comparison."""

from __future__ import annotations

import datetime
import math
import os


def tables_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def normalize(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(df, columns=None):
    """Rows of a Spark DataFrame as a sorted list of tuples."""
    cols = columns or df.columns
    return sorted((tuple(normalize(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=repr)


def duckdb_rows(sql: str, scale: str, columns):
    """Rows of a DuckDB query over the tables of one scale, registered as views."""
    import duckdb
    con = duckdb.connect()
    base = tables_dir(scale)
    for f in os.listdir(base):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base}/{f}')")
    con.execute("SET TimeZone = 'UTC'")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = [dict(zip(names, r)) for r in res.fetchall()]
    return sorted((tuple(normalize(r[c]) for c in columns) for r in out), key=repr)
