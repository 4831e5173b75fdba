"""Comparison helpers shared by the tests."""
import math
import os

import duckdb


def normalize(v, digits=9):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(normalize(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df, digits=9):
    return sorted((tuple(normalize(x, digits) for x in r) for r in df.collect()), key=_key)


def duckdb_rows(data_dir, sql, digits=9):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(data_dir, f)}'")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(normalize(x, digits) for x in r) for r in rel.fetchall()), key=_key)
