"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime
import glob
import math
import os

import duckdb


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(spark_df, folder: str, sql: str, columns=None):
    cols, drows = duck(folder, sql)
    want = [tuple(norm(x) for x in r) for r in drows]
    if columns is None:
        assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = rows_of(spark_df)
    got_sorted, want_sorted = sorted(got, key=_key), sorted(want, key=_key)
    if got_sorted != want_sorted:
        gs, ws = set(got), set(want)
        missing = [r for r in want_sorted if r not in gs][:5]
        extra = [r for r in got_sorted if r not in ws][:5]
        raise AssertionError(f"{len(got)} rows against {len(want)}; missing {missing}; extra {extra}")
    return len(got)
