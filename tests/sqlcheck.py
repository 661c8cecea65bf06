"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

import datetime
import math
import os

import duckdb

TABLES = ["reviews", "stop_lists", "run_configs", "review_lines", "review_events", "event_labels"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("inf", v > 0) if math.isinf(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(_norm(x))) for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return _norm(a) == _norm(b)


def assert_same_rows(spark_df, con, sql):
    got = sorted((tuple(r) for r in spark_df.collect()), key=_key)
    want = sorted((tuple(r) for r in con.execute(sql).fetchall()), key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), f"{g} != {w}"
