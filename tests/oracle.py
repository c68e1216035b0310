"""Compare a Spark result with a SQL statement run on DuckDB over the same tables."""

import math
import os
from collections import Counter

import duckdb

TABLES = ["site_pages", "roster_rows", "stat_cells", "label_sheet", "state_codes",
          "conference_dim", "position_dim", "team_dim", "player_dim", "membership",
          "roster_fact", "stat_fact", "team_location"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    return v


def rows_of(records):
    return Counter(tuple(_norm(v) for v in r) for r in records)


def run_sql(folder: str, sql: str):
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, folder: str, sql: str, ordered: bool = False):
    cols, expected = run_sql(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = rows_of(got), rows_of(expected)
        missing = e - g
        extra = g - e
        assert not missing and not extra, f"missing={list(missing.items())[:5]} extra={list(extra.items())[:5]}"
