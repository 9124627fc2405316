"""Compare a Spark result with rows from DuckDB as multisets.

Values are normalised before comparing: timestamps to naive UTC, floats
rounded, lists and dicts made hashable. Columns are matched by name.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = [
    "env_configs", "pkg_catalog", "version_cache", "manifests", "file_listing", "repo_checks", "commit_log",
    "link_places", "link_entries", "json_docs", "clip_events", "log_messages", "documents", "file_inodes", "profile_dumps",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v, json_cols: bool = False):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def parsed_json(v):
    return None if v is None else norm(json.loads(v))


def spark_rows(df, columns, json_columns=()):
    out = []
    for r in df.select(*columns).collect():
        out.append(tuple(parsed_json(r[c]) if c in json_columns else norm(r[c]) for c in columns))
    return Counter(out)


def duck_rows(con, sql, columns, json_columns=()):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    out = []
    for row in rel.fetchall():
        out.append(tuple(parsed_json(row[i]) if c in json_columns else norm(row[i]) for i, c in zip(idx, columns)))
    return Counter(out)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
