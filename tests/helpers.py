"""Shared helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

INPUT_TABLES = ("folder_tree", "project_parents", "service_assets", "source_catalog",
                "target_catalog", "name_mappings", "policy_reads", "raw_audit_log", "quotas",
                "task_messages")


def data_dir(scale: str) -> str:
    """The folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value):
    """A hashable, order-stable form of a result value (rows, lists, structs, times)."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(sorted((k, canonical(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, canonical(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, (float, decimal.Decimal)):
        return round(float(value), 6)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def spark_rows(df) -> list:
    cols = df.columns
    return sorted((tuple(canonical(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, columns: list[str]) -> list:
    rel = con.sql(sql)
    got = rel.columns
    missing = [c for c in columns if c not in got]
    assert not missing, f"reference SQL lacks columns {missing}"
    rows = rel.fetchall()
    index = [got.index(c) for c in columns]
    return sorted((tuple(canonical(r[i]) for i in index) for r in rows), key=repr)


def diff(left: list, right: list, limit: int = 5) -> str:
    from collections import Counter
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return f"only in Spark: {only_left}\nonly in SQL: {only_right}"
