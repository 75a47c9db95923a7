"""Comparison helpers: Spark results against DuckDB SQL over the same tables."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("event_log", "wire_messages", "chart_changelog")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame, json_cols=()) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    names = df.columns
    return Counter(
        tuple(_json(r[n]) if n in json_cols else _norm(r[n]) for n in names) for r in rows
    )


def duck_rows(con, sql: str, columns, json_cols=()) -> Counter:
    rel = con.sql(sql)
    sel = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        sel.append(f'epoch_us("{name}") AS "{name}"' if t.startswith("TIMESTAMP") else f'"{name}"')
    res = con.sql(f"SELECT {', '.join(sel)} FROM ({sql})")
    idx = [res.columns.index(c) for c in columns]
    return Counter(
        tuple(_json(r[i]) if columns[j] in json_cols else _norm(r[i]) for j, i in enumerate(idx))
        for r in res.fetchall()
    )


def _json(v):
    if v is None:
        return None
    return _norm(_freeze(json.loads(v)))


def _freeze(x):
    if isinstance(x, dict):
        return tuple(sorted((k, _freeze(v)) for k, v in x.items()))
    if isinstance(x, list):
        return tuple(_freeze(v) for v in x)
    return x


def assert_same(got: Counter, want: Counter, name: str = "") -> None:
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{name}: {sum(got.values())} rows vs {sum(want.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
