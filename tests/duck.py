"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet folder."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T


def connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", round(v, 6))
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    return ("v", v)


def spark_rows(df):
    cols = [F.date_format(F.col(f.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(f.name)
            if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema.fields]
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    sel = [f"strftime(CAST(\"{n}\" AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%f') AS \"{n}\""
           if str(t).startswith("TIMESTAMP") else f'"{n}"' for n, t in zip(rel.columns, rel.types)]
    return rel.columns, con.sql(f"SELECT {', '.join(sel)} FROM ({sql})").fetchall()


def same_rows(df, con, sql) -> tuple[bool, str]:
    names, expected = duck_rows(con, sql)
    actual = spark_rows(df)
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    if list(df.columns) != list(names):
        return False, f"columns {df.columns} != {names}"
    if a != b:
        only_a = [r for r in a if r not in set(b)][:3]
        only_b = [r for r in b if r not in set(a)][:3]
        return False, f"{len(a)} vs {len(b)} rows; spark only {only_a}; duckdb only {only_b}"
    return True, ""
