"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import glob
import json
import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    names = [d[0] for d in cursor.description]
    return names, cursor.fetchall()


def _norm(value, json_col: bool):
    if value is None:
        return None
    if json_col:
        return json.dumps(json.loads(value), sort_keys=True)
    if isinstance(value, float):
        return value
    if isinstance(value, Decimal):
        return Decimal(value).normalize()
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else
                  (str(v) if not isinstance(v, (int, Decimal)) else v)) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], json_columns=(),
                     columns: list[str] | None = None, rel=1e-9, abs_tol=1e-9):
    json_idx = {columns.index(c) for c in json_columns} if columns else set()
    a = sorted([tuple(_norm(v, i in json_idx) for i, v in enumerate(r)) for r in actual], key=_sort_key)
    e = sorted([tuple(_norm(v, i in json_idx) for i, v in enumerate(r)) for r in expected], key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, (float, int, Decimal)):
                assert math.isclose(va, float(ve), rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)
