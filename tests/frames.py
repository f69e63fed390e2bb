"""Comparing result rows as multisets, with the tolerances a float mean needs.

Null and NaN stay distinct, 0.0 equals -0.0, instants compare in UTC, and
doubles agree to a relative 1e-9.  Text, that of report numbers included,
must be equal.
"""

from __future__ import annotations

import datetime as dt
import math
import re

_NUMBER_TEXT = re.compile(r"^-?[\d,]+\.\d{3}$")


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0:
            return 0.0
        if math.isinf(v):
            return v
        return float(f"{v:.8g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, str) and _NUMBER_TEXT.match(v):
        return ("num", round(float(v.replace(",", "")), 1))
    return v


def _key(row):
    return tuple((v is None, str(type(_canon(v))), str(_canon(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, str) and isinstance(b, str):
        return a == b
    return _canon(a) == _canon(b)


def assert_same_rows(actual: list, expected: list, columns: list[str] | None = None) -> None:
    """Assert two lists of row tuples hold the same rows, in any order."""
    a = sorted((tuple(r) for r in actual), key=_key)
    e = sorted((tuple(r) for r in expected), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: width {len(ra)} != {len(re_)}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            name = columns[j] if columns else j
            assert _close(x, y), f"row {i} column {name}: {x!r} != expected {y!r}\n{ra}\n{re_}"


def duckdb_rows(tables_dir: str, sql: str, tables=("readings", "devices", "landing_lines", "catalogue_lines")):
    """Run ``sql`` on DuckDB over views of the Parquet tables in ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
