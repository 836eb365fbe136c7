"""Helpers to compare a Spark result with reference SQL run by DuckDB.

DuckDB is optional; these helpers are used by the test suite only.
"""

from __future__ import annotations

import datetime as _dt
import decimal as _decimal
import math

TABLES = ("parking_violations", "housing_violations", "dob_violations", "dob_safety_violations")


def duckdb_rows(source: str, sql: str, where: dict[str, str] | None = None) -> list[tuple]:
    """Run ``sql`` in DuckDB with the source tables registered as views.

    ``where`` optionally narrows a table's view by a SQL condition.
    """
    import duckdb

    con = duckdb.connect()
    try:
        for t in TABLES:
            cond = (where or {}).get(t)
            con.execute(
                f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source.rstrip('/')}/{t}.parquet')"
                + (f" WHERE {cond}" if cond else ""))
        return [tuple(r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def _norm(v):
    if isinstance(v, _decimal.Decimal):
        return float(v)
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def _same(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=1e-9)
    return a == b


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(_norm(v))) for v in row)


def rows_match(got: list[tuple], want: list[tuple], ordered: bool = True,
               rel: float = 1e-9) -> tuple[bool, str]:
    """Compare row lists with a float tolerance; optionally ignore order."""
    if len(got) != len(want):
        return False, f"row count {len(got)} != {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for i, (g, w) in enumerate(zip(got, want)):
        if len(g) != len(w) or not all(_same(x, y, rel) for x, y in zip(g, w)):
            return False, f"row {i}: {g!r} != {w!r}"
    return True, ""
