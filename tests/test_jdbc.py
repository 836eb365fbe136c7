"""JDBC range predicates cover every key exactly once (no database needed)."""

import re

from hypothesis import given
from hypothesis import strategies as st

from citylens.sources.jdbc import KEY_COLUMNS, range_predicates
from citylens.schema import TABLE_SCHEMAS


def matches(pred: str, v) -> bool:
    if pred.endswith("IS NULL"):
        return v is None
    if v is None:
        return False
    if pred.endswith("IS NOT NULL"):
        return True
    ok = True
    for op, num in re.findall(r"(>=|<) (-?\d+)", pred):
        ok &= v >= int(num) if op == ">=" else v < int(num)
    return ok


@given(st.integers(-10**6, 10**6), st.integers(0, 10**6), st.integers(1, 200),
       st.lists(st.one_of(st.none(), st.integers(-2 * 10**6, 3 * 10**6)), max_size=50))
def test_every_key_in_exactly_one_range(lo, width, parts, extra):
    hi = lo + width
    preds = range_predicates("k", lo, hi, parts)
    for v in [lo, hi, (lo + hi) // 2, None, *extra]:
        assert sum(matches(p, v) for p in preds) == 1, (v, preds)


def test_every_table_has_a_numeric_key():
    for table, key in KEY_COLUMNS.items():
        assert TABLE_SCHEMAS[table][key].dataType.simpleString() == "bigint"
