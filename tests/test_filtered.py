"""Filtered panels equal their reference SQL over equally filtered tables.

A filter set narrows every numerator and denominator of a panel, so the
filtered panel is the unfiltered answer over the narrowed tables.
"""

import pytest

from citylens.filters import Filters
from citylens.testing import duckdb_rows, rows_match
from tests.conftest import scale_dir
from tests.registry import FILTERABLE

FILTER_SETS = [
    {"borough": "Bronx", "period": "Morning"},
    {"borough": "staten island", "class": "C", "status": "Active"},
    {"period": "Night", "class": "B", "status": "Waived - Pending Dismissal"},
]


def sql_conditions(filters: dict) -> dict:
    f = Filters.of(filters)
    p, h, d = [], [], []
    if f.borough:
        p.append(f"borough = '{f.borough}'")
        h.append(f"upper(boro) = '{f.borough.upper()}'")
        d.append(f"borough = '{f.borough}'")
    if f.period:
        p.append(f"time_period = '{f.period}'")
    if f.cls:
        h.append(f"class = '{f.cls}'")
    if f.status:
        d.append(f"violation_status = '{f.status}'")
    return {"parking_violations": " AND ".join(p), "housing_violations": " AND ".join(h),
            "dob_violations": " AND ".join(d)}


@pytest.mark.parametrize("filters", FILTER_SETS, ids=["bronx-morning", "si-c-active", "night"])
@pytest.mark.parametrize("name,job,sql,ordered", FILTERABLE, ids=[o[0] for o in FILTERABLE])
def test_filtered_panel(spark, filters, name, job, sql, ordered):
    source = scale_dir("sf0.01")
    got = [tuple(r) for r in job(spark, source, filters).collect()]
    want = duckdb_rows(source, sql, where=sql_conditions(filters))
    ok, msg = rows_match(got, want, ordered=ordered)
    assert ok, f"{name} {filters}: {msg}"
