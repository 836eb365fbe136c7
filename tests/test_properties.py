"""Invariants that hold for any input."""

from citylens.filters import Filters
from citylens.plans import overview, reports
from citylens.sources.tables import Tables


def test_combined_report_ignores_filters(spark, sf0001):
    t = Tables(spark, sf0001)
    a = reports.combined_panels(t, Filters())
    b = reports.combined_panels(t, Filters.of({"borough": "Bronx", "class": "C"}))
    for name in a:
        assert a[name].collect() == b[name].collect(), name


def test_totals_by_borough_match_filtered_totals(spark, sf0001):
    by = {r["borough_filter"]: tuple(r)[1:]
          for r in overview.overview_totals_by_borough(spark, sf0001).collect()}
    for b in ("All", "Bronx", "Staten Island"):
        one = overview.overview_totals(spark, sf0001, {"borough": b}).first()
        assert tuple(one) == by[b]
