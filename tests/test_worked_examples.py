"""Panels on small made-up tables whose results can be worked out by hand."""

from citylens.plans import  quality
from tests.frames import parking as parking_rows


def test_repeated_tickets_tell_which_field_is_missing(spark):
    rows = [(1, "a", None), (1, "a", None), (2, "a", None), (2, None, "a"), (3, "a", "a")]
    got = quality.repeated_tickets(parking_rows(spark, [
        {"summons_number": n, "house_number": h, "street_name": s} for n, h, s in rows]))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 2, True), (2, 2, False)]
