"""Construction near housing: reference SQL, and made-up places where maps have edges."""

import math

import pytest

from citylens.plans import places
from citylens.testing import duckdb_rows, rows_match
from tests.conftest import scale_dir
from tests.frames import dob as dob_rows
from tests.frames import housing as housing_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_construction_near_housing_matches_reference_sql(spark, dataset):
    source = scale_dir(dataset)
    got = [tuple(r) for r in places.construction_near_housing(spark, source).collect()]
    ok, message = rows_match(got, duckdb_rows(source, places.CONSTRUCTION_NEARBY_SQL), ordered=False)
    assert ok, message


def test_places_meet_across_the_date_line_and_the_pole(spark):
    metre = math.degrees(1 / places.EARTH_METRES)
    homes = [(10.0, 180.0), (90.0, 50.0), (40.0, -73.0), (40.0, None), (0.0, -73.0), (float("nan"), 1.0), (95.0, 1.0)]
    works = [(10.0, -180.0, "Active"), (10.0, -180 + 60 * metre, None), (90 - 99 * metre, -130.0, "Active"),
             (40 + 99.9 * metre, -73.0, "Active"), (40 + 100.1 * metre, -73.0, "Active"), (None, None, "Active")]
    got = places.construction_nearby(
        housing_rows(spark, [{"violationid": i, "latitude": a, "longitude": b} for i, (a, b) in enumerate(homes)]),
        dob_rows(spark, [{"latitude": a, "longitude": b, "violation_status": s} for a, b, s in works])).collect()
    found = {r[0]: tuple(r)[1:] for r in got}
    assert found[0] == (2, 1, pytest.approx(0, abs=1e-6))
    assert found[1] == (1, 1, pytest.approx(99, abs=1e-3)) and found[2] == (1, 1, pytest.approx(99.9, abs=1e-3))
    assert all(found[i] == (None, None, None) for i in range(3, 7))


def test_every_zoom_holds_all_points_on_the_map(spark):
    rows = housing_rows(spark, [{"latitude": a, "longitude": b} for a, b in [
        (0.0, 0.0), (85.0511, -180.0), (-85.0511, 179.99), (86.0, 0.0), (1.0, 180.0), (1.0, None), (float("nan"), 1.0)]])
    tiles = places.map_tiles(rows, dob_rows(spark, []), zooms=[0, 3, 9]).collect()
    for zoom in (0, 3, 9):
        here = [r for r in tiles if r.zoom == zoom]
        assert sum(r.points for r in here) == 3
        assert all(0 <= r.x < 2 ** zoom and 0 <= r.y < 2 ** zoom for r in here)
