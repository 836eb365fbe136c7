"""Dense areas equal a plain search over all pairs of places."""

import math

import numpy as np
import pytest

from citylens.plans import dense as areas
from citylens.plans.dense import LEAST, METRES, dense_areas, dense_violation_areas
from citylens.plans.places import EARTH_METRES
from tests.conftest import scale_dir
from tests.frames import dob, housing


def plain_areas(places, metres=METRES, least=LEAST):
    """(dense, area) for each place, by comparing all places."""
    places = sorted(places, key=lambda p: p.place)
    phi, lam = (np.radians([getattr(p, c) for p in places]) for c in ("latitude", "longitude"))
    at = EARTH_METRES * np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=1)
    away = np.sqrt(sum((at[:, None, i] - at[:, i]) ** 2 for i in range(3)))
    near = away <= metres
    dense = near @ np.array([p.violations for p in places]) >= least
    area = [None] * len(places)
    for i in np.flatnonzero(dense):
        waiting = [i] if area[i] is None else []
        while waiting:
            j = waiting.pop()
            if area[j] is None:
                area[j] = places[i].place
                waiting += list(np.flatnonzero(near[j] & dense))
    for i in np.flatnonzero(~dense):
        around = np.flatnonzero(near[i] & dense)
        if len(around):
            area[i] = area[around[np.argmin(away[i, around])]]
    return {p.place: (bool(d), a) for p, d, a in zip(places, dense, area)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_areas_match_a_plain_search(spark, dataset):
    got = dense_violation_areas(spark, scale_dir(dataset)).collect()
    want = plain_areas(got)
    assert {r.place: (r.dense, r.area) for r in got} == want and len(want) == len(got)
    assert len({a for _, a in want.values()}) > 10


def test_a_row_of_places_is_one_area(spark):
    step = math.degrees(100 / EARTH_METRES)
    line = [{"latitude": 40 + i * step, "longitude": -73.0} for i in range(12)]
    odd = [{"latitude": None, "longitude": -73.0}, {"latitude": 0.0, "longitude": 0.0}, {"latitude": float("nan"), "longitude": 1.0},
           {"latitude": 41.0, "longitude": -73.0}]
    got = dense_areas(housing(spark, line + odd), dob(spark, line), least=6).orderBy("latitude").collect()
    assert [r.violations for r in got] == [2] * 12 + [1]
    assert [r.dense for r in got] == [False] + [True] * 10 + [False] * 2
    assert [r.area for r in got] == [got[1].place] * 12 + [None]
    assert dense_areas(housing(spark, []), dob(spark, [])).collect() == []


def test_pairs_of_places_are_not_stored(spark, monkeypatch):
    stored = []

    def materialise(df, keep=areas.materialise):
        kept = keep(df)
        stored.append(kept.count())
        return kept

    monkeypatch.setattr(areas, "materialise", materialise)
    square = [{"latitude": 40 + i / 10_000, "longitude": -73 + j / 10_000} for i in range(40) for j in range(40)]
    got = dense_areas(housing(spark, square), dob(spark, [])).collect()
    assert len(got) == 1600 and {(r.dense, r.area) for r in got} == {(True, min(r.place for r in got))}
    assert max(stored) <= 2 * 1600  # there are about 600,000 pairs
