"""The hazard forecast beats simpler guesses, and knows nothing of later inspections."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from citylens.plans.forecast import AS_OF, HORIZON, hazard_forecast
from citylens.sources.tables import Tables
from tests.conftest import scale_dir
from tests.frames import housing


def right_order(scores, outcomes):
    """Share of pairs with unlike outcomes that the scores order rightly; ties count half."""
    yes, no = ([s for s, y in zip(scores, outcomes) if y == v] for v in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("earlier", [0, 60, 150])
def test_forecast_beats_the_mean_and_past_hazards(spark, dataset, earlier):
    table, as_of = Tables(spark, scale_dir(dataset)).housing(), AS_OF - timedelta(days=earlier)
    risk = {r.buildingid: r.risk for r in hazard_forecast(table, as_of).collect()}
    past, hit = {}, set()
    seconds = F.unix_micros("inspectiondate") / 1e6
    for b, c, t in table.select("buildingid", "class", seconds).where("inspectiondate is not null").collect():
        if b not in (None, "0"):
            if t < as_of.timestamp():
                past[b] = past.get(b, 0) + (c == "C")
            elif t < (as_of + HORIZON).timestamp() and c == "C":
                hit.add(b)
    assert risk.keys() == past.keys() and len(risk) >= 500
    came = [int(b in hit) for b in risk]
    share = sum(came) / len(came)
    assert sum((p - y) ** 2 for p, y in zip(risk.values(), came)) < sum((share - y) ** 2 for y in came)
    assert right_order(list(risk.values()), came) >= right_order([past[b] for b in risk], came)


def test_later_inspections_and_odd_rows_change_nothing(spark):
    def rows(days, building, kind):
        return [{"buildingid": building, "class": kind, "inspectiondate": AS_OF + timedelta(days=d)} for d in days]
    before = [r for i in range(20) for r in rows(range(-400, -i, 25 + 5 * i), str(i + 1), "C" if i % 3 else "A")]
    odd = [*rows([-5], "0", "C"), *rows([-5], None, "C"), {"buildingid": "99", "class": "C"}, *rows([0, 3], "77", "C"), *rows([1], "1", "C")]
    plain = {r.buildingid: r.risk for r in hazard_forecast(housing(spark, before)).collect()}
    assert {r.buildingid: r.risk for r in hazard_forecast(housing(spark, before + odd)).collect()} == pytest.approx(plain)
    assert len(plain) == 20 and all(0 <= p <= 1 for p in plain.values())


def test_without_a_past_to_learn_from(spark):
    recent = [{"buildingid": "5", "class": None, "inspectiondate": AS_OF - timedelta(days=9)}]
    assert [tuple(r) for r in hazard_forecast(housing(spark, recent)).collect()] == [("5", 0.5)]
    assert hazard_forecast(housing(spark, [])).collect() == []
    old = [{"buildingid": "5", "class": "A", "inspectiondate": AS_OF - timedelta(days=300)}]
    assert [r.risk < 0.5 for r in hazard_forecast(housing(spark, old)).collect()] == [True]
