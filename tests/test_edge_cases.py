"""Hand-computed cases for the rules the panels must follow."""

from citylens.filters import Filters
from citylens.plans import dob, housing
from tests.frames import dob as dob_rows
from tests.frames import housing as housing_rows
from tests.frames import money
from tests.frames import parking as parking_rows


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_share_rounds_half_away_from_zero(spark):
    h = housing_rows(spark, [{"class": "A"}] + [{"class": "B"}] * 31)
    got = dict((r[0], r[2]) for r in rows(housing.class_distribution(h)))
    assert got["A (Minor)"] == 3.13


def test_class_mix_rounds_half_to_even_and_counts_other_classes(spark):
    h = housing_rows(spark, [{"boro": "BRONX", "class": "A"}]
                     + [{"boro": "BRONX", "class": "B"}] * 31)
    bronx = rows(housing.borough_class_mix(h))[0]
    assert bronx[0] == "Bronx" and bronx[1] == 3.12
    h2 = housing_rows(spark, [{"boro": "BRONX", "class": "A"}, {"boro": "BRONX", "class": "X"}])
    got = rows(housing.borough_class_mix(h2))
    assert got[0] == ("Bronx", 50.0, 0.0, 0.0, 0.0)
    assert [r[0] for r in got] == ["Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island"]
    assert all(r[1:] == (0.0, 0.0, 0.0, 0.0) for r in got[1:])


def test_borough_filter_is_case_insensitive_on_housing_only(spark):
    f = Filters.of({"borough": "bronx"})
    p = parking_rows(spark, [{"borough": "Bronx"}])
    h = housing_rows(spark, [{"boro": "BRONX"}])
    d = dob_rows(spark, [{"borough": "Bronx"}])
    assert (f.parking(p).count(), f.housing(h).count(), f.dob(d).count()) == (0, 1, 0)


def test_status_filter_compares_stored_value(spark):
    d = dob_rows(spark, [{"violation_status": "Waived - Pending Dismissal"}])
    assert Filters.of({"status": "Waived"}).dob(d).count() == 0
    assert Filters.of({"status": "Waived - Pending Dismissal"}).dob(d).count() == 1


def test_all_and_empty_values_mean_no_filter(spark):
    assert Filters.of({"borough": "All", "period": "", "class": None, "color": "red"}) == Filters()


def test_negative_lag_mean_rounds_away_from_zero(spark):
    d = dob_rows(spark, [{"violation_type": "T", "days_lag": money(-0.01)},
                         {"violation_type": "T", "days_lag": money(0.00)}])
    assert rows(dob.lag_by_type(d)) == [("T", -0.01, 2)]


def test_fixed_grids_exist_on_empty_input(spark):
    h, d = housing_rows(spark, []), dob_rows(spark, [])
    assert len(rows(housing.borough_category(h))) == 5
    assert rows(housing.rent_impairing(h)) == [(c, 0, 0) for c in "ABCI"]
    assert rows(dob.borough_status(d))[4] == ("Staten Island", 0, 0, 0, 0)


def test_running_counts_span_partitions(spark):
    from citylens.operators.core import cumulative_counts

    # One hot group spread over many range partitions, and a small one.
    rows = [("hot", v, 1 + v % 3) for v in range(200)] + [("cold", v, 2) for v in range(5)]
    hist = spark.createDataFrame(rows, "g string, v long, n long")
    got = {(r["g"], r["v"]): r["_cum"]
           for r in cumulative_counts(hist.repartition(7), ["g"], "v").collect()}
    want, running = {}, {}
    for g, v, n in sorted(rows):
        running[g] = running.get(g, 0) + n
        want[(g, v)] = running[g]
    assert got == want
