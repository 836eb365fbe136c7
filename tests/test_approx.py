"""Approximate jobs stay within their stated error of the exact answer."""

from pyspark.sql import functions as F

from citylens.functions.columns import normalise
from citylens.plans import approx
from citylens.schema import ADDRESS_COLUMNS
from citylens.sources.tables import Tables


def test_fine_quantiles_have_one_percent_rank_error(spark, sf001):
    p = Tables(spark, sf001).parking().where(F.col("calculated_fine").isNotNull())
    rows = approx.parking_fine_quantiles_approx(spark, sf001).collect()
    assert sum(r["fined"] for r in rows) == p.count()
    for r in rows:
        g = p.where(F.col("borough").eqNullSafe(r["borough"]))
        n = g.count()
        assert r["fined"] == n
        for prob, col in zip(approx.QUANTILES, ("q10", "q25", "q50", "q75", "q90")):
            v = r[col]
            below = g.where(F.col("calculated_fine") < v).count()
            above = g.where(F.col("calculated_fine") > v).count()
            assert below <= (prob + 0.01) * n and above <= (1 - prob + 0.01) * n, (r, col)


def test_distinct_addresses_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    got = {r["table_name"]: r for r in approx.distinct_address_count_approx(spark, sf001).collect()}
    for table, df in (("parking_violations", t.parking()), ("housing_violations", t.housing()),
                      ("dob_violations", t.dob())):
        hn, sn = ADDRESS_COLUMNS[table]
        a = df.where(F.col(hn).isNotNull() & F.col(sn).isNotNull())
        exact = a.select(normalise(hn), normalise(sn)).distinct().count()
        assert abs(got[table]["addresses"] - exact) <= 0.05 * exact
        assert got[table]["rows"] == a.count()


def test_heavy_hitters_bounds(spark, sf001):
    p = Tables(spark, sf001).parking().where(F.col("street_name").isNotNull())
    n = p.count()
    exact = {r[0]: r[1] for r in p.groupBy(normalise("street_name")).count().collect()}
    got = {r["street"]: r["est_count"] for r in approx.street_heavy_hitters_approx(
        spark, sf001).collect()}
    for street, c in exact.items():
        if c >= 0.01 * n:
            assert street in got
        if c < 0.005 * n:
            assert street not in got
    for street, est in got.items():
        assert abs(est - exact[street]) <= 0.005 * n


def test_lag_quantiles_have_one_percent_rank_error(spark, sf001):
    d = Tables(spark, sf001).dob().where(F.col("days_lag").isNotNull())
    rows = approx.dob_lag_quantiles_approx(spark, sf001).collect()
    assert sum(r["lagged"] for r in rows) == d.count()
    for r in rows:
        g = d.where(F.col("violation_type").eqNullSafe(r["type"]))
        n = g.count()
        for prob, col in zip(approx.QUANTILES, ("q10", "q25", "q50", "q75", "q90")):
            below = g.where(F.col("days_lag") < r[col]).count()
            above = g.where(F.col("days_lag") > r[col]).count()
            assert below <= (prob + 0.01) * n and above <= (1 - prob + 0.01) * n
