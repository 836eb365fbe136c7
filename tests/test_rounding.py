"""Exact rounding helpers agree with rational arithmetic on random inputs."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citylens.functions.columns import (
    half_even_ratio,
    half_up_ratio,
    mean_half_up,
    percent_half_even,
    percent_half_up,
)


def half_up(q: Fraction) -> int:
    sign = -1 if q < 0 else 1
    a = abs(q)
    n = int(a)
    return sign * (n + 1 if a - n >= Fraction(1, 2) else n)


def half_even(q: Fraction) -> int:
    n = int(q)
    r = q - n
    if r > Fraction(1, 2) or (r == Fraction(1, 2) and n % 2 == 1):
        return n + 1
    return n


pairs = st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**12)),
                 min_size=1, max_size=40)
counts = st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)),
                  min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_half_up_ratio(spark, data):
    df = spark.createDataFrame(data, "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio("n", "d")).collect()]
    assert got == [half_up(Fraction(n, d)) for n, d in data]


@settings(max_examples=15, deadline=None)
@given(counts)
def test_half_even_ratio_and_percents(spark, data):
    data = [(min(c, t), t) for c, t in data]
    df = spark.createDataFrame(data, "c long, t long")
    rows = df.select(half_even_ratio("c", "t"), percent_half_up("c", "t"),
                     percent_half_even("c", "t")).collect()
    for (c, t), r in zip(data, rows):
        assert r[0] == half_even(Fraction(c, t))
        assert r[1] == half_up(Fraction(100 * c, t) * 100) / 100
        assert r[2] == half_even(Fraction(100 * c, t) * 100) / 100


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(-10**9, 10**9), min_size=1, max_size=30))
def test_mean_of_money(spark, cents):
    df = spark.createDataFrame([(c,) for c in cents], "c long").select(
        (F.col("c").cast("decimal(20,0)") / 100).cast("decimal(12,2)").alias("v"))
    got = df.agg(mean_half_up(F.sum("v"), F.count("v"))).first()[0]
    assert got == half_up(Fraction(sum(cents), len(cents))) / 100
