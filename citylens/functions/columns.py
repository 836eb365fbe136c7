"""Built-in Spark column expressions used across the jobs.

Rounding is done on exact integers so that results do not depend on floating
point: a share is ``100 * count / total`` rounded on the integers
``10000 * count`` and ``total``, and a mean of money is rounded on its sum in
cents and its count.  Everything here stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def half_up_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half away from zero to an integer.

    Both sides are exact integers and ``den`` is positive.  Computed as
    ``sign(num) * ((2|num| + den) div 2den)`` in 38-digit decimals.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    return F.signum(n).cast(_WIDE) * _div(F.abs(n) * 2 + d, d * 2)


def half_even_ratio(num: Column | str, den: Column | str) -> Column:
    """Non-negative ``num / den`` rounded half to even to an integer."""
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    q = _div(n, d)
    r2 = (n - q * d) * 2
    return F.when(r2 > d, q + 1).when((r2 == d) & (q % 2 == 1), q + 1).otherwise(q)


def percent_half_up(count: Column | str, total: Column | str) -> Column:
    """``100 * count / total`` rounded half away from zero to 2 places, as double."""
    return half_up_ratio(_col(count).cast(_WIDE) * 10000, total).cast("double") / 100


def percent_half_even(count: Column | str, total: Column | str) -> Column:
    """``100 * count / total`` rounded half to even to 2 places, as double."""
    return half_even_ratio(_col(count).cast(_WIDE) * 10000, total).cast("double") / 100


def to_cents(amount_sum: Column | str) -> Column:
    """A decimal amount with at most two places as an exact integer of cents."""
    return (_col(amount_sum) * 100).cast(_WIDE)


def mean_half_up(amount_sum: Column | str, n: Column | str) -> Column:
    """Exact mean of a 2-place decimal, rounded half away from zero to 2 places.

    ``amount_sum`` is the exact decimal sum and ``n`` the number of values;
    the result is NULL when ``n`` is 0 or the sum is NULL.
    """
    nn = _col(n)
    return F.when(
        nn > 0, half_up_ratio(to_cents(amount_sum), nn).cast("double") / 100
    )


def exact_mean(value_sum: Column | str, n: Column | str) -> Column:
    """Unrounded mean of a decimal sum as a double (NULL when ``n`` is 0)."""
    nn = _col(n)
    return F.when(nn > 0, (_col(value_sum) / nn.cast(_WIDE)).cast("double"))


def normalise(c: Column | str) -> Column:
    """Address and street key: strip U+0020 at both ends, then upper-case.

    Tabs and no-break spaces are kept, as are inner spaces and abbreviations.
    """
    return F.upper(F.trim(_col(c)))


def title_case(c: Column | str) -> Column:
    """Lower-case, then upper-case the first letter of each space-separated word."""
    return F.initcap(F.lower(_col(c)))


def all_digits(c: Column | str) -> Column:
    """True when the string is one or more ASCII digits and nothing else."""
    return _col(c).rlike(r"\A[0-9]+\z")


def label(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact codes by their label; any other value passes through."""
    col = _col(c)
    out = None
    for code, text in mapping.items():
        out = (F.when(col == code, F.lit(text)) if out is None
               else out.when(col == code, F.lit(text)))
    return col if out is None else out.otherwise(col)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day = 86_400_000_000
    floor_days = _div(micros, F.lit(day)) - F.when(micros % day < 0, 1).otherwise(0)
    return F.date_from_unix_date(floor_days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day (0-23) of a timestamp, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / 3_600_000_000), F.lit(24)).cast("int")
