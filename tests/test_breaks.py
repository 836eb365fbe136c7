"""Breaks in ticket counts equal a plain search with exact fractions."""

import datetime
import math
import random
from fractions import Fraction

import numpy as np
import pytest

from citylens.plans.breaks import series_breaks, ticket_breaks
from tests.frames import parking


def plain_breaks(tickets, start=0):
    n = len(tickets)
    if n < 56:
        return []
    means = {w: Fraction(sum(tickets[w::7]), len(tickets[w::7])) for w in range(7)}
    away = [t - means[i % 7] for i, t in enumerate(tickets)]
    sums = [abs(sum(away[:i + 1])) for i in range(n)]
    spread = math.sqrt(sum(a * a for a in away) / n)
    cut = sums.index(max(sums)) + 1
    if not spread or max(sums) / (spread * math.sqrt(n)) <= 1.36:
        return []
    left, right = tickets[:cut], tickets[cut:]
    return [(start + cut, sum(left) / cut, sum(right) / len(right), float(max(sums)) / (spread * math.sqrt(n))),
            *plain_breaks(left, start), *plain_breaks(right, start + cut)]


@pytest.mark.parametrize("seed", range(12))
def test_series_breaks_match_a_plain_search(seed):
    rng = random.Random(seed)
    levels = [rng.randint(0, 6) for _ in range(4)]
    tickets = [max(0, levels[i * 4 // 260] + rng.randint(0, 2) + (i % 7 == 6) * 3) for i in range(260 - seed)]
    got, want = sorted(series_breaks(np.array(tickets))), sorted(plain_breaks(tickets))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert a == pytest.approx(b)


def test_precincts(spark):
    start = datetime.datetime(2024, 1, 1, 12, tzinfo=datetime.timezone.utc)
    rows, number = [], 0
    for day in range(100):
        for precinct, n in (("9", 1 if day < 60 else 5), ("0", 2), (None, 1)):
            for _ in range(n):
                number += 1
                row = {"summons_number": number, "violation_precinct": precinct,
                       "issued_at": start + datetime.timedelta(days=day)}
                rows += [row, row]  # each ticket arrives twice
    got = ticket_breaks(parking(spark, rows)).collect()
    assert [(r["precinct"], r["day"], r["before"], r["after"]) for r in got] == [("9", datetime.date(2024, 3, 1), 1.0, 5.0)]
    assert ticket_breaks(parking(spark, [])).collect() == []
