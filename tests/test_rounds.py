"""A round of enforcement goes on over a pause of exactly the given length, and ends beyond it."""

import datetime
import random

from citylens.plans import rounds
from citylens.plans.rounds import enforcement_rounds
from tests.frames import money, parking


def test_pauses_at_the_limit(spark):
    start = datetime.datetime(2024, 5, 5, 23, 50, tzinfo=datetime.timezone.utc)
    half = datetime.timedelta(minutes=30)
    least = datetime.timedelta(microseconds=1)
    times = [start, start, start + half, start + 2 * half, start + 3 * half + least]
    rows = [{"summons_number": n, "issued_at": t, "violation_precinct": "7", "street_name": " main st",
             "calculated_fine": money(n) if n else None} for n, t in enumerate(times)]
    got = enforcement_rounds(parking(spark, rows + rows[:2])).orderBy("started").collect()
    assert [(r["street"], r["tickets"], r["revenue"]) for r in got] == [("MAIN ST", 4, 6.0), ("MAIN ST", 1, 4.0)]
    assert got[0]["ended"] - got[0]["started"] == 2 * half


def test_rounds_over_many_days_match_joining_one_by_one(spark):
    rng = random.Random(5)
    start = datetime.datetime(1969, 12, 30, tzinfo=datetime.timezone.utc)
    rows = [{"summons_number": n, "issued_at": start + datetime.timedelta(minutes=rng.randrange(5 * 1440)),
             "violation_precinct": rng.choice("12"), "street_name": rng.choice(("A", "")), "calculated_fine": money(rng.choice((None, 5)))}
            for n in range(900)]
    left_out = [{"summons_number": 1000, "issued_at": start, "violation_precinct": "1"},
                {"summons_number": 1001, "issued_at": start, "street_name": "A"},
                {"summons_number": 1002, "violation_precinct": "1", "street_name": "A"}]
    frame = parking(spark, rows + rows[::3] + left_out)
    for minutes in (10, 60, 2000):
        want = []
        for r in sorted(rows, key=lambda r: (r["violation_precinct"], r["street_name"], r["issued_at"])):
            key, at, fine = (r["violation_precinct"], r["street_name"]), r["issued_at"], float(r["calculated_fine"] or 0)
            if want and want[-1][0] == key and at - want[-1][2] <= datetime.timedelta(minutes=minutes):
                want[-1] = (key, want[-1][1], at, want[-1][3] + 1, want[-1][4] + fine)
            else:
                want.append((key, at, at, 1, fine))
        got = enforcement_rounds(frame, minutes).selectExpr(
            "precinct", "street", "unix_micros(started)", "unix_micros(ended)", "tickets", "revenue").collect()
        since = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)
        micros = [(*key, *((t - since) // datetime.timedelta(microseconds=1) for t in (a, b)), n, fines) for key, a, b, n, fines in want]
        assert sorted(map(tuple, got)) == sorted(micros)


def test_tickets_are_shuffled_once_and_by_day(spark, monkeypatch):
    plans = []

    def materialise(df, keep=rounds.materialise):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return keep(df)

    monkeypatch.setattr(rounds, "materialise", materialise)
    start = datetime.datetime(2024, 5, 5, tzinfo=datetime.timezone.utc)
    rows = [{"summons_number": n, "issued_at": start, "violation_precinct": "7", "street_name": "A"} for n in range(9)]
    assert enforcement_rounds(parking(spark, rows)).count() == 1
    (plan,) = plans
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "day#" in exchanges[0]
