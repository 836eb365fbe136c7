"""Problem sets and their lift equal a count of every combination."""

import math
import random
from itertools import combinations

import pytest

from citylens.plans.problem_sets import problem_sets
from tests.frames import dob, housing


def test_sets_match_counting_every_combination(spark):
    rng = random.Random(5)
    problems, home, site = {}, [], []
    for n in range(150):
        for kind in rng.sample("PQRS", rng.randint(0, 4)):
            home.append({"housenumber": str(n), "streetname": " main", "violation_category": kind})
            problems.setdefault(n, set()).add("housing " + kind)
        for kind in rng.sample("XYZ", rng.choice((0, 0, 1, 3))):
            site += [{"house_number": f"{n} ", "street": "MAIN", "violation_type": kind}] * 2
            problems.setdefault(n, set()).add("dob " + kind)
    home += [{"housenumber": "1", "streetname": "OTHER"}, {"housenumber": "1", "violation_category": "P"}]
    total, support = len(problems), 0.2
    names = sorted(set().union(*problems.values()))
    share = {name: sum(name in p for p in problems.values()) / total for name in names}
    want = {}
    for size in range(2, len(names) + 1):
        for chosen in combinations(names, size):
            n = sum(p.issuperset(chosen) for p in problems.values())
            if n * 5 >= total:
                want[" + ".join(chosen)] = (size, n, n / total / math.prod(share[c] for c in chosen))
    got = {r["problems"]: tuple(r)[1:] for r in problem_sets(housing(spark, home), dob(spark, site), support).collect()}
    assert got.keys() == want.keys() and len(want) > 5
    for name, values in want.items():
        assert got[name] == pytest.approx(values)


def test_no_problems(spark):
    assert problem_sets(housing(spark, []), dob(spark, [])).collect() == []
