"""Misspelt streets are linked exactly where one typing error separates them."""

import random
import re

from citylens.plans.misspelt import misspelt_links
from tests.frames import dob, housing, parking


def one_error(a: str, b: str) -> bool:
    """One character inserted, left out or replaced, or two neighbours swapped: tried one by one."""
    letters = sorted(set(b))
    made = {a[:i] + a[i + 1:] for i in range(len(a))}
    made |= {a[:i] + c + a[j:] for i in range(len(a) + 1) for j in (i, i + 1) for c in letters}
    made |= {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    return a != b and b in made


def digits(street: str) -> str:
    return "".join(c for c in street if c in "0123456789")


def test_links_match_trying_every_error(spark):
    rng = random.Random(3)
    streets = sorted({"".join(rng.choices("AB12", k=rng.randint(0, 5))) for _ in range(90)}) + ["É STREET", "E STREET"]
    held = {}
    rows = {"parking": [], "housing": [], "dob": []}
    for house in ("1", "2"):
        for street in streets:
            for agency in rows:
                n = rng.choice((0, 0, 1, 2))
                rows[agency] += [(house, street)] * n
                if n:
                    held.setdefault((house, street), {})[agency] = n
    got = misspelt_links(
        parking(spark, [{"house_number": h, "street_name": s} for h, s in rows["parking"]] + [{"house_number": "1"}]),
        housing(spark, [{"housenumber": h, "streetname": s} for h, s in rows["housing"]]),
        dob(spark, [{"house_number": h, "street": s} for h, s in rows["dob"]])).collect()
    want = {(h, s, agency, other, counts[agency], sum(n for a, n in found.items() if a != agency))
            for (h, s), counts in held.items() if len(counts) == 1 for agency in counts
            for (at, other), found in held.items()
            if at == h and set(found) != {agency} and digits(s) == digits(other) and one_error(s, other)}
    assert len(want) > 40
    assert sorted(map(tuple, got)) == sorted(want)


def test_characters_are_left_out_of_streets_not_addresses(spark):
    df = misspelt_links(
        parking(spark, [{"house_number": str(n), "street_name": "MAIN ROAD"} for n in range(9)]),
        housing(spark, [{"housenumber": str(n), "streetname": "MAN ROAD"} for n in range(4, 6)]), dob(spark, []))
    assert len(df.collect()) == 4
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    listed = plan.split("Generate explode")[1:]
    assert listed
    for below in listed:
        assert re.search(r"HashAggregate\(keys=\[(.*?)#\d+(.*?)\]", below).groups() == ("street", "")
    assert plan.count("Scan ExistingRDD") == 3  # each table is read once
