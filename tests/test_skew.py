"""Hot keys: one address and one owner registration hold a third of the rows.

Results must equal brute-force answers computed in plain Python on the same
made-up rows.
"""

from collections import Counter, defaultdict

from citylens.plans import addresses
from tests.frames import housing as housing_rows
from tests.frames import money

HOT = ("1", "MERIDIAN AVENUE")


def make_rows():
    parking, housing, dob = [], [], []
    for i in range(300):
        hot = i % 3 == 0
        house, street = HOT if hot else (str(i % 17), f"STREET {i % 11}")
        spelled = street.lower() if i % 2 else f" {street} "
        parking.append({"house_number": house, "street_name": spelled,
                        "calculated_fine": money(50 + i % 4), "borough": "Queens"})
        housing.append({"housenumber": house, "streetname": street,
                        "class": "ABCI"[i % 4], "registrationid": "R1" if hot else f"R{i % 23}"})
        dob.append({"house_number": house, "street": street, "violation_type": f"T{i % 5}"})
    return parking, housing, dob


def key(h, s):
    return (h.strip(" ").upper(), s.strip(" ").upper())


def test_owner_networks_with_a_hot_registration(spark):
    p, h, d = make_rows()
    got = {r["regId"]: (r["component"], r["component_size"])
           for r in addresses.landlord_components(housing_rows(spark, h)).collect()}
    members = defaultdict(set)
    for row in h:
        members[key(row["housenumber"], row["streetname"])].add(row["registrationid"])
    parent = {r["registrationid"]: r["registrationid"] for r in h}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for regs in members.values():
        regs = sorted(regs)
        for r in regs[1:]:
            a, b = find(regs[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for r in parent:
        groups[find(r)].append(r)
    want = {r: (min(g), len(g)) for g in groups.values() for r in g}
    assert got == want
