"""Owner networks equal a brute-force union-find over the same memberships."""

from pyspark.sql import functions as F

from citylens.functions.columns import normalise
from citylens.operators.graph import connected_components
from citylens.plans import addresses
from citylens.sources.tables import Tables
from tests.conftest import scale_dir


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for n, hub in edges:
        by_hub.setdefault(hub, []).append(n)
    for members in by_hub.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in comp.values() for n in ms}


def test_small_chain_and_star(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "regId string")
    edges = spark.createDataFrame(
        [("a", "h1", ""), ("b", "h1", ""), ("b", "h2", ""), ("c", "h2", ""),
         ("d", "h3", ""), ("e", "h3", ""), ("f", "h3", ""), ("g", "h9", "")],
        "regId string, house string, street string")
    got = {r[0]: r[1] for r in connected_components(nodes, edges, "regId",
                                                    ["house", "street"]).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "d", "g": "g"}


def test_matches_union_find_on_odd_tables(spark):
    h = Tables(spark, scale_dir("odd")).housing()
    reg = F.col("registrationid")
    regs = h.where(reg.isNotNull() & (reg != "0"))
    nodes = {r[0] for r in regs.select("registrationid").distinct().collect()}
    edges = [(r[0], (r[1], r[2])) for r in regs.where(
        F.col("housenumber").isNotNull() & F.col("streetname").isNotNull()).select(
        "registrationid", normalise("housenumber"), normalise("streetname")).distinct().collect()]
    want = union_find(nodes, edges)
    got = {r[0]: (r[1], r[2]) for r in addresses.landlord_components(h).collect()}
    assert got == want
