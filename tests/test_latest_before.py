"""The latest value before each row is the same however a group is spread over tasks."""

import random
import re

from citylens.operators.core import latest_before


def test_a_hot_group_over_many_partitions(spark):
    rng = random.Random(2)
    rows = [("hot" if rng.random() < 0.8 else f"g{rng.randrange(5)}", t, t if rng.random() < 0.05 else None)
            for t in rng.sample(range(5000), 3000)]
    wide = spark.createDataFrame(rows, "place string, time int, mark int").repartition(20)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.place, r.time): r["_latest"] for r in latest_before(wide, ["place"], "time", "mark").collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    latest = {}
    for place, time, mark in sorted(rows, key=lambda r: r[1]):
        latest[place] = mark if mark is not None else latest.get(place)
        assert got[place, time] == latest[place]
    assert len(got) == len(rows)


def test_equal_rows_count_once_and_rows_without_a_group_get_nothing(spark):
    rows = [("a", 1, 1), ("a", 1, 1), ("a", 2, None), ("a", 2, None), ("a", 2, None), ("b", 2, None), ("b", None, None),
            ("b", None, None), (None, 1, 1)]
    got = latest_before(spark.createDataFrame(rows, "place string, time int, mark int").repartition(3), ["place"], "time", "mark")
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("a", 1, 1, 1), ("a", 2, None, 1), ("b", 2, None, None), ("b", None, None, None), (None, 1, 1, None)]


def test_partitions_hand_over_their_ends_only(spark):
    rows = spark.range(100).selectExpr("id % 50 as place", "id as time", "id as mark")
    plan = latest_before(rows, ["place"], "time", "mark")._jdf.queryExecution().sparkPlan().toString()
    by_partition = [line for line in plan.splitlines() if "Aggregate(key" in line and "min(" in line]
    assert by_partition and all(re.search(r"keys?=\[_pid#\d+\w*\]", line) for line in by_partition)
