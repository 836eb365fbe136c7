"""Merging a made-up delivery: new, changed, repeated and missing violations."""

import tempfile

from citylens.plans.history import MERGED, merge_delivery
from citylens.schema import TABLE_SCHEMAS
from citylens.sources.tables import read_table
from tests.frames import frame


def tables(spark, statuses):
    return {t: frame(spark, TABLE_SCHEMAS[t], [{record_id: i, status: s} for i, s in statuses.items()])
            for t, (_, record_id, status) in MERGED.items()}


def test_merge_and_merge_again(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    delivery = tables(spark, {2: "open", 3: None, 4: "closed", 5: "Open"})
    got = merge_delivery(tables(spark, {1: "open", 2: "open", 3: "open", 5: "open"}), delivery, f"{out}/first")
    assert {tuple(r)[1:] for r in got.collect()} == {
        (1, "open", "kept"), (2, "open", "unchanged"), (3, None, "updated"), (4, "closed", "added"), (5, "Open", "updated")}
    assert got.count() == 3 * 5 and spark.read.parquet(f"{out}/first/change_log").count() == 3 * 3
    first = {t: read_table(spark, f"{out}/first", t) for t in MERGED}
    again = merge_delivery(first, delivery, f"{out}/second")
    assert again.where("change in ('added', 'updated')").count() == 0
    for t in MERGED:
        assert sorted(map(str, read_table(spark, f"{out}/second", t).collect())) == sorted(map(str, first[t].collect()))
