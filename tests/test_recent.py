"""Jobs that look back end right however records arrive: late, in small batches, over a restart."""

import os
import random
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from citylens.sources.tables import table_path
from citylens.streaming import recent
from citylens.testing import duckdb_rows, rows_match
from tests.conftest import scale_dir

JOBS = [(recent.hazard_alerts_stream, recent.HAZARD_ALERTS_SQL),
        (recent.housing_after_construction_stream, recent.HOUSING_AFTER_CONSTRUCTION_SQL)]


def arrive(feed: str, table: str, rows: pa.Table, number: int) -> None:
    path = f"{feed}/{table}-{number:03d}.parquet"
    pq.write_table(rows, path)
    os.utime(path, (1_700_000_000 + 10 * number,) * 2)


@pytest.mark.parametrize("job,sql", JOBS, ids=["alerts", "after-construction"])
def test_shuffled_arrivals_and_a_restart(spark, job, sql):
    source, feed, work = scale_dir("sf0.001"), *(tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    parts = {}
    for table in ("housing_violations", "dob_violations"):
        rows = pq.read_table(table_path(source, table))
        order = random.Random(1).sample(range(rows.num_rows), rows.num_rows)  # many records arrive late
        parts[table] = [rows.take(order[n::3]) for n in range(3)]
    for wave in ([0, 1], [2]):
        for table, pieces in parts.items():
            for n in wave:
                arrive(feed, table, pieces[n], n)
        got = job(spark, feed, f"{work}/out", f"{work}/checkpoint", files_per_batch=1)
    want = duckdb_rows(source, sql)
    ok, message = rows_match([tuple(r) for r in got.collect()], want, ordered=False)
    assert ok and want, message


@pytest.mark.parametrize("job,sql", JOBS, ids=["alerts", "after-construction"])
def test_whole_tables(spark, odd, job, sql):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    got = job(spark, odd, f"{work}/out", f"{work}/checkpoint")
    ok, message = rows_match([tuple(r) for r in got.collect()], duckdb_rows(odd, sql), ordered=False)
    assert ok, message


def records(spark, rows):
    """Records of one building: (day, id, batch), each both looked back to and looking back."""
    return spark.createDataFrame(rows, "day long, id long, batch int").selectExpr(
        "'7' AS place", f"day * {recent.DAY} AS time", "id", "cast(null AS string) AS label", "true AS is_mark",
        "true AS is_subject", "batch")


def test_places_are_compared_without_python(spark):
    found = recent.look_back(records(spark, [(1, 1, 0), (30, 2, 0), (31, 3, 0), (31, 4, 0)]), 30)
    assert {(r.id, r.recent, r.latest) for r in found.collect()} == {(1, 1, 1), (2, 2, 2), (3, 3, 4), (4, 3, 4)}
    plan = found._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan  # a call for each place takes hours on large tables


def test_a_batch_returns_only_what_it_changes(spark):
    # The violation of day 20 arrives last: it raises those of the 30 days after it.
    arrived = records(spark, [(1, 1, 0), (25, 2, 0), (49, 3, 0), (50, 4, 0), (300, 5, 0), (20, 6, 1)])
    found = recent.look_back(arrived, 30, 1).collect()
    assert sorted((r.id, r.recent, r.latest) for r in found) == [(2, 3, 2), (3, 3, 3), (6, 2, 6)]
