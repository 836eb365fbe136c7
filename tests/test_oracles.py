"""Every job with reference SQL returns what the SQL states, on two datasets."""

import pytest

from citylens.testing import duckdb_rows, rows_match
from tests.conftest import scale_dir
from tests.registry import ORACLES

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name,job,sql,ordered", ORACLES, ids=[o[0] for o in ORACLES])
def test_matches_reference_sql(spark, dataset, name, job, sql, ordered):
    source = scale_dir(dataset)
    got = [tuple(r) for r in job(spark, source).collect()]
    want = duckdb_rows(source, sql)
    ok, msg = rows_match(got, want, ordered=ordered)
    assert ok, f"{name} on {dataset}: {msg}"
