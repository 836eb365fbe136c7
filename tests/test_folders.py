"""Tables stored as folders of files, and a dashboard refreshed for other inputs."""

import json
import pathlib
import tempfile

from citylens.operators.graph import connected_components
from citylens.plans import overview, reports
from citylens.schema import TABLE_SCHEMAS
from citylens.sources.tables import read_table


def as_folders(spark, source, files=3):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in TABLE_SCHEMAS:
        read_table(spark, source, table).repartition(files).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_refresh_follows_filters_and_data(spark, sf0001):
    folder, out = as_folders(spark, sf0001, 1), tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def tickets(filters):
        reports.refresh_dashboard(spark, folder, out, filters)
        part, = pathlib.Path(out, "overview", "totals").glob("part-*.json")
        return json.loads(part.read_text())["parking"]

    def expected(filters):
        return overview.overview_totals(spark, folder, filters).first()["parking"]

    bronx, queens = {"borough": "Bronx"}, {"borough": "Queens"}
    assert tickets(bronx) == expected(bronx)
    assert tickets(queens) == expected(queens)
    read_table(spark, sf0001, "parking_violations").write.mode("append").parquet(f"{folder}/parking_violations.parquet")
    assert tickets(queens) == expected(queens)


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    from citylens.operators import graph

    rounds = []
    cut = graph._cut_lineage
    monkeypatch.setattr(graph, "_cut_lineage", lambda df: rounds.append(1) or cut(df))
    n = 2000
    links = spark.range(n).selectExpr("id as node", "explode(array(id, id + 1)) as hub")
    found = connected_components(spark.range(n).selectExpr("id as node"), links, "node", ["hub"])
    assert {r["component"] for r in found.collect()} == {0}
    assert len(rounds) < 40
