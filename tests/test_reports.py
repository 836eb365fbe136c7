"""Reports write every panel as JSON; the refresh resumes after a stop."""

import tempfile

import pytest

from citylens.filters import Filters
from citylens.plans import reports
from citylens.sources import sinks
from citylens.sources.tables import Tables
from citylens.testing import rows_match

EXPECTED = {"overview": 2, "parking": 10, "housing": 9, "dob": 6, "combined": 7}


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_panels_round_trip_through_json(spark, sf0001):
    out = fresh()
    got = reports.write_report(spark, sf0001, out, "parking", {"borough": "Bronx"})
    counts = dict(tuple(r) for r in got.collect())
    assert list(counts) == list(reports.parking.PANELS)
    panels = reports.parking_panels(Tables(spark, sf0001), Filters.of({"borough": "Bronx"}))
    for name, df in panels.items():
        back = spark.read.schema(df.schema).json(f"{out}/parking/{name}")
        ok, msg = rows_match([tuple(r) for r in back.collect()], [tuple(r) for r in df.collect()])
        assert ok, f"{name}: {msg}"
        assert counts[name] == df.count()


def test_null_fields_are_written(spark, sf0001):
    out = fresh()
    reports.write_report(spark, sf0001, out, "parking")
    text = spark.read.text(f"{out}/parking/borough").collect()
    assert any('"borough":null' in r[0] for r in text)


def test_fixed_panels_have_fixed_sizes(spark, sf0001):
    out = fresh()
    got = dict(tuple(r) for r in reports.write_report(spark, sf0001, out, "housing").collect())
    assert got["borough_class"] == 5 and got["borough_category"] == 5
    assert got["rent_impairing"] == 4


def test_refresh_resumes_after_a_stop(spark, sf0001, monkeypatch):
    out = fresh()
    real = sinks.write_json
    calls = {"n": 0}

    def flaky(df, path, single_file=True):
        calls["n"] += 1
        if calls["n"] > 5 and "/_manifest/" not in path:
            raise RuntimeError("stopped")
        return real(df, path, single_file)

    monkeypatch.setattr(reports, "write_json", flaky)
    with pytest.raises(RuntimeError):
        reports.refresh_dashboard(spark, sf0001, out)
    monkeypatch.setattr(reports, "write_json", real)
    first = {(r[0], r[1]) for r in reports._manifest(spark, out).collect()}
    assert 0 < len(first) < 34

    written = []

    def tracking(df, path, single_file=True):
        written.append(path)
        return real(df, path, single_file)

    monkeypatch.setattr(reports, "write_json", tracking)
    result = reports.refresh_dashboard(spark, sf0001, out)
    rows = [tuple(r) for r in result.collect()]
    assert len(rows) == 34 and len({(r[0], r[1]) for r in rows}) == 34
    assert all(f"/{r}/{p}" not in " ".join(written) for r, p in first)
    per_report = {}
    for r, _, _ in rows:
        per_report[r] = per_report.get(r, 0) + 1
    assert per_report == EXPECTED

    again = fresh()
    clean = {(r[0], r[1]): r[2]
             for r in reports.refresh_dashboard(spark, sf0001, again).collect()}
    assert clean == {(r[0], r[1]): r[2] for r in rows}


def test_a_refresh_prepares_only_what_missing_panels_need(spark, sf0001, monkeypatch):
    made = []
    monkeypatch.setattr(reports.combined, "materialise", lambda df: made.append(df.columns) or df)
    t = Tables(spark, sf0001)
    assert list(reports.combined_panels(t, Filters(), ["geocoding"])) == ["geocoding"]
    assert made == []
    assert list(reports.combined_panels(t, Filters(), ["urban_distress", "slumlord_index"])) == [
        "urban_distress", "slumlord_index"]
    assert len(made) == 1
    assert list(reports.parking_panels(t, Filters(), [])) == []


def test_failed_panel_fails_the_report(spark, sf0001, monkeypatch):
    def boom(df, path, single_file=True):
        raise RuntimeError("panel failed")

    monkeypatch.setattr(reports, "write_json", boom)
    with pytest.raises(RuntimeError):
        reports.write_report(spark, sf0001, fresh(), "dob")
