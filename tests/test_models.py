"""Learned jobs: clusters are nearest-centre partitions; the ticket model
generalises to held-out tickets."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from citylens.plans import models
from citylens.sources.tables import Tables
from tests.frames import dob as dob_rows


def test_every_point_is_in_its_nearest_cluster(spark, sf001):
    dob = Tables(spark, sf001).dob()
    assigned = models.assign_clusters(dob, k=8).collect()
    assert assigned
    for r in assigned:
        d = [(r["x_km"] - c[0]) ** 2 + (r["y_km"] - c[1]) ** 2 for c in r["centers"]]
        assert d[r["cluster"]] <= min(d) + 1e-6


def test_cluster_summary_covers_all_located_rows(spark, sf001):
    dob = Tables(spark, sf001).dob()
    summary = models.geo_kmeans(dob, k=8)
    clusters = summary.where("cluster IS NOT NULL")
    assert clusters.agg(F.sum("violations")).first()[0] == models.located_points(dob).count()
    assert clusters.count() == 8


def test_rows_without_a_real_place_are_counted_apart(spark):
    places = [(40.7, -73.9), (40.8, -73.8), (40.6, -74.0)]
    rows = [{"latitude": a, "longitude": b, "borough": "Bronx"} for a, b in
            [*places, (0.0, 0.0), (40.7, 0.0), (None, -73.9)]]
    got = [tuple(r) for r in models.geo_kmeans(dob_rows(spark, rows), k=2).collect()]
    assert got[-1] == (None, 2, None, None, None, None, "Bronx")
    assert sum(r[1] for r in got[:-1]) == 3
    only = models.geo_kmeans(dob_rows(spark, rows[3:])).collect()
    assert [r["violations"] for r in only] == [2]


def test_high_value_model_held_out_accuracy(spark, sf001):
    parking = Tables(spark, sf001).parking()
    model, test = models.split_train(parking)
    acc = models.holdout_accuracy(model, test).first()
    assert acc["rows"] > 100
    assert acc["accuracy"] >= 0.85


def test_every_unlabelled_ticket_is_scored(spark, sf001):
    parking = Tables(spark, sf001).parking()
    scored = models.high_value_classifier(parking)
    assert scored.count() == parking.where(F.col("is_high_value").isNull()).count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_expression_scoring_equals_the_fitted_model(spark, sf0001):
    parking = Tables(spark, sf0001).parking()
    model, test = models.split_train(parking)
    ours = {r["summons_number"]: r["probability"]
            for r in models.score(model, test).select("summons_number", "probability").collect()}
    features = PipelineModel(stages=model.stages[:-1]).transform(test)
    lr = model.stages[-1]
    for r in features.select("summons_number", "features").collect():
        want = float(lr.predictProbability(r["features"])[1])
        assert abs(ours[r["summons_number"]] - want) < 1e-9
