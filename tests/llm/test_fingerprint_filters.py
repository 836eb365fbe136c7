"""Filters on the likeness of fingerprints do not repeat the work of making them."""

from pyspark.sql import functions as F

from citylens.llm.winnowing import likeness, with_fingerprint


def test_a_filter_on_likeness_makes_each_fingerprint_once(spark):
    base = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(1, base, base + " end"), (2, base, "all else"), (3, None, "")], "id int, text string, other string")
    both = with_fingerprint(with_fingerprint(docs), "other", "other_fingerprint")
    alike = both.withColumn("near", likeness("fingerprint", "other_fingerprint")).where(F.col("near") > 0.5)
    plan = alike._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 4  # two for each of the two texts
    assert sorted(r.id for r in alike.collect()) == [1, 3]
