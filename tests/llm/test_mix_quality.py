"""The mix of sources prefers good documents, also those without labels."""

import random
import tempfile

from citylens.llm.mixing import source_mix_job


def test_poor_documents_are_taken_less_often(spark):
    rng = random.Random(4)
    # Made-up documents; every fourth is poor, and only the first 1,500 have labels.
    texts = [" ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) + "!!" * (i % 4 == 0) for _ in range(60)) for i in range(3000)]
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id long, text string, source string").write.parquet(
        f"{source}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(1500)], "doc_id long, quality int, toxic int").write.parquet(
        f"{source}/labels.parquet")
    got = [r for r in source_mix_job(spark, source).collect() if r.doc_id >= 1500]
    part = [r for r in got if r.target < r.source_size]
    share = lambda rows: sum(r.copies for r in rows) / len(rows)
    assert share([r for r in part if r.doc_id % 4 == 0]) < 0.5 * share([r for r in part if r.doc_id % 4])


def test_the_mix_does_not_depend_on_how_the_table_is_stored(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=40)), f"host{i % 2}.long.example", 7.0) for i in range(400)]
    labels = [(i, int(i % 3 > 0), 0) for i in range(0, 400, 2)]
    taken = []
    for files in (1, 7):
        source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        docs = spark.createDataFrame(rows[::-1] if files > 1 else rows, "doc_id long, text string, source string, weight double")
        docs.repartition(files).write.parquet(f"{source}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{source}/labels.parquet")
        taken.append(sorted((r.doc_id, r.taken) for r in source_mix_job(spark, source).collect()))
    assert taken[0] == taken[1]
