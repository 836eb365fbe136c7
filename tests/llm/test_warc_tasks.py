"""Archives are read by as many tasks as they have ranges."""

import tempfile

from citylens.llm.warc import read_warc, write_warc


def test_each_range_has_a_task_to_go_to(spark):
    pages = spark.createDataFrame([(i, "u", f"page {i * 7919} " * 300, i) for i in range(300)], "page_id long, url string, html string, archive int")
    manifest = write_warc(pages.coalesce(1), tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    split = manifest.first()["bytes"] // 20
    records = read_warc(manifest, split_bytes=split)
    assert records.rdd.getNumPartitions() >= 20
    assert records.count() == 300
