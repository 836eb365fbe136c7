"""The corpus pipeline and its stages on made-up documents with odd rows."""

import collections
import random
import tempfile

import pytest

import corpus_pipeline
from citylens.llm.packing import SEQUENCE_TOKENS

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, copies string"


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefgh") + str(rng.randrange(400)) for _ in range(n))


def saved(spark, rows, marks):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{source}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{source}/labels.parquet")
    return source


@pytest.fixture(scope="module")
def source(spark):
    texts = {i: prose(40 + i % 60, i) for i in range(400)}
    texts |= {i: texts[i] + " awfulword" for i in range(0, 400, 8)}
    passage = prose(60, 1000)
    texts |= {400: texts[1], 401: texts[2] + " end", 402: passage + " " + prose(50, 1001), 403: prose(50, 1002) + " " + passage,
              404: None, 405: "", 406: " \n", 407: prose(6000, 1003)}
    rows = [(i, t, "en", None if i % 9 == 0 else f"s{i % 2}", None, "clash", None) for i, t in texts.items()]
    rows += [rows[3], (None, prose(70, 1004), None, None, None, None, None)]
    return saved(spark, rows, [(i, 1, int(i % 8 == 0)) for i in range(300)])


def test_each_stage_keeps_what_it_should(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    clean = {i for i in range(400) if i % 8}
    kept = corpus_pipeline.drop_poor(spark, docs, source).checkpoint()
    ids = {r.doc_id for r in kept.collect()}
    assert clean <= ids and not ids & set(range(0, 400, 8))
    single = corpus_pipeline.drop_near_copies(spark, kept, source).checkpoint()
    count = collections.Counter(r.doc_id for r in single.collect())
    assert clean <= set(count) and not {400, 401} & set(count) and set(count.values()) == {1} and None in count
    trimmed = corpus_pipeline.drop_repeated_passages(spark, single, source).checkpoint()
    texts = {r.doc_id: r.text for r in trimmed.collect()}
    assert len(texts[402].split()) == 110 and len(texts[403].split()) == 50 and len(texts) == len(count)
    mixed = corpus_pipeline.mix(spark, trimmed, source).checkpoint()
    assert {r.doc_id for r in mixed.collect()} <= set(texts) and mixed.columns == docs.columns
    used = {r.source for r in mixed.collect()}
    assert used == {None, "s0", "s1"}


def test_documents_without_an_id_are_mixed_in(spark):
    source = saved(spark, [(None, "a b c", None, None, None, None, None)], [])
    docs = spark.read.parquet(f"{source}/documents.parquet")
    assert corpus_pipeline.mix(spark, docs, source).count() == 1


def test_whole_pipeline(spark, source):
    pieces = corpus_pipeline.run(spark, source).collect()
    filled = collections.Counter()
    for r in pieces:
        filled[r.sequence_id] += r.length
    assert pieces and max(filled.values()) <= SEQUENCE_TOKENS
    empty = saved(spark, [], [])
    assert corpus_pipeline.run(spark, empty).count() == 0
