"""From raw documents to packed training sequences.

Each stage reads what the one before has kept, and its own result is written
before the next one starts, so a failed run can go on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.mixing import mix_sources
from citylens.llm.near_copies import without_near_copies
from citylens.llm.packing import pack_documents, tokenizer_path
from citylens.llm.passages import remove_repeated_passages
from citylens.llm.cotraining import fit_quality, keep_good, with_quality
from citylens.llm.tables import read_table
from citylens.sources.sinks import scratch_folder


def drop_poor(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that are neither of low quality nor toxic."""
    return keep_good(docs, fit_quality(docs, read_table(spark, source, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    return without_near_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without the passages that an earlier one holds."""
    other = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    kept = remove_repeated_passages(docs, carry=other)
    columns = {"doc_id": F.col("row.doc_id"), "text": F.col("kept_text"),
               "n_chars": F.length("kept_text").cast("long")} | {c: F.col("row")[c] for c in other}
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents as often as the mix of sources uses them, good ones first.

    A classifier gives the weights, so documents without labels have one too.
    Rows that share an id are used equally often; those without one are told
    apart by their text.
    """
    models = fit_quality(read_table(spark, source, "documents"), read_table(spark, source, "labels"))
    unnamed = F.xxhash64("text").bitwiseOR(F.lit(-(1 << 62)))
    keyed = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    weighted = with_quality(keyed.select(F.col("_id").alias("doc_id"), "source", "text", "lang", "n_chars"), models)
    copies = (mix_sources(weighted).where("copies > 0")
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies")))
    return keyed.join(copies, "_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The documents' token pieces and their places in training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", drop_poor),
    ("n-gram Jaccard join", drop_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("mixing sources to target weights", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs, folder = read_table(spark, source, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
