"""Mix sources to target weights by weighted sampling without replacement.

Each source gets a share of a word budget by its weight.  A source whose target
exceeds its own size is used in complete passes (epochs) first.  The remaining
part of the target comes from documents in the order of exponential keys with
the document's quality weight as rate (Efraimidis and Spirakis), so better
documents are likelier to come early.

Running sums in key order need no task that holds a whole source: keys fall
into equal bins, bin totals give each bin its offset, and only the documents
of one bin are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.cotraining import fit_quality, with_quality
from citylens.llm.tables import read_table
from citylens.sources.sinks import materialise

#: Bins of the keys of one source.
KEY_BINS = 1024
#: Keys of documents with about these weights are spread over equal shares of the bins.
SPREAD = (1.0, 0.1, 0.01, 0.001)
WORD = "[^\\x20\\x09-\\x0D]+"


def word_count(text: str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Add each source's target: its weighted share of all words, at most ``most`` times its size.

    What a capped source cannot take is shared by weight among the others.
    With sources in the order of cap per weight, those up to some point are
    capped, and all others get the same number of words per unit of weight.
    There is one row for each source, so these windows stay small.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    cap = (F.lit(most) * F.col("source_size")).cast("double")
    listed = (sources.withColumn("_w", F.element_at(
                  cycle, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
              .withColumn("_cap", cap).withColumn("_ratio", cap / F.col("_w")))
    all_rows = Window.orderBy("_ratio", F.col("source").isNull(), "source")
    before = all_rows.rowsBetween(Window.unboundedPreceding, -1)
    total, rest = F.sum("source_size").over(Window.partitionBy()), F.sum("_w").over(Window.partitionBy())
    level = ((total - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / (rest - F.coalesce(F.sum("_w").over(before), F.lit(0.0))))
    levels = listed.withColumn("_level", level)
    reached = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_level"))).over(
        Window.partitionBy())["_level"]
    return (levels.withColumn("target", F.least("_cap", F.coalesce(reached * F.col("_w"), "_cap")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3,
                seed: int = 7) -> DataFrame:
    """Return how often the mix uses each row of ``docs``.

    ``docs`` needs doc_id, source and text, and may have ``weight``, a positive
    sampling weight (null, missing or not above 0: the least of 1e-6 and 1,
    that is 1e-6 for bad values and 1 for missing ones).  Weights go to the
    sources by code point, null last, repeating.  Returns doc_id, source, size
    (words), source_size, target, copies and taken (copies x size).  A source's
    taken words differ from its target by at most half the document at the
    cut.  Null and empty texts have size 0; so does a source of only these,
    and its target is 0.  The result depends on ids, texts and ``seed`` alone,
    not on partitions; repeated rows count as documents of their own.  An empty
    table gives an empty result.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(1.0)), F.lit(1e-6)) if "weight" in docs.columns else F.lit(1.0)
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text"))  # a null leaves the hash as it is
    uniform = (F.pmod(F.xxhash64("doc_id", unnamed, "source", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    share = sum(1 - F.exp(-F.col("_key") * w) for w in SPREAD) / len(SPREAD)
    sized = materialise(docs.select(
        "doc_id", "source", word_count("text").alias("size"), (-F.log(uniform) / weight).alias("_key"))
        .withColumn("_bin", F.least(F.floor(share * KEY_BINS), F.lit(KEY_BINS - 1))))
    bins = sized.groupBy("source", "_bin").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bins.withColumn("_offset", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    targets = source_targets(bins.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, most)
    plan = (offsets.alias("o").join(targets.alias("t"), F.expr("o.source <=> t.source"))
            .select("o.source", "_bin", "_offset", "source_size", "target"))
    within = (Window.partitionBy("source", "_bin").orderBy("_key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    summed = sized.withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - F.col("_epochs") * F.col("source_size")
    middle = F.col("_offset") + F.col("_before") + F.col("size") / 2
    return (summed.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source and d._bin = p._bin"))
            .withColumn("_epochs", epochs)
            .withColumn("copies", (F.col("_epochs") + F.when(middle < left, 1).otherwise(0)).cast("int"))
            .select("doc_id", "d.source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def source_mix_job(spark: SparkSession, source: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, good documents first.

    The weights are a classifier's, so documents without labels have one too.
    """
    docs = read_table(spark, source, "documents")
    weighted = with_quality(docs, fit_quality(docs, read_table(spark, source, "labels")))
    return mix_sources(weighted).select("doc_id", "size", "source_size", "target", "taken", "copies")
