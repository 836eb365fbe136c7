"""How filters of a corpus interact: what each one removes, whatever runs before it.

1. Each filter's failing rows are stored as a table of ids.
2. Anti-joins with those tables leave, for every set of earlier filters, the
   rows that are still there for a filter to remove.  Rows and tables are dealt
   out by id once; a row takes part once for each set that has not removed it.
3. Semi-joins with the good and the toxic rows give the losses of labelled ones.
4. The counts of all sets give every step of every order by addition.

Work per row follows the number of sets of filters, so this suits a handful of
filters; the texts are read once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.tables import read_table
from citylens.sources.sinks import materialise

_SPACES = " \t\n\v\f\r"


def measured(docs: DataFrame, part: str = "source") -> DataFrame:
    """What the filters look at, one stored row for each row of ``docs``.

    Returns row (a number of its own), doc_id, part, n_chars, n_words,
    n_distinct, n_capitals, has_symbol and text_key.  Null texts and parts are
    empty.  Words are runs of characters other than ASCII white space.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    return materialise(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.char_length(text).alias("n_chars"),
        F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct"),
        F.char_length(F.regexp_replace(text, "[^A-Z]+", "")).alias("n_capitals"),
        text.rlike("[#$%&*|]").alias("has_symbol"), F.unhex(F.sha2(text, 256)).alias("text_key")))


def later_copies(rows: DataFrame) -> DataFrame:
    """Ids of the ``measured`` rows whose text a row with a smaller doc_id holds too.

    Rows without a doc_id come after all others, and none before another.
    """
    firsts = (rows.groupBy("text_key").agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .where("_n > 1 and _first is not null").drop("_n"))
    return rows.join(firsts, "text_key").where("doc_id is null or doc_id > _first").select("row")


def removals(rows: DataFrame, failing: Mapping[str, DataFrame], marked: Mapping[str, DataFrame]) -> DataFrame:
    """What each filter removes after each set of others: (part, filter, earlier, removed, <marks>_lost).

    ``failing`` maps a filter's name to the ids (column ``row``) that fail it;
    ``marked`` maps a mark to the ids that bear it, counted apart.  ``earlier``
    is the sorted set of filters that ran before.  Combinations that remove
    nothing have no row.
    """
    members = rows.select("row", "part")
    left = reduce(DataFrame.unionByName, [
        members.join(ids, "row", "left_semi").withColumn("filter", F.lit(name)) for name, ids in failing.items()])
    left = left.withColumn("earlier", F.array().cast("array<string>"))
    for name, ids in sorted(failing.items()):
        # Every other filter runs either later or earlier; earlier, it has taken the rows that fail it.
        runs = F.when(F.col("filter") == name, F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
        left = left.withColumn("_ran", F.explode(runs))
        left = left.join(ids.select(F.col("row").alias("_gone")), (F.col("row") == F.col("_gone")) & F.col("_ran"),
                         "left_anti")
        left = left.withColumn("earlier", F.when(F.col("_ran"), F.array_append("earlier", F.lit(name)))
                               .otherwise(F.col("earlier"))).drop("_ran")
    counts = [left.withColumn("_of", F.lit("removed"))] + [
        left.join(ids, "row", "left_semi").withColumn("_of", F.lit(f"{mark}_lost")) for mark, ids in marked.items()]
    return reduce(DataFrame.unionByName, counts).groupBy("part", "filter", "earlier").agg(
        *[F.count_if(F.col("_of") == name).alias(name) for name in ("removed", *(f"{m}_lost" for m in marked))])


def audit_orders(rows: DataFrame, failing: Mapping[str, DataFrame], marked: Mapping[str, DataFrame]) -> DataFrame:
    """Every step of every order of the filters, in each part of the corpus.

    Returns part, filter_order, step (from 1), filter, kept (rows left after
    this step), removed, redundant (rows that fail the filter but were gone),
    unique_fails (rows that fail this filter alone), <mark>_lost, and shapley:
    what the filter removes, summed over all orders.  An empty table gives an
    empty result.  Filter names are single characters.
    """
    names = sorted(failing)
    lost = [f"{mark}_lost" for mark in marked]

    def key(name: Column, earlier: Column) -> Column:
        return F.concat(name, F.array_join(earlier, ""))

    found = materialise(removals(rows, failing, marked)).groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct(
        key(F.col("filter"), F.col("earlier")), F.struct("removed", *lost)))).alias("_found"))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    steps = (rows.groupBy("part").agg(F.count(F.lit(1)).alias("_rows")).join(found, "part", "left")
             .withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1))))

    def count(earlier: Column, of: str) -> Column:
        return F.coalesce(F.try_element_at("_found", key(F.col("filter"), earlier))[of], F.lit(0))

    before = F.array_sort(F.filter(F.split(F.substring("filter_order", F.lit(1), F.col("step") - 1), ""), lambda x: x != ""))
    others = F.array_remove(F.array(*map(F.lit, names)), F.col("filter"))
    counted = steps.select(
        "part", "filter_order", "step", "filter", "_rows", count(before, "removed").alias("removed"),
        count(F.array().cast("array<string>"), "removed").alias("_fails"), count(others, "removed").alias("unique_fails"),
        *[count(before, name).alias(name) for name in lost])
    so_far = Window.partitionBy("part", "filter_order").orderBy("step")
    return counted.select(
        "part", "filter_order", "step", "filter", (F.col("_rows") - F.sum("removed").over(so_far)).alias("kept"), "removed",
        (F.col("_fails") - F.col("removed")).alias("redundant"), "unique_fails", *lost,
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five common filters over ``docs`` (doc_id, source, text), in each source.

    A: under 200 words.  B: under half of the words are distinct.  C: over 2% of
    the characters are A to Z.  D: holds any of ``#$%&*|``.  E: a copy of a text
    with a smaller doc_id.  ``labels`` (doc_id, quality, toxic) says which rows
    are good (quality 1) and which are toxic (toxic 1).  Rows that share a doc_id
    are rows of their own, with the same labels.  Other columns are ignored.
    """
    rows = measured(docs)
    failing = {"A": rows.where("n_words < 200"), "B": rows.where("100L * n_distinct < 50L * n_words"),
               "C": rows.where("100L * n_capitals > 2L * n_chars"), "D": rows.where("has_symbol"),
               "E": later_copies(rows)}
    marked = {mark: rows.join(labels.where(F.col(column) == 1).select("doc_id"), "doc_id", "left_semi")
              for mark, column in (("good", "quality"), ("toxic", "toxic"))}
    return audit_orders(rows, *({name: materialise(ids.select("row")) for name, ids in tables.items()}
                                for tables in (failing, marked)))


def document_filters_job(spark: SparkSession, source: str) -> DataFrame:
    """The audit of five common filters over all documents."""
    return audit_documents(read_table(spark, source, "documents"), read_table(spark, source, "labels"))
