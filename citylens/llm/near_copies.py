"""Join documents whose sets of word runs are alike, found by MinHash bands.

A document is the set of its runs of five words.  Equal sets are one class from
the start, so exact copies cost one row each and nothing more.

1. Bands.  Each class has the least hashes of its set in each of 20 bands.  All
   bands have the same length, the longest with which a pair right at the
   threshold agrees in some band with the target recall.
2. Groups.  Classes that meet anywhere, directly or through others, form a
   group (connected components over shared nodes; no pair is written out).
3. Verification.  Inside a group, the sets' exact Jaccard similarities decide.
   Only classes of similar size are compared, in blocks of bounded size, so a
   large group is spread over many tasks.  A task returns one row for each class.
4. Links of all blocks are joined into the final groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citylens.llm.tables import read_table
from citylens.llm.words import Words, mix, to_long, word_chunks
from citylens.operators.graph import connected_components
from citylens.sources.sinks import materialise

TREES = 20
DEPTH = 8
RECALL = 0.999
#: Classes that one task compares with each other.
BLOCK = 1024
#: Tasks that share the rows of one large group while they are placed.
LANES = 32

_SIGNED = "doc_id long, text_key binary, name_a long, name_b long, size int, nodes array<long>"
_NAME = ["name_a", "name_b"]
_LINKED = "set long, links long, root long"


def prefix_length(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest prefix by which a pair at the threshold meets in some tree often enough."""
    while depth > 1 and 1 - (1 - threshold ** depth) ** trees < recall:
        depth -= 1
    return depth


def _runs(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct word runs of each row, sorted; short rows have one run."""
    starts = words.run_starts(k)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < k))
    first = np.searchsorted(words.row, short)
    begin = np.concatenate([starts, first])
    length = np.concatenate([np.full(len(starts), k), counts[short]])
    hashes, rows = words.run_hashes(begin, length), words.row[begin]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _set_names(rows: np.ndarray, hashes: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """A name of 128 bits for each row's set, in two halves; no runs: zeros."""
    names = [np.zeros(len(size), np.uint64) for _ in _NAME]
    if len(rows):
        held = np.flatnonzero(size)
        begin = np.searchsorted(rows, held)
        for name, salt in zip(names, (0, 0x9E3779B97F4A7C15)):
            name[held] = mix(np.add.reduceat(mix(hashes ^ np.uint64(salt)), begin) + size[held].astype(np.uint64))
    return [to_long(name) for name in names]


def _sign(k: int, trees: int, depth: int):
    rng = np.random.default_rng(17)
    factors = rng.integers(0, 1 << 31, trees * depth, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, trees * depth, dtype=np.uint32)

    def run(batches):
        for batch in batches:
            ids = batch["doc_id"]
            for first, words in word_chunks(batch["text"]):
                n = len(words.bounds) - 1
                rows, hashes = _runs(words, k)
                size = np.bincount(rows, minlength=n)
                names = _set_names(rows, hashes, size)
                held = np.flatnonzero(size)
                nodes = np.zeros((n, trees), np.uint64)
                if len(held):
                    begin, short = np.searchsorted(rows, held), (hashes >> np.uint64(32)).astype(np.uint32)
                    for tree in range(trees):
                        node = np.full(len(held), tree, np.uint64)
                        for i in range(tree * depth, (tree + 1) * depth):
                            least = np.minimum.reduceat(short * factors[i] + shifts[i], begin)
                            node = mix(node * np.uint64(0x9E3779B97F4A7C15) + least + np.uint64(1))
                        nodes[held, tree] = node
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids[first:first + n], "text_key": batch["text_key"][first:first + n],
                    **dict(zip(_NAME, names)), "size": size.astype(np.int32),
                    "nodes": pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * trees, to_long(nodes.ravel()))})
    return run


def _shared_counts(rows: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """How many runs each pair of the n rows shares, from products of small 0/1 matrices."""
    order = np.argsort(hashes, kind="stable")
    rows, hashes = rows[order], hashes[order]
    change = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    held = np.diff(np.append(change, len(hashes)))
    feature = np.repeat(np.arange(len(change)), held)
    common = np.repeat(held > 1, held)
    rows, feature = rows[common], np.unique(feature[common], return_inverse=True)[1]
    shared, width = np.zeros((n, n), np.float32), 1024
    for low in range(0, int(feature.max(initial=-1)) + 1, width):
        part = slice(*np.searchsorted(feature, [low, low + width]))
        here = np.unique(rows[part])
        grid = np.zeros((len(here), width), np.float32)
        grid[np.searchsorted(here, rows[part]), feature[part] - low] = 1
        shared[np.ix_(here, here)] += grid @ grid.T
    return shared


def _verify(k: int, threshold: float):
    def run(group: pa.Table) -> pa.Table:
        runs, size = [], []
        for first, words in word_chunks(group["text"]):
            rows, hashes = _runs(words, k)
            runs.append((rows + first, hashes))
            size.append(np.bincount(rows, minlength=len(words.bounds) - 1))
        rows, hashes = map(np.concatenate, zip(*runs))
        sets, size = np.asarray(group["set"]), np.concatenate(size).astype(np.float32)
        n = len(sets)
        alike = _shared_counts(rows, hashes, n)
        parts = [slice(a, a + 128) for a in range(0, n, 128)]  # whole matrices of wider numbers would fill the memory
        for part in parts:
            alike[part] = alike[part] >= threshold * (size[part, None] + size - alike[part]) - 1e-3
        alike = alike.astype(bool)
        # A pair counts where its blocks meet, and in the size class of its smaller set.
        block, visitor = np.asarray(group["block"]), np.asarray(group["visitor"])
        low, high = group["low"][0].as_py(), group["high"][0].as_py()
        if low != high:
            alike &= block[:, None] != block
        alike &= ~(visitor[:, None] & visitor)
        np.fill_diagonal(alike, False)
        copies = np.asarray(group["copies"]).astype(np.float64)
        links = np.concatenate([alike[part] @ copies for part in parts])
        order = np.argsort(sets, kind="stable")
        rank = np.empty(n, np.int64)
        rank[order] = np.arange(n)
        while True:
            least = np.concatenate([np.where(alike[part], rank, n).min(axis=1) for part in parts])
            least = np.minimum(least, rank)
            if (least == rank).all():
                break
            rank = least
        held = links > 0
        return pa.table({"set": sets[held], "links": links[held].astype(np.int64), "root": sets[order][rank[held]]})
    return run


def _placed(members: DataFrame, threshold: float) -> DataFrame:
    """Which blocks of which size classes each set of a group goes to.

    Alike sets differ in size by at most the threshold, so they lie in one size
    class or in neighbours.  A set is at home in its own class and visits the
    one below, if anyone is at home there.
    """
    step = -math.log(threshold) * (1 + 1e-9)
    sized = members.withColumn("bin", F.floor(F.log("size") / step).cast("int"))
    homes = sized.groupBy("component", "bin").agg(F.count(F.lit(1)).alias("n"))
    around = (homes.withColumnRenamed("n", "home")
              .join(homes.select("component", (F.col("bin") - 1).alias("bin"), F.col("n").alias("away")),
                    ["component", "bin"], "left")
              .withColumn("all", F.col("home") + F.coalesce("away", F.lit(0))).where(F.col("all") > 1)
              .select("component", "bin", F.ceil(F.col("all") / BLOCK).cast("int").alias("blocks")))
    places = F.explode(F.array(F.struct(F.col("bin").alias("bin"), F.lit(False).alias("visitor")),
                               F.struct((F.col("bin") - 1).alias("bin"), F.lit(True).alias("visitor"))))
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    around = around.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    return (sized.withColumn("_place", places)
            .select("set", "component", "copies", "text_key", "_place.bin", "_place.visitor",
                    F.pmod(F.xxhash64("set", F.lit(1)), F.lit(LANES)).cast("int").alias("lane"))
            .join(around, ["component", "bin", "lane"]).drop("lane").withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", "blocks"))


def _row() -> Column:
    """A row's place in the order of documents: by id, those without one last, then by text."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), "text_key")


def text_key() -> Column:
    """128 bits of a text's hash; a null text has an empty one."""
    return F.coalesce(F.unhex(F.md5("text")), F.unhex(F.lit("")))


def _grouped(docs: DataFrame, threshold: float, k: int) -> DataFrame:
    """(doc_id, text_key, class_id, links, is_first) for each row; equal rows are first together."""
    depth = prefix_length(threshold)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    signed = materialise(rows.mapInArrow(_sign(k, TREES, depth), _SIGNED))
    classes = materialise(signed.groupBy(*_NAME, "size").agg(
        F.count(F.lit(1)).alias("copies"), F.min(_row()).alias("first"), F.first("nodes").alias("nodes"))
        .withColumn("set", F.monotonically_increasing_id()))
    below = classes.where(F.col("size") > 0).select("set", F.explode("nodes").alias("node"))
    met = below.groupBy("node").agg(F.min("set").alias("hub"), F.max("set").alias("_last")).where(F.col("hub") < F.col("_last"))
    meetings = materialise(below.join(met, "node").select("set", "hub").distinct())
    groups = connected_components(meetings.select("set"), meetings, "set", ["hub"])
    members = classes.withColumn("text_key", F.col("first.text_key")).drop("nodes", "first", *_NAME).join(groups, "set")
    texts = rows.groupBy("text_key").agg(F.first("text").alias("text"))
    placed = _placed(members, threshold).join(texts, "text_key").drop("text_key")
    found = materialise(placed.groupBy("component", "bin", "low", "high").applyInArrow(_verify(k, threshold), _LINKED))
    final = connected_components(found.select("set"), found.select("set", "root"), "set", ["root"])
    links = found.groupBy("set").agg(F.sum("links").alias("links"))
    named = classes.drop("nodes").join(final.join(links, "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    heads = named.groupBy("component").agg(F.min("first").alias("head"))
    result = named.join(heads, "component").select(
        *_NAME, "head", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return signed.select("doc_id", "text_key", *_NAME).join(result, _NAME).select(
        "doc_id", "text_key", F.when(~F.col("head.unnamed"), F.col("head.id")).alias("class_id"), "links", (_row() == F.col("head")).alias("is_first"))


def near_copies(docs: DataFrame, threshold: float = 0.8, k: int = 5) -> DataFrame:
    """Return (doc_id, class_id, links) for each row of ``docs``.

    ``docs`` needs doc_id and text; other columns are ignored.  Two documents
    are linked if the Jaccard similarity of their sets of ``k``-word runs is at
    least ``threshold``; a text with fewer words has one run, of all of them.
    ``links`` counts a document's linked documents, and ``class_id`` is the
    smallest id among those it is linked to directly or through others, itself
    included.  All null, empty and blank texts are copies of each other, as are
    repeated rows.  Rows without an id count as documents; a group of only such
    rows has a null class.  An empty table gives an empty result.
    """
    return _grouped(docs, threshold, k).select("doc_id", "class_id", "links")


def without_near_copies(docs: DataFrame, threshold: float = 0.8, k: int = 5) -> DataFrame:
    """One row of each group of near copies: that with the smallest id, or without any id one of its rows."""
    first = _grouped(docs, threshold, k).where("is_first").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key"))
    return docs.join(first, same, "left_semi").dropDuplicates(["doc_id", "text"])


def near_copies_job(spark: SparkSession, source: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read_table(spark, source, "documents"))
