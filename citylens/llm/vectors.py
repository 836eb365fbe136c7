"""Exact k nearest vectors by integer inner product, block by block.

Candidates are cut into blocks of similar vectors.  A block stores its vectors
(its forward index) and each component's least and greatest value.  From those,
a query gets the highest score that any vector of the block can reach.  Queries
visit the blocks from the highest bound down and stop once the bound is below
their k-th best score, so what they skip cannot change the result.

Groups of blocks ("lanes") and groups of queries meet once each in a task of
bounded size.  A query's best rows of all lanes are merged at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citylens.llm.tables import read_table

BLOCK_ROWS = 256
LANE_ROWS = 16_384
QUERY_ROWS = 8_192

#: Below every score; its negative is a bigint too.
_NONE = np.iinfo(np.int64).min + 1


def _usable(vector: str) -> Column:
    """Neither null nor holding a null or non-finite component."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The rows' integer components; shorter vectors end in zeros."""
    column = column.combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    sizes = np.asarray(column.value_lengths())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(column.flatten())
    return out


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b.T without rounding: by doubles only where these are exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if most < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _ordered_blocks(ids: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each block: vectors that lean the same way lie together."""
    if not rows.shape[1]:
        return [np.arange(len(ids))]
    lead = np.abs(rows).argmax(axis=1)
    sign = np.sign(rows[np.arange(len(rows)), lead])
    order = np.lexsort((ids, sign, lead))
    return [order[i:i + BLOCK_ROWS] for i in range(0, len(order), BLOCK_ROWS)]


def _search(k: int):
    def run(docs: pa.Table, queries: pa.Table) -> pa.Table:
        n = queries.num_rows if docs.num_rows else 0
        best = np.full((n, k), _NONE)
        best_id = np.full((n, k), np.iinfo(np.int64).max)
        query_ids = np.asarray(queries["id"])[:n]
        if n:
            width = int(max(np.max(np.asarray(t["vector"].combine_chunks().value_lengths()), initial=0)
                            for t in (docs, queries)))
            q, d = _matrix(queries["vector"], width), _matrix(docs["vector"], width)
            ids = np.asarray(docs["id"])
            blocks = _ordered_blocks(ids, d)
            high = np.stack([d[b].max(axis=0) for b in blocks])
            low = np.stack([d[b].min(axis=0) for b in blocks])
            bounds = _product(np.maximum(q, 0), high) + _product(np.minimum(q, 0), low)
            visits = np.argsort(-bounds, axis=1, kind="stable")
            active = np.arange(n)
            for turn in range(len(blocks)):
                chosen = visits[active, turn]
                active = active[bounds[active, chosen] >= best[active, -1]]
                if not len(active):
                    break
                chosen = visits[active, turn]
                for b in np.unique(chosen):
                    who = active[chosen == b]
                    score = _product(q[who], d[blocks[b]])
                    name = np.broadcast_to(ids[blocks[b]], score.shape)
                    score = np.where(name == query_ids[who][:, None], _NONE, score)
                    better = score.max(axis=1) >= best[who, -1]
                    who, score, name = who[better], score[better], name[better]
                    score = np.concatenate([best[who], score], axis=1)
                    name = np.concatenate([best_id[who], name], axis=1)
                    top = np.lexsort((name, -score), axis=1)[:, :k]
                    best[who] = np.take_along_axis(score, top, axis=1)
                    best_id[who] = np.take_along_axis(name, top, axis=1)
        found = best != _NONE
        return pa.table({"query_id": np.repeat(query_ids, k)[found.ravel()],
                         "vec_id": best_id[found], "score": best[found]})
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10,
                    scale: int = 1024) -> DataFrame:
    """The k rows of ``vectors`` with the highest score for each row of ``queries``.

    Both have ``id`` (bigint) and ``vector`` (array of numbers); other columns
    are ignored.  Components x count as floor(scale * x).  Returns query_id,
    rank (from 1), vec_id and score.  Equal scores go to the smaller id.  Rows
    with a query's own id are no candidates for it.  Vectors that are null or
    hold null or non-finite components, and rows without an id, take no part.
    Of vectors of different lengths, the shorter counts as ending in zeros.
    Scores must fit a bigint.
    """
    def whole(df: DataFrame) -> DataFrame:
        return (df.where(F.col("id").isNotNull() & _usable("vector"))
                .select(F.col("id").cast("long").alias("id"), F.transform(
                    "vector", lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("vector")))

    lanes = max(1, -(-vectors.count() // LANE_ROWS))
    groups = max(1, -(-queries.count() // QUERY_ROWS))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    docs = whole(vectors).withColumn("lane", part(lanes)).withColumn("group", every(groups))
    asked = whole(queries).withColumn("group", part(groups)).withColumn("lane", every(lanes))
    found = (docs.groupBy("lane", "group").cogroup(asked.groupBy("lane", "group"))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_job(spark: SparkSession, source: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100."""
    rows = read_table(spark, source, "embeddings").select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(rows, rows.where(F.col("id") % 100 == 0))
