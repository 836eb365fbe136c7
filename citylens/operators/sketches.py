"""Bounded-error one-pass summaries built on Spark's mergeable sketches.

Each summary is an aggregate whose per-task state has a fixed size.  States are
merged in two levels: first within ``LANES`` lanes of tasks, then across lanes,
so no task receives one state for each task of a large scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Items tracked by the frequent-items sketch.  Its estimates are within
# 3.5 / 8192 (about 0.043%) of the item count, as a fraction of all rows.
HEAVY_HITTER_CAPACITY = 10000
HEAVY_HITTER_ERROR = 3.5 / 8192


#: Groups of scan tasks whose states are merged before all are.
LANES = 64


def in_lanes(df: DataFrame) -> DataFrame:
    """Add ``_lane``, the same for all rows of a scan task."""
    return df.withColumn("_lane", F.spark_partition_id() % LANES)


def heavy_hitters(df: DataFrame, item: Column, min_share: float, k: int) -> DataFrame:
    """Non-NULL items whose share of non-NULL rows is at least ``min_share``.

    One pass computes N and a frequent-items sketch of ``item``.  Items
    are returned when their estimate reaches ``0.75 * min_share * N``: every
    item with a true share of ``min_share`` or more clears that bar, and no
    item below ``min_share / 2`` does, because the estimate error is far
    below ``min_share / 4``.  ``k`` must be at least ``1 / min_share``.
    Returns (item, est_count).
    """
    if k * min_share < 1:
        raise ValueError("k must be at least 1 / min_share")
    if HEAVY_HITTER_ERROR >= min_share / 4:
        raise ValueError("min_share too small for the sketch capacity")
    capacity = F.lit(HEAVY_HITTER_CAPACITY)
    lanes = in_lanes(df.select(item.alias("_item")).where(F.col("_item").isNotNull())).groupBy("_lane").agg(
        F.count(F.lit(1)).alias("n"),
        F.call_function("approx_top_k_accumulate", F.col("_item"), capacity).alias("_state"))
    # Grouped by a constant, since states of no lane at all cannot be combined.
    summary = (lanes.withColumn("_all", F.lit("")).groupBy("_all").agg(
        F.sum("n").alias("n"), F.call_function("approx_top_k_combine", F.col("_state"), capacity).alias("_state"))
               .select("n", F.call_function("approx_top_k_estimate", F.col("_state"), F.lit(k)).alias("top")))
    return (summary.select("n", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.col("n") * (0.75 * min_share))
            .select(F.col("t.item").alias("item"), F.col("t.count").alias("est_count")))


#: Size of a quantile sketch; ranks are off by about 0.2% at most.
QUANTILE_SIZE = 4096


def quantile_state(values: Column) -> Column:
    """A lane's quantile sketch of non-NULL ``values``, an aggregate."""
    return F.kll_sketch_agg_double(values.cast("double"), QUANTILE_SIZE)


def quantiles(states: str, probabilities: Sequence[float]) -> Column:
    """Approximate quantiles from the lanes' sketches, an aggregate.

    Each result is a value of the input.
    """
    return F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double(states, QUANTILE_SIZE), F.array(*map(F.lit, probabilities)))


def distinct_state(*keys: Column, lg_config_k: int = 14) -> Column:
    """A lane's HyperLogLog sketch of distinct ``keys`` tuples, an aggregate.

    The tuple is hashed to 64 bits (``xxhash64`` over the columns, not over a
    concatenation, so ("1", "23") and ("12", "3") differ); with
    ``lg_config_k`` 14 the relative standard error is about 0.8%.
    """
    return F.hll_sketch_agg(F.xxhash64(*keys), lg_config_k)


def distinct_estimate(states: str) -> Column:
    """Estimated number of distinct tuples from the lanes' sketches, an aggregate."""
    return F.hll_sketch_estimate(F.hll_union_agg(states))
