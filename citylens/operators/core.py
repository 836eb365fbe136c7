"""Shares, dense crosstabs, histogram statistics and a safe correlation.

All of these work on already-aggregated rows, so what they move is bounded by
the number of groups, not by the number of input rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from citylens.functions.columns import mean_half_up, percent_half_up
from citylens.sources.sinks import materialise

_WIDE = "decimal(38,0)"


def with_share(grouped: DataFrame, count_col: str = "count", out_col: str = "pct") -> DataFrame:
    """Add ``out_col`` = 100 * count / (sum of all counts), half-up to 2 places.

    ``grouped`` must hold one row per key *including* the NULL key, so that
    the denominator counts every input row.  The total is a window sum over
    those aggregated rows (one per distinct key, never the input rows), so
    the input is scanned once; a later filter on the key cannot be pushed
    beneath the window and split the aggregate in two.
    """
    return (grouped.withColumn("_total", F.sum(count_col).over(Window.partitionBy()))
            .withColumn(out_col, percent_half_up(F.col(count_col), F.col("_total")))
            .drop("_total"))


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: StructType) -> DataFrame:
    """A small DataFrame of literal rows, built as a JVM expression.

    Used for fixed axes and job summaries; unlike creating a DataFrame from
    Python objects it needs no Python worker processes.
    """
    def cell(v, f):
        return F.lit(v).cast(f.dataType).alias(f.name)

    if not rows:
        return spark.range(0).select(*[cell(None, f) for f in schema.fields])
    structs = [F.struct(*[cell(v, f) for v, f in zip(r, schema.fields)]) for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def axis_frame(spark: SparkSession, key: str, values: Sequence[tuple[str, str]],
               label_col: str) -> DataFrame:
    """A fixed axis: one row per (stored key, shown label) with its ordinal."""
    schema = StructType([
        StructField("_ord", IntegerType(), False),
        StructField(key, StringType(), True),
        StructField(label_col, StringType(), True),
    ])
    return literal_rows(spark, [(i, v, lbl) for i, (v, lbl) in enumerate(values)], schema)


def dense_rows(counts: DataFrame, key: str, axis: Sequence[tuple[str, str]], label_col: str,
               value_cols: Sequence[str], fill: object = 0) -> DataFrame:
    """Align per-key rows to a fixed axis, in axis order, filling missing cells.

    ``counts`` has at most one row per axis key (it was filtered to the axis
    and grouped), so broadcasting it is bounded by the axis length.
    """
    spark = counts.sparkSession
    ax = axis_frame(spark, "_axis_key", axis, label_col)
    joined = ax.join(F.broadcast(counts), ax["_axis_key"] == counts[key], "left")
    cols = [F.coalesce(counts[c], F.lit(fill)).alias(c) for c in value_cols]
    return joined.orderBy(ax["_ord"]).select(ax[label_col], *cols)


def cumulative_counts(hist: DataFrame, group_cols: Sequence[str], value_col: str,
                      count_col: str = "n") -> DataFrame:
    """Add ``_cum``: the running count within each group, in value order.

    A distributed prefix sum.  The histogram is range-partitioned by
    (group, value), so a hot group is spread over many tasks; each task ranks
    its own rows, and each (partition, group) then adds the counts of the
    same group in all earlier partitions, taken from a table with one row
    per partition and group.  The partitioned rows are stored, so both sides
    see the same partitions even after an executor is lost.
    """
    g = list(group_cols)
    ranged = materialise(hist.repartitionByRange(*g, value_col)
                         .withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid", *g).orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("_local", F.sum(count_col).over(local))
    earlier = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid", *g).agg(F.sum(count_col).alias("_part"))
               .withColumn("_offset", F.coalesce(F.sum("_part").over(earlier), F.lit(0)))
               .select("_pid", *g, "_offset"))
    return (ranked.join(offsets, ["_pid", *g])
            .withColumn("_cum", F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def repeated(columns: Sequence[str], in_order: WindowSpec) -> Column:
    """Whether a row equals the one before it in a window ordered by all these columns."""
    return reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in columns], F.row_number().over(in_order) > 1)


def latest_before(rows: DataFrame, group_cols: Sequence[str], order_col: str, value_col: str) -> DataFrame:
    """Add ``_latest``: the greatest value so far within each group, in order; nulls are passed over.

    With values that begin with their own place in the order, this is an as-of
    join without row pairs.  Equal rows count once; rows with a null in their group get null.

    As in ``cumulative_counts``, rows are partitioned by ranges of (group, order),
    so a hot group is spread over many tasks.  Only the first group of a partition
    can have begun in an earlier one, where it then is the last group, so two rows
    for each partition tell what to take over.
    """
    g = list(group_cols)
    ranged = materialise(rows.repartitionByRange(*g, order_col).withColumn("_pid", F.spark_partition_id()))
    first = F.min(F.struct(*g, F.lit(None).cast(rows.schema[value_col].dataType).alias("_most")))
    last = F.max(F.struct(*g, F.col(value_col).alias("_most")))
    earlier = Window.partitionBy(*g).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy("_pid").agg(F.array(first, last).alias("_ends")).select("_pid", F.inline("_ends"))
              .groupBy("_pid", *g).agg(F.max("_most").alias("_most"))
              .select("_pid", *g, F.max("_most").over(earlier).alias("_before")))
    # Equal rows share a partition and follow each other there, so no shuffle is needed to find them.
    others = [c for c in rows.columns if c not in g and c != order_col]
    local = Window.partitionBy("_pid", *g).orderBy(order_col, *others)
    again = repeated([order_col, *others], local)
    so_far = F.max(value_col).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    grouped = reduce(and_, [F.col(c).isNotNull() for c in g])
    return (ranged.withColumns({"_latest": so_far, "_again": again}).where("not _again").join(before, ["_pid", *g], "left")
            .withColumn("_latest", F.when(grouped, F.greatest("_latest", "_before"))).drop("_pid", "_again", "_before"))


def histogram_stats(hist: DataFrame, group_cols: Sequence[str], value_col: str,
                    count_col: str = "n") -> DataFrame:
    """Exact statistics of a decimal measure from its per-group histogram.

    ``hist`` holds (group..., value, n) with non-NULL 2-place decimal values.
    Returns per group: ``cnt``, ``mean`` (half-up, 2 places), ``median``
    (exact continuous median, unrounded) and ``std`` (sample standard
    deviation half-up to 2 places, NULL for one value).  Group totals come
    from an aggregation and running counts from a distributed prefix sum,
    so no task ever holds a whole group.
    """
    g = [F.col(c) for c in group_cols]
    cents = (F.col(value_col) * 100).cast("double")
    totals = hist.groupBy(*g).agg(
        F.sum(count_col).alias("cnt"),
        F.sum(F.col(value_col) * F.col(count_col)).alias("_s1"),
        (F.sum(cents * F.col(count_col)) / F.sum(count_col)).alias("_mean_c"))
    h = cumulative_counts(hist, group_cols, value_col, count_col).join(totals, list(group_cols))
    lo = F.call_function("div", F.col("cnt") + 1, F.lit(2))
    hi = F.call_function("div", F.col("cnt"), F.lit(2)) + 1
    prev = F.col("_cum") - F.col(count_col)

    def at(pos: Column) -> Column:
        return F.max(F.when((prev < pos) & (pos <= F.col("_cum")), F.col(value_col)))

    # Squared deviations from the group mean, weighted by count: a centred
    # (two-pass) sum that cannot overflow or cancel at any row count.
    agg = h.groupBy(*g).agg(
        F.first("cnt").alias("cnt"),
        F.first("_s1").alias("_s1"),
        F.sum(F.col(count_col) * (cents - F.col("_mean_c")) ** 2).alias("_ss"),
        at(lo).alias("_lo"),
        at(hi).alias("_hi"),
    )
    std = F.sqrt(F.col("_ss") / (F.col("cnt") - 1)) / 100
    return agg.select(
        *g,
        "cnt",
        mean_half_up("_s1", "cnt").alias("mean"),
        ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias("median"),
        F.when(F.col("cnt") > 1, F.round(std, 2)).alias("std"),
    )


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row with ``r``, the Pearson correlation of integer columns x and y
    rounded half to even to 2 places; 0 for fewer than two rows or a column
    with no variance.  Sums are exact, so a constant column is detected
    exactly and never divides by zero."""
    xs = F.col(x).cast(_WIDE)
    ys = F.col(y).cast(_WIDE)
    a = df.agg(
        F.count(F.lit(1)).cast(_WIDE).alias("n"),
        F.sum(xs).alias("sx"), F.sum(ys).alias("sy"),
        F.sum(xs * xs).alias("sxx"), F.sum(ys * ys).alias("syy"),
        F.sum(xs * ys).alias("sxy"),
    )
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    num = n * F.col("sxy") - sx * sy
    dx = n * F.col("sxx") - sx * sx
    dy = n * F.col("syy") - sy * sy
    r = num.cast("double") / (F.sqrt(dx.cast("double")) * F.sqrt(dy.cast("double")))
    ok = (n >= 2) & (dx > 0) & (dy > 0)
    return a.select(F.when(ok, F.bround(r, 2)).otherwise(F.lit(0.0)).alias("r"))
