"""Exact grouped statistics that stay distributed.

Discrete percentiles and dense ranks need an order of all values of a group.
Rows are first pre-aggregated to one row per distinct value, which a partial
aggregate shrinks before any shuffle. The values are then dealt to buckets
that keep their order. Counting each bucket tells how much lies before it, so
every bucket is ordered by its own task and no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def discrete_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Per group with non-NULL keys, the smallest value with at least p% of the non-NULL values at or below it.

    ``percents`` maps an output column name to an integer percent. The test
    ``cum * 100 >= p * total`` is done in integer arithmetic, so cut-offs that
    fall exactly on a rank are never lost to floating-point rounding.
    """
    groups = list(group_cols)
    hist = df.select(*groups, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull()) \
        .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_n")).withColumn("_bucket", value_bucket(F.col("_v")))
    before, whole = preceding(hist.groupBy(*groups, "_bucket").agg(F.sum("_n").alias("_n")), groups, F.col("_bucket"))

    def reached(p: int, n: Column) -> Column:
        return n * 100 >= F.lit(int(p)) * F.col("_total")

    # Only buckets in which some percentile lies are ordered.
    wanted = reduce(or_, [reached(p, F.col("_before") + F.col("_n")) & ~(reached(p, F.col("_before")) & (F.col("_before") > 0))
                          for p in percents.values()])
    crossed = before.join(whole, groups).where(wanted).drop("_n")
    ordered = Window.partitionBy(*groups, "_bucket").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = hist.join(crossed, [*groups, "_bucket"]).withColumn("_cum", F.col("_before") + F.sum("_n").over(ordered))
    return within.groupBy(*groups).agg(*[
        F.min(F.when(reached(p, F.col("_cum")), F.col("_v"))).alias(name) for name, p in percents.items()])


def value_bucket(v: Column) -> Column:
    """An integer that never falls when ``v`` rises: about 1,000 steps for each doubling, and from 0 to 1."""
    v = v.cast("double")
    step = F.floor(F.signum(v) * F.log2(F.abs(v) + 1) * 1024)
    return F.when(F.isnan(v), F.lit((1 << 63) - 1)).otherwise(step)


def preceding(sizes: DataFrame, groups: Sequence[str], order: Column) -> tuple[DataFrame, DataFrame]:
    """From bucket sizes ``_n``: each bucket with the total ``_before`` it in its group, and each group's ``_total``.

    The number of buckets is bounded by the range of values, so a group's buckets fit one task.
    """
    ahead = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("_before", F.coalesce(F.sum("_n").over(ahead), F.lit(0))),
            sizes.groupBy(*groups).agg(F.sum("_n").alias("_total")))


def dense_ranks(df: DataFrame, group_cols: Sequence[str], first: Column, then: Column, name: str) -> DataFrame:
    """Add the dense rank of each row in its group, by ``first`` and ``then``, both descending with NULL last.

    Equals a window over the whole group. Rows with equal keys are ranked as one and joined back.
    """
    groups = list(group_cols)
    keyed = df.withColumn("_first", first).withColumn("_then", then)
    keys = keyed.select(*groups, "_first", "_then").distinct() \
        .withColumn("_bucket", F.coalesce(value_bucket(F.col("_first")), F.lit(-(1 << 63))))
    before, _ = preceding(keys.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n")), groups, F.col("_bucket").desc())
    own = Window.partitionBy(*groups, "_bucket").orderBy(F.col("_first").desc(), F.col("_then").desc())
    ranks = keys.join(before.drop("_n"), [*groups, "_bucket"]) \
        .select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_first").alias("_f"), F.col("_then").alias("_t"),
                (F.col("_before") + F.row_number().over(own)).cast("int").alias(name))
    pairs = [*((g, f"_{g}") for g in groups), ("_first", "_f"), ("_then", "_t")]
    return keyed.join(ranks, reduce(and_, [F.col(x).eqNullSafe(F.col(y)) for x, y in pairs])).select(*df.columns, name)


def interpolated_percentile(c: Column, q: float) -> Column:
    """Linear-interpolation percentile (position q x (n - 1)), exact."""
    return F.percentile(c, F.lit(q))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row of ``df``.

    The join is an equi-join on a constant key against a broadcast single row,
    so it plans as a broadcast hash join rather than a cartesian product.
    """
    key = "_scalar_key"
    right = F.broadcast(one_row.withColumn(key, F.lit(1)))
    return df.withColumn(key, F.lit(1)).join(right, key, "left").drop(key)
