"""Exact per-group ranking in a hash order, safe for very large groups.

A window over one group puts the whole group in one task. Here the order key
is a hex hash, so its first characters split every group into up to 16^p
buckets. Bucket sizes are counted with a partial aggregate, a running sum
over the (small) bucket table gives how many rows precede each bucket, and
the final row numbers are taken inside (group, bucket) windows. A product
holding a third of all reviews is thereby ranked by thousands of tasks, and
the ranks are identical to a single window over the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_in_hash_order(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    tiebreak: Sequence[Column],
    limit_col: str | None = None,
    rank_name: str = "rank",
    prefix_chars: int = 4,
) -> DataFrame:
    """Add ``rank_name`` (1, 2, ... in ascending ``hash_col``, then ``tiebreak``) within each group.

    When ``limit_col`` is given (a per-group limit carried on every row), rows
    ranked beyond it are dropped, and buckets that lie wholly beyond it are
    pruned before the join.
    """
    bucket = F.substring(F.col(hash_col), 1, prefix_chars)
    tagged = df.withColumn("_bucket", bucket)
    keys = [*group_cols, "_bucket"]
    extra = [limit_col] if limit_col else []
    counts = tagged.groupBy(*keys, *extra).agg(F.count(F.lit(1)).alias("_bucket_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_bucket_n").over(before), F.lit(0)))
    if limit_col:
        counts = counts.where(F.col("_before") < F.col(limit_col)).drop(limit_col)
    counts = counts.drop("_bucket_n")
    joined = tagged.join(counts, keys)
    w = Window.partitionBy(*keys).orderBy(F.col(hash_col), *tiebreak)
    ranked = joined.withColumn(rank_name, (F.col("_before") + F.row_number().over(w)).cast("int"))
    if limit_col:
        ranked = ranked.where(F.col(rank_name) <= F.col(limit_col))
    return ranked.drop("_bucket", "_before")
