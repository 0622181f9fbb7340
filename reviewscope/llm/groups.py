"""Work on groups of rows inside tasks, in bounded pieces, and connected components of links by Spark joins."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.storage import Workspace


def pair_blocks(df: DataFrame, group: str, member: str, blocks: Column) -> DataFrame:
    """Deal the members of each group out to ``blocks`` blocks and repeat rows so that any two members meet.

    Adds ``part``: rows that are equal in ``group`` and ``part`` come from at most two blocks. A group of one block
    stays as it is; a group of n blocks makes n (n + 1) / 2 parts, each of bounded size. ``block`` is the row's own
    block, and ``alone`` is true in the part that holds this block only.
    """
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    return (
        df.withColumn("_blocks", F.greatest(F.lit(1), blocks).cast("long"))
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("part", F.least("_own", "_other") * F.col("_blocks") + F.greatest("_own", "_other"))
        .withColumn("alone", F.col("_own") == F.col("_other"))
        .withColumnRenamed("_own", "block").drop("_blocks", "_other")
    )


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``keys`` (long columns) into tables of whole groups, with the group boundaries."""
    held: list[pa.RecordBatch] = []

    def bounds(table: pa.Table) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for k in keys:
            v = table[k].to_numpy()
            new[1:] |= v[1:] != v[:-1]
        return np.flatnonzero(new)

    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch[k][-1].as_py() for k in keys]
        if held and [held[-1][k][-1].as_py() for k in keys] == last:
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        starts = bounds(table)
        if starts[-1]:
            yield table.slice(0, starts[-1]).combine_chunks(), np.append(starts[:-1], starts[-1])
        held = table.slice(starts[-1]).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.append(bounds(table), table.num_rows)


class Forest:
    """Components of the rows 0..n-1; linking keeps the smallest row as label."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, row: int, others: np.ndarray) -> None:
        labels = np.unique(self.label[np.append(others, row)])
        if len(labels) > 1:
            self.label[np.isin(self.label, labels)] = labels[0]

    def edges(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One link from each row to its component's first row: enough to keep the component together."""
        rows = np.flatnonzero(self.label != np.arange(len(self.label)))
        return ids[rows], ids[self.label[rows]]


def map_groups(df: DataFrame, keys: list[str], task: Callable, schema: str) -> DataFrame:
    """Bring rows of equal ``keys`` together in key order and run ``task`` on the Arrow batches of each partition."""
    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(task, schema)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every id has one link to a root and no root has a link of its own."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("out")),
                                          F.struct(F.col("b").alias("id"), F.lit(0).alias("out")))).alias("end"))
    ends = ends.select("end.*").groupBy("id").agg(F.sum("out").alias("outs"), F.count("*").alias("n"))
    return ends.where("outs > 1 or (outs = 1 and n > 1)").isEmpty()


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Connected components of links (a, b): one row (id, component) per linked id, component being the smallest id.

    Alternates two steps until every component is a star: each id points its larger neighbours, then its smaller
    ones, to its smallest neighbour. The number of rounds grows with the logarithm of the longest path. Minima come
    from partial aggregates and are stored before they are joined, so Spark can split the rows of an id with very
    many links.
    """
    edges = work.save(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while not _are_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = work.save(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "min")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = work.save(large.unionByName(least.where("m < a").select("a", F.col("m").alias("b"))).distinct(), "large")
        least = work.save(large.groupBy("a").agg(F.min("b").alias("m")), "min")
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = work.save(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)


ship_with_tasks(__name__)
