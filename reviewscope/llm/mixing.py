"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.storage import Workspace
from reviewscope.llm.words import WordReader, text_pieces

BUCKET_ROWS = 20_000


def _sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = WordReader()
    for batch in batches:
        sizes = [np.zeros(0, np.int64)]
        for _, _, data, offsets in text_pieces(batch["text"]):
            sizes.append(np.diff(reader.read(data, offsets).first))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], pa.array(np.concatenate(sizes), pa.int64())],
                                         ["doc_id", "source", "size"])


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in code point order, NULL last, take the weights in turn and share ``share`` times all words. A target
    stops at ``repeats`` times its source's size; what is above is shared again by weight. Works on one narrow row per
    source: with sources ordered by size over weight, one pass finds the level at which the rest can be served.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), F.col("place"))
    total = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(names) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * float(repeats))
        .withColumn("budget", F.sum("source_size").over(total) * share)
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                    / F.sum("weight").over(after))
        .withColumn("free", F.when(F.col("cap") / F.col("weight") >= F.col("level"), F.col("level")))
        .withColumn("level", F.first("free", ignorenulls=True).over(
            by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .select("source", "source_size",
                F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
                seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes, in mixing order.

    Returns one row per document: ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` of its source,
    ``finish`` and ``taken``. Each source is a queue of its documents in a seeded hash order. A document's virtual
    finish time is the source's running total of words over its target, so all sources reach their targets together at
    time 1, which is where the mix has its total budget. Rows are sorted by that time over all sources. The document
    that runs at time 1 is taken in part. A source with a target above its size is read again from the start.
    NULL texts have size 0; documents of NULL source are a source of their own. Equal inputs give equal results.

    A source's running total comes from hash-range buckets, so a source of any size is spread over many tasks.
    """
    work = Workspace(docs.sparkSession, "mixing")
    sizes = work.save(docs.select("doc_id", F.col("source").cast("string").alias("source"), "text").mapInArrow(
        _sized, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, source string, size long"), "sizes")
    targets = work.save(source_targets(sizes, weights, share, repeats), "targets")
    buckets = 1 << max(0, (sizes.count() // BUCKET_ROWS).bit_length())
    shuffled = sizes.withColumn("order", F.xxhash64(F.lit(seed), "doc_id")) \
        .withColumn("bucket", F.floor((F.col("order") / float(1 << 64) + 0.5) * buckets))
    starts = work.save(
        shuffled.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
        .withColumn("start", F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words"))
        .join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .select(F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), "start", "source_size", "target"),
        "bucket-starts")
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queued = shuffled.withColumn("running", F.sum("size").over(inside)) \
        .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket"))) \
        .withColumn("end", F.col("start") + F.col("running"))
    budget = F.round("target").cast("long")
    taken = sum((F.greatest(F.lit(0), F.least("size", budget - k * F.col("source_size") - F.col("end") + F.col("size")))
                 for k in range(repeats)), F.lit(0).cast("long"))
    return queued.select("doc_id", "source", "size", "source_size", "target",
                         F.when(F.col("target") > 0, F.col("end") / F.col("target")).alias("finish"),
                         taken.alias("taken")).orderBy("finish", "doc_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of the whole ``documents`` table takes from each document."""
    return mix_sources(spark.read.parquet(os.path.join(folder, "documents.parquet"))) \
        .select("doc_id", "size", "source_size", "target", "taken", "source", "finish")


ship_with_tasks(__name__)
