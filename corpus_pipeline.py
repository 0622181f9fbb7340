"""From raw documents to a training mix: quality, repeated passages, near-duplicates, benchmarks, source mix.

Each stage takes (spark, docs, folder) and works on all documents that the stage before it kept. All but the last
return the columns of ``documents``. ``run`` writes each stage as Parquet in the shared folder and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.llm.decontamination import benchmark_overlap
from reviewscope.llm.mixing import mix_sources
from reviewscope.llm.near_duplicates import near_duplicate_groups
from reviewscope.llm.quality import good_documents
from reviewscope.llm.repeated_passages import cut_repeated_passages
from reviewscope.llm.storage import Workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return good_documents(docs, _table(spark, folder, "labels"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; a document that only repeats others goes."""
    own = docs.withColumnRenamed("removed_words", "_own_removed_words")  # The cut adds a column of this name.
    cut = cut_repeated_passages(own).where("removed_words = 0 or text <> ''")
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(F.col("removed_words") > 0, F.length("text").cast(kind))
                             .otherwise(F.col("n_chars")))
    return cut.select(*[F.col("_own_removed_words").alias(c) if c == "removed_words" else c for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return docs.join(near_duplicate_groups(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no run of ten words, and no whole short item, with a benchmark."""
    overlap = benchmark_overlap(docs, _table(spark, folder, "benchmark"))
    return docs.join(overlap.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the mix, with the number of words to take (``taken``; above ``size``, the text is used again).

    Input columns named like the mix's own are replaced.
    """
    added = ("size", "target", "finish", "taken")
    return docs.drop(*added).join(mix_sources(docs).where("taken > 0").select("doc_id", *added), "doc_id")


STAGES = [
    ("quality", keep_good_documents),
    ("repeated_passages", cut_repeats),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_text),
    ("source_mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, folder), name)
    return docs
