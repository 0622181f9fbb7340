"""Readers for the landed source tables and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = (
    "review_raw",
    "product_raw",
    "taxonomy_policy",
    "theme_rule",
    "term_lexicon",
    "theme_label",
    "segment_document",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh temporary folder is taken and
    registered as the checkpoint directory, so lineage cuts still work in tests
    and on a laptop. On a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="reviewscope-")
    sc.setCheckpointDir(root)
    return root


def storage_root(spark: SparkSession) -> str:
    """The folder for tables that outlive a session: ``spark.checkpoint.dir`` itself.

    Spark gives each session its own folder below it, which is all there is if a session set its folder in code.
    """
    return spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared working folder, for one run's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
