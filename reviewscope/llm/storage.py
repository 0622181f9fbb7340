"""Stage tables in the cluster's shared folder, so that a lost executor never replays a whole job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reviewscope.sources.tables import fresh_folder


class Workspace:
    """A new folder under ``spark.checkpoint.dir`` that holds the stage tables of one run."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = fresh_folder(spark, label)
        self.saved = 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a stage as Parquet and return it read back with its own schema, also when it has no rows."""
        self.saved += 1
        path = os.path.join(self.folder, f"{self.saved:03d}-{name}")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
