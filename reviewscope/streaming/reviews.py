"""Continuous landing of review lines into the core review table.

Review files are read as a Structured Streaming source with a declared
schema, standardised exactly as the batch job does, and appended to the core
table under their review month, however old that month is. The file sink
commits each micro-batch in its metadata log and the checkpoint records the
source offsets, so a restart neither loses nor repeats a batch, and readers
of the table see every landed line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from reviewscope.operators.catalog import CORE_REVIEW_COLUMNS, standardize_reviews
from reviewscope.sources.landing import REVIEW_SCHEMA

LANDED_REVIEW_SCHEMA = StructType([
    *REVIEW_SCHEMA.fields,
    StructField("category_name", StringType()),
    StructField("landed_at", TimestampType()),
])


def review_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(LANDED_REVIEW_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(source_dir)


def start_review_landing(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the landing stream; with ``available_now`` it stops once the present files are landed."""
    core = standardize_reviews(review_stream(spark, source_dir, max_files_per_trigger)).select(*CORE_REVIEW_COLUMNS)
    w = (core.writeStream.format("parquet").outputMode("append").partitionBy("review_month")
         .option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(table_dir)


def run_review_landing(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Land every file present in ``source_dir`` and wait for the stream to finish."""
    start_review_landing(spark, source_dir, table_dir, checkpoint_dir, max_files_per_trigger).awaitTermination()


def read_core_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """The streamed core table, as committed by the sink's metadata log."""
    return spark.read.parquet(table_dir).select(*CORE_REVIEW_COLUMNS)
