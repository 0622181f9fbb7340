"""Landing raw lines as per-category raw tables, validation, and atomic core-table replacement.

Raw tables are named ``<entity>_<category>_raw`` under a landing root. Every
table, raw or core, is written as an immutable version folder and committed
by a marker file written after the data, so a run stopped in the middle of a
write leaves no committed version and lands that table again on the next
run, and readers never see a half-written table. Nothing is ever deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from reviewscope.sources.json_lines import absent_fields, read_json_lines

REVIEW_SCHEMA = StructType([
    StructField("asin", StringType()), StructField("parent_asin", StringType()),
    StructField("user_id", StringType()), StructField("rating", DoubleType()),
    StructField("title", StringType()), StructField("text", StringType()),
    StructField("timestamp", LongType()), StructField("helpful_vote", LongType()),
    StructField("verified_purchase", BooleanType()),
])

PRODUCT_SCHEMA = StructType([
    StructField("parent_asin", StringType()), StructField("title", StringType()),
    StructField("main_category", StringType()), StructField("store", StringType()),
    StructField("average_rating", DoubleType()), StructField("rating_number", LongType()),
    StructField("price", StringType()), StructField("categories", ArrayType(StringType())),
    StructField("features", ArrayType(StringType())), StructField("description", ArrayType(StringType())),
    StructField("details", StringType()),
])

REQUIRED = {
    "review": ["asin", "parent_asin", "user_id", "rating", "title", "text", "timestamp"],
    "meta": ["parent_asin", "title", "main_category", "store", "average_rating", "rating_number", "price"],
}
SCHEMAS = {"review": REVIEW_SCHEMA, "meta": PRODUCT_SCHEMA}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_landed(spark: SparkSession, root: str, name: str) -> bool:
    """True once table ``name`` has a committed version."""
    return exists(spark, f"{root.rstrip('/')}/{name}/_committed")


def raw_table_name(entity: str, category: str | None) -> str:
    """The raw table of a category; a slash in its name doesn't start a new folder."""
    return f"{entity}_{str(category).replace('%', '%25').replace('/', '%2F')}_raw"


def validate_raw(spark: SparkSession, path: str, required: list[str]) -> int:
    """Fail when the landed table is empty or lacks a required column; return its row count."""
    df = spark.read.parquet(path)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"raw table {path} lacks required columns {missing}")
    n = df.count()
    if n == 0:
        raise ValueError(f"raw table {path} has no rows")
    return n


def land_raw(spark: SparkSession, lines: DataFrame, root: str, entity: str, overwrite: bool = False) -> DataFrame:
    """Land each category's lines as one raw table with the entity's declared schema.

    ``lines`` holds every landed line with its ``category_name``. Categories whose raw table is already landed are
    skipped unless ``overwrite``. All others are written in one pass over the lines, partitioned by table, and each
    partition then becomes the new version of its table. Returns one row per category: row_count (input lines), status.
    """
    missing = [c for c in REQUIRED[entity] if c not in lines.columns]
    if missing:
        raise ValueError(f"{entity} lines lack required columns {missing}")
    typed = lines.select(F.coalesce("category_name", F.lit("None")).alias("_category"), *[
        (F.col(f.name) if f.name in lines.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in SCHEMAS[entity].fields])
    counts, skipped = {}, set()
    if not overwrite and exists(spark, root):
        counts = {r["_category"]: r["count"] for r in typed.groupBy("_category").count().collect()}
        skipped = {c for c in counts if is_landed(spark, root, raw_table_name(entity, c))}
        typed = typed.where(~F.col("_category").isin(list(skipped)))
    fresh = {}
    if not counts or counts.keys() - skipped:
        staging = f"{root.rstrip('/')}/_staged/{uuid.uuid4().hex}"
        typed.hint("rebalance", "_category").write.partitionBy("_category").parquet(staging)
        fs, folder = _fs(spark, staging)
        fresh = {unquote(st.getPath().getName().partition("=")[2]): st.getPath().toString()
                 for st in fs.listStatus(folder) if st.isDirectory()}
    report = []
    for category in sorted(skipped | fresh.keys()):
        name = raw_table_name(entity, category)
        if category in fresh:
            n = validate_raw(spark, fresh[category], REQUIRED[entity])
            adopt_version(spark, fresh[category], root, name)
        else:
            n = counts[category]
            validate_raw(spark, current_version(spark, root, name), REQUIRED[entity])
        report.append((None if category == "None" else category, int(n), "loaded" if category in fresh else "skipped"))
    return spark.createDataFrame(report, "category_name string, row_count bigint, status string")


def land_json_file(spark: SparkSession, path: str, root: str, entity: str, category: str) -> int:
    """Replace the category's raw table by the lines of one JSON Lines file; returns their number.

    Fails, and leaves the earlier table as it was, if a line isn't a JSON object, if there is no line, or if no line
    names a required field.
    """
    def check(written: str) -> None:
        table = spark.read.parquet(written)
        filled = table.agg(F.count(F.lit(1)).alias("_rows"), *(F.count(c).alias(c) for c in REQUIRED[entity])).first()
        if not filled["_rows"]:
            raise ValueError(f"{path} has no lines")
        empty = [c for c in REQUIRED[entity] if not filled[c]]
        missing = absent_fields(spark, path, empty) if empty else []
        if missing:
            raise ValueError(f"{path} lacks required fields {missing}")

    name = raw_table_name(entity, category)
    write_versioned(spark, read_json_lines(spark, path, SCHEMAS[entity]), root, name, check=check)
    return read_versioned(spark, root, name).count()


def read_raw(spark: SparkSession, root: str, entity: str, categories: list[str]) -> DataFrame:
    """Union of the landed raw tables, each tagged with its category."""
    parts = [read_versioned(spark, root, raw_table_name(entity, c)).withColumn("category_name", F.lit(c))
             for c in categories]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_versioned(spark: SparkSession, df: DataFrame, root: str, name: str, partition_by: list[str] | None = None,
                    cluster_by: list[str] | None = None, check: Callable[[str], None] | None = None) -> str:
    """Write a new immutable version of table ``name``, then commit it with a marker file.

    Versions are named by time, so the newest committed version is the
    current table. Nothing is deleted: readers switch to the new version only
    once its marker exists, which makes the replacement atomic. ``check`` gets
    the written folder before that and keeps the version out by raising.

    Partitioned tables are rebalanced on the partition columns: adaptive
    execution gathers each partition value into few files but splits a hot
    value (a month holding a third of all reviews) into advisory-size tasks
    instead of one. Rows are then sorted within tasks on the clustering
    columns, so Parquet row-group statistics prune scans on them.
    """
    path = new_version(root, name)
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if cluster_by:
        out = out.sortWithinPartitions(*(partition_by or []), *cluster_by)
    w = out.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    if check:
        check(path)
    _commit(spark, path)
    return path


def new_version(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _commit(spark: SparkSession, path: str) -> None:
    base, version = path.rsplit("/", 1)
    fs, marker = _fs(spark, f"{base}/_committed/{version}")
    fs.create(marker, False).close()


def adopt_version(spark: SparkSession, written: str, root: str, name: str) -> str:
    """Make a folder of table files, written under ``root`` in this run, the new version of table ``name``."""
    path = new_version(root, name)
    fs, target = _fs(spark, path)
    fs.mkdirs(target.getParent())
    if not fs.rename(_fs(spark, written)[1], target):
        raise OSError(f"cannot move {written} to {path}")
    _commit(spark, path)
    return path


def current_version(spark: SparkSession, root: str, name: str) -> str:
    base = f"{root.rstrip('/')}/{name}"
    fs, committed = _fs(spark, f"{base}/_committed")
    if not fs.exists(committed):
        raise FileNotFoundError(f"table {name} has no committed version under {root}")
    versions = sorted(st.getPath().getName() for st in fs.listStatus(committed))
    return f"{base}/{versions[-1]}"


def read_versioned(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, root, name))
