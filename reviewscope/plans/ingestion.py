"""Ingestion jobs: landing raw tables, rebuilding core tables, and incremental catalogue merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.operators import catalog as C
from reviewscope.sources import landing as L
from reviewscope.sources.tables import fresh_folder, read_table


def land_reviews(spark: SparkSession, lines: DataFrame, target: str, overwrite: bool = False) -> DataFrame:
    return L.land_raw(spark, lines, target, "review", overwrite)


def land_products(spark: SparkSession, lines: DataFrame, target: str, overwrite: bool = False) -> DataFrame:
    return L.land_raw(spark, lines, target, "meta", overwrite)


def ingest(spark: SparkSession, reviews: DataFrame, products: DataFrame, target: str) -> DataFrame:
    """Land missing raw tables, validate all of them, and replace both core tables.

    Safe to rerun after a stop at any step: landed raw tables are kept,
    missing ones are landed, and each core table is rebuilt from all raw
    tables and committed as a new version.
    """
    review_report = land_reviews(spark, reviews, target)
    product_report = land_products(spark, products, target)
    build_core_tables(spark, target, [r["category_name"] for r in review_report.collect()],
                      [r["category_name"] for r in product_report.collect()])
    counts = [(name, L.read_versioned(spark, target, name).count()) for name in ("core_reviews", "core_products")]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_core_tables(spark: SparkSession, target: str, review_categories: list[str], product_categories: list[str]) -> None:
    """Replace both core tables by what the raw tables of these categories hold."""
    core_r = C.standardize_reviews(L.read_raw(spark, target, "review", review_categories))
    core_p = C.core_products(L.read_raw(spark, target, "meta", product_categories))
    L.write_versioned(spark, core_r.select(*C.CORE_REVIEW_COLUMNS), target, "core_reviews", ["review_month"],
                      ["category_name", "parent_asin", "asin"])
    L.write_versioned(spark, core_p.select(*C.CORE_PRODUCT_COLUMNS), target, "core_products",
                      cluster_by=["category_name", "parent_asin"])


def ingest_json_files(spark: SparkSession, reviews: dict[str, str], products: dict[str, str], target: str) -> DataFrame:
    """Build both core tables from JSON Lines files and return the core reviews.

    ``reviews`` and ``products`` give one file (or folder of parts) per category. Each file replaces its category's raw
    table whole. A file that fails to load stops the job before the core tables change, and a rerun starts over with it.
    """
    for entity, files in (("review", reviews), ("meta", products)):
        for category, path in sorted(files.items()):
            L.land_json_file(spark, path, target, entity, category)
    build_core_tables(spark, target, sorted(reviews), sorted(products))
    return L.read_versioned(spark, target, "core_reviews").select(*C.CORE_REVIEW_COLUMNS)


def merge_products(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert standardised catalogue lines into the product table on (category, product id).

    An incoming line replaces the stored row when it wins the core-product
    order; new keys are inserted. Replaying a batch changes nothing, because
    the winner of a set of lines does not depend on repeats.
    """
    incoming = C.standardize_products(batch)
    union = incoming if current is None else current.select(*C.CORE_PRODUCT_COLUMNS).unionByName(incoming)
    return C.dedupe_products(union)


def merge_catalog_batches(spark: SparkSession, lines: DataFrame, target: str, batches: int = 4) -> DataFrame:
    """Merge catalogue lines in increasing ``landed_at`` batches, committing a version per batch."""
    cuts = lines.select(F.percentile_approx(F.col("landed_at").cast("double"),
                                            [i / batches for i in range(1, batches)]).alias("c")).first()["c"]
    bounds = [None, *sorted(set(cuts or [])), None]
    ts = F.col("landed_at").cast("double")
    current = None
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts > F.lit(lo))
        if hi is not None:
            cond = cond & (ts <= F.lit(hi))
        merged = merge_products(current, lines.where(cond))
        L.write_versioned(spark, merged, target, "core_products")
        current = L.read_versioned(spark, target, "core_products")
    return current.select(*C.CORE_PRODUCT_COLUMNS)


# -- query entry points ----------------------------------------------------------------------
def land_raw_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Land every category's review lines as raw tables in a fresh landing folder."""
    return land_reviews(spark, read_table(spark, root, "review_raw"), fresh_folder(spark, "landing"))


def land_raw_products(spark: SparkSession, root: str) -> DataFrame:
    """Land every category's catalogue lines as raw tables in a fresh landing folder."""
    return land_products(spark, read_table(spark, root, "product_raw"), fresh_folder(spark, "landing"))


def resume_ingestion(spark: SparkSession, root: str) -> DataFrame:
    """Run ingestion into a landing folder; rerunning it after a stop gives the same core tables."""
    return ingest(spark, read_table(spark, root, "review_raw"), read_table(spark, root, "product_raw"),
                  fresh_folder(spark, "ingestion"))


def product_catalog_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the catalogue lines batch by batch in landing order into the core product table."""
    return merge_catalog_batches(spark, read_table(spark, root, "product_raw"), fresh_folder(spark, "catalog"))
