"""The stage graph from the landed tables to every analysis table.

``ReviewStages`` builds each stage once, lazily, from the source tables in one
folder. Every stage is a DataFrame whose plan reuses the stages it depends
on, so within one Spark job a shared stage is planned once and its exchanges
can be reused. ``materialize`` writes a stage to the shared working folder and
reads it back, cutting the lineage of long chains (the analysis base feeds
most reports, and the documents feed every text job).
"""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.config import DEFAULT, Settings
from reviewscope.operators import base as B
from reviewscope.operators import catalog as C
from reviewscope.operators import priority as PR
from reviewscope.operators import profile as P
from reviewscope.operators import signals as M
from reviewscope.sources.landing import current_version, is_landed, write_versioned
from reviewscope.sources.tables import SOURCE_TABLES, read_table, storage_root


class ReviewStages:
    """Lazily built analysis stages over the source tables in ``root``."""

    table_prefix = ""  # Set where two stage graphs share a folder.
    layouts = True  # Whether the large stages are laid out for readers of single months and products.

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT,
                 stage_root: str | None = None):
        self.spark = spark
        self.root = root
        self.settings = settings
        self.stage_root = stage_root

    # -- sources ---------------------------------------------------------
    def source(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def review_raw(self) -> DataFrame:
        return self.source("review_raw")

    @cached_property
    def product_raw(self) -> DataFrame:
        return self.source("product_raw")

    @cached_property
    def taxonomy_policy(self) -> DataFrame:
        return self.source("taxonomy_policy")

    @cached_property
    def term_lexicon(self) -> DataFrame:
        return self.source("term_lexicon")

    @cached_property
    def theme_rule(self) -> DataFrame:
        return self.source("theme_rule")

    @cached_property
    def theme_label(self) -> DataFrame:
        return self.source("theme_label")

    def memo(self, key, build):
        """Build a keyed stage once (stages that take an argument, such as a text view)."""
        cache = self.__dict__.setdefault("_memo", {})
        if key not in cache:
            cache[key] = build()
        return cache[key]

    # -- lineage cuts ------------------------------------------------------
    def finished(self, name: str) -> str | None:
        """Where the finished stage ``name`` is stored, by this session or an earlier one; None if it isn't."""
        key = (self.stage_root, self.table_prefix + name)
        if key not in _FINISHED and is_landed(self.spark, *key):
            _FINISHED[key] = current_version(self.spark, *key)
        return _FINISHED.get(key)

    def materialize(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                    cluster_by: list[str] | None = None) -> DataFrame:
        """Store ``df`` in the stage folder, unless it is there already, and return the stored table.

        Without a stage folder the plan is returned unchanged (lazy). A table
        without rows reads back with its columns. A stage whose writing broke
        off has no committed version and is written again.
        """
        if self.stage_root is None:
            return df
        if self.layouts and not partition_by and not cluster_by:
            partition_by, cluster_by = LAYOUT.get(name, (None, None))
        if not self.finished(name):
            _FINISHED[self.stage_root, self.table_prefix + name] = write_versioned(
                self.spark, df, self.stage_root, self.table_prefix + name, partition_by, cluster_by)
        return self.spark.read.schema(df.schema).parquet(self.finished(name)).select(*df.columns)

    def stored(self, name: str, build) -> DataFrame:
        """The stage ``name``, built only if it isn't stored (for stages that fit a model)."""
        if self.stage_root is not None and self.finished(name):
            return self.spark.read.parquet(self.finished(name))
        return self.materialize(build(), name)

    # -- catalogue ---------------------------------------------------------
    @cached_property
    def core_reviews(self) -> DataFrame:
        return C.standardize_reviews(self.review_raw)

    # The catalogue and the filtered reviews feed every profile and the
    # analysis base, so each is written once and read back by all of them
    # instead of re-running the dedupe, the policy filter and the semi-join.
    @cached_property
    def core_products(self) -> DataFrame:
        return self.materialize(C.core_products(self.product_raw), "core_products")

    @cached_property
    def filtered_products(self) -> DataFrame:
        return self.materialize(C.filter_catalog(self.core_products, self.taxonomy_policy),
                                "filtered_category_products")

    @cached_property
    def filtered_reviews(self) -> DataFrame:
        return self.materialize(C.restrict_reviews(self.core_reviews, self.filtered_products),
                                "filtered_category_reviews")

    @cached_property
    def price_distribution(self) -> DataFrame:
        return self.materialize(P.price_distribution(self.filtered_products), "profile_price_distribution")

    # -- analysis base -----------------------------------------------------
    @cached_property
    def reviews_base(self) -> DataFrame:
        reviews = self.filtered_reviews
        if self.stage_root is None:
            return B.reviews_analysis_base(reviews)
        # The stored file and row position identify each filtered review stably across reruns.
        stored = self.spark.read.parquet(self.finished("filtered_category_reviews"))
        with_id = stored.select(*reviews.columns, F.struct(
            F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")
        ).alias("_row_id"))
        return self.materialize(B.reviews_analysis_base(with_id, row_id="_row_id", store=self.materialize),
                                "reviews_analysis_base")

    @cached_property
    def products_base(self) -> DataFrame:
        return B.clean_products(self.filtered_products, self.price_distribution)

    @cached_property
    def analysis_base(self) -> DataFrame:
        joined = B.enrich_reviews(self.reviews_base, self.products_base)
        return self.materialize(joined, "review_product_analysis_base")

    def scope(self, kind: str) -> DataFrame:
        return B.scope(self.analysis_base, kind)

    @cached_property
    def general(self) -> DataFrame:
        return self.scope("general")

    @cached_property
    def exclusion_summary(self) -> DataFrame:
        return B.exclusion_summary(self.analysis_base)

    @cached_property
    def readiness_summary(self) -> DataFrame:
        return B.readiness_summary(self.analysis_base)

    # -- signals -----------------------------------------------------------
    @cached_property
    def use_case_readiness(self) -> DataFrame:
        return M.readiness_levels(self.readiness_summary, self.settings.readiness)

    @cached_property
    def monthly_signals(self) -> DataFrame:
        return M.monthly_signals(self.general)

    @cached_property
    def monthly_eligibility(self) -> DataFrame:
        return self.materialize(M.monthly_eligibility(self.monthly_signals, self.settings.months),
                                "monthly_eligibility")

    @cached_property
    def month_coverage(self) -> DataFrame:
        return M.month_coverage(self.monthly_eligibility)

    @cached_property
    def monthly_trends(self) -> DataFrame:
        return M.monthly_trends(self.monthly_eligibility)

    @cached_property
    def product_signals(self) -> DataFrame:
        return M.product_signals(self.general, self.settings.products.floor)

    @cached_property
    def product_eligibility(self) -> DataFrame:
        return self.materialize(M.product_eligibility(self.product_signals, self.settings.products),
                                "product_sample_eligibility")

    @cached_property
    def risk_ranking(self) -> DataFrame:
        return M.risk_ranking(self.product_eligibility)

    @cached_property
    def price_band_summary(self) -> DataFrame:
        return M.price_band_summary(self.scope("price"))

    @cached_property
    def verified_behavior(self) -> DataFrame:
        return M.verified_behavior(self.general)

    @cached_property
    def polarization(self) -> DataFrame:
        return M.polarization(self.general)

    # -- prioritisation ----------------------------------------------------
    # Each strategy table is written once; the reports and the published
    # copies read it back instead of re-aggregating the general scope.
    @cached_property
    def coverage(self) -> DataFrame:
        cov = PR.coverage_summary(self.readiness_summary, self.exclusion_summary, self.month_coverage,
                                  self.settings.readiness)
        return self.materialize(cov, "category_coverage_summary")

    @cached_property
    def feedback(self) -> DataFrame:
        return self.materialize(PR.feedback_summary(self.general, self.polarization, self.coverage),
                                "category_feedback_summary")

    @cached_property
    def issue_priority(self) -> DataFrame:
        return self.materialize(PR.issue_priority(self.product_eligibility, self.coverage, self.settings.products),
                                "product_issue_priority")

    @cached_property
    def price_behavior(self) -> DataFrame:
        return self.materialize(PR.price_behavior(self.price_band_summary, self.coverage), "category_price_behavior")

    @cached_property
    def trust(self) -> DataFrame:
        return self.materialize(PR.trust_summary(self.verified_behavior, self.settings.trust), "category_review_trust")

    @cached_property
    def metadata(self) -> DataFrame:
        return self.materialize(PR.metadata_summary(self.general, self.coverage),
                                "category_metadata_readiness")

    @cached_property
    def content_gaps(self) -> DataFrame:
        return self.materialize(PR.content_gap_priority(self.general, self.coverage, self.metadata),
                                "product_content_gap_priority")

    @cached_property
    def trends(self) -> DataFrame:
        return self.materialize(PR.trend_summary(self.monthly_eligibility, self.monthly_trends),
                                "category_feedback_trends")


class CategoryStages(ReviewStages):
    """The stages of one category alone, for jobs that look at no other.

    Products are filtered, duplicates flagged and products compared within their category, so the rows equal those that
    the stages of all categories hold for it. Every job that reads these stages reads them whole: they have no layout
    by month, and reviews are stored with their product attributes only.
    """

    layouts = False

    def __init__(self, spark: SparkSession, root: str, category: str, settings: Settings = DEFAULT,
                 stage_root: str | None = None):
        super().__init__(spark, root, settings, stage_root)
        self.category = category
        self.table_prefix = "single_category_"

    def source(self, name: str) -> DataFrame:
        table = super().source(name)
        return table.where(F.col("category_name") == self.category) if name in ("review_raw", "product_raw") else table

    def materialize(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                    cluster_by: list[str] | None = None) -> DataFrame:
        return df if name == "reviews_analysis_base" else super().materialize(df, name, partition_by, cluster_by)


# Partition and clustering columns of the large stages, whichever job writes them first.
BY_PRODUCT = ["category_name", "parent_asin", "asin"]
LAYOUT = {
    "core_reviews": (["review_month"], BY_PRODUCT),
    "core_products": (None, BY_PRODUCT[:2]),
    "filtered_category_reviews": (["review_month"], BY_PRODUCT),
    "reviews_analysis_base": (["review_month"], None),
    "review_product_analysis_base": (["review_month"], None),
}

# Raise this when the rules of a stage change, so that tables stored before aren't used any more.
STAGE_RULES = 3

# Where finished stages are stored: (stage folder, name) -> path, as far as this process knows.
_FINISHED: dict[tuple[str, str], str] = {}


def _source_fingerprint(spark: SparkSession, root: str) -> tuple:
    """Sizes and modification times of the source files, so changed inputs never reuse old stages."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for name in SOURCE_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(os.path.join(root, f"{name}.parquet"))
        if fs.exists(p):
            summary = fs.getContentSummary(p)
            out.append((name, int(summary.getLength()), int(fs.getFileStatus(p).getModificationTime())))
    return tuple(out)


def shared_stage_folder(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> str:
    """One stage folder per source tables, settings and stage rules, the same in every session.

    Stage tables are pure functions of these, so a query reads the stages that
    an earlier query wrote, also in a session before, instead of computing
    them again. Changed source files or settings lead to another folder.
    """
    key = (os.path.abspath(root) if "://" not in root else root, settings, _source_fingerprint(spark, root), STAGE_RULES)
    return f"{storage_root(spark).rstrip('/')}/stages-{hashlib.sha256(repr(key).encode()).hexdigest()[:24]}"


def stages_for_run(spark: SparkSession, root: str, label: str = "stages",
                   settings: Settings = DEFAULT) -> ReviewStages:
    """Stages whose large intermediates are kept in the shared stage folder."""
    return ReviewStages(spark, root, settings, stage_root=shared_stage_folder(spark, root, settings))
