"""Query entry points for the text foundation, corpus, theme and topic tables.

Each function takes a Spark session and the folder holding the source tables
and returns the finished table with its published columns. Settings default
to the library defaults; pass ``settings`` to run on other thresholds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.config import DEFAULT, Settings
from reviewscope.operators import issue_briefs as IB
from reviewscope.operators import nmf as NMF
from reviewscope.operators import terms as V
from reviewscope.operators import text as T
from reviewscope.operators import themes as K
from reviewscope.operators import topics as TP
from reviewscope.plans.analysis import row_counts
from reviewscope.operators.stats import with_scalars
from reviewscope.plans.corpus import VIEWS, CorpusStages, TopicStudyStages
from reviewscope.plans.stages import shared_stage_folder
from reviewscope.sources.sheets import export_sheet, read_sheet
from reviewscope.sources.sinks import publish, published_root
from reviewscope.sources.tables import fresh_folder


def stages(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> CorpusStages:
    return CorpusStages(spark, root, settings, stage_root=shared_stage_folder(spark, root, settings))


def study(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> TopicStudyStages:
    return TopicStudyStages(spark, root, settings, stage_root=shared_stage_folder(spark, root, settings))


# -- text foundation -----------------------------------------------------------------
def review_text_tokens(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).review_tokens.select(
        "parent_asin", "asin", "user_id", "review_timestamp_ms", "review_text_normalized",
        "review_text_for_modeling", "token_count", "alphabetic_token_count", "contains_digits",
        "contains_non_ascii", "is_text_modeling_candidate")


FOUNDATION_COLUMNS = ["parent_asin", "asin", "user_id", "review_timestamp_ms", "rating_group", "sentiment_cohort",
                      "price_band", "issue_priority_level", "issue_evidence_confidence_level",
                      "comparison_exclusion_reason"]


def text_foundation(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).text_foundation.select(*FOUNDATION_COLUMNS)


def text_modeling_scope(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return s.materialize(s.text_modeling_scope, "text_modeling_scope").select(
        "parent_asin", "asin", "user_id", "review_timestamp_ms", "sentiment_cohort", "price_band",
        "issue_priority_level")


def sampling_strata(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return s.materialize(s.strata, "sampling_strata")


def balanced_review_sample(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).sample.select(
        "sentiment_cohort", "verified_purchase", "price_band", "issue_priority_level", "parent_asin",
        "review_rank_in_product_stratum", "asin", "user_id", "review_timestamp_ms",
        "target_review_count_for_product")


def text_documents(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).text_documents


READY_COLUMNS = ["document_id", "analysis_pool_role", "sentiment_cohort", "verified_purchase", "price_band",
                 "issue_priority_level", "parent_asin", "sampled_review_count", "document_rank_in_stratum",
                 "aggregated_text_length", "aggregated_text"]


def modeling_ready_documents(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).documents.select(*READY_COLUMNS)


def text_foundation_build(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Write every text-foundation stage, then summarise the modelling-ready documents per role."""
    s = stages(spark, root, settings)
    s.materialize(s.text_modeling_scope, "text_modeling_scope")
    s.materialize(s.strata, "sampling_strata")
    docs = s.documents
    return docs.groupBy("analysis_pool_role").agg(
        F.count(F.lit(1)).alias("document_count"),
        F.sum("sampled_review_count").cast("bigint").alias("sampled_review_count"),
        F.count_distinct("parent_asin").alias("product_count"))


def text_stage_counts(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)

    def reviews(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("sentiment_cohort").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("stage_name"), "sentiment_cohort", "row_count", F.col("row_count").alias("review_count"))

    def documents(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("sentiment_cohort").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("sampled_review_count").alias("review_count")).select(
            F.lit(name).alias("stage_name"), "sentiment_cohort", "row_count", "review_count")

    out = reviews(s.text_foundation, "text_foundation").unionByName(
        reviews(s.text_modeling_scope, "text_modeling_scope")).unionByName(
        documents(s.text_documents, "text_documents")).unionByName(
        documents(s.documents, "modeling_ready_documents"))
    return out.select("stage_name", "sentiment_cohort", F.col("row_count").cast("bigint"),
                      F.col("review_count").cast("bigint"))


# -- documents -------------------------------------------------------------------------
def document_segment_profile(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return T.segment_profile(stages(spark, root, settings).documents)


def document_audit(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return T.document_audit(stages(spark, root, settings).documents)


def describe_documents(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return T.describe_documents(stages(spark, root, settings).documents)


def usable_documents(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).usable.select(
        "document_id", "analysis_pool_role", "clean_text_length", "sampled_review_count", "is_usable")


def stratified_document_sample(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    usable = s.usable.where("is_usable")
    return T.stratified_sample(usable, s.c.sample_per_cell, s.c.seed).select(
        "document_id", "analysis_pool_role", "price_band", "issue_priority_level", "sample_rank")


def normalize_corpus(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).normalized


def collapse_repeats(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).collapsed


def clip_documents(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).clipped


def modeling_tokens(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).tokens


def corpus_diagnostics(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Word counts of every segment document from the raw text through cleaning and clipping to its tokens."""
    s = study(spark, root, settings)
    return T.corpus_diagnostics(s.documents, s.normalized, s.collapsed, s.clipped, s.tokens)


def clipping_impact(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return T.clipping_impact(s.clipped, s.tokens)


def cause_view_tokens(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The three token views; their length statistics are written beside them."""
    s = stages(spark, root, settings)
    views = s.materialize(s.views, "cause_view_tokens")
    s.materialize(T.cause_view_stats(views), "cause_view_stats")
    return views


def cause_view_stats(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """How many cleaned segment documents are blank or thin in each view of the topic study."""
    return T.cause_view_stats(study(spark, root, settings).views)


def lexicon_coverage(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return T.lexicon_coverage(s.views, s.lexicon)


def top_tokens(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return V.top_tokens(stages(spark, root, settings).tokens)


def ngram_document_frequency(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).view_terms("broad")


def term_cohort_lift(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    terms = s.materialize(s.view_terms("broad"), "view_terms_broad")
    return V.term_lift(s.view_tf("broad", terms), terms, s.view_roles("broad"))


# -- themes -----------------------------------------------------------------------------
def theme_review_units(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).units.select(
        "document_id", "review_index", "review_total_count", *K.DOC_COLUMNS, "review_text")


def match_themes(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).matches.select(
        "document_id", "review_index", "matched_buckets", "matched_bucket_count", "review_primary_bucket")


def document_themes(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Per-document themes; the long (document, theme) counts are stored beside them."""
    s = stages(spark, root, settings)
    s.materialize(s.pairs.select("document_id", "bucket_name", "matched_review_count", "matched_review_ratio",
                                 "holds"), "document_theme_counts")
    return s.doc_themes


def primary_theme(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return K.primary_theme(stages(spark, root, settings).pairs)


def threshold_audit(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return K.threshold_audit(s.doc_themes, s.matches)


def threshold_sensitivity(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return K.threshold_sensitivity(s.pairs, s.doc_themes)


def positive_validation_sample(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Matched reviews to judge per theme, also exported as a CSV sheet with a header."""
    s = stages(spark, root, settings)
    sample = s.materialize(K.positive_sample(s.matches, s.pairs, s.c.positive_sample, s.c.seed),
                           "positive_validation_sample")
    export_sheet(sample, fresh_folder(spark, "positive-validation-sheet"))
    return sample


def negative_validation_sample(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Unmatched reviews to check for missed themes, also exported as a CSV sheet with a header."""
    s = stages(spark, root, settings)
    sample = s.materialize(K.negative_sample(s.matches, s.doc_themes, s.c.negative_sample, s.c.seed),
                           "negative_validation_sample")
    export_sheet(sample, fresh_folder(spark, "negative-validation-sheet"))
    return sample


def _label_sheet(s: CorpusStages) -> DataFrame:
    """The hand-filled labels, taken through their CSV sheet form and read back."""
    labels = s.theme_label.select("label_id", "sheet", "bucket_name", "cohort_role", "verdict", "error_type",
                                  "validation_note")
    path = export_sheet(labels, fresh_folder(s.spark, "label-sheet"), one_file=False)
    return read_sheet(s.spark, path, labels.schema)


def theme_precision(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return s.materialize(K.theme_precision(_label_sheet(s), s.theme_rule), "theme_validation_quality")


def missed_match_rate(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return s.materialize(K.missed_rate(_label_sheet(s)), "theme_missed_match_quality")


def product_issue_brief(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The issue themes that each product's low-rated reviews raise, compared with the category."""
    s = stages(spark, root, settings)
    assessed = s.of_category.issue_priority.where(F.col("category_name") == settings.sampling.category)
    return IB.product_issue_brief(s.low_rated_themes, s.theme_rule, assessed)


def issue_theme_trends(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly share of each issue theme among the low-rated reviews, with its change over a year."""
    s = stages(spark, root, settings)
    return IB.issue_theme_trends(s.low_rated_themes, [r.bucket_name for r in s.rules])


def theme_dictionary(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return K.theme_dictionary(stages(spark, root, settings).theme_rule)


def theme_coverage(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return K.theme_coverage(stages(spark, root, settings).doc_themes)


def theme_lift(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return K.theme_lift(s.doc_themes, s.theme_rule)


def theme_overview(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return K.theme_overview(K.theme_lift(s.doc_themes, s.theme_rule))


def price_theme_exposure(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return K.price_exposure(s.doc_themes, s.rules)


def priority_theme_exposure(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return K.priority_exposure(s.doc_themes, s.rules)


def theme_cooccurrence(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return K.theme_cooccurrence(s.doc_themes, s.rules)


def theme_intensity(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return K.theme_intensity(stages(spark, root, settings).doc_themes)


def top_products_by_theme(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return K.top_products_by_theme(s.doc_themes, s.documents)


def theme_tables(s: CorpusStages) -> dict[str, DataFrame]:
    """The ten published theme and validation tables."""
    lifts = K.theme_lift(s.doc_themes, s.theme_rule)
    return {
        "theme_dictionary": K.theme_dictionary(s.theme_rule),
        "theme_coverage": K.theme_coverage(s.doc_themes),
        "theme_precision": K.theme_precision(s.theme_label, s.theme_rule),
        "missed_match_rate": K.missed_rate(s.theme_label),
        "theme_overview": K.theme_overview(lifts),
        "price_theme_exposure": K.price_exposure(s.doc_themes, s.rules),
        "priority_theme_exposure": K.priority_exposure(s.doc_themes, s.rules),
        "theme_cooccurrence": K.theme_cooccurrence(s.doc_themes, s.rules, scopes="all"),
        "theme_intensity": K.theme_intensity(s.doc_themes),
        "top_products_by_theme": K.top_products_by_theme(s.doc_themes, s.documents),
    }


def theme_rule_errors(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Words of the theme rules with the false matches that they bring, from the hand-filled labels."""
    s = stages(spark, root, settings)
    return K.rule_errors(s.theme_label, s.theme_rule, s.rules, s.review_raw, s.core_products)


def publish_theme_tables(spark: SparkSession, root: str, settings: Settings = DEFAULT,
                         target: str | None = None) -> DataFrame:
    """Tag themes end to end, replace the ten tables in the folder ``target``, and report their row counts."""
    s = stages(spark, root, settings)
    paths = publish(spark, theme_tables(s), published_root(spark, target, "themes"))
    return row_counts(spark, paths)


# -- topics -------------------------------------------------------------------------------
def tfidf_weights(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """TF-IDF weights of every document; the fitted vocabulary with df and idf is stored beside them."""
    s = stages(spark, root, settings)
    return s.tfidf("broad")


def nmf_topic_model(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Term loadings H; the dissatisfied documents' weights W and the loss per pass are stored beside them."""
    s = stages(spark, root, settings)
    model = s.model("broad")
    loadings = s.loadings("broad")
    s.materialize(NMF.project_vectors(s.fit_vectors(), [model]).drop("topic_count"), "nmf_document_weights_broad")
    s.materialize(spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(model.losses)],
                                        "pass int, loss double"), "nmf_loss_broad")
    return loadings


def project_topics(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).topic_weights("broad")


def topic_count_sweep(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Relative reconstruction error and topic-size balance for each topic count of the sweep."""
    s = stages(spark, root, settings)
    models = s.models(s.c.sweep_topics)
    errors = spark.createDataFrame([(k, (m.relative_errors() or [None])[-1], len(m.losses)) for k, m in models.items()],
                                   "topic_count int, relative_error double, passes int")
    # Of equally strong topics, the first one leads.
    leading = NMF.project_vectors(s.fit_vectors(), list(models.values())).groupBy("topic_count", "document_id").agg(
        F.max("weight").alias("strength"), F.max_by("topic", F.struct("weight", -F.col("topic"))).alias("topic"))
    strength = leading.groupBy("topic_count").agg(F.avg("strength").alias("mean_top_strength"),
                                                  F.percentile("strength", F.lit(0.5)).alias("median_top_strength"))
    sizes = leading.groupBy("topic_count", "topic").count().groupBy("topic_count").agg(
        F.min("count").alias("smallest_topic"), F.max("count").alias("largest_topic"))
    j = errors.join(strength, "topic_count", "left").join(sizes, "topic_count", "left")
    return j.select("topic_count", "relative_error", "passes", "mean_top_strength", "median_top_strength",
                    F.col("smallest_topic").cast("bigint"), F.col("largest_topic").cast("bigint"),
                    F.try_divide(F.col("largest_topic").cast("double"), F.col("smallest_topic").cast("double"))
                    .alias("size_ratio"))


def topic_top_terms(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).top_terms("broad")


def assign_topics(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).assigned("broad")


def topic_summary(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return TP.topic_summary(stages(spark, root, settings).assigned("broad"))


def representative_documents(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return TP.representative_documents(s.assigned("broad"), s.documents)


def topic_overlap(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return TP.topic_overlap(stages(spark, root, settings).top_terms("broad"))


def topic_cohort_lift(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return TP.topic_cohort_lift(stages(spark, root, settings).assigned("broad"))


def assignment_confidence(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return TP.assignment_confidence(stages(spark, root, settings).assigned("broad"))


def clipping_bias(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return TP.clipping_bias(s.assigned("broad"), s.clipped)


def segment_eligibility(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return TP.segment_eligibility(stages(spark, root, settings).assigned("broad"))


def soft_topic_share(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return TP.soft_topic_share(s.topic_weights("broad"), s.documents)


def topic_breadth(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return TP.topic_breadth(stages(spark, root, settings).assigned("broad"))


def topic_exposure(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Price-band and priority shares per topic; the topics' tilt is stored beside them."""
    s = stages(spark, root, settings)
    s.materialize(TP.topic_tilt(s.assigned("broad")), "topic_tilt_broad")
    return TP.topic_exposure(s.assigned("broad"))


def topic_tilt(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Premium and priority-review tilt of every topic in the three views of the topic study."""
    s = study(spark, root, settings)
    parts = [TP.topic_tilt(a).select(F.lit(v).alias("view"), "*") for v, a in s.per_view(s.assigned).items()]
    return reduce(DataFrame.unionByName, parts)


def topic_phrases(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).topic_phrases()[1]


def phrase_families(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return stages(spark, root, settings).phrase_families()


def _scorecards(s: CorpusStages) -> DataFrame:
    return reduce(DataFrame.unionByName, s.per_view(s.scorecard).values())


def topic_scorecard(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    return _scorecards(stages(spark, root, settings))


def driver_evaluation(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Root causes against remedies per topic of the study, where cleaned text holds multi-word family terms."""
    s = study(spark, root, settings)
    a = s.assigned("broad")
    return TP.evaluate_drivers(s.phrase_families(), s.scorecard("broad"), TP.segment_eligibility(a),
                               TP.soft_topic_share(s.topic_weights("broad"), s.documents))


def compare_views(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    s = stages(spark, root, settings)
    return TP.compare_views({v: (TP.topic_cohort_lift(a), a) for v, a in s.per_view(s.assigned).items()})


def topic_analysis(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """The topic study end to end on cleaned segment documents: one scorecard row per (view, topic)."""
    return _scorecards(study(spark, root, settings))


def topic_view_profiles(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Terms, sizes and strongest documents of every topic in the broad, root-cause and product-cause views."""
    s = study(spark, root, settings)
    profiles = [TP.topic_profiles(a, s.top_terms(v), s.view(v)).select(F.lit(v).alias("view"), "*")
                for v, a in s.per_view(s.assigned).items()]
    return reduce(DataFrame.unionByName, profiles) \
        .withColumn("representative_documents", F.col("representative_documents").cast("array<bigint>"))
