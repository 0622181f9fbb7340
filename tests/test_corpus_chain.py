"""The document chain end to end at small thresholds, on the sf0.01 tables and on the odd tables.

At default thresholds (50,000 balanced reviews per stratum) these small
tables give empty corpora, so the thresholds are lowered here to make every
stage carry rows; the checks are properties that hold at any size.
"""

import os

import pytest
from pyspark.sql import functions as F

from reviewscope.config import CorpusSettings, ProductThresholds, SamplingSettings, Settings
from reviewscope.plans import corpus_queries as Q

SMALL = Settings(
    products=ProductThresholds(floor=10, eligible=20, high_confidence=50, very_high=200),
    sampling=SamplingSettings(reviews_per_group=2, groups_per_stratum=1, stratum_capacity=2, budget=150,
                              chunk_size=5),
    corpus=CorpusSettings(clip_keep=3, clip_above=4, usable_min_reviews=1, ngram_min_df=2, phrase_min_df=2,
                          phrase_max_df_ratio=1.0, tfidf_min_df=2, tfidf_max_df_ratio=1.0, topics=4, max_iter=30,
                          sweep_topics=(3, 4)),
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_documents_are_balanced_and_unique(spark, root):
    docs = Q.modeling_ready_documents(spark, root, SMALL)
    assert docs.count() > 0
    assert docs.select("document_id").distinct().count() == docs.count()
    roles = {r["analysis_pool_role"] for r in docs.select("analysis_pool_role").distinct().collect()}
    assert len(roles) == 2
    strata = Q.sampling_strata(spark, root, SMALL)
    bad = strata.where(F.col("balanced_review_capacity") !=
                       F.least("dissatisfaction_review_capacity", "satisfaction_review_capacity"))
    assert bad.count() == 0


def test_themes_cover_every_rule(spark, root):
    lift = Q.theme_lift(spark, root, SMALL)
    assert lift.count() == Q.theme_dictionary(spark, root, SMALL).count()
    pairs = Q.theme_cooccurrence(spark, root, SMALL)
    assert pairs.select("bucket_a", "bucket_b").distinct().count() == 45
    assert pairs.where(F.col("joint_count") > F.least("count_a", "count_b")).count() == 0
    sens = Q.threshold_sensitivity(spark, root, SMALL)
    for role in [r[0] for r in sens.select("analysis_pool_role").distinct().collect()]:
        rows = sens.where(F.col("analysis_pool_role") == role).orderBy("threshold").collect()
        counts = [r["pair_count"] for r in rows]
        assert counts == sorted(counts, reverse=True)
        assert all(r["pairs_lost_from_1"] == counts[0] - r["pair_count"] for r in rows)


def test_topic_study_scores_every_view(spark, root):
    card = Q.topic_scorecard(spark, root, SMALL)
    views = {r["view"] for r in card.select("view").distinct().collect()}
    assert views == {"broad", "root_cause", "product_cause"}
    assigned = Q.assign_topics(spark, root, SMALL)
    # Documents with no vocabulary term have no TF-IDF row and so no topic weights.
    weighted = Q.tfidf_weights(spark, root, SMALL).select("document_id").distinct().count()
    assert 0 < assigned.count() == weighted <= Q.modeling_ready_documents(spark, root, SMALL).count()
    assert assigned.where((F.col("topic_margin") < 0) | (F.col("topic_strength") < 0)).count() == 0
    assert Q.driver_evaluation(spark, root, SMALL).count() > 0
    assert Q.phrase_families(spark, root, SMALL).count() >= 0
