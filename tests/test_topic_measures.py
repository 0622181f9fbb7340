"""Measures of topics on small hand-made assignments: shares, labels at their cut-offs, and missing roles or values."""

from threading import Barrier

import pytest

from reviewscope.operators import topics as TP
from reviewscope.plans.corpus import CorpusStages

D, S = TP.ROLE_D, TP.ROLE_S
PREMIUM, OTHER = "Premium", TP.PRICE_BANDS[0]
PRIORITY, MONITOR = "Priority review", next(v for v in TP.PRIORITY_LEVELS if v != "Priority review")
SCHEMA = ("document_id string, analysis_pool_role string, dominant_topic int, price_band string, issue_priority_level string, "
          "sampled_review_count long, topic_strength double, topic_margin double, is_core_topic_member boolean")
ROWS = [
    ("d1", D, 0, PREMIUM, PRIORITY, 10, 0.5, 0.20, True), ("d2", D, 0, PREMIUM, PRIORITY, 30, 0.3, 0.01, False),
    ("d3", D, 1, OTHER, MONITOR, 60, 0.4, 0.10, True), ("d4", D, 0, OTHER, MONITOR, 20, 0.4, 0.06, True),
    ("d5", D, 2, PREMIUM, MONITOR, 30, 0.4, 0.10, True), ("s1", S, 0, PREMIUM, PRIORITY, 20, 0.2, 0.02, False),
    ("s2", S, 1, OTHER, MONITOR, 60, 0.2, 0.02, False), ("s3", S, 1, None, None, None, 0.2, 0.015, False),
]


@pytest.fixture(scope="module")
def assigned(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def by(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def near(*values):
    return tuple(None if v is None else pytest.approx(v, rel=1e-4) for v in values)


def test_cohort_lift_needs_both_roles(assigned):
    rows = by(TP.topic_cohort_lift(assigned), "topic")
    columns = ("doc_share_d", "doc_share_s", "review_share_d", "review_share_s", "doc_lift", "review_lift", "doc_share_gap")
    assert {t: tuple(r[c] for c in columns) for t, r in rows.items()} == {
        0: near(0.6, 1 / 3, 0.4, 0.25, 1.8, 1.6, 0.6 - 1 / 3), 1: near(0.2, 2 / 3, 0.4, 0.75, 0.3, 0.4 / 0.75, 0.2 - 2 / 3),
        2: near(0.2, None, 0.2, None, None, None, None)}


def test_confidence_and_clipping(spark, assigned):
    sure = by(TP.assignment_confidence(assigned), "analysis_pool_role", "dominant_topic")
    assert tuple(sure[D, 0])[2:] == near(3, 0.4, 0.4, 0.09, 0.06, 1, 1 / 3, 2 / 3)
    assert sure[S, 1]["low_margin_count"] == 0  # A margin at the limit is not low.
    clipped = spark.createDataFrame([("d1", True), ("d2", False), ("s1", True)], "document_id string, was_clipped boolean")
    bias = by(TP.clipping_bias(assigned, clipped), "analysis_pool_role", "dominant_topic")
    assert {k: (r["clipped_share"], r["role_clipped_share"]) for k, r in bias.items()} == {
        (D, 0): near(1 / 3, 0.2), (D, 1): near(0, 0.2), (D, 2): near(0, 0.2), (S, 0): near(1, 1 / 3), (S, 1): near(0, 1 / 3)}


def test_segments_breadth_and_exposure(spark, assigned):
    cells = by(TP.segment_eligibility(assigned, min_docs=1, min_reviews=20), "dominant_topic", "price_band")
    assert tuple(cells[0, PREMIUM])[3:] == (2, 1, 40, 20, True, 0.5)
    assert tuple(cells[0, OTHER])[3:] == (1, 0, 20, 0, False, 0.5)
    assert tuple(cells[1, None])[3:] == (0, 1, 0, 0, False, 0.5)
    spread = [(f"{t}-{i}", D, t, str(i), MONITOR, 1, 0.1, 0.1, True) for t, n in ((3, 6), (4, 5), (5, 4)) for i in range(n)]
    breadth = by(TP.topic_breadth(assigned.union(spark.createDataFrame(spread, SCHEMA))), "topic")
    assert (breadth[0]["document_count"], breadth[0]["cell_count"], breadth[0]["hhi"]) == near(3, 2, 5 / 9)
    assert [breadth[t]["breadth_label"] for t in (3, 4, 5)] == ["Broad", "Moderate", "Concentrated"]
    exposure = by(TP.topic_exposure(assigned), "topic", "value")
    assert len(exposure) == 3 * (len(TP.PRICE_BANDS) + len(TP.PRIORITY_LEVELS))
    assert tuple(exposure[0, PREMIUM])[3:] == near(2 / 3, 1, 2 / 3)
    assert (exposure[1, PREMIUM]["share_d"], exposure[2, PREMIUM]["share_s"], exposure[2, PREMIUM]["lift"]) == (0, None, None)


def test_soft_shares(spark, assigned):
    weights = spark.createDataFrame([("d1", 0, 3.0), ("d1", 1, 1.0), ("s1", 0, 1.0), ("s1", 1, 3.0), ("lost", 0, 9.0)],
                                    "document_id string, topic int, weight double")
    rows = by(TP.soft_topic_share(weights, assigned), "topic")
    assert {t: tuple(r)[1:] for t, r in rows.items()} == {0: near(0.75, 0.25, 3, 0.5), 1: near(0.25, 0.75, 1 / 3, -0.5)}


def test_phrases_need_a_gap_and_both_roles(spark, assigned):
    found = {"never worked": ["d1", "d2", "d5"], "works fine": ["d1", "d2", "d4", "s1"], "good sound": ["d1", "s1"],
             "stopped working": ["d1", "d4"], "not listed": ["d1", "d2"]}
    tf = spark.createDataFrame([(d, p, 2, 1) for p, docs in found.items() for d in docs], "document_id string, term string, n int, tf long")
    listed = spark.createDataFrame([(p,) for p in found if p != "not listed"], "term string")
    accepted, top = TP.topic_phrases(tf, listed, assigned, k=1, min_df_d=2, min_df=2, min_gap=0.1)
    assert {(r["topic"], r["phrase"], r["df_d"], r["df_s"]) for r in accepted.collect()} == {
        (0, "never worked", 2, 0), (0, "stopped working", 2, 0)}
    assert [(r["phrase_rank"], r["phrase"]) for r in top.collect()] == [(1, "never worked")]  # Equal ones by name.


def test_scorecard_labels_at_their_limits(spark):
    lifts = spark.createDataFrame([(0, 1.15), (1, 1.08), (2, None), (3, 1.05)], "topic int, doc_lift double")
    breadth = spark.createDataFrame([(0, 5)], "topic int, document_count long")
    sure = spark.createDataFrame([(D, 0, 0.06, 0.25, 0.45), (S, 1, 0.9, 0.0, 1.0), (D, 1, 0.04, 0.35, 0.45), (D, 3, 0.06, 0.9, 0.60)],
                                 "analysis_pool_role string, dominant_topic int, mean_margin double, low_margin_ratio double, core_ratio double")
    labels = lambda view: [(r["topic"], r["signal_label"], r["confidence_label"])
                           for r in TP.topic_scorecard(lifts, breadth, sure, [], view).collect()]
    assert labels("broad") == [(0, "Strong", "High"), (1, "Moderate", "Moderate"), (3, "Weak", "Watch"), (2, "Weak", "Watch")]
    assert labels("root_cause") == [(0, "Strong", "Moderate"), (1, "Moderate", "Moderate"), (3, "Moderate", "High"), (2, "Weak", "Watch")]


def test_driver_status(spark):
    families = spark.createDataFrame(
        [(0, "failure", 0.6), (0, "transaction", 0.4), (1, "durability", 0.5), (1, "transaction", 0.5), (2, "failure", 0.3),
         (2, "transaction", 0.7), (3, "failure", 1.0)], "topic int, family string, gap_sum double")
    card = spark.createDataFrame([(0, 1.12, "High", 800), (1, 1.05, "Moderate", 800), (2, 1.0, "High", 800), (3, 1.5, "Watch", 800),
                                  (4, 1.5, "High", 800), (5, 1.5, "High", 799)],
                                 "topic int, doc_lift double, confidence_label string, document_count long")
    eligible = spark.createDataFrame([(t, 0.75) for t in (0, 1, 2, 3, 5)], "dominant_topic int, eligible_cell_ratio double")
    soft = spark.createDataFrame([(0, 1.08), (1, 1.03), (2, 1.0), (3, 1.5), (4, 1.5), (5, 1.5)], "topic int, soft_lift double")
    rows = by(TP.evaluate_drivers(families, card, eligible, soft), "topic")
    assert {t: (r["driver_signal"], r["driver_mix"], r["is_driver_candidate"], r["driver_status"]) for t, r in rows.items()} == {
        0: ("Strong", "Root-cause heavy", True, "Root-cause dominant"), 1: ("Moderate", "Mixed", True, "Mixed"),
        2: ("Weak", "Remedy-heavy", True, "Remedy-heavy"), 3: ("Strong", "Root-cause heavy", False, "Watch"),
        4: ("Strong", "Mixed", False, "Watch"), 5: ("Strong", "Mixed", False, "Watch")}


def test_views_are_worked_out_at_the_same_time(spark):
    stages = CorpusStages(spark, "unused")
    stages.__dict__.update(lexicon=None, documents=None, clipped=None, tokens=None)
    all_there = Barrier(3)

    def build(view):
        all_there.wait(timeout=20)
        return view.upper()

    assert stages.per_view(build) == {"broad": "BROAD", "root_cause": "ROOT_CAUSE", "product_cause": "PRODUCT_CAUSE"}
