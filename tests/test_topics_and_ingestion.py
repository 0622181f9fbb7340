"""Topic-model checks against planted structure, and exactly-once ingestion."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewscope.operators import nmf as NMF
from reviewscope.operators import catalog as C
from reviewscope.operators import terms as V
from reviewscope.plans import ingestion as I
from reviewscope.sources.tables import read_table
from reviewscope.streaming.reviews import read_core_reviews, run_review_landing


def _planted(spark, n_docs=120, seed=7):
    rng = np.random.default_rng(seed)
    topics = [[f"t{k}w{j}" for j in range(6)] for k in range(3)]
    rows = []
    for d in range(n_docs):
        k = d % 3
        for w in topics[k]:
            rows.append((f"d{d}", w, float(rng.uniform(0.5, 1.0))))
    df = spark.createDataFrame(rows, "document_id string, term string, weight double")
    norm = df.groupBy("document_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("n"))
    return df.join(norm, "document_id").select("document_id", "term", (F.col("weight") / F.col("n")).alias("weight")), topics


def test_nmf_recovers_planted_topics_and_loss_falls(spark):
    x, topics = _planted(spark)
    m = NMF.fit_nmf(x, k=3, seed=42, max_iter=40)
    assert (m.H >= 0).all()
    assert all(b <= a + 1e-9 for a, b in zip(m.losses, m.losses[1:]))
    tops = [set(np.array(m.terms)[np.argsort(-m.H[t])[:6]]) for t in range(3)]
    assert sorted(map(sorted, tops)) == sorted(map(sorted, topics))
    rank1 = NMF.fit_nmf(x, k=1, seed=42, max_iter=40)
    assert m.relative_errors()[-1] < rank1.relative_errors()[-1]


def test_models_fitted_together_equal_single_ones_and_find_planted_themes(spark):
    rng = np.random.default_rng(3)
    themes = [[f"theme{t}_{j}" for j in range(8)] for t in range(10)]
    common = [f"common{j}" for j in range(40)]
    rows = []
    for d in range(400):
        main, side = rng.choice(10, 2, replace=False)
        words = [*rng.choice(themes[main], 5, False), *rng.choice(themes[side], 2, False), *rng.choice(common, 8, False)]
        rows += [(f"d{d}", str(w), len(words) ** -0.5) for w in words]
    x = spark.createDataFrame(rows, "document_id string, term string, weight double")
    models = NMF.fit_models(x, (4, 12))
    for k, model in models.items():
        alone = NMF.fit_nmf(x, k)
        assert model.k == k and all(b <= a + 1e-9 for a, b in zip(model.losses, model.losses[1:]))
        assert abs(model.losses[-1] / alone.losses[-1] - 1) < 0.01
    assert models[12].losses[-1] < models[4].losses[-1]
    assert len(models[12].losses) < 60
    tops = [set(np.array(models[12].terms)[np.argsort(-h)[:15]]) for h in models[12].H]
    assert sum(any(len(top & set(theme)) >= 6 for top in tops) for theme in themes) >= 8
    both = NMF.project_all(x, list(models.values()))
    assert {(r["topic_count"], r["count"]) for r in both.groupBy("topic_count").count().collect()} == {(4, 1600), (12, 4800)}


def test_more_topics_than_terms(spark):
    x = spark.createDataFrame([("a", "one", 1.0), ("b", "two", 1.0)], "document_id string, term string, weight double")
    model = NMF.fit_nmf(x, k=5)
    assert model.H.shape == (5, 2) and model.losses[-1] < 1e-6
    assert NMF.fit_nmf(x.limit(0), k=2).terms == []


def test_early_pruning_keeps_every_frequent_term(spark):
    texts = ["alpha beta gamma", "alpha beta delta", "beta alpha beta alpha", "alpha rare1 beta", None, "", "gamma rare2"]
    views = spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)], "document_id string, view_text string")
    whole, pruned = V.term_frequencies(views, 1, 3), V.term_frequencies(views, 1, 3, min_df=2)
    counts = lambda tf: sorted(map(tuple, V.ngram_counts(tf, len(texts), min_df=2).collect()))
    assert counts(pruned) == counts(whole) == [
        ("alpha", 1, 4, 5), ("alpha beta", 2, 3, 3), ("beta", 1, 4, 5), ("gamma", 1, 2, 2)]
    assert {r["term"] for r in pruned.collect()}.isdisjoint({"rare1", "alpha rare1", "rare1 beta", "delta", "gamma rare2"})


def test_projection_meets_optimality_conditions(spark):
    x, _ = _planted(spark, n_docs=30)
    m = NMF.fit_nmf(x, k=3, seed=1, max_iter=20)
    w = NMF.project(x, m).toPandas().pivot(index="document_id", columns="topic", values="weight")
    xd = x.toPandas().pivot(index="document_id", columns="term", values="weight").fillna(0.0)[m.terms]
    W, X, H = w.loc[xd.index].to_numpy(), xd.to_numpy(), m.H
    grad = W @ (H @ H.T) - X @ H.T
    assert (W >= 0).all()
    assert np.abs(grad[W > 1e-12]).max() < 1e-6
    assert grad[W <= 1e-12].min() > -1e-6


def test_resumed_ingestion_matches_one_clean_run(spark, sf001, tmp_path):
    reviews, products = read_table(spark, sf001, "review_raw"), read_table(spark, sf001, "product_raw")
    target = str(tmp_path / "landing")
    # A stopped earlier run: only two review categories were landed.
    I.land_reviews(spark, reviews.where(F.col("category_name").isin("electronics", "toys_games")), target)
    report = I.land_reviews(spark, reviews, target).collect()
    assert {r["category_name"]: r["status"] for r in report}["electronics"] == "skipped"
    counts = {r["table_name"]: r["row_count"] for r in I.ingest(spark, reviews, products, target).collect()}
    again = {r["table_name"]: r["row_count"] for r in I.ingest(spark, reviews, products, target).collect()}
    assert counts == again == {"core_reviews": reviews.count(),
                               "core_products": C.core_products(products).count()}


def test_catalog_merge_equals_batch_table(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "product_raw")
    merged = I.merge_catalog_batches(spark, lines, str(tmp_path / "catalog"), batches=3)
    whole = C.core_products(lines)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_review_stream_lands_each_line_once_across_restarts(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "review_raw")
    src, table, ckpt = (str(tmp_path / x) for x in ("arrivals", "core", "ckpt"))
    halves = lines.randomSplit([0.5, 0.5], seed=3)
    halves[0].write.parquet(os.path.join(src, "a1"))
    run_review_landing(spark, os.path.join(src, "*", "*.parquet"), table, ckpt, max_files_per_trigger=1)
    halves[1].write.parquet(os.path.join(src, "a2"))
    run_review_landing(spark, os.path.join(src, "*", "*.parquet"), table, ckpt, max_files_per_trigger=1)
    run_review_landing(spark, os.path.join(src, "*", "*.parquet"), table, ckpt, max_files_per_trigger=1)
    got = read_core_reviews(spark, table)
    want = C.standardize_reviews(lines).select(*C.CORE_REVIEW_COLUMNS)
    assert got.count() == lines.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
