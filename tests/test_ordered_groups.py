"""Percentiles and ranks that no single task orders, against plain versions over whole groups."""

import math

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewscope.operators.signals import risk_ranking
from reviewscope.operators.stats import dense_ranks, discrete_percentiles, value_bucket

RNG = np.random.default_rng(6)
PERCENTS = {"p1": 1, "p25": 25, "p50": 50, "p75": 75, "p90": 90, "p100": 100}


def plain_percentile(values, p):
    values = sorted((v for v in values if v is not None), key=lambda v: (math.isnan(v), v))
    return next((v for k, v in enumerate(values, 1) if k * 100 >= p * len(values)), None)


GROUPS = {
    "ratios": RNG.random(900).tolist(),
    "counts": [float(x) for x in RNG.integers(0, 10_000_000, 500)],
    "ties": [0.5] * 70 + [0.25] * 25 + [1.0] * 5,
    "signs": [*RNG.normal(size=100).tolist(), 0.0, -1e12, 1e12, float("inf"), None],
    "close": [1 + k * 1e-15 for k in range(40)],
    "one": [7.0],
    "nan": [1.0, 2.0, float("nan"), None],
    "none": [None, None],
}


def test_percentiles_equal_sorted_groups(spark):
    rows = [(g, v) for g, values in GROUPS.items() for v in values]
    got = {r["g"]: r for r in discrete_percentiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", PERCENTS).collect()}
    assert got.keys() == GROUPS.keys() - {"none"}
    for g in got:
        for name, p in PERCENTS.items():
            assert repr(got[g][name]) == repr(plain_percentile(GROUPS[g], p)), (g, name)


def test_buckets_keep_the_order_and_split_groups(spark):
    values = sorted(x for g in ("ratios", "counts", "signs") for x in GROUPS[g] if x is not None)
    buckets = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(value_bucket(F.col("v"))).collect()]
    assert buckets == sorted(buckets)
    # No bucket of the spread-out ratios, and so no task, holds more than a few of a group's values.
    ratios = spark.createDataFrame([(v,) for v in GROUPS["ratios"]], "v double")
    assert ratios.groupBy(value_bucket(F.col("v"))).count().agg(F.max("count")).first()[0] < 10


@pytest.mark.parametrize("digits", [1, 12])
def test_dense_ranks_equal_the_window(spark, digits):
    rows = [(f"c{k % 3}" if k % 11 else None, k, round(float(x), digits) if k % 13 else None, int(n))
            for k, (x, n) in enumerate(zip(RNG.random(600), RNG.integers(0, 4, 600)))]
    df = spark.createDataFrame(rows, "category string, id int, score double, n int")
    whole = Window.partitionBy("category").orderBy(F.col("score").desc(), F.col("n").desc())
    want = df.withColumn("rank", F.dense_rank().over(whole))
    got = dense_ranks(df, ["category"], F.col("score"), F.col("n"), "rank").where("category is not null")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.where("category is not null").collect()))


def test_risk_rank_of_hand_made_products(spark):
    metrics = "category_name string, parent_asin string, review_count bigint, low_rating_ratio double, one_star_ratio double, " \
              "helpful_vote_presence_ratio double, long_review_ratio double, average_rating double, is_product_analysis_eligible boolean"
    worst, middle = (0.5, 0.25, 0.2, 0.4, 3.0), (0.1, 0.05, 0.2, 0.4, 4.0)
    rows = [("a", "p1", 300, *worst, True), ("a", "p2", 300, *worst, True), ("a", "p3", 200, *worst, True),
            ("a", "p4", 900, *middle, True), ("a", "p5", 900, *worst, False), ("b", "p6", 100, *middle, True)]
    got = {r["parent_asin"]: r for r in risk_ranking(spark.createDataFrame(rows, metrics)).collect()}
    assert {k: r["category_risk_rank"] for k, r in got.items()} == {"p1": 1, "p2": 1, "p3": 2, "p4": 3, "p6": 1}
    assert got["p1"]["product_risk_score"] == pytest.approx(0.375)
