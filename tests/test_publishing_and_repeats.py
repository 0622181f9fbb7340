"""Repeated tokens, published tables, empty stage tables and hand-filled verdicts, on small made-up rows."""

import time

import pytest
from pyspark.sql import functions as F

from reviewscope.operators import text as T
from reviewscope.operators import themes as K
from reviewscope.operators import topics as TP
from reviewscope.plans import analysis
from reviewscope.plans.stages import ReviewStages
from reviewscope.sources.landing import read_versioned


def collapsed(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "document_id int, aggregated_text string")
    return [(r["collapsed_text"], r["had_long_run"]) for r in T.collapse_repeats(df).orderBy("document_id").collect()]


def by_hand(text):
    out, run, longest = [], 0, 0
    for token in (text or "").split():
        run = run + 1 if out and out[-1] == token else 1
        longest = max(longest, run)
        if run <= 2:
            out.append(token)
    return " ".join(out), longest >= 4


def test_repeats_match_a_loop_over_tokens(spark):
    texts = ["bad bad bad bad", None, "", "  \t ", "a a a b b", "ab a ab a", "a aa aa aa a", "x\tx\nx  x y",
             "no no now no", "b b b b c c c c", "$1 $1 $1 \\1", "Bad bad bad bad bad"]
    assert collapsed(spark, texts) == [by_hand(t) for t in texts]


def test_long_runs_take_time_in_proportion(spark):
    def seconds(n):
        text = " ".join(["same"] * n + [f"w{i}" for i in range(n)])
        start = time.perf_counter()
        assert collapsed(spark, [text])[0][1]
        return time.perf_counter() - start

    seconds(1000)
    assert seconds(200_000) < 20


def test_strategy_tables_go_to_the_named_folder(spark, sf001, tmp_path):
    root = str(tmp_path / "strategy")
    counts = {r["table_name"]: r["row_count"] for r in analysis.business_strategy_build(spark, sf001, root).collect()}
    assert counts and all(read_versioned(spark, root, name).count() == n for name, n in counts.items())


def test_empty_partitioned_stage_reads_back(spark, sf001, tmp_path):
    stage = ReviewStages(spark, sf001, stage_root=str(tmp_path / "stages"))
    empty = spark.range(3).where("id > 5").withColumn("month", F.lit("2020-01"))
    back = stage.materialize(empty, "empty", ["month"])
    assert back.columns == ["id", "month"] and back.count() == 0


@pytest.mark.parametrize("verdict, counted", [("true", 1), ("\tTRUE \n", 1), ("maybe", 0), (None, 0)])
def test_verdicts_are_trimmed_of_white_space(spark, verdict, counted):
    label = spark.createDataFrame([(1, "missed", "Dissatisfaction", verdict, "noise")],
                                  "label_id long, sheet string, cohort_role string, verdict string, bucket_name string")
    assert sum(r["missed_count"] for r in K.missed_rate(label).collect()) == counted


def test_unknown_lift_has_no_tilt(spark):
    d, s = TP.ROLE_D, TP.ROLE_S
    rows = [(1, d, "Premium", "Monitor"), (1, d, "Budget", "Priority review"), (1, s, "Budget", "Priority review"),
            (1, s, "Budget", "Monitor"), (2, d, "Very premium", "Monitor")]
    one, two = TP.topic_tilt(spark.createDataFrame(
        rows, "dominant_topic int, analysis_pool_role string, price_band string, issue_priority_level string")) \
        .orderBy("topic").collect()
    assert (one["premium_share_d"], one["premium_share_s"]) == (0.5, 0.0)
    assert (one["premium_tilt"], one["priority_tilt"]) == ("Premium-tilted", "Balanced")
    assert (two["premium_share_d"], two["premium_share_s"], two["premium_lift"], two["premium_tilt"]) == (1.0, None, None, None)
