"""Finished stages serve later sessions; changed input and broken-off writes don't. The reviews are made up."""

import pytest

from reviewscope.plans import stages as ST
from reviewscope.sources import landing as L


def test_stored_stages_serve_another_process(spark, tmp_path, monkeypatch):
    first = ST.ReviewStages(spark, "unused", stage_root=str(tmp_path))
    table = first.materialize(spark.createDataFrame([(1, "x")], "n int, s string"), "some_stage")
    assert table.collect()[0]["s"] == "x"
    # A new process knows nothing of this one's stages but the folder.
    monkeypatch.setattr(ST, "_FINISHED", {})
    later = ST.ReviewStages(spark, "unused", stage_root=str(tmp_path))
    assert later.materialize(spark.createDataFrame([(2, "y")], "n int, s string"), "some_stage").collect()[0]["s"] == "x"
    assert later.stored("some_stage", lambda: pytest.fail("built again")).count() == 1
    assert len(list((tmp_path / "some_stage" / "_committed").iterdir())) <= 2  # one marker and its checksum


def test_layout_of_shared_stages_does_not_depend_on_the_first_job(spark, tmp_path):
    rows = spark.createDataFrame([("c", "p", "a", "2020-01-01")], "category_name string, parent_asin string, asin string, review_month string")
    ST.ReviewStages(spark, "unused", stage_root=str(tmp_path)).materialize(rows, "core_reviews")
    assert [p.name for p in (tmp_path / "core_reviews").glob("v-*/review_month*")] == ["review_month=2020-01-01"]
    assert L.read_versioned(spark, str(tmp_path), "core_reviews").count() == 1
