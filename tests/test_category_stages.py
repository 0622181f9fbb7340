"""Text jobs store the reviews of their category only, and get the rows that the stages of all categories give. The tables are made up."""

import datetime as dt

from reviewscope.plans.corpus import CorpusStages

LANDED = dt.datetime(2024, 1, 1)
REVIEW = ("asin string, parent_asin string, user_id string, rating double, title string, text string, timestamp bigint, "
          "helpful_vote bigint, verified_purchase boolean, category_name string, landed_at timestamp")
PRODUCT = ("parent_asin string, title string, main_category string, store string, average_rating double, rating_number bigint, "
           "price string, categories array<string>, features array<string>, description array<string>, details string, "
           "category_name string, landed_at timestamp")


def write_tables(spark, root):
    # Both categories hold products of the same ids; product p0 holds half of the reviews, with copies among them.
    reviews = [(f"a{i % 3}", f"p{i % 40 if i % 2 else 0}", f"u{i // 2 % 290}", float(i % 5 + 1), "Fine",
                f"It broke after {i // 2 % 290} days, see www.example.com and  then it worked", 1_500_000_000_000, i % 4, i % 3 > 0, c, LANDED)
               for c in ("electronics", "toys_games") for i in range(600)]
    products = [(f"p{i}", f"Lamp {i}", "Shown", "Shop", 4.0, 10, None if i % 7 == 6 else f"{i + n}.50", ["Shown"], ["x"], [], "{}", c, LANDED)
                for n, c in enumerate(("electronics", "toys_games"), 1) for i in range(40)]
    policy = [("allowed_main_category", c, "Shown") for c in ("electronics", "toys_games")]
    for name, rows, schema in (("review_raw", reviews, REVIEW), ("product_raw", products, PRODUCT),
                               ("taxonomy_policy", policy, "list_name string, category_name string, value string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")


def test_text_foundation_reads_and_stores_its_category_only(spark, tmp_path):
    write_tables(spark, tmp_path)
    alone = CorpusStages(spark, str(tmp_path), stage_root=f"{tmp_path}/alone")
    shared = CorpusStages(spark, str(tmp_path), stage_root=f"{tmp_path}/shared")
    assert shared.analysis_base.select("category_name").distinct().count() == 2
    rows = [sorted(map(str, s.text_foundation.collect())) for s in (alone, shared)]
    assert rows[0] == rows[1] and len(rows[0]) > 100

    stored = {p.parent.name: spark.read.parquet(str(p)) for p in (tmp_path / "alone").glob("*/v-*")}
    reviews = [t for t in stored.values() if {"category_name", "user_id"} <= set(t.columns)]
    assert reviews and all({r["category_name"] for r in t.select("category_name").distinct().collect()} == {"electronics"} for t in reviews)
    # A later job goes on from the stages of all categories.
    assert not list((tmp_path / "shared").glob("single_category_*"))
