"""Landing of raw tables: strict JSON Lines, one pass for all categories, validation before a table is replaced.

The review and catalogue lines are made up for these tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from reviewscope.plans.ingestion import ingest_json_files, land_reviews
from reviewscope.sources import landing as L
from reviewscope.sources.json_lines import read_json_lines
from reviewscope.sources.tables import read_table

REVIEW = {"asin": "a1", "parent_asin": "p1", "user_id": "u1", "rating": 4.0, "title": "Good", "text": "Works",
          "timestamp": 1600000000000, "helpful_vote": 2, "verified_purchase": True}
PRODUCT = {"parent_asin": "p1", "title": "Lamp", "main_category": "Home", "store": "S", "average_rating": 4.5,
           "rating_number": 7, "price": "9.99", "categories": ["Home", ""], "features": [], "description": None,
           "details": {"Colour": "red", "Size": {"w": 1.5}}, "bought_together": ["p2"]}


def write(path, *lines):
    path.write_text("".join((x if isinstance(x, str) else json.dumps(x)) + "\n" for x in lines), encoding="utf-8")
    return str(path)


def test_text_and_fields_come_back_unchanged(spark, tmp_path):
    texts = [" outer spaces ", "", "line\nbreak\r\n\ttab", 'quote " and \\ backslash', "emoji \U0001F600   é", None]
    rows = [REVIEW | {"text": t} for t in texts] + [{k: v for k, v in REVIEW.items() if k not in ("rating", "helpful_vote")}]
    got = read_json_lines(spark, write(tmp_path / "r.jsonl", *rows), L.REVIEW_SCHEMA).collect()
    assert [r["text"] for r in got] == [*texts, "Works"]
    assert got[6]["rating"] is None and got[6]["helpful_vote"] is None and got[0].asDict() == REVIEW | {"text": texts[0]}
    product = read_json_lines(spark, write(tmp_path / "p.jsonl", PRODUCT, PRODUCT | {"price": 12.5, "details": None}),
                              L.PRODUCT_SCHEMA).collect()
    assert json.loads(product[0]["details"]) == PRODUCT["details"] and product[0]["categories"] == ["Home", ""]
    assert product[1]["price"] == "12.5" and product[1]["details"] is None and "bought_together" not in product[0]


@pytest.mark.parametrize("line", ["[1]", "5", '"text"', "null", "", "  ", '{"asin": "a"', '{"asin": "a"} {"asin": "b"}',
                                  '{"asin": "a"}, {"asin": "b"}', '{"asin": "a"} x', "{'asin': 'a'}", '{"rating": "high"}',
                                  '{"rating": NaN}'])
def test_malformed_line_fails_its_file_and_keeps_the_earlier_table(spark, tmp_path, line):
    root = str(tmp_path / "raw")
    L.land_json_file(spark, write(tmp_path / "good.jsonl", REVIEW), root, "review", "toys")
    with pytest.raises(Exception):
        L.land_json_file(spark, write(tmp_path / "bad.jsonl", REVIEW, line, REVIEW), root, "review", "toys")
    assert [r["asin"] for r in L.read_versioned(spark, root, "review_toys_raw").collect()] == ["a1"]


def test_files_without_lines_or_required_fields_are_refused(spark, tmp_path):
    root = str(tmp_path / "raw")
    with pytest.raises(ValueError, match="no lines"):
        L.land_json_file(spark, write(tmp_path / "none.jsonl"), root, "review", "toys")
    without = {k: v for k, v in REVIEW.items() if k != "user_id"}
    with pytest.raises(ValueError, match="user_id"):
        L.land_json_file(spark, write(tmp_path / "without.jsonl", without, without), root, "review", "toys")
    assert not L.is_landed(spark, root, "review_toys_raw")
    # A field that is null throughout is there all the same.
    assert L.land_json_file(spark, write(tmp_path / "null.jsonl", REVIEW | {"user_id": None}), root, "review", "toys") == 1


def test_core_tables_from_files_and_a_rerun_with_new_ones(spark, tmp_path):
    reviews = {"toys": write(tmp_path / "a.jsonl", REVIEW, REVIEW), "books": write(tmp_path / "b.jsonl", REVIEW | {"asin": "b1"})}
    products = {"toys": write(tmp_path / "c.jsonl", PRODUCT, PRODUCT | {"rating_number": 9, "title": "Lamp 2"})}
    root = str(tmp_path / "tables")
    rows = ingest_json_files(spark, reviews, products, root).collect()
    assert sorted((r["category_name"], r["asin"]) for r in rows) == [("books", "b1"), ("toys", "a1"), ("toys", "a1")]
    assert str(rows[0]["review_month"]) == "2020-09-01"
    product = L.read_versioned(spark, root, "core_products").collect()
    assert [(p["product_title"], p["price_amount"]) for p in product] == [("Lamp 2", 9.99)]
    write(tmp_path / "a.jsonl", REVIEW | {"asin": "a9"})
    assert sorted(r["asin"] for r in ingest_json_files(spark, reviews, products, root).collect()) == ["a9", "b1"]


def test_landing_keeps_lines_skips_landed_tables_and_overwrites(spark, sf001, tmp_path):
    lines, root = read_table(spark, sf001, "review_raw"), str(tmp_path / "raw")
    odd = lines.withColumn("category_name", F.when(F.col("category_name") == "toys_games", "toys & games/new%")
                           .otherwise(F.col("category_name")))
    want = {r["category_name"]: r["count"] for r in odd.groupBy("category_name").count().collect()}
    first = land_reviews(spark, odd.where("category_name <> 'electronics'"), root).collect()
    assert {r["category_name"]: r["row_count"] for r in first} == {k: n for k, n in want.items() if k != "electronics"}
    second = land_reviews(spark, odd, root).collect()
    assert {r["category_name"]: r["row_count"] for r in second} == want
    assert {r["category_name"] for r in second if r["status"] == "loaded"} == {"electronics"}
    assert {r["status"] for r in land_reviews(spark, odd, root).collect()} == {"skipped"}
    assert {r["status"] for r in land_reviews(spark, odd.limit(50), root, overwrite=True).collect()} == {"loaded"}
    raw = L.read_raw(spark, root, "review", ["home_kitchen"]).select(*L.REQUIRED["review"])
    assert set(raw.columns) == set(L.REQUIRED["review"]) and L.read_raw(spark, root, "review", ["electronics"]).count() <= 50


def test_validation_names_what_is_wrong(spark, tmp_path):
    table = spark.createDataFrame([("a",)], "asin string")
    table.write.parquet(str(tmp_path / "some"))
    table.where("false").write.parquet(str(tmp_path / "none"))
    assert L.validate_raw(spark, str(tmp_path / "some"), ["asin"]) == 1
    with pytest.raises(ValueError, match="user_id"):
        L.validate_raw(spark, str(tmp_path / "some"), ["asin", "user_id"])
    with pytest.raises(ValueError, match="no rows"):
        L.validate_raw(spark, str(tmp_path / "none"), ["asin"])
    with pytest.raises(ValueError, match="timestamp"):
        land_reviews(spark, table.withColumn("category_name", F.lit("toys")), str(tmp_path / "raw"))
