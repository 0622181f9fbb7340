"""Whole articles with lists and tables, pages without telling names, and empty tables. Pages and texts are made up."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewscope.llm.html_text import extract_text
from reviewscope.llm.quality import quality_scores
from reviewscope.llm.toxicity import toxicity_scores


@pytest.fixture(scope="module")
def taught(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "pages.parquet")).select("page_id", "url", "html")


def sentences(n, seed):
    words = ["the", "river", "was", "long", "and", "old", "houses", "stood", "there", "when", "people", "came", "to", "town"]
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words, 12)).capitalize() + "." for _ in range(n)]


def test_articles_keep_lists_tables_quotes_and_code(spark, taught):
    s = sentences(12, 1)
    inside = (f"<h1>{s[0]}</h1><p>{s[1]}</p><ul><li>{s[2]}</li><li>{s[3]}</li></ul><table><tr><td>{s[4]}</td><td>{s[5]}</td></tr></table>"
              f"<blockquote><p>{s[6]}</p></blockquote><pre>{s[7]}</pre><p>{s[8]}</p>")
    around = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul></nav>", "<footer><p>Copyright 2020</p></footer>"
    pages = {
        -1: f"<html><body>{around[0]}<article>{inside}</article>{around[1]}</body></html>",
        -2: f"<html><body>{around[0]}<div>{''.join(f'<p>{x}</p>' for x in s[:9])}</div>{around[1]}</body></html>",
    }
    rows = taught.unionByName(spark.createDataFrame([(k, "u", h) for k, h in pages.items()], "page_id long, url string, html string"))
    got = {r["page_id"]: r["text"] for r in extract_text(rows).where("page_id < 0").collect()}
    assert got == {-1: "\n\n".join(s[:9]), -2: "\n\n".join(s[:9])}


def test_empty_tables_give_the_promised_results(spark, taught):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    for scores in (quality_scores, toxicity_scores):
        assert [r["score"] for r in scores(docs, labels.where("false")).collect()] == [0.5, 0.5]
        assert scores(docs.where("false"), labels).count() == 0
    assert extract_text(taught.where("false")).count() == 0
    blank = taught.limit(2).withColumn("html", F.lit(None).cast("string"))
    assert [r["text"] for r in extract_text(blank).collect()] == ["", ""]
