"""Cleaning and tokenising of reviews, compared with plain versions, and the size of the duplicate key."""

import re

import pandas as pd
from pyspark.sql import functions as F

from reviewscope.functions.exprs import clean_text
from reviewscope.operators.base import DUPLICATE_KEYS, duplicate_key
from reviewscope.operators.sampling import find_tokens, tokenize_reviews

# Made up for the test.
TEXTS = ["plain words only", " a\tb  c ", "x\n", "  ", "", None, " wide  space ", "Été a1 B2c 12 3d",
         "see http://x.y/z?a=1 now", "www.only.this", "WWW. stays, as it is in capitals"]


def test_clean_text_leaves_single_spaces_between_words(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, t string")
    got = [r["c"] for r in rows.select("i", clean_text("t").alias("c")).orderBy("i").collect()]
    assert got == [" ".join(t.split()) or None if t is not None else None for t in TEXTS]


def test_tokens_of_a_batch_equal_those_of_each_text():
    texts = pd.Series([None if t is None else " ".join(t.lower().split()) for t in TEXTS])
    found = find_tokens(texts)
    for text, row in zip(texts, found.itertuples()):
        tokens = re.findall("[a-z0-9]+", text or "")
        assert row.text == (None if text is None else " ".join(tokens))
        assert row.token_count == len(tokens)
        assert row.alphabetic_token_count == len(re.findall("[a-z]{2,}", text or ""))
    assert len(find_tokens(pd.Series([], dtype=object))) == 0


def test_links_are_no_tokens(spark):
    reviews = spark.createDataFrame([(t, "toys", 40, False) for t in TEXTS[-3:]],
                                    "review_text_clean string, category_name string, review_text_length int, is_symbol_only_text boolean")
    got = {r["review_text_clean"]: r["review_text_for_modeling"] for r in tokenize_reviews(reviews, "toys").collect()}
    assert got == {TEXTS[-3]: "see now", TEXTS[-2]: None, TEXTS[-1]: "www stays as it is in capitals"}


def test_duplicate_key_takes_32_bytes(spark):
    row = spark.range(1).select(*[F.lit("1").alias(c) for c in DUPLICATE_KEYS]).select(duplicate_key().alias("k")).first()
    assert len(row["k"]) == 32
