"""Term counts and document vectors are made where the documents lie."""

import math

import pandas as pd

from reviewscope.operators import terms as V
from reviewscope.operators import text as T
from reviewscope.operators.lexicon import Lexicon

# Made-up texts for the test.
TEXTS = {"a": "screen cracked review_boundary screen went dark", "b": "screen cracked 42 ok", "c": None, "d": "dark room"}


def _views(spark):
    return spark.createDataFrame(list(TEXTS.items()), "document_id string, view_text string")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counting_moves_no_document_terms(spark):
    tf = V.term_frequencies(_views(spark), 1, 2)
    assert "Exchange" not in _plan(tf)
    counts = {(r["document_id"], r["term"]): r["tf"] for r in tf.collect()}
    assert counts["a", "screen"] == 2 and counts["a", "cracked screen"] == 1
    assert {t for d, t in counts if d == "b"} == {"screen", "cracked", "screen cracked"}


def test_term_counts_equal_those_of_single_documents(spark, monkeypatch):
    views = _views(spark)
    expected = sorted(map(tuple, V.ngram_counts(V.term_frequencies(views, 1, 3), 4, min_df=2).collect()))
    monkeypatch.setattr(V, "CHARACTERS_AT_ONCE", 10)
    for pruned in (1, 2):
        counts = V.frequent_terms(V.term_counts(views, 1, 3, min_df=pruned), 4, min_df=2)
        assert sorted(map(tuple, counts.collect())) == expected
    assert ("screen cracked", 2, 2, 2) in expected


def test_vectors_are_weighted_and_normalised_without_a_shuffle(spark):
    views = _views(spark)
    vocab = spark.createDataFrame([("screen", 2.0), ("cracked", 1.5), ("went dark", 3.0)], "term string, idf double")
    vectors = V.tfidf_vectors(views, vocab)
    assert "Exchange" not in _plan(vectors)
    weights = {(r["document_id"], r["term"]): r["weight"]
               for r in V.vector_weights(vectors, ["cracked", "screen", "went dark"]).collect()}
    raw = {"screen": (1 + math.log(2)) * 2.0, "cracked": 1.5, "went dark": 3.0}
    norm = math.sqrt(sum(w * w for w in raw.values()))
    assert {t: round(w, 9) for (d, t), w in weights.items() if d == "a"} == {t: round(w / norm, 9) for t, w in raw.items()}
    assert {d for d, _ in weights} == {"a", "b"}


def test_a_view_is_worked_out_on_its_own(spark):
    lex = Lexicon(families={"transaction": ["refund"], "delivery": ["late"]})
    tokens = spark.createDataFrame([("a", "refund late review_boundary broken")], "document_id string, modeling_text string")
    every = {r["view"]: (r["view_text"], r["token_count"]) for r in T.cause_views(tokens, lex).collect()}
    assert every["root_cause"] == ("late review_boundary broken", 2)
    assert every["product_cause"] == ("review_boundary broken", 1)
    one = T.cause_views(tokens, lex, ["product_cause"]).collect()
    assert [(r["view"], (r["view_text"], r["token_count"])) for r in one] == [("product_cause", every["product_cause"])]


def test_cleaning_replaces_whole_words_only_and_keeps_order(spark):
    lex = Lexicon(rewrites=[("contraction", "won't", "will not"), ("phrase", "stopped working", "stopped_working")],
                  drop_tokens=["br"])
    docs = spark.createDataFrame(
        [("a", "It won't charge&excl; It STOPPED-working br, not brown. 5 years old; 3rd A1b2c3d4 deadbeef0123 x")],
        "document_id string, aggregated_text string")
    assert T.normalize_corpus(docs, lex).first()["normalized_text"] == "it will not charge it stopped_working not brown"


def test_documents_of_a_group_are_counted_where_they_lie(spark):
    groups = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("d", None)], "document_id string, topic int")
    views = _views(spark).join(groups, "document_id")
    terms = spark.createDataFrame([("screen",), ("screen cracked",), ("dark room",), ("went far",)], "term string")
    counts = V.group_frequencies(views.select("topic", "view_text"), ["topic"], terms)
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(
        [(0, "screen", 2), (0, "screen cracked", 2), (None, "dark room", 1)], key=str)


def test_words_are_numbered_by_batch():
    asked = []
    kept = T.apply_rule(pd.Series(["  good good\tlamp", None, "", "bad good review_boundary"]),
                        lambda token: asked.append(token) or {"bad": None, "lamp": "light"}.get(token, token))
    assert list(kept["text"]) == ["good good light", "", "", "good review_boundary"] and list(kept["token_count"]) == [3, 0, 0, 1]
    assert sorted(asked) == ["bad", "good", "lamp", "review_boundary"]
