"""Corpus operators on small rows made up for these tests, against plain Python versions of the same rules.

Secrets, benchmark items, insults and web pages below are invented.
"""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewscope.llm.decontamination import benchmark_overlap, phrase_matches, positional_index
from reviewscope.llm.embedding_duplicates import audit_recall, embedding_duplicates
from reviewscope.llm.html_text import extract_text, page_blocks
from reviewscope.llm.mixing import mix_sources
from reviewscope.llm.near_duplicates import near_duplicate_groups
from reviewscope.llm.quality import quality_scores
from reviewscope.llm.repeated_passages import cut_repeated_passages, patience_blocks
from reviewscope.llm.secrets import find_secrets
from reviewscope.llm.storage import Workspace
from reviewscope.llm.token_counts import recount_edited, token_counter, token_trees, vocabulary
from reviewscope.llm.toxicity import toxicity_scores

DOCS = "doc_id long, text string, source string, n_chars int, removed_words string"
RNG = np.random.default_rng(1)
VOCABULARY = ["".join(RNG.choice(list("abcdefghijklmnopé"), 6)) for _ in range(800)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, 0, "x") for i, t in enumerate(texts)], DOCS)


def odd_texts():
    base = prose(120, 0)
    words = base.split()
    near = [" ".join(words[:k] + ["changed"] + words[k + 1:]) for k in (3, 50, 119)]
    return [base, None, "", " \t\n", "one", "One", "two words", base.upper().replace("É", "é"), *near, base,
            prose(9000, 5), prose(60, 6), " ".join(words[:60]) + " " + prose(60, 7), *[prose(30, 9)] * 40]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    sets = [shingles(t) for t in odd_texts()]
    root = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    rows = near_duplicate_groups(documents(spark, odd_texts())).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"], r["kept"]) for r in rows] == \
        [(len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, root))]
    assert near_duplicate_groups(documents(spark, ["x"]).limit(0)).count() == 0


def test_patience_blocks_find_moved_passages():
    assert patience_blocks([1, 2, 3, 9, 7, 8], [7, 8, 5, 1, 2, 3], [6] * 6, 10) == [0, 1, 2, 4, 5]
    assert patience_blocks([1, 2, 3], [1, 5, 3], [4] * 3, 10) == []


def test_patience_blocks_find_every_copy():
    assert patience_blocks([1, 2, 9, 1, 2, 8, 1, 2], [1, 2], [6] * 8, 10) == [0, 1, 3, 4, 6, 7]
    assert patience_blocks([1, 2], [1, 3, 2, 4, 1, 2], [6] * 2, 10) == [0, 1]


def test_repeated_passages_leave_the_first_holder_whole(spark):
    shared = f"{prose(30, 20)}. {prose(30, 21)}."
    texts = [f"{prose(40, 1)}.\n{shared}\n{prose(20, 2)}.", f"{prose(25, 3)}. {shared} {prose(25, 4)}.", None, "", shared,
             f"Short one. {prose(12, 5)}."]
    rows = cut_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [texts[0], f"{prose(25, 3)}. {prose(25, 4)}.", None, "", "", texts[5]]
    assert [r["removed_words"] for r in rows] == [0, 60, 0, 0, 60, 0]


def test_repeated_passages_of_short_lines(spark):
    verse = "\n".join(prose(3, 100 + i) for i in range(20))
    a, b, c, d = (f"{prose(7, 200 + i)}.\n" for i in range(4))
    texts = [f"{prose(20, 1)}.\n{verse}\n{prose(20, 2)}.", f"{prose(20, 3)}.\n{verse}\n{prose(20, 4)}.",
             f"{a}{prose(20, 5)}.", f"{b}{prose(20, 6)}.", f"{c}{prose(20, 7)}.", f"{d}{prose(20, 8)}.",
             f"{prose(20, 9)}.\n{a}{b}{c}{d}", f"{prose(20, 10)}.\n{a}{b}{c}{d}"]
    rows = cut_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["removed_words"] for r in rows] == [0, 60, 0, 0, 0, 0, 0, 28]


def test_benchmark_overlap_counts_hit_words(spark):
    item = prose(14, 30)
    docs = documents(spark, [f"{prose(20, 31)} {item.upper().replace('É', 'é')}! {prose(5, 32)}", item.rsplit(" ", 5)[0],
                             "tiny item", None, f"{item} {item}"])
    items = spark.createDataFrame([(10, item), (9, item), (3, "Tiny, item"), (4, None), (None, "x"), (5, "")],
                                  "item_id long, text string")
    rows = benchmark_overlap(docs, items).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["items"]) for r in rows] == \
        [(39, 14, ["10", "9"]), (9, 0, []), (2, 2, ["3"]), (0, 0, []), (28, 28, ["10", "9"])]
    assert not any(r["contaminated"] for r in benchmark_overlap(docs, items.limit(0)).collect())
    gap = documents(spark, [item.replace(" ", " extra ", 1)])
    near = phrase_matches(positional_index(gap, Workspace(spark, "t")), items.limit(1), width=14, slack=1).first()
    assert [m["exact"] for m in near["matches"]] == [False]


def test_mix_meets_targets(spark):
    docs = documents(spark, [None, "", *(prose(5 + i % 50, i) for i in range(400))])
    rows = mix_sources(docs).collect()
    assert len(rows) == 402 and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 2 * own[0]["source_size"]
    assert abs(sum(r["taken"] for r in rows) - 1.5 * sum(r["size"] for r in rows)) <= 5
    assert rows == mix_sources(docs.repartition(3)).collect()


def test_secrets_and_entropy(spark):
    random = "q7Zk2LmX9vTb4RwN8cHs"
    text = f'é Password = "hunter22" token:abc AKIA{"B" * 16} {"0a1f" * 6} {random} internationalisation-of-everything'
    row = find_secrets(documents(spark, [text])).first()
    found = [(m["kind"], text[m["start"]:m["stop"]]) for m in row["found"]]
    assert found == [("assign", 'Password = "hunter22'), ("access", f"AKIA{'B' * 16}"), ("hex", "0a1f" * 6), ("entropy", random)]
    assert find_secrets(documents(spark, [None])).first()["found"] == []


def test_upper_case_hex_keys_are_secrets(spark):
    key = "74BF20F876FFC474C0251908FCDCE4B3"  # made up for this test
    row = find_secrets(documents(spark, [f"key {key} end"])).first()
    assert [(m["kind"], m["start"], m["stop"]) for m in row["found"]] == [("entropy", 4, 36)]


def test_token_counts_follow_edits(spark):
    texts = [prose(900, 50), None, "short", "  odd   spaces \n\n here's 12 ", prose(300, 51)]
    edits = [(0, [(0, 5, "New start"), (2000, 2600, " x"), (4000, 4000, " 's more")]), (2, [(5, 5, " text")]),
             (3, [(2, 9, None)]), (4, [(0, len(texts[4]), "")])]
    docs, ranks = documents(spark, texts), vocabulary()
    table = spark.createDataFrame(edits, "doc_id long, edits array<struct<start:int,stop:int,insert:string>>")
    count, changes = token_counter(ranks), dict(edits)
    for r in recount_edited(docs, token_trees(docs, ranks), table, ranks).collect():
        text = texts[r["doc_id"]] or ""
        assert r["tokens_before"] == count(text)
        for start, stop, insert in reversed(changes.get(r["doc_id"], [])):
            text = text[:start] + (insert or "") + text[stop:]
        assert (r["tokens"], r["n_chars"]) == (count(text), len(text))


def test_embedding_links_match_brute_force(spark):
    centres = RNG.normal(size=(30, 16))
    vectors = [(i, (centres[i % 30] + RNG.normal(size=16) * 0.05).tolist(), i % 2) for i in range(900)]
    vectors += [(900, vectors[0][1], 0), (901, None, 0), (902, [0.0] * 16, 0), (903, vectors[1][1], None),
                (904, [float("nan")] * 16, 1), (905, [None] * 16, 1)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")
    result = embedding_duplicates(df)
    rows = {r["vec_id"]: r for r in result.collect()}
    assert len(rows) == 906 and all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i in range(901, 906))
    assert rows[900]["component_id"] == 0 and audit_recall(df, result, every=10) >= 0.9


def test_large_group_of_unequal_near_copies_keeps_its_links(spark):
    centre = RNG.normal(size=64)
    near = centre + RNG.normal(size=(20000, 64)) * 0.08 * np.linalg.norm(centre) / 8
    rows = [(i, v, 0) for i, v in enumerate(np.concatenate([near, RNG.normal(size=(4000, 64))]).tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    result = embedding_duplicates(df).persist()
    assert audit_recall(df, result, every=100) >= 0.99
    assert result.where("vec_id < 20000 and component_id <> 0").isEmpty()


def test_tight_groups_close_to_each_other_are_linked(spark):
    centres = np.eye(256)[0], np.eye(256)[0] * 0.985 + np.eye(256)[1] * (1 - 0.985 ** 2) ** 0.5
    vectors = np.concatenate([c + RNG.normal(size=(200, 256)) * 5e-4 for c in centres])
    df = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())],
                               "vec_id long, embedding array<double>, label int")
    rows = embedding_duplicates(df).collect()
    assert {(r["n_links"], r["component_id"]) for r in rows} == {(399, 0)}


def test_page_text_without_surroundings(spark):
    page = ("<html><body><nav><a href=/>Home</a></nav><article><h1>Title &amp; more</h1><p>First  text<br>second"
            "<p>Third</p><div class=comments><p>I agree</p></div></article><footer>Imprint</footer></body></html>")
    pages = spark.createDataFrame([(1, "u", page), (2, "u", None), (3, None, "")], "page_id long, url string, html string")
    assert [r["text"] for r in extract_text(pages).orderBy("page_id").collect()] == \
        ["Title & more\n\nFirst text second\n\nThird", "", ""]


@pytest.mark.parametrize("start", ["<body>", "", "<noscript><img src=x></noscript><body>"])
def test_page_text_after_a_head_without_closing_tag(start):
    page = f"<html><head><meta charset=utf-8><title>Name</title><style>p {{}}</style>{start}<article><p>Text</article>"
    assert [text for _, text in page_blocks(page)] == ["Text"]


@pytest.mark.parametrize("scores, label, mark, positive", [
    (toxicity_scores, "toxic", " nastyword ", 1), (quality_scores, "quality", " ### $$$ ### ", 0)])
def test_classifiers_on_held_out_documents(spark, scores, label, mark, positive):
    texts = [prose(40, i) + (mark + prose(20, i + 1000) if i % 3 == 0 else "") for i in range(600)] + [None, ""]
    labels = spark.createDataFrame([(i, positive if i % 3 == 0 else 1 - positive) for i in range(600)], f"doc_id long, {label} int")
    rows = scores(documents(spark, texts), labels).collect()
    held = [r for r in rows if r["held_out"] and r["doc_id"] < 600]
    right = sum(r["predicted"] == (positive if r["doc_id"] % 3 == 0 else 1 - positive) for r in held)
    assert len(rows) == 602 and right >= 0.95 * len(held) and all(0 <= r["score"] <= 1 for r in rows)


def test_pipeline_stages_keep_document_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "quality"
    mixed = corpus_pipeline.run(spark, sf001)
    assert set(docs.columns) <= set(mixed.columns) and 0 < mixed.count() < docs.count()
    assert mixed.where(F.col("taken") <= 0).count() == 0


def test_pipeline_accepts_columns_named_like_its_own(spark):
    names = ["size", "target", "finish", "taken", "removed_words"]
    shared = prose(60, 70)
    docs = documents(spark, [shared + " " + prose(40, 71), prose(40, 72) + "\n" + shared, prose(80, 73)]) \
        .select("*", *[F.lit("own").alias(n) for n in names[:4]])
    cut = corpus_pipeline.cut_repeats(spark, docs, "")
    assert cut.columns == docs.columns and {r["removed_words"] for r in cut.collect()} == {"x"}
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert sorted(mixed.columns) == sorted(docs.columns) and all(r["size"] >= r["taken"] / 2 > 0 for r in mixed.collect())
