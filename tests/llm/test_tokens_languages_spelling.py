"""Token alignment, languages and spelling variants against plain Python versions. All texts and words are made up."""

import hashlib
import itertools
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewscope.llm.languages import (UNKNOWN, LanguageSettings, document_languages, label_words, learn_languages,
                                       pair_probabilities, predicted_languages, word_probabilities)
from reviewscope.llm.spelling_variants import VariantSettings, letter_runs, near_words, spelling_variants
from reviewscope.llm.storage import Workspace
from reviewscope.llm.token_alignment import TokenizerPair, align_tokens, alignment_summary, byte_alphabet

RNG = np.random.default_rng(4)
# Extra columns have the names of the results.
DOCS = "doc_id long, text string, lang string, a string, n int, word string, score double"


def documents(spark, texts, languages=None):
    return spark.createDataFrame([(i, t, languages[i] if languages else None, "x", 1, "w", 0.5) for i, t in enumerate(texts)], DOCS)


# -- token alignment ---------------------------------------------------------------------------
def token_bytes():
    """Encoders of the original tokenizers, each giving (ids, bytes of each token)."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = byte_alphabet()

    def encode_a(text):
        ids = a.encode(" " + text, add_special_tokens=False).ids
        return ids, [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids]

    def encode_b(text):
        ids = b.encode(text)
        return ids, [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else
                     b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return encode_a, encode_b


def plain_alignment(texts):
    encode_a, encode_b = token_bytes()
    found, counts = [], Counter()
    for text in texts:
        (a, a_bytes), (b, b_bytes) = (f(text) if text else ([], []) for f in (encode_a, encode_b))
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            a = b = a_bytes = b_bytes = []
        ends = [{e: k + 1 for k, e in enumerate(itertools.accumulate(map(len, x)))} for x in (a_bytes, b_bytes)]
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append(",".join(map(str, a[i:ends[0][end]])) + "|" + ",".join(map(str, b[j:ends[1][end]])))
            i, j = ends[0][end], ends[1][end]
            links.append((a[i - 1], b[j - 1]))
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, a, b, len(g), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for i, (a, b, g, x) in enumerate(found)]


@pytest.mark.parametrize("part_chars", [1 << 16, 50, 5])
def test_alignment_equals_original_tokenizers_however_texts_are_cut(spark, part_chars):
    unspaced = "".join(chr(0x4E00 + int(k)) for k in RNG.integers(0, 3000, 900))
    texts = [None, "", "a", " ", "\n\n  x \t y", "▁ gives other bytes", "<|endoftext|></s> we'll it's", "mixed 中文 é \U0001F600 " * 9,
             unspaced, " " * 4000 + "x", "ab'cd e1f2 !! " * 60, "same text", "same text", "\0a b",
             "a line;\r\n next);\r\r \r\tx\r", "parts\x1c \x1fof ! \x1e data", "wide\u3000 \u2003 \xa0spaces\x85 \v\f."]
    pair = TokenizerPair.from_folder()
    aligned = align_tokens(documents(spark, texts), pair, Workspace(spark, "test"), part_chars)
    assert sorted(map(tuple, alignment_summary(aligned, pair).collect())) == plain_alignment(texts)


def test_alignment_of_no_documents(spark):
    pair = TokenizerPair.from_folder()
    none = documents(spark, []).where("false")
    assert alignment_summary(align_tokens(none, pair, Workspace(spark, "test")), pair).count() == 0


# -- languages ---------------------------------------------------------------------------------
def test_forward_backward_equals_all_labellings():
    k, n = 3, 7
    scores, change, start = RNG.normal(size=(n, k)), RNG.normal(size=(k, k)), RNG.normal(size=k)
    for firsts in ([0], [0, 4], [0, 1, 6]):
        first = np.isin(np.arange(n), firsts)
        want, pairs = np.zeros((n, k)), np.zeros((k, k))
        for y in itertools.product(range(k), repeat=n):
            w = np.exp(sum(scores[i, y[i]] + (start[y[i]] if first[i] else change[y[i - 1], y[i]]) for i in range(n)))
            for i in range(n):
                want[i, y[i]] += w
                if i:
                    pairs[y[i - 1], y[i]] += w
        chance = word_probabilities(scores, first, change, start)
        assert np.allclose(chance, want / want.sum(1, keepdims=True))
        if len(firsts) == 1:
            assert np.allclose(pair_probabilities(scores[None], chance[None], change), pairs / want[0].sum())


SYLLABLES = {"x1": ["ba", "ko", "mi"], "x2": ["sha", "ul", "ent"], "x3": ["öd", "rek", "zu"]}


def invented(language, n, seed):
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(SYLLABLES[language], rng.integers(2, 5))) for _ in range(n)]


def test_words_of_mixed_texts_get_their_own_language(spark):
    names = sorted(SYLLABLES) * 20
    learn = documents(spark, [" ".join(invented(x, 80, i)) for i, x in enumerate(names)] + [None, "12 34"], names + ["x1", "x2"])
    model = learn_languages(learn, F.lit(True), LanguageSettings(sequences=640))
    parts = [("x1", 30), ("x3", 25), ("x2", 60), ("x1", 20)]
    words = [w for k, (x, n) in enumerate(parts) for w in invented(x, n, 900 + k)]
    wanted = [x for x, n in parts for _ in range(n)]
    odd = [" ".join(words), None, "", " 12 ¿— \U0001F600", "ба", "BAKO MIBA", " ".join(invented("x2", 40_000, 7))]
    found = label_words(documents(spark, odd), model).orderBy("doc_id").collect()
    assert [w["word"] for w in found[0]["words"]] == words
    assert np.mean([w["language"] == x for w, x in zip(found[0]["words"], wanted)]) > 0.95
    assert found[1]["words"] == found[2]["words"] == []
    rows = document_languages(documents(spark, odd), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows[:4]] == ["x2", UNKNOWN, UNKNOWN, UNKNOWN]
    assert [r["score"] for r in rows[1:4]] == [0, 0, 0] and rows[4]["lang_pred"] != UNKNOWN
    assert [r["lang_pred"] for r in rows[5:]] == ["x1", "x2"] and all(0 <= r["score"] <= 1 for r in rows)


def test_no_labels_and_no_documents(spark):
    docs = documents(spark, ["some words", None])
    model = learn_languages(docs, F.lit(True))
    assert [tuple(r) for r in document_languages(docs, model).orderBy("doc_id").collect()] == [(0, UNKNOWN, 0.0), (1, UNKNOWN, 0.0)]
    assert [r["words"] for r in label_words(docs, model).collect()] == [None, None]
    known = learn_languages(documents(spark, ["bako mi", "shaul ent"], ["x1", "x2"]), F.lit(True), LanguageSettings(sequences=64))
    assert document_languages(docs.where("false"), known).count() == 0


def test_held_out_documents_get_their_language(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = predicted_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 200 and np.mean([r["lang_pred"] == r["lang"] for r in rows]) >= 0.98


# -- spelling variants -------------------------------------------------------------------------
def one_edit_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(counts):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


@pytest.mark.parametrize("block", [4096, 3])
def test_variants_equal_all_pairs(spark, block):
    words = {"".join(RNG.choice(list("abcé"), RNG.integers(6, 9))) for _ in range(260)}
    counts = {w: int(5 * 5 ** RNG.integers(0, 4)) for w in sorted(words)}
    counts |= {"chains": 5, "chainss": 25, "chainsss": 125, "chainssss": 625, "a" * 3000: 5, "a" * 3001: 30, "listen": 9, "silent": 60}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,), ("rarely",), ("short",)] + [("short",)] * 9
    occurrences = spark.createDataFrame(rows, "word string").repartition(7)
    found = spelling_variants(occurrences, Workspace(spark, "test"), VariantSettings(block=block)).collect()
    assert sorted(map(tuple, found)) == plain_variants(counts)


def test_words_of_texts(spark):
    docs = documents(spark, [None, "", "Élan ÉLAN naïve2day x_y", "12"])
    assert sorted(r["word"] for r in letter_runs(docs).collect()) == sorted(["Élan", "Élan", "naïve", "day", "x", "y"])
    none = letter_runs(docs.where("false"))
    assert spelling_variants(none, Workspace(spark, "test")).count() == 0
    assert near_words(spark.createDataFrame([("lonely", 9)], "word string, n long")).count() == 0
