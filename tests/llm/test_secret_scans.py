"""Secret scans against a plain Python version, and on very long strings. All secrets here are made up for the test."""

import math
import random
import re
import string
import time
from collections import Counter

from reviewscope.llm.secrets import CANDIDATE, CLASSES, KINDS, WINDOW, find_secrets

JOINED_WORDS = re.compile(r"/?([A-Za-z]+|[0-9]+)([/_-]([A-Za-z]+|[0-9]+))*/?")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")


def random_looking(text):
    if not re.search("[0-9]", text) or not re.search("[A-Za-z]", text) or UUID.fullmatch(text) or JOINED_WORDS.fullmatch(text):
        return False
    for alphabet, least in CLASSES.values():
        for i in range(len(text) - WINDOW + 1):
            part = text[i:i + WINDOW]
            if set(part) <= set(alphabet):
                entropy = -sum(n / WINDOW * math.log2(n / WINDOW) for n in Counter(part).values())
                if entropy >= least - 1e-9:
                    return True
    return False


def plain(text):
    base = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, group, least)) in enumerate(KINDS.items())
            for m in re.finditer(pattern, text) if len(m[group]) >= least]
    more = [(m.start(), len(KINDS), "entropy", m.end()) for m in re.finditer(CANDIDATE, text) if random_looking(m[0])]
    return sorted(base), sorted(base + more)


def test_spans_equal_a_plain_version(spark):
    rng = random.Random(5)
    draw = lambda letters, n: "".join(rng.choices(letters, k=n))
    pieces = [
        lambda: draw(string.ascii_letters + string.digits + "+/", rng.randint(15, 60)), lambda: draw("0123456789abcdef", rng.randint(20, 40)),
        lambda: draw("0123456789ABCDEF", 32), lambda: "token = " + draw(string.ascii_letters, rng.randint(3, 12)),
        lambda: 'API_KEY: "' + draw(string.ascii_letters + "=._", 9) + '"', lambda: "AKIA" + draw(string.ascii_uppercase, rng.randint(12, 20)),
        lambda: "src/main/code/2024/report-final/part", lambda: "_draft/2024-11-30/first-part-of-it", lambda: "aaaaaaaa1aaaaaaaaaaaaaaaaa",
        lambda: "123e4567-e89b-12d3-a456-426614174000", lambda: "слово 🙂", lambda: "plain words\n",
    ]
    texts = [" ".join(rng.choice(pieces)() for _ in range(rng.choice([0, 1, 5, 40]))) for _ in range(150)] + ["", None]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base, found = plain(texts[row["doc_id"]] or "")
        assert ([tuple(m) for m in row["base"]], [tuple(m) for m in row["found"]]) == (base, found)


def test_long_strings_and_many_matches_end_soon(spark):
    rng = random.Random(6)
    image = "".join(rng.choices("tuvwxyz1", k=1_000_000))  # Never random enough, so that every block is looked at.
    path = "/".join(["folder"] * 150_000)
    many = " ".join(["0a1f" * 6] * 30_000)
    began = time.monotonic()
    rows = find_secrets(spark.createDataFrame([(1, image), (2, path), (3, many)], "doc_id long, text string").repartition(3)) \
        .selectExpr("doc_id", "size(base) as n", "size(found) as found", "array_max(base).stop as stop").collect()
    assert {r["doc_id"]: (r["n"], r["found"]) for r in rows if r["doc_id"] < 3} == {1: (0, 0), 2: (0, 0)}
    assert [(r["n"], r["stop"]) for r in rows if r["doc_id"] == 3] == [(30_000, len(many))]
    assert time.monotonic() - began < 90
