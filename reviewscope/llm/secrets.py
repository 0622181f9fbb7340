"""Secret scans: patterns of known kinds, and strings of high entropy. Built-in SQL functions only."""

from __future__ import annotations

import math
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Pattern, group that holds the secret, and least length of that group, by kind. A match that is too short is dropped.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
WINDOW = 20
BLOCK = 500
# Characters and least entropy in bits of a window, by character class.
CLASSES = {
    "hex": ("0123456789abcdef", 3.0),
    "upper_hex": ("0123456789ABCDEF", 3.0),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.8),
}
# Candidates that are no secrets: no digit or no letter, UUIDs, and words or numbers joined by single separators. What the
# last kind never holds is stated, because a pattern of repeated groups overflows the stack on very long strings.
ALLOWED = (r"^[^0-9]*$", r"^[^A-Za-z]*$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$")
NOT_JOINED_WORDS = r"[A-Za-z][0-9]|[0-9][A-Za-z]|[/_-][/_-]|^[_-]|[_-]$|\+"
SPANS = "array<struct<start:int,place:int,kind:string,stop:int>>"


def _log_sum(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def window_entropy(places: Column, letters: int, window: int = WINDOW) -> Column:
    """Highest Shannon entropy of any ``window`` characters in a row that all belong to an alphabet; else 0.

    ``places`` holds the place of each character in the alphabet of ``letters`` characters, 0 for any other.

    The window moves one character at a time: one count goes up, one goes down, and the sum of count * log2(count)
    changes by those two terms only.
    """
    start = F.struct(F.array_repeat(F.lit(0), letters).alias("counts"), F.lit(0).alias("inside"),
                     F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))

    def change(state: Column, at: Column, by: int) -> Column:
        count = F.coalesce(F.get(state["counts"], at - 1), F.lit(0))
        counts = F.concat(F.slice(state["counts"], 1, at - 1), F.array(count + by), F.slice(state["counts"], at + 1, letters))
        return F.struct(
            F.when(at > 0, counts).otherwise(state["counts"]).alias("counts"),
            (state["inside"] + F.when(at > 0, by).otherwise(0)).alias("inside"),
            (state["total"] + F.when(at > 0, _log_sum(count + by) - _log_sum(count)).otherwise(0.0)).alias("total"),
            state["best"].alias("best"))

    # One-element arrays bind each half step to a name, so that it is evaluated once.
    def step(state: Column, i: Column) -> Column:
        place = lambda k: F.array(F.coalesce(F.get(places, k), F.lit(0)))
        added = F.transform(place(i), lambda at: change(state, at, 1))
        moved = F.transform(added, lambda s: F.transform(place(i - window), lambda at: change(s, at, -1))[0])
        return F.transform(moved, lambda s: F.struct(
            s["counts"].alias("counts"), s["inside"].alias("inside"), s["total"].alias("total"),
            F.when(s["inside"] == window, F.greatest(s["best"], F.log2(F.lit(float(window))) - s["total"] / window))
            .otherwise(s["best"]).alias("best")))[0]

    return F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), start, step, lambda s: s["best"])


def reaches_entropy(text: Column, alphabet: str, least: float) -> Column:
    """Whether some window of ``text`` within ``alphabet`` has ``least`` bits of entropy.

    The text is taken apart once and searched in overlapping blocks up to the first such window, so the time grows in
    proportion to its length. A block with fewer than 2 ** ``least`` different characters cannot hold one.
    """
    places = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(alphabet), c))
    found = lambda block: (F.size(F.array_distinct(block)) >= math.ceil(2 ** least)) \
        & (window_entropy(block, len(alphabet)) >= least)
    return text.rlike(f"[{alphabet}]{{{WINDOW}}}") & F.exists(F.array(places), lambda all_places: F.exists(
        F.sequence(F.lit(1), F.size(all_places), F.lit(BLOCK)),
        lambda first: F.exists(F.array(F.slice(all_places, first, BLOCK + WINDOW - 1)), found)))


def _random_looking(text: Column) -> Column:
    allowed = ~text.rlike(NOT_JOINED_WORDS)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    high = F.lit(False)
    for alphabet, least in CLASSES.values():
        high = high | reaches_entropy(text, alphabet, least)
    return F.when(allowed, False).otherwise(high)


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, good: Callable[[Column], Column]) -> Column:
    """Matches of ``pattern`` whose ``group`` is good, with positions from the lengths of matches and gaps.

    Adding a match copies the list so far. Matches are therefore listed in blocks of about the root of their number.
    """
    found = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    none = F.array().cast(SPANS)

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        stop = start + F.length(m["all"])
        span = F.struct(start.alias("start"), F.lit(order).alias("place"), F.lit(kind).alias("kind"), stop.alias("stop"))
        return F.struct(F.coalesce(stop, state["at"]).alias("at"),
                        F.when(m["all"].isNotNull() & good(m["part"]), F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    def add_block(matches: Column, size: Column, state: Column, first: Column) -> Column:
        own = F.aggregate(F.slice(matches, first, size), F.struct(state["at"].alias("at"), none.alias("spans")), add)
        return F.transform(F.array(own), lambda s: F.struct(
            s["at"].alias("at"), F.concat(state["blocks"], F.array(s["spans"])).alias("blocks")))[0]

    def listed(matches: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(matches))).cast("int")
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
        return F.aggregate(F.sequence(F.lit(1), F.size(matches), size), start,
                           lambda state, first: add_block(matches, size, state, first), lambda s: F.flatten(s["blocks"]))

    spans = F.transform(F.array(found), listed)[0]
    return F.when(text.rlike(pattern), spans).otherwise(none)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Likely secrets in each whole text.

    Returns one row per input row: ``doc_id``, ``base`` (matches of the known kinds) and ``found`` (those and the
    high-entropy strings), both arrays of (start, place, kind, stop) in order of start and kind, in characters with the
    end exclusive. A string of high entropy counts unless the allow-list knows its form. NULL counts as an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    base = [_spans(text, i, kind, pattern, group, lambda part, least=least: F.length(part) >= least)
            for i, (kind, (pattern, group, least)) in enumerate(KINDS.items())]
    return docs.select("doc_id", F.array_sort(F.concat(*base)).alias("base"),
                       _spans(text, len(KINDS), "entropy", CANDIDATE, 0, _random_looking).alias("more")) \
        .select("doc_id", "base", F.array_sort(F.concat("base", "more")).alias("found"))


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the whole ``documents`` table: counts by kind, a digest of the known kinds, and all spans."""
    found = find_secrets(spark.read.parquet(os.path.join(folder, "documents.parquet")))
    joined = lambda spans: F.array_join(F.transform(spans, lambda m: F.concat_ws(":", m["kind"], m["start"], m["stop"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda m: m["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("found").alias("spans"))
