"""Words that differ by one letter, and the frequent form that a rare variant stands for.

Two words one edit apart have almost equal letter counts: their squared distance is at most two. A NumPy product of two
blocks of letter counts (a Gram matrix) gives all distances between their words at once, and only pairs at most two apart
are compared letter by letter. Blocks hold words of one length with equal numbers of letters from each of a few letter
groups. One edit changes these numbers by at most one each, so a block is compared with itself and its neighbours only.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.groups import map_groups, pair_blocks, whole_groups
from reviewscope.llm.storage import Workspace

LETTER_GROUPS = 6
GROUP_BASE = 1 << 10
# Latin letters with and without accents all get their own bin.
LETTER_BINS = 160
TILE = 2048
FOUND = "word string, n_near long, near_n long, near string"


@dataclass(frozen=True)
class VariantSettings:
    """Words count from ``letters`` code points and ``least`` occurrences on; a form is ``times`` as frequent as its variant.

    ``block`` is the number of words of a block that one task compares; larger blocks are split over more tasks.
    """

    letters: int = 6
    least: int = 5
    times: int = 5
    block: int = 4096


def letter_runs(docs: DataFrame) -> DataFrame:
    """Each word of each whole text, one row per occurrence: ``doc_id`` and ``word``, with A-Z in lower case.

    A word is a run of letters from A to Z, with or without accents. A NULL text has none.
    """
    folded = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(folded, F.lit("([a-zÀ-ÿ]+)"), F.lit(1))).alias("word"))


def letters_of(words: list[str], length: int) -> np.ndarray:
    """Code points of words of equal length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


def _deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each word to its own block, and as a guest to every neighbouring block that it is compared with.

    Guests have one letter less than the block's words, or as many but one from a later group in place of an earlier one.
    """
    base = GROUP_BASE ** np.arange(LETTER_GROUPS)
    for batch in batches:
        words = batch["word"].to_pylist()
        sizes = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        cell = np.repeat(np.arange(len(words)), sizes) * LETTER_GROUPS + letters % LETTER_GROUPS
        groups = np.bincount(cell, minlength=len(words) * LETTER_GROUPS).reshape(-1, LETTER_GROUPS)
        own, every = groups @ base, np.arange(len(words))
        rows, lengths, blocks = [every], [sizes], [own]
        for more in range(LETTER_GROUPS):
            rows.append(every)
            lengths.append(sizes + 1)
            blocks.append(own + base[more])
            for less in range(more):
                able = np.flatnonzero(groups[:, less])
                rows.append(able)
                lengths.append(sizes[able])
                blocks.append(own[able] + base[more] - base[less])
        row = np.concatenate(rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(lengths)), pa.array(np.concatenate(blocks)), pa.array(np.arange(len(row)) >= len(words)),
             batch["word"].take(pa.array(row)), batch["n"].take(pa.array(row))], ["length", "cell", "guest", "word", "n"])


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one replaced letter, or by one letter that ``b`` has more than ``a``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return ahead + behind >= a.shape[1]


def near_pairs(left: np.ndarray, right: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``left`` and ``right`` one edit apart; with ``same``, both are one block and each pair comes once.

    Rows of ``left`` have as many letters as those of ``right``, or one less.
    """
    def counted(letters: np.ndarray) -> np.ndarray:
        at = np.arange(len(letters))[:, None] * LETTER_BINS + letters % LETTER_BINS
        return np.bincount(at.ravel(), minlength=len(letters) * LETTER_BINS).reshape(-1, LETTER_BINS)

    x, y = counted(left), counted(right)
    used = x.any(0) | y.any(0)
    x, y = x[:, used].astype(np.float32), y[:, used].astype(np.float32)
    xx, yy = (x * x).sum(1), (y * y).sum(1)
    found = []
    for i in range(0, len(x), TILE):
        for j in range(i if same else 0, len(y), TILE):
            distance = xx[i:i + TILE, None] + yy[None, j:j + TILE] - 2 * (x[i:i + TILE] @ y[j:j + TILE].T)
            a, b = np.nonzero(distance <= 2)
            a, b = a + i, b + j
            if same:
                a, b = a[a < b], b[a < b]
            near = one_edit(left[a], right[b])
            found.append((a[near], b[near]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each block: per word their number and the most frequent one (of equals, the first by letters)."""
    def summary(group: pa.Table) -> list[pa.Array]:
        words, n = group["word"].to_pylist(), group["n"].to_numpy()
        length, guest, block = group["length"][0].as_py(), group["guest"].to_numpy(), group["block"].to_numpy()
        sizes = np.array([len(w) for w in words])
        # Words of two sub-blocks meet here, or those of a single one.
        halves = [block == block[0]] * 2 if group["alone"][0].as_py() else [block == block[0], block != block[0]]
        links = []
        for k, (x, y) in enumerate([halves] if group["alone"][0].as_py() else [halves, halves[::-1]]):
            hosts = np.flatnonzero(~guest & y)
            for size, visitors in ((length, True), (length - 1, True), (length, False)):
                if not visitors and k:
                    continue
                rows = np.flatnonzero((guest == visitors) & x & (sizes == size))
                if size and len(rows) and len(hosts):
                    left, right = (letters_of([words[r] for r in own], m) for own, m in ((rows, size), (hosts, length)))
                    a, b = near_pairs(left, right, not visitors and x is y)
                    links.append((rows[a], hosts[b]))
        a = np.concatenate([np.zeros(0, int), *(x for pair in links for x in pair)])
        b = np.concatenate([np.zeros(0, int), *(x for pair in links for x in pair[::-1])])
        order = sorted(range(len(words)), key=lambda i: (-n[i], words[i]))
        place = np.empty(len(words), int)
        place[order] = np.arange(len(words))
        best = np.full(len(words), len(words))
        np.minimum.at(best, a, place[b])
        linked = np.flatnonzero(best < len(words))
        near = np.array(order)[best[linked]]
        return [pa.array([words[i] for i in linked], pa.string()), pa.array(np.bincount(a, minlength=len(words))[linked]),
                pa.array(n[near]), pa.array([words[i] for i in near], pa.string())]

    for table, bounds in whole_groups(batches, ["length", "cell", "part"]):
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end - start > 1:
                yield pa.RecordBatch.from_arrays(summary(table.slice(start, end - start).combine_chunks()),
                                                 ["word", "n_near", "near_n", "near"])


def near_words(counts: DataFrame, settings: VariantSettings = VariantSettings()) -> DataFrame:
    """For each of the distinct words in ``counts`` (``word``, ``n``) that has near ones: their number and the best one.

    Returns ``word``, ``n_near``, ``near_n`` and ``near``, the most frequent near word (of equals, the first by letters).
    """
    dealt = counts.select("word", F.col("n").cast("long").alias("n")) \
        .mapInArrow(_deal, "length long, cell long, guest boolean, word string, n long")
    sizes = dealt.groupBy("length", "cell").agg(F.count("*").alias("_size"), F.min("guest").alias("_guests"))
    crowded = dealt.join(sizes.where(~F.col("_guests") & (F.col("_size") > 1)), ["length", "cell"]) \
        .withColumn("_key", F.struct("length", "cell"))
    parts = pair_blocks(crowded, "_key", "word", F.ceil(F.col("_size") / settings.block))
    found = map_groups(parts.select("length", "cell", "part", "block", "alone", "guest", "word", "n"),
                       ["length", "cell", "part"], _compare, FOUND)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("_best")) \
        .select("word", "n_near", (-F.col("_best.less")).alias("near_n"), F.col("_best.near").alias("near"))


def spelling_variants(words: DataFrame, work: Workspace, settings: VariantSettings = VariantSettings()) -> DataFrame:
    """Group the spellings of each word, from a table with one row per occurrence (``word``; NULL doesn't count).

    Returns per distinct word with enough letters and occurrences: ``word``; ``form``, its most frequent near word if that
    is ``times`` as frequent, else NULL; ``root``, where the chain of forms ends (the word itself without one); ``n``;
    ``n_near``; and ``form_n``. A chain's counts grow ``times``-fold with each step, so few rounds of joins follow all.
    """
    s = settings
    counts = work.save(words.where(F.length("word") >= s.letters).groupBy("word").agg(F.count("*").alias("n"))
                       .where(F.col("n") >= s.least), "words")
    has_form = F.coalesce(F.col("near_n") >= s.times * F.col("n"), F.lit(False))
    rows = work.save(counts.join(near_words(counts, s), "word", "left").select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("near_n")).alias("form_n")), "forms")
    most = rows.agg(F.max("n")).first()[0] or s.least
    longest = 1 + int(math.log(max(most / s.least, 1)) / math.log(s.times))
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(longest.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = work.save(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root")), "roots")
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


ship_with_tasks(__name__)
