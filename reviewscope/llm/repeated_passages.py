"""Line deduplication: passages that an earlier document already holds are cut from later documents."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.storage import Workspace
from reviewscope.llm.words import STEP, WordReader, Words, span_hashes, text_pieces


@dataclass(frozen=True)
class PassageSettings:
    """Common blocks of ``block_words`` words or more are cut."""

    block_words: int = 10


def split_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word of each line, and the lines of each text as ``first[i]:first[i + 1]``.

    A line ends at a line feed or after a word that ends a sentence, so passages are found inside long lines too.
    """
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(words.first), np.int64)
    feeds = np.append(0, np.cumsum(words.data == 0x0A))
    new = np.ones(n, bool)
    new[1:] = np.isin(words.data[words.ends[:-1] - 1], [0x2E, 0x21, 0x3F])
    new[1:] |= feeds[words.starts[1:]] > feeds[words.ends[:-1]]
    new[words.first[:-1][words.first[:-1] < n]] = True
    lines = np.flatnonzero(new)
    return lines, np.searchsorted(lines, words.first)


def _line_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = WordReader()
    for batch in batches:
        for row, end, data, offsets in text_pieces(batch["text"]):
            words = reader.read(data, offsets)
            lines, first = split_lines(words)
            stops = np.append(lines[1:], len(words.starts))[:len(lines)]
            hashes = span_hashes(words.hashes, lines, stops, STEP).view(np.int64)
            first = pa.array(first, pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].slice(row, end - row), pa.ListArray.from_arrays(first, pa.array(hashes)),
                pa.ListArray.from_arrays(first, pa.array(stops - lines, pa.int32()))], ["doc_id", "lines", "sizes"])


def line_runs(sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and end line of the shortest runs of at least ``least`` words that start or end at each line.

    Together these runs cover every line of every longer run.
    """
    n, ends = len(sizes), np.cumsum(sizes)
    starts = ends - sizes
    stop = np.searchsorted(ends, starts + least) + 1
    start = np.searchsorted(starts, ends - least, side="right") - 1
    forth, back = np.flatnonzero(stop <= n), np.flatnonzero(start >= 0)
    # A run that is the shortest from both of its ends is listed once.
    back = back[stop[start[back]] != back + 1]
    return np.append(forth, start[back]), np.append(stop[forth], back + 1)


def _run_rows(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = batch["lines"].value_lengths().to_numpy()
        lines, sizes = (batch[c].flatten().to_numpy() for c in ("lines", "sizes"))
        owner = np.repeat(np.arange(batch.num_rows), counts)
        starts, stops = line_runs(sizes.astype(np.int64), least)
        inside = owner[starts] == owner[stops - 1]
        starts, stops = starts[inside], stops[inside]
        runs = span_hashes(lines.view(np.uint64), starts, stops, STEP).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(owner[starts])), pa.array(runs)], ["doc_id", "run"])


def patience_blocks(own: list[int], other: list[int], sizes: list[int], least: int) -> list[int]:
    """Positions in ``own`` of blocks that ``other`` holds too, in runs of at least ``least`` words.

    Lines are matched by value and occurrence; the longest increasing run of matches is kept and extended over equal
    neighbours. What remains is aligned again, so a passage that moved is found as well. Further copies in ``own``, and
    passages whose lines ``other`` also holds apart, have no match of their own: they are found by their shortest runs.
    """
    def numbered(lines: list[int]) -> dict[tuple[int, int], int]:
        seen: dict[int, int] = {}
        out = {}
        for i, x in enumerate(lines):
            seen[x] = seen.get(x, 0) + 1
            out[x, seen[x]] = i
        return out

    places = numbered(other)
    matches = [(i, places[k]) for k, i in numbered(own).items() if k in places]
    found: set[int] = set()
    while matches:
        tails: list[int] = []
        heads: list[int] = []
        back = [-1] * len(matches)
        for k, (_, j) in enumerate(matches):
            at = bisect_left(tails, j)
            back[k] = heads[at - 1] if at else -1
            tails[at:at + 1], heads[at:at + 1] = [j], [k]
        chain, k = [], heads[-1]
        while k >= 0:
            chain.append(matches[k])
            k = back[k]
        used = set()
        for i, j in reversed(chain):
            if i in used:
                continue
            start, stop = i, i + 1
            while start and j - (i - start) and own[start - 1] == other[j - (i - start) - 1]:
                start -= 1
            while stop < len(own) and j + stop - i < len(other) and own[stop] == other[j + stop - i]:
                stop += 1
            used.update(range(start, stop))
            if sum(sizes[start:stop]) >= least:
                found.update(range(start, stop))
        matches = [m for m in matches if m[0] not in used]

    def runs(words: list[int]) -> Iterator[tuple[int, int]]:
        return zip(*(x.tolist() for x in line_runs(np.array(words, np.int64), least)))

    if len(found) < len(own):
        size = dict(zip(own, sizes))
        held = {tuple(other[i:j]) for i, j in runs([size.get(x, least) for x in other])}
        for i, j in runs(sizes):
            if tuple(own[i:j]) in held:
                found.update(range(i, j))
    return sorted(found)


def _aligned(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("lines", "other_lines", "sizes")]
        blocks = [patience_blocks(own, other, sizes, least) for own, other, sizes in zip(*columns)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(blocks, pa.list_(pa.int32()))], ["doc_id", "cut"])


def _without_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = WordReader()
    for batch in batches:
        texts, removed = batch["text"].to_pylist(), [0] * batch.num_rows
        for row, cut in enumerate(batch["_cut"].to_pylist()):
            if not cut:
                continue
            text = texts[row].encode()
            words = reader.read(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            lines, _ = split_lines(words)
            kept = np.ones(len(lines), bool)
            kept[cut] = False
            edges = np.append(words.starts[lines], len(text))
            parts = [text[edges[i]:edges[i + 1]] for i in np.flatnonzero(kept)]
            texts[row] = (text[:edges[0]] + b"".join(parts) if parts else b"").decode()
            removed[row] = int(np.diff(np.append(lines, len(words.starts)))[~kept].sum())
        names = [c for c in batch.schema.names if c != "_cut"]
        columns = [pa.array(texts, pa.string()) if c == "text" else batch[c] for c in names]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names, "removed_words"])


def cut_repeated_passages(docs: DataFrame, settings: PassageSettings = PassageSettings()) -> DataFrame:
    """Remove from each document the passages that it shares with an earlier one (a smaller ``doc_id``).

    Returns the rows and columns of ``docs`` with the remaining ``text`` and ``removed_words``. A document that only
    repeats others keeps its row with an empty text. The first holder of a line always keeps it. NULL and blank texts
    and texts without a shared passage come back unchanged. An input column ``removed_words`` is replaced.

    Every run of lines that is long enough to cut, however short its lines and however many documents hold it, leads
    each holder to its first holder, so a passage in a third of all documents costs one alignment per document. The two
    line lists are aligned with patience diff.
    """
    work = Workspace(docs.sparkSession, "repeated-passages")
    docs = docs.drop("removed_words")
    lines = work.save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _line_rows, "doc_id long, lines array<long>, sizes array<int>"), "lines")
    runs = lines.mapInArrow(lambda batches: _run_rows(batches, settings.block_words), "doc_id long, run long")
    shared = work.save(runs.groupBy("run").agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("last"))
                       .where("other < last").select("run", "other"), "shared-runs")
    pairs = work.save(runs.join(shared, "run").where("doc_id > other").select("doc_id", "other").distinct(), "pairs")
    other = lines.select(F.col("doc_id").alias("other"), F.col("lines").alias("other_lines"))
    cuts = pairs.join(other, "other").drop("other").join(lines, "doc_id") \
        .mapInArrow(lambda batches: _aligned(batches, settings.block_words), "doc_id long, cut array<int>")
    cuts = work.save(cuts.where(F.size("cut") > 0).groupBy("doc_id")
                     .agg(F.array_distinct(F.flatten(F.collect_list("cut"))).alias("_cut"))
                     .withColumnRenamed("doc_id", "_doc"), "cuts")
    marked = docs.join(cuts, docs["doc_id"] == cuts["_doc"], "left").drop("_doc")
    schema = docs.withColumn("removed_words", F.lit(0).cast("long")).schema
    return marked.mapInArrow(_without_lines, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The whole ``documents`` table without passages that an earlier document holds."""
    return cut_repeated_passages(spark.read.parquet(os.path.join(folder, "documents.parquet")))


ship_with_tasks(__name__)
