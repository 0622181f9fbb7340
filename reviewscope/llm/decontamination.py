"""Benchmark decontamination through a positional inverted index of the training documents."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.storage import Workspace
from reviewscope.llm.words import WordReader, text_pieces

SEGMENT = ("doc_ids array<long>, first array<int>, terms array<long>, counts array<int>, positions array<int>")
MATCHES = "doc_id long, n_words long, matches array<struct<item:string,start:int,stop:int,exact:boolean>>"
QUERY_WORDS = 500_000


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Posting lists of about a megabyte of text each: word positions by term."""
    reader = WordReader(spaces_only=False)
    for batch in batches:
        for row, end, data, offsets in text_pieces(batch["text"]):
            words = reader.read(data, offsets)
            order = np.argsort(words.hashes, kind="stable").astype(np.int32)
            terms, counts = np.unique(words.hashes, return_counts=True)
            one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()),
                                                                pa.array(values, kind))
            yield pa.RecordBatch.from_arrays([
                one(batch["doc_id"].slice(row, end - row).to_numpy(), pa.int64()), one(words.first, pa.int32()),
                one(terms.view(np.int64), pa.int64()), one(counts, pa.int32()), one(order, pa.int32())],
                ["doc_ids", "first", "terms", "counts", "positions"])


def positional_index(docs: DataFrame, work: Workspace) -> DataFrame:
    """Store the positional postings of ``docs`` (doc_id, text) in segments of whole documents."""
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return work.save(narrow.mapInArrow(_segments, SEGMENT), "postings")


@dataclass
class Phrases:
    """Windows of query items: term hashes, and item and offset span of each window."""

    items: list[str]
    terms: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    owner: np.ndarray


def phrase_windows(items: list[tuple[str, str]], width: int) -> Phrases:
    """All runs of ``width`` words of each item; a shorter item is one run and an item without words none."""
    words = WordReader(spaces_only=False)
    terms, starts, stops, owner, at = [], [], [], [], 0
    for k, (_, text) in enumerate(items):
        data = np.frombuffer(text.encode(), np.uint8)
        own = words.read(data, np.array([0, len(data)])).hashes
        n = max(1, len(own) - width + 1) if len(own) else 0
        terms.append(own)
        starts.append(at + np.arange(n))
        stops.append(at + np.arange(n) + min(width, len(own)))
        owner.append(np.full(n, k))
        at += len(own)
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return Phrases([x for x, _ in items], join(terms).astype(np.uint64), join(starts), join(stops), join(owner))


def _occurrences(counts: np.ndarray, lists: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of one window from its terms' posting lists, rarest first, and which of them are exact."""
    order = np.argsort(counts, kind="stable")
    at = lists[order[0]].astype(np.int64) - order[0]
    exact = np.ones(len(at), bool)
    for k in order[1:]:
        place = np.searchsorted(lists[k], at + k - slack)
        inside = place < len(lists[k])
        near = np.where(inside, lists[k][np.minimum(place, len(lists[k]) - 1)], -1)
        keep = inside & (near <= at + k + slack)
        if slack:
            same = np.searchsorted(lists[k], at + k)
            exact &= (same < len(lists[k])) & (lists[k][np.minimum(same, len(lists[k]) - 1)] == at + k)
        at, exact = at[keep], exact[keep]
        if not len(at):
            break
    return at, exact


def _search(batches: Iterable[pa.RecordBatch], phrases: Phrases, slack: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids, first, terms, counts, positions = (batch[c][row].values.to_numpy() for c in
                                                    ("doc_ids", "first", "terms", "counts", "positions"))
            terms = terms.view(np.uint64)
            matches: list[list[dict]] = [[] for _ in ids]
            if len(terms) and len(phrases.terms):
                lists = np.append(0, np.cumsum(counts))
                code = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
                there = terms[code] == phrases.terms
                missing = np.append(0, np.cumsum(~there))
                for w in np.flatnonzero(missing[phrases.stops] == missing[phrases.starts]):
                    own = code[phrases.starts[w]:phrases.stops[w]]
                    at, exact = _occurrences(counts[own], [positions[lists[c]:lists[c + 1]] for c in own], slack)
                    doc = np.searchsorted(first, at, side="right") - 1
                    inside = (at >= 0) & (at + len(own) <= first[np.minimum(doc + 1, len(ids))])
                    item = phrases.items[phrases.owner[w]]
                    for d, p, e in zip(doc[inside], (at - first[doc])[inside].tolist(), exact[inside].tolist()):
                        last = matches[d][-1] if matches[d] else None
                        if last and (last["item"], last["exact"]) == (item, e) and last["start"] <= p <= last["stop"]:
                            last["stop"] = max(last["stop"], p + len(own))
                        else:
                            matches[d].append({"item": item, "start": p, "stop": p + len(own), "exact": e})
            kind = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("stop", pa.int32()),
                                       ("exact", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.diff(first), pa.int64()),
                                              pa.array(matches, kind)], ["doc_id", "n_words", "matches"])


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The query items in blocks of bounded size, one block in memory at a time; at least one block."""
    block, size = [], 0
    for item, text in queries.toLocalIterator():
        if block and size + len(text) // 2 > QUERY_WORDS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text) // 2
    yield block


def phrase_matches(index: DataFrame, queries: DataFrame, width: int = 10, slack: int = 0) -> DataFrame:
    """Where windows of ``width`` words of the query items (item_id, text) occur in the indexed documents.

    Returns one row per document: ``doc_id``, ``n_words`` and ``matches``, an array of (item, start, stop, exact) in
    words. With ``slack`` above 0 each word of a window may stand that many words off its place (proximity). Posting
    lists are intersected from the window's rarest term on. Items go out in blocks of bounded size, each against the
    whole index; a block's matches are stored before the next one is read. NULL item ids and texts are left out.
    """
    items = queries.where("item_id is not null and text is not null") \
        .select(F.col("item_id").cast("string").alias("item_id"), "text")
    work = Workspace(index.sparkSession, "phrase-matches")
    found = None
    for block in _query_blocks(items):
        phrases = phrase_windows(block, width)
        part = work.save(index.mapInArrow(lambda batches, phrases=phrases: _search(batches, phrases, slack), MATCHES), "block")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("doc_id").agg(F.max("n_words").alias("n_words"),
                                       F.flatten(F.collect_list("matches")).alias("matches"))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """How much of each document repeats benchmark items word for word.

    Returns per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any common run of ``width`` words),
    ``n_items``, ``items`` (their ids, sorted as strings) and ``contaminated``. A NULL or wordless text has no hits.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    found = phrase_matches(positional_index(docs, work), benchmark, width)
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("start"), m["stop"].alias("stop"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("seen"))
    hit = F.aggregate(spans, start, lambda a, m: F.struct(
        (a["n"] + F.greatest(F.lit(0), m["stop"] - F.greatest(a["seen"], m["start"]))).alias("n"),
        F.greatest(a["seen"], m["stop"]).alias("seen")), lambda a: a["n"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"),
                        F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"]))).alias("items")) \
        .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                (F.col("n_hit") > 0).alias("contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of the whole ``documents`` table, with a digest of the item ids found."""
    read = lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
    return benchmark_overlap(read("documents"), read("benchmark")) \
        .select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


ship_with_tasks(__name__)
