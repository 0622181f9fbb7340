"""Token counts that follow edits: only the touched part of a text is encoded again."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks

# The split pattern that belongs to the byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two letters or digits always begins a new pre-token, whatever stands further away.
CUT = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")
LEAF_CHARS = 512
TREE = "lengths array<int>, sums array<long>"


def vocabulary(path: str | None = None) -> bytes:
    """The rank file of a byte-level vocabulary; by default one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_counter(ranks: bytes) -> Callable[[str], int]:
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                                 mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
    return lambda text: len(encoding.encode_ordinary(text))


def leaves(text: str) -> list[str]:
    """Pieces of about ``LEAF_CHARS`` characters whose token counts add up to that of the text."""
    out, at = [], 0
    while at < len(text):
        cut = CUT.search(text, at + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        out.append(text[at:end])
        at = end
    return out or [""]


class CountTree:
    """Segment tree over the leaves of one text: ``sums[1]`` is the count of the whole text."""

    def __init__(self, lengths: list[int], sums: list[int]):
        self.lengths, self.sums = list(lengths), list(sums)

    @classmethod
    def of_counts(cls, lengths: list[int], counts: list[int]) -> CountTree:
        size = 1 << (len(counts) - 1).bit_length()
        sums = [0] * size + list(counts) + [0] * (size - len(counts))
        for k in range(size - 1, 0, -1):
            sums[k] = sums[2 * k] + sums[2 * k + 1]
        return cls(lengths, sums)

    def counts(self) -> list[int]:
        return self.sums[len(self.sums) // 2:][:len(self.lengths)]

    def replace(self, first: int, last: int, parts: list[str], count: Callable[[str], int]) -> None:
        """Put ``parts`` in place of the leaves ``first`` to ``last``; equal numbers change the sums above them only."""
        lengths, counts = [len(p) for p in parts], [count(p) for p in parts]
        if len(parts) != last - first + 1:
            own = self.counts()
            fresh = CountTree.of_counts(self.lengths[:first] + lengths + self.lengths[last + 1:],
                                        own[:first] + counts + own[last + 1:])
            self.lengths, self.sums = fresh.lengths, fresh.sums
            return
        self.lengths[first:last + 1] = lengths
        for k, n in enumerate(counts, first + len(self.sums) // 2):
            change = n - self.sums[k]
            while k and change:
                self.sums[k] += change
                k //= 2

    def edit(self, text: str, start: int, stop: int, insert: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace ``text[start:stop]``; returns the new text and the number of characters encoded again.

        The leaves that hold the edit are encoded again, with the neighbour when the edit touches the characters that
        make their border a safe cut.
        """
        ends = np.cumsum(self.lengths)
        last_leaf = len(self.lengths) - 1
        first = min(int(np.searchsorted(ends, max(start - 2, 0), side="right")), last_leaf)
        last = min(int(np.searchsorted(ends, stop, side="right")), last_leaf)
        begin, end = int(ends[first]) - self.lengths[first], int(ends[last])
        touched = text[begin:start] + insert + text[stop:end]
        self.replace(first, last, leaves(touched), count)
        return text[:begin] + touched + text[end:], len(touched)


def token_trees(docs: DataFrame, ranks: bytes) -> DataFrame:
    """A count tree for each whole text: ``doc_id``, ``lengths`` of its leaves and ``sums``. NULL counts as empty."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks)
        for batch in batches:
            trees = []
            for text in batch["text"].to_pylist():
                parts = leaves(text or "")
                trees.append(CountTree.of_counts([len(p) for p in parts], [count(p) for p in parts]))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([t.lengths for t in trees], pa.list_(pa.int32())),
                pa.array([t.sums for t in trees], pa.list_(pa.int64()))], ["doc_id", "lengths", "sums"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(task, f"doc_id long, {TREE}")


def recount_edited(docs: DataFrame, trees: DataFrame, edits: DataFrame, ranks: bytes) -> DataFrame:
    """Token counts after edits, from the stored trees.

    ``edits`` has ``doc_id`` and ``edits``, an array of (start, stop, insert) that replaces characters of the old text;
    the edits of one document don't overlap. Returns per document of ``docs``: ``doc_id``, ``tokens_before``,
    ``tokens``, ``n_chars`` (both after the edits), ``encoded_chars`` (encoded again), and the updated tree. A document
    without edits keeps its count; an insert that is NULL only deletes.
    """
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(ranks)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                tree, text, encoded = CountTree(row["lengths"], row["sums"]), row["text"] or "", 0
                before = tree.sums[1]
                for e in sorted(row["edits"] or [], key=lambda e: (e["start"], e["stop"]), reverse=True):
                    text, n = tree.edit(text, e["start"], e["stop"], e["insert"] or "", count)
                    encoded += n
                rows.append({"doc_id": row["doc_id"], "tokens_before": before, "tokens": tree.sums[1],
                             "n_chars": len(text), "encoded_chars": encoded, "lengths": tree.lengths, "sums": tree.sums})
            kinds = [("doc_id", pa.int64()), ("tokens_before", pa.int64()), ("tokens", pa.int64()), ("n_chars", pa.int64()),
                     ("encoded_chars", pa.int64()), ("lengths", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(kinds))

    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(trees, "doc_id") \
        .join(edits.select(F.col("doc_id").cast("long").alias("doc_id"), "edits"), "doc_id", "left")
    return joined.mapInArrow(task, "doc_id long, tokens_before long, tokens long, n_chars long, encoded_chars long, " + TREE)


ship_with_tasks(__name__)
