"""Alignment of two tokenizations of the same texts, in groups that cover the same bytes.

A text is encoded by a byte-level BPE vocabulary (A) and a SentencePiece BPE model (B). Wherever a token of A and one of B
end at the same byte, a group ends. Part of a text gives a fragment: tokens before its first common end, closed groups,
and tokens after its last one. Joining two neighbouring fragments only looks at the open tokens between them, and the
order of the joins doesn't matter, so the parts of a very long text are encoded by many tasks and joined in a tree.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.storage import Workspace
from reviewscope.llm.token_counts import SPLIT

PART_CHARS = 1 << 16
FAN_IN = 8
SLICE_CHARS = 1 << 19
SLICE_TOKENS = 1 << 17
CACHE_CHARS = 1 << 21
# White space and the characters up to the next: both tokenizers begin a token there, except before a carriage return.
UNIT = re.compile(r"\s*\S+(?:\r\s*\S*)*|\s+")
# Characters that Python counts as white space and the vocabularies' own rules don't.
SEPARATORS = re.compile("[\x1c-\x1f]")
# The fast encoder gives up on longer runs of white space.
LONG_SPACE = re.compile(r"\s{2000}")
# Token ids and marks are stored as bytes, which Spark passes on without looking at each.
ID, MARK = np.dtype("<u2"), np.dtype(bool)
COLUMNS = {"a": ID, "a_last": MARK, "b": ID, "b_last": MARK}
FRAGMENT = ", ".join(f"{name} binary" for name in COLUMNS)


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenizerPair:
    """The two vocabularies, read from the contents of their files."""

    def __init__(self, a_file: bytes, b_file: bytes):
        self.a_file, self.b_file = a_file, b_file
        if max(len(self.a_bytes), len(self.b_bytes)) > 1 << 8 * ID.itemsize:
            raise ValueError("token ids don't fit their stored type")

    @classmethod
    def from_folder(cls, folder: str | None = None) -> TokenizerPair:
        """The pair ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``, by default in the folder that TOKENIZER_DIR names."""
        def read(name: str) -> bytes:
            with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
                return file.read()
        return cls(read("byte_bpe_50k.json"), read("piece_bpe_32k.model"))

    def in_tasks(self, spark: SparkSession) -> Callable[[], TokenizerPair]:
        """A getter for tasks. The files travel once, and each Python process builds its encoders from them once."""
        shared = spark.sparkContext.broadcast({"files": (self.a_file, self.b_file)})

        def get() -> TokenizerPair:
            held = shared.value
            if "pair" not in held:
                held["pair"] = TokenizerPair(*held["files"])
            return held["pair"]
        return get

    @cached_property
    def a_bytes(self) -> list[bytes]:
        """The bytes of each id of A; added tokens have none, as texts are encoded without them."""
        model = json.loads(self.a_file)
        special = {t["id"] for t in model["added_tokens"]}
        bytes_of, vocabulary = byte_alphabet(), model["model"]["vocab"]
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            if i not in special:
                table[i] = bytes(bytes_of[c] for c in token)
        return table

    @cached_property
    def b_model(self):
        """The parsed model without its own leading space, as the texts already come with one."""
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.b_file)
        model.normalizer_spec.add_dummy_prefix = False
        return model

    @cached_property
    def b_bytes(self) -> list[bytes]:
        normal, byte = 1, 6
        return [p.piece.replace("▁", " ").encode() if p.type == normal else
                bytes([int(p.piece[3:5], 16)]) if p.type == byte else b"" for p in self.b_model.pieces]

    @cached_property
    def a_sizes(self) -> np.ndarray:
        return np.array([len(t) for t in self.a_bytes])

    @cached_property
    def b_sizes(self) -> np.ndarray:
        return np.array([len(t) for t in self.b_bytes])

    @cached_property
    def _a_fast(self):
        import tiktoken

        return tiktoken.Encoding("a", pat_str=SPLIT, special_tokens={},
                                 mergeable_ranks={t: i for i, t in enumerate(self.a_bytes) if t})

    @cached_property
    def _a_plain(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.a_file.decode())
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.b_model.SerializeToString())

    def encode_a(self, text: str) -> list[int]:
        if len(text) >= 2000 and LONG_SPACE.search(text):
            return self._a_plain.encode(text, add_special_tokens=False).ids
        return self._a_fast.encode_ordinary(text)

    def encode_b(self, texts: list[str]) -> list[list[int]]:
        return self._b.encode(texts, num_threads=1) if texts else []

    @cached_property
    def splits_at_space(self) -> bool:
        """Whether no piece of B holds white space other than a carriage return after another character, as is usual."""
        blank = lambda c: c == "▁" or c.isspace()
        return not any(not blank(x[0]) and blank(x[1]) and x[1] != "\r" for x in self._b_inside)

    @cached_property
    def _a_inside(self) -> np.ndarray:
        """Which pairs of neighbouring bytes some token of A holds."""
        found = np.zeros((256, 256), bool)
        for t in self.a_bytes:
            found[list(t[:-1]), list(t[1:])] = True
        return found

    @cached_property
    def _b_inside(self) -> set[str]:
        return {p.piece[k:k + 2] for p in self.b_model.pieces if p.type == 1 for k in range(len(p.piece) - 1)}

    def a_cut(self, text: str, at: int) -> int:
        """The first place from ``at`` on where A's tokens are the same whether or not the text is cut there.

        That is before a blank, tab or line end after a character that isn't white space, and between letters whose
        bytes no token holds together.
        """
        for k in range(max(at, 1), len(text)):
            left, right = text[k - 1], text[k]
            if not left.isspace() and (right in " \t\n" or left.isalpha() and right.isalpha()
                                       and not self._a_inside[left.encode()[-1], right.encode()[0]]):
                return k
        return len(text)

    def b_cut(self, text: str, at: int) -> int:
        """The same for B: between characters that no piece holds together."""
        for k in range(max(at, 1), len(text)):
            if text[k - 1:k + 1].replace(" ", "▁") not in self._b_inside:
                return k
        return len(text)

    @cached_property
    def pairs(self) -> np.ndarray:
        """Codes of all pairs (id of A, id of B) that can end together, sorted: one token's bytes end the other's.

        This bounds every table of pairs by the vocabularies, whatever the size of the corpus.
        """
        by_bytes: list[dict[bytes, list[int]]] = [{}, {}]
        for table, tokens in zip(by_bytes, (self.a_bytes, self.b_bytes)):
            for i, t in enumerate(tokens):
                if t:
                    table.setdefault(t, []).append(i)
        codes = {self.pair_code(a, b) for t, ids in by_bytes[0].items() for k in range(len(t))
                 for b in by_bytes[1].get(t[k:], ()) for a in ids}
        codes |= {self.pair_code(a, b) for t, ids in by_bytes[1].items() for k in range(len(t))
                  for a in by_bytes[0].get(t[k:], ()) for b in ids}
        return np.array(sorted(codes), np.int64)

    def pair_code(self, a, b):
        return b * len(self.a_bytes) + a


@dataclass
class Fragment:
    """Tokens of part of a text: ids, which of them end a group, and the byte where each tokenization ends."""

    a: np.ndarray
    a_last: np.ndarray
    a_end: int
    b: np.ndarray
    b_last: np.ndarray
    b_end: int

    def join(self, right: Fragment, sizes: TokenizerPair) -> Fragment:
        """The fragment of both parts. Only tokens after the last common end here and up to the first one there change."""
        ids, lasts, seams, ends = [], [], [], []
        for x, x_last, x_end, y, y_last, size in (
                (self.a, self.a_last, self.a_end, right.a, right.a_last, sizes.a_sizes),
                (self.b, self.b_last, self.b_end, right.b, right.b_last, sizes.b_sizes)):
            closed, closing = np.flatnonzero(x_last), np.flatnonzero(y_last)
            start = closed[-1] + 1 if len(closed) else 0
            stop = len(x) + (closing[0] + 1 if len(closing) else len(y))
            ids.append(np.concatenate([x, y]))
            lasts.append(np.concatenate([x_last, y_last]))
            seams.append(slice(start, stop))
            ends.append(x_end - size[x[start:]].sum() + np.cumsum(size[ids[-1][start:stop]]))
        lasts[0][seams[0]] |= np.isin(ends[0], ends[1], assume_unique=True)
        lasts[1][seams[1]] |= np.isin(ends[1], ends[0], assume_unique=True)
        return replace(right, a=ids[0], a_last=lasts[0], b=ids[1], b_last=lasts[1])


@dataclass
class Encoded:
    """Tokens of many texts in flat arrays, by the names in ``COLUMNS``, and the number of tokens of each text.

    ``good`` is false for texts whose tokens don't give back their bytes; these have no tokens.
    """

    flat: dict[str, np.ndarray]
    a_counts: np.ndarray
    b_counts: np.ndarray
    good: np.ndarray

    def counts(self, name: str) -> np.ndarray:
        return self.a_counts if name[0] == "a" else self.b_counts

    def take(self, rows: np.ndarray, texts: np.ndarray) -> Encoded:
        """Join the tokens of ``rows`` into ``len(texts)`` texts, of so many rows each."""
        ends = np.append(0, np.cumsum(texts))
        bad = np.append(0, np.cumsum(~self.good[rows]))
        good = bad[ends[1:]] == bad[ends[:-1]]
        rows = rows[np.repeat(good, texts)]
        ends = np.append(0, np.cumsum(np.where(good, texts, 0)))
        flat, counts = {}, []
        for side in ("a", "b"):
            sizes = self.counts(side)
            first, own = np.cumsum(sizes) - sizes, sizes[rows]
            at = np.append(0, np.cumsum(own))
            places = np.arange(at[-1]) + np.repeat(first[rows] - at[:-1], own)
            counts.append(np.diff(at[ends]))
            flat |= {name: self.flat[name][places] for name in (side, f"{side}_last")}
        return Encoded(flat, *counts, good)

    def columns(self) -> list[pa.Array]:
        return [_binary(self.flat[name].astype(kind), self.counts(name)) for name, kind in COLUMNS.items()]


def _binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose rows hold so many of the values each."""
    offsets = np.append(0, np.cumsum(counts) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])


def _flat(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column without NULLs and the number of values in each row."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data.view(kind), np.diff(offsets) // kind.itemsize


def encode_parts(a_texts: list[str], b_texts: list[str], a_at: np.ndarray, b_at: np.ndarray,
                 pair: TokenizerPair) -> tuple[Encoded, np.ndarray, np.ndarray]:
    """Tokens of many parts at once, and the byte where each part ends for each tokenizer.

    ``a_at`` and ``b_at`` are the bytes where a part begins for each tokenizer.
    """
    coded = [([pair.encode_a(t) for t in a_texts], a_texts, pair.a_bytes), (pair.encode_b(b_texts), b_texts, pair.b_bytes)]
    good = np.array([all(b"".join(map(table.__getitem__, ids[i])) == texts[i].encode() for ids, texts, table in coded)
                     for i in range(len(a_texts))], bool)
    flat, counts, ends, spans = [], [], [], []
    for (ids, _, _), at, size in zip(coded, (a_at, b_at), (pair.a_sizes, pair.b_sizes)):
        kept = [i if g else [] for i, g in zip(ids, good)]
        counts.append(np.fromiter(map(len, kept), np.int64, len(kept)))
        flat.append(np.fromiter(chain.from_iterable(kept), ID, int(counts[-1].sum())))
        total, first = np.append(0, np.cumsum(size[flat[-1]])), np.append(0, np.cumsum(counts[-1]))
        ends.append(total[1:] - np.repeat(total[first[:-1]], counts[-1]))
        spans.append(at + total[first[1:]] - total[first[:-1]])
    # Each part gets its own range of positions, so that ends are compared within a part only.
    least = np.minimum(a_at, b_at)
    base = np.append(0, np.cumsum(np.maximum(*spans) - least + 1))[:-1] - least
    places = [e + np.repeat(base + at, c) for e, c, at in zip(ends, counts, (a_at, b_at))]
    lasts = [np.isin(places[k], places[1 - k], kind="table") for k in (0, 1)]
    return Encoded({"a": flat[0], "a_last": lasts[0], "b": flat[1], "b_last": lasts[1]}, *counts, good), *spans


class UnitEncoder:
    """Encodes texts by their units, each distinct one once for as long as it is remembered."""

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(lambda: len(self.numbers))
        self.chars = 0
        self.known = encode_parts([], [], np.zeros(0, int), np.zeros(0, int), self.pair)[0]

    def encode(self, texts: list[str]) -> Encoded:
        if self.chars > CACHE_CHARS:
            self.forget()
        whole = not self.pair.splits_at_space
        units = [[t] if whole or SEPARATORS.search(t) else UNIT.findall(t) for t in texts]
        before = len(self.numbers)
        rows = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(units)), np.int64)
        new = list(islice(self.numbers, before, None))
        if new:
            at = np.zeros(len(new), np.int64)
            more, old = encode_parts(new, new, at, at, self.pair)[0], self.known
            self.known = Encoded({k: np.concatenate([old.flat[k], more.flat[k]]) for k in COLUMNS}, *(
                np.concatenate([getattr(old, k), getattr(more, k)]) for k in ("a_counts", "b_counts", "good")))
            self.chars += sum(map(len, new))
        return self.known.take(rows, np.fromiter(map(len, units), np.int64, len(units)))


def _text_slices(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of about ``SLICE_CHARS`` characters, each with the number of its first row."""
    held, size, first = [], 0, 0
    for row, text in enumerate(column):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= SLICE_CHARS:
            yield first, held
            held, size, first = [], 0, row + 1
    if held:
        yield first, held


def align_tokens(docs: DataFrame, pair: TokenizerPair, work: Workspace, part_chars: int = PART_CHARS) -> DataFrame:
    """Groups of tokens of both vocabularies that cover the same bytes of each whole text, stored in ``work``.

    Encodes a space and the text, without special tokens. Returns one row per document: ``doc_id``, token ids ``a`` and
    ``b``, and ``a_last`` and ``b_last``, which mark the last token of each group, all as bytes of the types in
    ``COLUMNS``; ``token_groups`` gives arrays. A NULL or empty text, and one whose tokens don't give back its bytes,
    has no tokens. Repeated rows stay. Texts above ``part_chars`` characters are
    encoded in parts by many tasks; the parts are joined ``FAN_IN`` at a time.
    """
    get = pair.in_tasks(docs.sparkSession)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = UnitEncoder(get())
        for batch in batches:
            for first, texts in _text_slices(batch["_text"]):
                columns = encoder.encode([" " + t if t else "" for t in texts]).columns()
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), *columns], ["doc_id", *COLUMNS])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["_row", "doc_id", "_part", "_a_text", "_b_text", "_a_at", "_b_at"]
        for batch in batches:
            for row in range(batch.num_rows):
                text, part, a, b, a_at, b_at = " " + batch["_text"][row].as_py(), 0, 0, 0, 0, 0
                while min(a, b) < len(text):
                    goal = (part + 1) * part_chars
                    a_to, b_to = max(a, get().a_cut(text, goal)), max(b, get().b_cut(text, goal))
                    values = [batch["_row"][row].as_py(), batch["doc_id"][row].as_py(), part,
                              text[a:a_to], text[b:b_to], a_at, b_at]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], k) for v, k in zip(values, [pa.int64(), batch["doc_id"].type, pa.int32(), pa.string(),
                                                                   pa.string(), pa.int64(), pa.int64()])], names)
                    a_at, b_at = a_at + len(values[3].encode()), b_at + len(values[4].encode())
                    part, a, b = part + 1, a_to, b_to

    def encode_part(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                encoded, a_end, b_end = encode_parts(one["_a_text"].to_pylist(), one["_b_text"].to_pylist(),
                                                     one["_a_at"].to_numpy(), one["_b_at"].to_numpy(), get())
                yield pa.RecordBatch.from_arrays(
                    [one["_row"], one["doc_id"], one["_part"], *encoded.columns(), pa.array(a_end, pa.int64()),
                     pa.array(b_end, pa.int64()), pa.array(encoded.good)],
                    ["_row", "doc_id", "_part", *COLUMNS, "_a_end", "_b_end", "_good"])

    def join_parts(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("_order").drop_columns("_order").combine_chunks()
        whole, good = None, all(parts["_good"].to_pylist())
        for row in range(parts.num_rows if good else 0):
            a, a_last, b, b_last = (np.frombuffer(parts[name][row].as_py(), kind) for name, kind in COLUMNS.items())
            part = Fragment(a, a_last, parts["_a_end"][row].as_py(), b, b_last, parts["_b_end"][row].as_py())
            whole = part if whole is None else whole.join(part, get())
        last = parts.slice(parts.num_rows - 1).to_pylist()[0] | {"_good": good}
        last |= {name: getattr(whole, name).astype(kind).tobytes() if good else b"" for name, kind in COLUMNS.items()}
        return pa.Table.from_pylist([last], parts.schema)

    rows = docs.select("doc_id", F.col("text").alias("_text"))
    id_kind = rows.schema["doc_id"].dataType.simpleString()
    is_long = F.coalesce(F.length("_text") > part_chars, F.lit(False))
    short = rows.where(~is_long).mapInArrow(encode, f"doc_id {id_kind}, {FRAGMENT}")
    parts = work.save(rows.where(is_long).withColumn("_row", F.monotonically_increasing_id()).mapInArrow(
        cut, f"_row long, doc_id {id_kind}, _part int, _a_text string, _b_text string, _a_at long, _b_at long"), "parts")
    most = parts.agg(F.max("_part")).first()[0]
    if most is None:
        return work.save(short, "aligned")
    schema = f"_row long, doc_id {id_kind}, _part int, {FRAGMENT}, _a_end long, _b_end long, _good boolean"
    joined = parts.repartition(F.xxhash64("_row", "_part")).mapInArrow(encode_part, schema)
    while most:
        most //= FAN_IN
        joined = joined.withColumn("_order", F.col("_part")).withColumn("_part", F.floor(F.col("_part") / FAN_IN).cast("int")) \
            .groupBy("_row", "_part").applyInArrow(join_parts, schema)
    return work.save(short.unionByName(joined.select(*short.columns)), "aligned")


def _token_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in slices of about ``SLICE_TOKENS`` tokens, so that memory doesn't follow the number of rows."""
    for batch in batches:
        size, row = np.cumsum(_flat(batch["a"], ID)[1]), 0
        while row < batch.num_rows:
            before = size[row - 1] if row else 0
            end = max(row + 1, int(np.searchsorted(size, before + SLICE_TOKENS, side="right")))
            yield batch.slice(row, end - row)
            row = end


def token_groups(aligned: DataFrame) -> DataFrame:
    """The groups of ``align_tokens`` as arrays: ``doc_id``, and ids of ``a`` and ``b`` in one inner array per group."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _token_slices(batches):
            columns = []
            for side in ("a", "b"):
                (ids, counts), (last, _) = _flat(rows[side], ID), _flat(rows[f"{side}_last"], MARK)
                inner = np.append(0, np.flatnonzero(last) + 1)
                outer = np.append(0, np.cumsum(last))[np.append(0, np.cumsum(counts))]
                groups = pa.ListArray.from_arrays(pa.array(inner, pa.int32()), pa.array(ids, pa.int32()))
                columns.append(pa.ListArray.from_arrays(pa.array(outer, pa.int32()), groups))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *columns], ["doc_id", "a", "b"])

    kind = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(task, f"doc_id {kind}, a array<array<int>>, b array<array<int>>")


def _linked(rows: pa.RecordBatch, pairs: np.ndarray, a_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``pairs`` of the tokens that end each group together, and the number of groups per row."""
    (a, counts), (a_last, _), (b, _), (b_last, _) = (_flat(rows[name], kind) for name, kind in COLUMNS.items())
    codes = b[b_last].astype(np.int64) * a_tokens + a[a_last]
    return np.searchsorted(pairs, codes), np.diff(np.append(0, np.cumsum(a_last))[np.append(0, np.cumsum(counts))])


def link_counts(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """How often two tokens end a group together in all documents: ``a``, ``b`` and ``n``, for pairs that occur.

    Every task sends one row per pair that it saw, and the vocabularies bound the number of pairs.
    """
    shared, a_tokens = aligned.sparkSession.sparkContext.broadcast(pair.pairs), len(pair.a_bytes)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(shared.value), np.int64)
        for rows in _token_slices(batches):
            seen += np.bincount(_linked(rows, shared.value, a_tokens)[0], minlength=len(seen))
        used = np.flatnonzero(seen)
        b, a = np.divmod(shared.value[used], a_tokens)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(seen[used])],
                                         ["a", "b", "n"])

    return aligned.select(*COLUMNS).mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _decimals(most: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of 0..most, left-aligned with room for a separator, and their number."""
    text = np.arange(most + 1).astype("S")
    return np.pad(text.view(np.uint8).reshape(most + 1, -1), ((0, 0), (0, 1))), np.char.str_len(text)


def written_groups(rows: pa.RecordBatch, decimals: tuple[np.ndarray, np.ndarray]) -> list[bytes]:
    """Each row's groups as text: ids of A, a bar, ids of B; commas between ids and semicolons between groups."""
    (a, a_counts), (a_last, _), (b, b_counts), (b_last, _) = (_flat(rows[c], kind) for c, kind in COLUMNS.items())
    a_closed, b_closed = np.append(0, np.flatnonzero(a_last) + 1), np.append(0, np.flatnonzero(b_last) + 1)
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    ids, marks = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
    for own, last, place, end in ((a, a_last, np.arange(len(a)) + b_closed[a_group], b"|"),
                                  (b, b_last, np.arange(len(b)) + a_closed[b_group + 1], b";")):
        ids[place], marks[place] = own, np.where(last, end[0], b","[0])
    digits, widths = decimals
    cells, widths = digits[ids], widths[ids]
    cells[np.arange(len(ids)), widths] = marks
    text = cells[np.arange(cells.shape[1]) <= widths[:, None]].tobytes()
    ends = np.append(0, np.cumsum(widths + 1))[np.append(0, np.cumsum(a_counts + b_counts))]
    return [text[s:max(s, e - 1)] for s, e in zip(ends[:-1].tolist(), ends[1:].tolist())]


def alignment_summary(aligned: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Sizes of each document's alignment and how usual its links are in all documents.

    Returns ``doc_id``; ``n_a``, ``n_b``, ``n_groups``; ``n_links`` (pairs of tokens that end together, one per group);
    ``n_best`` (links to the most frequent partner of their B token, ties included); ``count_sum`` (how often each
    link's pair is linked in all documents, summed); ``groups_sha256`` of the written groups, '' without tokens.
    """
    found = link_counts(aligned, pair).toPandas()  # Bounded by the vocabularies.
    times = np.zeros(len(pair.pairs), np.int64)
    a_tokens = len(pair.a_bytes)
    codes = pair.pair_code(found["a"].to_numpy(np.int64), found["b"].to_numpy(np.int64))
    times[np.searchsorted(pair.pairs, codes)] = found["n"]
    b_ids = pair.pairs // a_tokens
    highest = np.zeros(len(pair.b_bytes), np.int64)
    np.maximum.at(highest, b_ids, times)
    shared = aligned.sparkSession.sparkContext.broadcast((pair.pairs, times, times == highest[b_ids]))
    most = max(a_tokens, len(pair.b_bytes))

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = shared.value
        decimals = _decimals(most)
        for rows in _token_slices(batches):
            linked, groups = _linked(rows, pairs, a_tokens)
            ends = np.append(0, np.cumsum(groups))
            summed = [np.diff(np.append(0, np.cumsum(x[linked], dtype=np.int64))[ends]) for x in (best, times)]
            digests = [hashlib.sha256(t).hexdigest() if t else "" for t in written_groups(rows, decimals)]
            columns = [_flat(rows["a"], ID)[1], _flat(rows["b"], ID)[1], groups, groups, *summed]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], *(pa.array(c, pa.int64()) for c in columns), pa.array(digests, pa.string())], names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    numbers = ", ".join(f"{n} long" for n in names[1:-1])
    kind = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.mapInArrow(summarise, f"doc_id {kind}, {numbers}, groups_sha256 string")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of both tokenizations over the whole ``documents`` table."""
    docs, pair = spark.read.parquet(os.path.join(folder, "documents.parquet")), TokenizerPair.from_folder()
    return alignment_summary(align_tokens(docs, pair, Workspace(spark, "token-alignment")), pair)


ship_with_tasks(__name__)
