"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.groups import Forest, components, map_groups, pair_blocks, whole_groups
from reviewscope.llm.storage import Workspace
from reviewscope.llm.words import STEP, U, WordReader, mix, shingle_set, text_pieces


@dataclass(frozen=True)
class NearDuplicateSettings:
    """How documents are compared.

    A signature has ``sketch`` MinHash values. The first ``chunks * values`` of them are split into chunks; two
    signatures that differ in at most ``chunks * (errors + 1) - 1`` of these values have a chunk with at most
    ``errors`` differing values, and so meet under one of its keys. ``sketch_errors`` of all values may differ.
    """

    width: int = 5
    percent: int = 75
    chunks: int = 4
    values: int = 5
    errors: int = 2
    sketch: int = 128
    sketch_errors: int = 54
    block_documents: int = 2000
    block_shingles: int = 1_000_000


def _signature_rows(batches: Iterable[pa.RecordBatch], s: NearDuplicateSettings) -> Iterator[pa.RecordBatch]:
    reader = WordReader()
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 31, s.sketch).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    keys = [[c * s.values + v for v in kept] for c in range(s.chunks)
            for kept in combinations(range(s.values), s.values - s.errors)]
    for batch in batches:
        ids = batch["doc_id"]
        for row, end, data, offsets in text_pieces(batch["text"]):
            words = reader.read(data, offsets)
            sets = [shingle_set(words.hashes[a:b], s.width) for a, b in zip(words.first[:-1], words.first[1:])]
            sizes = np.array([len(x) for x in sets])
            full = np.flatnonzero(sizes)
            n = len(full)
            digest = np.zeros((2, len(sets)), U)
            sketch = np.zeros((n, s.sketch), np.uint32)
            if n:
                flat = np.concatenate([sets[i] for i in full])
                at = np.append(0, np.cumsum(sizes[full]))[:-1]
                digest[0, full] = np.add.reduceat(flat, at)
                digest[1, full] = np.add.reduceat(mix(flat ^ U(STEP)), at)
                low, high = flat.astype(np.uint32), (flat >> U(32)).astype(np.uint32)
                for k in range(s.sketch):
                    sketch[:, k] = np.minimum.reduceat(high * factors[k] + low, at)
            index = np.zeros((n, len(keys)), U)
            for k, columns in enumerate(keys):
                for c in columns:
                    index[:, k] = index[:, k] * U(STEP) + sketch[:, c] + U(k + 1)
            index = mix(index).view(np.int64)
            length = np.where(sizes > 0, len(keys), 0)
            sketches = [None] * len(sets)
            for i, x in zip(full, sketch.astype(np.uint8)):
                sketches[i] = x.tobytes()
            yield pa.RecordBatch.from_arrays([
                ids.slice(row, end - row), pa.array(sizes, pa.int64()),
                pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), index.reshape(-1)),
                pa.array(sketches, pa.binary()),
            ], ["doc_id", "n_shingles", "digest_a", "digest_b", "keys", "sketch"])


def _close_signatures(batches: Iterable[pa.RecordBatch], s: NearDuplicateSettings) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, ["key", "part"]):
        ids = table["id"].to_numpy()
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, s.sketch)
        sizes = np.diff(bounds)
        two = bounds[:-1][sizes == 2]
        two = two[(sketch[two] != sketch[two + 1]).sum(1) <= s.sketch_errors]
        found = [(ids[two], ids[two + 1])]
        for first, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2]):
            own, forest = sketch[first:first + size], Forest(size)
            for i in range(size - 1):
                near = np.flatnonzero((own[i + 1:] != own[i]).sum(1) <= s.sketch_errors)
                if len(near):
                    forest.link(i, near + i + 1)
            found.append(forest.edges(ids[first:first + size]))
        a, b = (np.concatenate(x) for x in zip(*found))
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _similar_sets(batches: Iterable[pa.RecordBatch], s: NearDuplicateSettings) -> Iterator[pa.RecordBatch]:
    reader = WordReader()
    for table, bounds in whole_groups(batches, ["family", "part"]):
        ids, column = table["doc_id"].to_numpy(), table["text"].combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        sets = []
        for _, _, data, offsets in text_pieces(column):
            words = reader.read(data, offsets)
            sets += [shingle_set(words.hashes[a:b], s.width) for a, b in zip(words.first[:-1], words.first[1:])]
        found = [(ids[:0], ids[:0])]
        for first, last in zip(bounds[:-1], bounds[1:]):
            own = sets[first:last]
            sizes = np.array([len(x) for x in own])
            at = np.append(0, np.cumsum(sizes))
            values, codes = np.unique(np.concatenate(own), return_inverse=True)
            marked, forest = np.zeros(len(values), np.int64), Forest(len(own))
            for i in range(len(own) - 1):
                mine = codes[at[i]:at[i + 1]]
                marked[mine] = 1
                common = np.add.reduceat(marked[codes[at[i + 1]:]], at[i + 1:-1] - at[i + 1])
                marked[mine] = 0
                linked = np.flatnonzero(100 * common >= s.percent * (sizes[i] + sizes[i + 1:] - common))
                if len(linked):
                    forest.link(i, linked + i + 1)
            found.append(forest.edges(ids[first:last]))
        a, b = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicate_groups(docs: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()) -> DataFrame:
    """Group documents whose sets of word shingles are similar, directly or through other documents.

    Takes ``doc_id`` (unique, not null) and ``text``; other columns are ignored. Returns one row per document:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept`` (true for that one
    document). A NULL, empty or blank text has no shingles and forms a group of its own.

    1. Each text becomes a MinHash signature and a digest of its shingle set. Equal sets are one class from here on.
    2. Multi-index Hamming join: signatures that share a chunk key and differ in few values are tied into families.
       A key with many signatures is compared block by block.
    3. Inside each family the full shingle sets are compared. Only as many links leave a task as hold its groups
       together, so a crowd of copies never becomes a list of all its pairs.
    """
    s = settings
    work = Workspace(docs.sparkSession, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = work.save(docs.mapInArrow(
        lambda batches: _signature_rows(batches, s),
        "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>, sketch binary"), "signatures")
    digest = ["digest_a", "digest_b", "n_shingles"]
    classes = work.save(profile.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("id")), "classes")
    single = work.save(profile.join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
                       .select(F.col("doc_id").alias("id"), "n_shingles", "keys", "sketch"), "class-signatures")

    keyed = single.select("id", F.explode("keys").alias("key"))
    crowded = work.save(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-keys")
    met = pair_blocks(keyed.join(crowded, "key"), "key", "id", F.ceil(F.col("n") / s.block_documents)).drop("n")
    met = met.join(single.select("id", "sketch"), "id")
    close = map_groups(met, ["key", "part"], lambda batches: _close_signatures(batches, s), "a long, b long")
    families = work.save(components(close, work).withColumnRenamed("component", "family")
                         .join(single.select("id", "n_shingles"), "id"), "families")

    sizes = work.save(families.groupBy("family").agg(
        F.greatest(F.ceil(F.count("*") / s.block_documents),
                   F.ceil(F.sum("n_shingles") / s.block_shingles)).alias("blocks")), "family-sizes")
    members = families.join(sizes, "family").select(F.col("id").alias("doc_id"), "family", "blocks")
    texts = pair_blocks(docs.join(members, "doc_id"), "family", "doc_id", F.col("blocks")).drop("blocks")
    links = map_groups(texts, ["family", "part"], lambda batches: _similar_sets(batches, s), "a long, b long")
    groups = components(links, work)

    labels = work.save(classes.join(groups, "id", "left")
                       .select(*digest, F.coalesce("component", "id").alias("component_id")), "class-groups")
    filled = profile.where("n_shingles > 0").select("doc_id", *digest).join(labels, digest) \
        .select("doc_id", "n_shingles", "component_id")
    blank = profile.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.unionByName(blank).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(os.path.join(folder, "documents.parquet")))


ship_with_tasks(__name__)
