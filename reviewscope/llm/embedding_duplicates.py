"""Near-duplicate embeddings: exact comparison inside overlapping shards around pivot vectors."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks
from reviewscope.llm.groups import Forest, components, map_groups, pair_blocks, whole_groups
from reviewscope.llm.storage import Workspace


@dataclass(frozen=True)
class GraphSettings:
    """``pivots`` bounds the vectors that shards are laid around; every vector is in up to ``overlap`` nearest shards.

    A shard of more than ``shard`` vectors is dealt out in blocks.
    """

    cosine: float = 0.98
    pivots: int = 4096
    overlap: int = 3
    shard: int = 1500

    @property
    def reach(self) -> float:
        """Twice the widest angle of a link."""
        return 2 * float(np.arccos(self.cosine))


def _unit_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as bytes; NULL for vectors that have no direction."""
    for batch in batches:
        units = []
        for value in batch["embedding"].to_pylist():
            v = np.array(value if value and None not in value else [], float)
            size = np.abs(v).max() if len(v) and np.isfinite(v).all() else 0.0
            v = v / size if size else v
            units.append((v / np.linalg.norm(v) + 0.0).tobytes() if size else None)
        yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(units, pa.binary())],
                                         ["vec_id", "label", "unit"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), float).reshape(len(rows), -1)


def spread_pivots(vectors: np.ndarray, reach: float) -> np.ndarray:
    """Rows of the pivots to keep: none lies within ``reach`` of another, so a dense group has one shard, not many."""
    kept: list[int] = []
    free = np.ones(len(vectors), bool)
    for k in range(len(vectors)):
        if free[k]:
            kept.append(k)
            free &= vectors @ vectors[k] < np.cos(reach)
    return np.array(kept, np.int64)


def nearest_shards(unit: np.ndarray, pivots: np.ndarray, s: GraphSettings) -> np.ndarray:
    """The nearest pivots of a vector, without those that its links can't need.

    If a pivot is farther than the nearest one by more than the reach, it isn't the nearest pivot of any linked vector.
    """
    cosines = pivots @ unit
    near = np.argsort(-cosines, kind="stable")[:s.overlap]
    angles = np.arccos(np.clip(cosines[near], -1, 1))
    return near[angles <= angles[0] + s.reach + 1e-6]


def _shard_rows(batches: Iterable[pa.RecordBatch], pivots: dict[tuple, tuple[np.ndarray, np.ndarray]],
                s: GraphSettings) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = []
        for label, unit in zip(batch["label"].to_pylist(), batch["unit"].to_pylist()):
            numbers, vectors = pivots.get((label, len(unit)), (np.zeros(1, np.int64), None))
            near = [0] if vectors is None else nearest_shards(np.frombuffer(unit, float), vectors, s)
            shards.append(sorted(numbers[near].tolist()))
        names = batch.schema.names
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.int64()))], [*names, "shards"])


def _links(batches: Iterable[pa.RecordBatch], s: GraphSettings, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Compare all vectors of each part, ``rows`` at a time: the links of each vector and one link to its component."""
    for table, bounds in whole_groups(batches, ["shard", "part"]):
        ids, units, copies, number, block, alone = (
            table[c].combine_chunks() for c in ("id", "unit", "copies", "number", "block", "alone"))
        ids, copies, number, block = (c.to_numpy() for c in (ids, copies, number, block))
        alone, shards = alone.to_numpy(zero_copy_only=False), table["shards"].to_pylist()
        for first, last in zip(bounds[:-1], bounds[1:]):
            own, n = slice(first, last), last - first
            vectors = _matrix(units[first:last])
            # Vectors that meet in several shards or parts are counted in the first shard they share only.
            earlier = [[x for x in row if x < number[first]] for row in shards[own]]
            width = max(len(x) for x in earlier)
            earlier = np.array([x + [-1] * (width - len(x)) for x in earlier], np.int64).reshape(n, width)
            counts, forest = np.zeros(n, np.int64), Forest(n)
            for at in range(0, n, rows):
                close = vectors[at:at + rows] @ vectors.T >= s.cosine
                close[np.arange(len(close)), np.arange(at, at + len(close))] = False
                for i in np.flatnonzero(close.any(axis=1)):
                    forest.link(at + i, np.flatnonzero(close[i]))
                if not alone[first]:
                    close &= block[own][at:at + rows, None] != block[own]
                i, j = np.nonzero(close)
                met = np.zeros(len(i), bool)
                for x in range(width):
                    for y in range(width):
                        met |= (earlier[at + i, x] == earlier[j, y]) & (earlier[j, y] >= 0)
                close[i[met], j[met]] = False
                counts[at:at + rows] = close @ copies[own]
            yield pa.RecordBatch.from_arrays([pa.array(ids[own]), pa.array(ids[own][forest.label]), pa.array(counts)],
                                             ["a", "b", "links"])


def embedding_duplicates(vectors: DataFrame, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """Link vectors of one label whose cosine reaches the threshold.

    Takes ``vec_id``, ``embedding`` and ``label``. Returns one row per vector: ``vec_id``, ``n_links`` (vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept`` (true for that vector). Vectors that are
    NULL, zero or hold NULL or non-finite components, and those without a label, link with nothing.

    Equal directions are one node of the graph. Shards overlap, and all vectors of a shard are compared in double
    precision. A shard that outgrows a task is dealt out in blocks that meet in pairs. Only links between vectors that
    share no shard are missed; :func:`audit_recall` measures how many are found.
    """
    s = settings
    work = Workspace(vectors.sparkSession, "embedding-duplicates")
    units = work.save(
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                       F.col("embedding").cast("array<double>").alias("embedding"))
        .mapInArrow(_unit_rows, "vec_id long, label string, unit binary"), "units")
    valid = units.where("label is not null and unit is not null")
    nodes = work.save(valid.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                      "nodes")
    count = max(1, min(s.pivots, nodes.count() * s.overlap // s.shard))
    drawn: dict[tuple, list] = {}
    for k, row in enumerate(nodes.orderBy(F.xxhash64("id"), "id").limit(count).collect()):
        drawn.setdefault((row["label"], len(row["unit"])), []).append((k + 1, np.frombuffer(bytes(row["unit"]), float)))
    pivots = {}
    for key, rows in drawn.items():
        numbers, vectors_of_key = np.array([k for k, _ in rows]), np.array([v for _, v in rows])
        kept = spread_pivots(vectors_of_key, s.reach)
        pivots[key] = numbers[kept], vectors_of_key[kept]
    placed = nodes.mapInArrow(lambda batches: _shard_rows(batches, pivots, s),
                              "label string, unit binary, id long, copies long, shards array<long>")
    # The shard's key holds the label and the vectors' length too, so labels without a pivot stay apart.
    placed = work.save(placed.select("*", F.explode("shards").alias("number"))
                       .withColumn("shard", F.xxhash64("label", F.length("unit"), "number")), "placed")
    sizes = work.save(placed.groupBy("shard").agg(F.ceil(F.count("*") / s.shard).alias("blocks")), "shard-sizes")
    members = pair_blocks(placed.join(sizes, "shard"), "shard", "id", F.col("blocks")).drop("blocks", "label")
    found = work.save(map_groups(members, ["shard", "part"], lambda batches: _links(batches, s),
                                 "a long, b long, links long"), "found")

    groups = components(found.select("a", "b"), work)
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    labels = work.save(nodes.join(links, "id").join(groups, "id", "left").select(
        "label", "unit", (F.col("links") + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "node-links")
    linked = valid.join(labels, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    alone = units.where("label is null or unit is null") \
        .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def audit_recall(vectors: DataFrame, result: DataFrame, every: int = 100, cosine: float = 0.98,
                 block: int = 2000) -> float:
    """Share of the exact links of the vectors whose id is divisible by ``every`` that ``result`` has found.

    Compares these query vectors with all vectors by brute force, in blocks of bounded size.
    """
    rows = vectors.select("vec_id", F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    units = rows.mapInArrow(_unit_rows, "vec_id long, label string, unit binary").where("label is not null and unit is not null")
    exact: dict[int, int] = {}

    def compare(queries: list) -> None:
        def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = dict.fromkeys((q["vec_id"] for q in queries), 0)
            for batch in batches:
                groups: dict[tuple, list] = {}
                for vec_id, label, unit in zip(*(batch[c].to_pylist() for c in ("vec_id", "label", "unit"))):
                    groups.setdefault((label, len(unit)), []).append((vec_id, np.frombuffer(unit, float)))
                groups = {k: (np.array([i for i, _ in g]), np.array([v for _, v in g])) for k, g in groups.items()}
                for q in queries:
                    ids, own = groups.get((q["label"], len(q["unit"])), (None, None))
                    if ids is not None:
                        near = own @ np.frombuffer(bytes(q["unit"]), float) >= cosine
                        counts[q["vec_id"]] += int((near & (ids != q["vec_id"])).sum())
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                                             ["vec_id", "n"])

        for row in units.mapInArrow(task, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n")).collect():
            exact[row["vec_id"]] = row["n"]

    queries: list = []
    for row in units.where(F.col("vec_id") % every == 0).toLocalIterator():
        queries.append(row)
        if len(queries) == block:
            compare(queries)
            queries = []
    if queries:
        compare(queries)
    found = {r["vec_id"]: r["n_links"] for r in result.where(F.col("vec_id") % every == 0).select("vec_id", "n_links").collect()}
    total = sum(exact.values())
    return sum(min(found.get(i, 0), n) for i, n in exact.items()) / total if total else 1.0


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of the whole ``embeddings`` table."""
    return embedding_duplicates(spark.read.parquet(os.path.join(folder, "embeddings.parquet")))


ship_with_tasks(__name__)
