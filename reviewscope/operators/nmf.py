"""Distributed non-negative matrix factorisation X ~ W H (squared Frobenius loss).

X is the TF-IDF long table packed into one sparse row per document and cached.
The factorisation alternates two exact block steps:

* W step (on the executors): with H broadcast, each task solves the
  non-negative least-squares problems of its rows in batches on the k x k
  Gram matrix and emits only the partial sums W'W (k x k) and W'X (k x V) as
  arrays. Spark sums the partials; the driver never sees W or X.
* H step (on the driver): a few HALS sweeps on H from its previous value,
  using W'W and W'X. H is k x V, bounded by the vocabulary cap.

Both steps never increase the loss. H then moves a little further in the
direction of its last step, which about halves the number of passes; a move
that raises the loss is taken back, so the recorded loss falls monotonically.
Each pass is one Spark job over the cached rows, and serves all models that are
fitted together. Projection of new documents onto a fixed H uses the same exact
row solver.

H starts from the leading singular vectors of X, found by a randomised block
method whose passes are the same kind of job: the driver holds blocks of V rows
and a few more than k columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewscope.functions.workers import ship_with_tasks


def nnls_gram(G: np.ndarray, b: np.ndarray, tol: float = 1e-12, max_iter: int = 200) -> np.ndarray:
    """argmin_{w >= 0} w'Gw - 2 b'w (Lawson-Hanson active set on the normal equations)."""
    k = b.shape[0]
    w = np.zeros(k)
    passive = np.zeros(k, dtype=bool)
    grad = b - G @ w
    it = 0
    while it < max_iter and (~passive).any() and grad[~passive].max() > tol:
        it += 1
        cand = np.where(~passive, grad, -np.inf)
        passive[int(np.argmax(cand))] = True
        while True:
            s = np.zeros(k)
            idx = np.where(passive)[0]
            s[idx] = np.linalg.lstsq(G[np.ix_(idx, idx)], b[idx], rcond=None)[0]
            if (s[idx] > 0).all():
                break
            neg = passive & (s <= 0)
            denom = w[neg] - s[neg]
            alpha = np.min(np.where(denom > 0, w[neg] / np.where(denom > 0, denom, 1.0), 1.0))
            w = w + alpha * (s - w)
            passive &= w > 1e-15
            w[~passive] = 0.0
            if not passive.any():
                s = np.zeros(k)
                break
        w = s
        grad = b - G @ w
    return np.maximum(w, 0.0)


def _batch_rows(batch: pa.RecordBatch):
    """Flatten a batch of sparse rows into term indices, values and their rows, with the number of rows."""
    idx, val = batch.column("idx"), batch.column("val")
    return (idx.flatten().to_numpy(zero_copy_only=False).astype(np.int64), val.flatten().to_numpy(zero_copy_only=False),
            pc.list_parent_indices(idx).to_numpy().astype(np.int64), batch.num_rows)


def _times(H: np.ndarray, flat_idx, flat_val, row_of, n_rows) -> np.ndarray:
    """X H' for a batch of sparse rows."""
    out = np.zeros((n_rows, len(H)))
    if flat_idx.size:
        filled, starts = np.unique(row_of, return_index=True)
        for t in range(len(H)):
            out[filled, t] = np.add.reduceat(H[t, flat_idx] * flat_val, starts)
    return out


def _transposed_times(W: np.ndarray, V: int, flat_idx, flat_val, row_of) -> np.ndarray:
    """W' X for a batch of sparse rows."""
    return np.array([np.bincount(flat_idx, weights=w[row_of] * flat_val, minlength=V) for w in W.T])


def _solve_rows(H: np.ndarray, flat_idx, flat_val, row_of, n_rows) -> np.ndarray:
    return solve_batch(H @ H.T, _times(H, flat_idx, flat_val, row_of, n_rows))


def _gaps(G: np.ndarray, XHt: np.ndarray, W: np.ndarray) -> np.ndarray:
    """How far each row of W is from the optimality conditions."""
    slope = W @ G - XHt
    return np.abs(np.where(W > 0, slope, np.minimum(slope, 0.0))).max(axis=1, initial=0.0)


def _solve_supports(G: np.ndarray, XHt: np.ndarray, W: np.ndarray) -> np.ndarray:
    """Least squares for each row over the topics that it uses in W; W itself if these aren't independent."""
    used = W > 0
    systems = np.where(used[:, :, None] & used[:, None, :], G, np.eye(len(G)))
    try:
        return np.linalg.solve(systems, np.where(used, XHt, 0.0)[:, :, None])[:, :, 0]
    except np.linalg.LinAlgError:
        return W


def solve_batch(G: np.ndarray, XHt: np.ndarray, tol: float = 1e-10, sweeps: int = 300) -> np.ndarray:
    """Non-negative least squares for all rows at once: coordinate sweeps over the batch.

    The sweeps soon show which topics a row uses. Solving for these ends the row if the optimality conditions then hold.
    Rows that are open after ``sweeps`` are solved one by one by the exact method.
    """
    W = np.zeros_like(XHt)
    used = [t for t in range(len(G)) if G[t, t] > 0]
    at_once = max(1, 4_000_000 // max(len(G), 1) ** 2)
    open_rows = np.arange(len(W))
    for sweep in range(sweeps):
        own, target = W[open_rows], XHt[open_rows]
        for t in used:
            own[:, t] = np.maximum(0.0, own[:, t] + (target[:, t] - own @ G[:, t]) / G[t, t])
        W[open_rows] = own
        if sweep % 10 == 9:
            still = _gaps(G, target, own) > tol
            for rows in np.split(np.flatnonzero(still), range(at_once, still.sum(), at_once)):
                exact = _solve_supports(G, target[rows], own[rows])
                solved = (exact >= 0).all(axis=1) & (_gaps(G, target[rows], exact) <= tol)
                W[open_rows[rows[solved]]] = exact[solved]
                still[rows[solved]] = False
            open_rows = open_rows[still]
            if not len(open_rows):
                break
    for i in open_rows:
        W[i] = nnls_gram(G, XHt[i])
    return W


SUMS_SCHEMA = "part int, v array<double>"
BatchSums = Callable[..., list[np.ndarray]]


def _add_arrays(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    sums: dict[int, np.ndarray] = {}
    for pdf in batches:
        for part, v in zip(pdf["part"], pdf["v"]):
            sums[part] = sums[part] + v if part in sums else np.array(v)
    if sums:
        yield pd.DataFrame({"part": np.array(list(sums), dtype=np.int32), "v": list(sums.values())})


def _sum_over_rows(rows: DataFrame, shared: object, batch_sums: BatchSums) -> list[np.ndarray]:
    """Sums over all rows of the arrays that ``batch_sums(shared, idx, val, row_of, n)`` returns for a batch.

    One pass over the rows. Tasks add up their batches and Spark adds up the tasks, each array on its own.
    """
    sent = rows.sparkSession.sparkContext.broadcast(shared)

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: list[np.ndarray] = []
        for batch in batches:
            if batch.num_rows:
                own = batch_sums(sent.value, *_batch_rows(batch))
                total = [a + b for a, b in zip(total, own)] if total else own
        if total:
            yield pa.record_batch({"part": pa.array(range(len(total)), pa.int32()), "v": pa.array(total, pa.list_(pa.float64()))})

    try:
        sums = rows.select("idx", "val").mapInArrow(fn, SUMS_SCHEMA).repartition("part").mapInPandas(_add_arrays, SUMS_SCHEMA)
        return [np.array(r["v"]) for r in sorted(sums.collect(), key=lambda r: r["part"])]
    finally:
        sent.unpersist()


def _model_sums(models: list[np.ndarray], flat_idx, flat_val, row_of, n) -> list[np.ndarray]:
    """The squared norm of X; then for each H the rows of W'X, and W'W."""
    out = [np.array([flat_val @ flat_val])]
    for H in models:
        W = _solve_rows(H, flat_idx, flat_val, row_of, n)
        out += [*_transposed_times(W, H.shape[1], flat_idx, flat_val, row_of), (W.T @ W).ravel()]
    return out


def _gram_sums(Q: np.ndarray, flat_idx, flat_val, row_of, n) -> list[np.ndarray]:
    """The rows of Q X'X."""
    return list(_transposed_times(_times(Q, flat_idx, flat_val, row_of, n), Q.shape[1], flat_idx, flat_val, row_of))


def _sign_sums(Q: np.ndarray, flat_idx, flat_val, row_of, n) -> list[np.ndarray]:
    """Squared norms of the positive and of the negative parts of each column of X Q'."""
    P = _times(Q, flat_idx, flat_val, row_of, n)
    return [(np.maximum(P, 0.0) ** 2).sum(axis=0), (np.minimum(P, 0.0) ** 2).sum(axis=0)]


@dataclass
class NMFModel:
    """Fitted loadings H (k x V) over ``terms`` and the loss after every pass."""

    H: np.ndarray
    terms: list[str]
    losses: list[float] = field(default_factory=list)
    x_norm_sq: float = 0.0

    @property
    def k(self) -> int:
        return self.H.shape[0]

    def relative_errors(self) -> list[float]:
        if self.x_norm_sq <= 0:
            return []
        return [float(np.sqrt(max(v, 0.0) / self.x_norm_sq)) for v in self.losses]

    def loadings(self, spark: SparkSession) -> DataFrame:
        """H as a long table (topic, term, weight), zero loadings omitted."""
        rows = [(int(t), self.terms[j], float(self.H[t, j]))
                for t in range(self.k) for j in np.nonzero(self.H[t] > 0)[0]]
        return spark.createDataFrame(rows, "topic int, term string, weight double")


def pack_rows(weights: DataFrame, vocab_terms: list[str]) -> DataFrame:
    """One sparse row per document: term indices and values, in index order."""
    spark = weights.sparkSession
    index = spark.createDataFrame([(t, i) for i, t in enumerate(vocab_terms)], "term string, _j int")
    j = weights.join(F.broadcast(index), "term")
    return j.groupBy("document_id").agg(F.array_sort(F.collect_list(F.struct("_j", "weight"))).alias("_e")) \
        .select("document_id", F.transform("_e", lambda e: e["_j"]).alias("idx"),
                F.transform("_e", lambda e: e["weight"]).alias("val"))


def vocabulary(weights: DataFrame) -> list[str]:
    """Sorted distinct terms of a weight table (bounded by the vocabulary cap)."""
    return [r["term"] for r in weights.select("term").distinct().orderBy("term").collect()]


def _hals_h(H: np.ndarray, A: np.ndarray, B: np.ndarray, sweeps: int) -> np.ndarray:
    H = H.copy()
    for _ in range(sweeps):
        for t in range(H.shape[0]):
            if A[t, t] <= 0:
                continue
            H[t] = np.maximum(0.0, H[t] + (B[t] - A[t] @ H) / A[t, t])
    return H


def singular_start(rows: DataFrame, k: int, V: int, mean: float, seed: int, passes: int = 2, spare: int = 10) -> np.ndarray:
    """Non-negative first H (k x V) from the k leading singular vectors of X.

    A random block of ``k + spare`` directions is multiplied by X'X ``passes`` times and made orthogonal in between.
    Of each vector pair the positive or the negative parts are kept, whichever weigh more. Entries that stay empty get
    small random values around ``mean``, the mean entry of X. The first rows are a start for fewer topics too.
    """
    rng = np.random.default_rng(seed)
    size = min(k + spare, V)
    Q = np.linalg.qr(rng.standard_normal((V, size)))[0].T
    for _ in range(passes):
        G = np.array(_sum_over_rows(rows, Q, _gram_sums))
        values, turn = np.linalg.eigh((G @ Q.T + Q @ G.T) / 2)
        Q = np.linalg.qr((turn[:, ::-1].T @ G).T)[0].T
    Q = Q[:k]
    up, down = _sum_over_rows(rows, Q, _sign_sums)
    H = np.zeros((k, V))
    for t, v in enumerate(Q):
        plus, minus = np.maximum(v, 0.0), np.maximum(-v, 0.0)
        weights = np.sqrt(up[t]) * np.linalg.norm(plus), np.sqrt(down[t]) * np.linalg.norm(minus)
        part = plus if weights[0] >= weights[1] else minus
        H[t] = np.sqrt(max(weights)) * part / max(np.linalg.norm(part), 1e-300)
    return np.where(H > 0, H, mean * rng.random(H.shape))


class _Fit:
    """One model on its way: its H for the next pass, and what decides on the step after it."""

    def __init__(self, H: np.ndarray, tol: float, h_sweeps: int):
        self.H = self.plain = self.fitted = H
        self.tol, self.h_sweeps = tol, h_sweeps
        self.reach, self.done = 0.5, False
        self.losses: list[float] = []

    def step(self, A: np.ndarray, B: np.ndarray, xx: float) -> None:
        """Take W'W, W'X and the squared norm of X for the present H, and choose the next one."""
        loss = xx - 2.0 * float(np.sum(self.H * B)) + float(np.sum(A * (self.H @ self.H.T)))
        if self.losses and loss > self.losses[-1] and self.H is not self.plain:
            self.H, self.reach = self.plain, self.reach / 2  # The longer step overshot: take the plain one.
            return
        self.losses.append(loss)
        self.fitted = self.H
        slope = A @ self.H - B
        gap = float(np.linalg.norm(np.where(self.H > 0, slope, np.minimum(slope, 0.0))))
        self.done = gap <= self.tol * float(np.linalg.norm(B))
        before, self.plain = self.plain, _hals_h(self.H, A, B, self.h_sweeps)
        self.H = self.plain if len(self.losses) == 1 else np.maximum(0.0, self.plain + self.reach * (self.plain - before))
        self.reach = min(self.reach * 1.1, 0.9)


def fit_models(weights: DataFrame, counts: Sequence[int], seed: int = 42, max_iter: int = 400, tol: float = 1e-3,
               h_sweeps: int = 10) -> dict[int, NMFModel]:
    """Fit one model for each number of topics on the documents of ``weights`` (document_id, term, weight)."""
    terms = vocabulary(weights)
    return fit_vectors(pack_rows(weights, terms), terms, counts, seed, max_iter, tol, h_sweeps)


def fit_vectors(rows: DataFrame, terms: list[str], counts: Sequence[int], seed: int = 42, max_iter: int = 400,
                tol: float = 1e-3, h_sweeps: int = 10) -> dict[int, NMFModel]:
    """Fit one model for each number of topics on sparse vectors (document_id, idx, val) over ``terms``.

    Every pass reads the rows once for all models that are not finished. A model is finished when the projected
    gradient of its H, which is 0 at a stationary point, is at most ``tol`` times the size of W'X. All stop after
    ``max_iter`` passes.
    """
    V = len(terms)
    if V == 0:
        return {k: NMFModel(np.zeros((k, 0)), [], [], 0.0) for k in counts}
    rows = rows.persist()
    try:
        n_docs, total = rows.select(F.count(F.lit(1)), F.sum(F.aggregate("val", F.lit(0.0), lambda a, x: a + x))).first()
        start = singular_start(rows, max(counts), V, max(total, 1e-12) / (n_docs * V), seed)
        fits = {k: _Fit(start[:k], tol, h_sweeps) for k in counts}
        xx = 0.0
        for _ in range(max_iter):
            todo = [f for f in fits.values() if not f.done]
            if not todo:
                break
            norm, *sums = _sum_over_rows(rows, [f.H for f in todo], _model_sums)
            xx = float(norm[0])
            for f in todo:
                k = len(f.H)
                f.step(sums[k].reshape(k, k), np.array(sums[:k]), xx)
                sums = sums[k + 1:]
        return {k: NMFModel(f.fitted, terms, f.losses, xx) for k, f in fits.items()}
    finally:
        rows.unpersist()


def fit_nmf(weights: DataFrame, k: int = 15, seed: int = 42, max_iter: int = 400, tol: float = 1e-3) -> NMFModel:
    """Fit a single model of ``k`` topics; see ``fit_models``."""
    return fit_models(weights, [k], seed, max_iter, tol)[k]


PROJECT_SCHEMA = "topic_count int, document_id string, topic int, weight double"


def project(weights: DataFrame, model: NMFModel) -> DataFrame:
    """Every document's exact non-negative weights on the fixed loadings, all k topics."""
    return project_all(weights, [model]).drop("topic_count")


def project_all(weights: DataFrame, models: Sequence[NMFModel]) -> DataFrame:
    """As ``project``, for models over the same terms in one pass; ``topic_count`` tells them apart."""
    return project_vectors(pack_rows(weights, models[0].terms), models)


def project_vectors(rows: DataFrame, models: Sequence[NMFModel]) -> DataFrame:
    """As ``project_all``, for sparse vectors (document_id, idx, val) over the terms of the models."""
    spark = rows.sparkSession
    terms = models[0].terms
    if not terms:
        return spark.createDataFrame([], PROJECT_SCHEMA)
    h_bc = spark.sparkContext.broadcast([m.H for m in models])

    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_idx, flat_val, row_of, n = _batch_rows(batch)
            if n == 0:
                continue
            for H in h_bc.value:
                k = len(H)
                yield pa.record_batch({
                    "topic_count": np.full(n * k, k, dtype=np.int32),
                    "document_id": batch.column("document_id").take(pa.array(np.repeat(np.arange(n), k))),
                    "topic": np.tile(np.arange(k, dtype=np.int32), n),
                    "weight": _solve_rows(H, flat_idx, flat_val, row_of, n).ravel(),
                })

    return rows.select(F.col("document_id").cast("string"), "idx", "val").mapInArrow(fn, PROJECT_SCHEMA)


def top_terms(loadings: DataFrame, n: int = 15) -> DataFrame:
    """The n heaviest terms per topic (ties by term), and the joined list on each row."""
    w = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term").asc())
    top = loadings.where(F.col("weight") > 0).withColumn("term_rank", F.row_number().over(w)) \
        .where(F.col("term_rank") <= n)
    lists = top.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("term_rank", "term"))).alias("_l")) \
        .select("topic", F.array_join(F.transform("_l", lambda s: s["term"]), ", ").alias("top_terms"))
    return top.join(lists, "topic").select("topic", F.col("term_rank").cast("int"), "term", "weight", "top_terms")


# Task code here runs in Python workers; ship it by value so workers need no install.
ship_with_tasks(__name__)
