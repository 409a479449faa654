"""Whitening of embeddings by spectral divide and conquer.

Executors sum the covariance of the distinct vectors.  Its principal components
come from polar decompositions: the polar factor of a shifted symmetric matrix
has eigenvalues 1 and -1, so it splits the space into the components above the
shift and those below, and each part is split again until single directions are
left (Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer
Algorithms", 2013).  The polar factors are found by the dynamically weighted
Halley iteration (QDWH).  The components, a table of fixed size, then go to all
executors, which project the vectors on them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ratioflow.llm.tables import saved

#: Entries become whole numbers of 1/64, moved by this much.
_STEPS, _OFFSET = 64, 1_000_000
_FURTHEST = 2.0 ** 40  # entries beyond it count as it
_ROWS = 4096  # rows that a task multiplies at a time


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix without zero eigenvalues."""
    size = len(a)
    x = a / np.linalg.norm(a)
    identity = np.eye(size)
    least = float(np.finfo(float).eps)  # a lower bound of the singular values; a low one costs a step or two
    for _ in range(30):
        square = least * least
        d = (4 * (1 - square) / square ** 2) ** (1 / 3)
        root = math.sqrt(1 + d)
        p = root + math.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        if r > 100:  # far from orthogonal: by an orthogonal factorisation, which stays accurate
            top, below = np.split(np.linalg.qr(np.vstack([math.sqrt(r) * x, identity]))[0], 2)
            new = q / r * x + (p - q / r) / math.sqrt(r) * top @ below.T
        else:
            new = q / r * x + (p - q / r) * np.linalg.solve(identity + r * x.T @ x, x.T).T
        new = (new + new.T) / 2
        moved, x = np.linalg.norm(new - x), new
        least = min(1.0, least * (p + q * square) / (1 + r * square))
        if moved < 1e-14 * size:
            break
    return x


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of a symmetric matrix, by falling eigenvalue."""
    rng = np.random.default_rng(1)
    scale = np.linalg.norm(a)
    values, vectors = [], []
    parts = [np.eye(len(a))]
    while parts:
        basis = parts.pop()
        own = basis.T @ a @ basis
        size, mean = len(own), np.trace(own) / len(own)
        if size == 1 or np.linalg.norm(own - mean * np.eye(size)) <= 1e-15 * scale:
            # One direction, or several that spread alike.
            values += list(np.diag(own))
            vectors.append(basis)
            continue
        # The median parts the components about evenly; the others serve where it hits an eigenvalue.
        diagonal = np.sort(np.diag(own))
        for candidate in (float(np.median(diagonal)), mean, *rng.uniform(diagonal[0], diagonal[-1], 20)):
            above = (polar_factor(own - candidate * np.eye(size)) + np.eye(size)) / 2  # projects on what lies above
            rank = round(float(np.trace(above)))
            if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
                break
        else:
            raise ArithmeticError("no shift separates the components")
        turn = np.linalg.qr(above @ rng.standard_normal((size, size)))[0]
        # A second pass removes what the first left of the other part.
        turn = np.linalg.qr(np.hstack([above @ turn[:, :rank], turn[:, rank:] - above @ turn[:, rank:]]))[0]
        parts += [basis @ turn[:, :rank], basis @ turn[:, rank:]]
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.hstack(vectors)[:, order]


@dataclass
class Whitening:
    """What projects a vector of whole steps on its whitened components."""

    count: int  # distinct vectors that it is fitted to
    sums: list[int]  # of their entries, by dimension
    components: np.ndarray  # by column, divided by the root of its eigenvalue
    explained: np.ndarray  # share of all variance, by component
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x less the mean.  Whole numbers are taken off first, so nothing is rounded away."""
        whole = [s // self.count for s in self.sums]
        return (x - np.array(whole, dtype=np.int64)) - np.array(
            [(s - self.count * w) / self.count for s, w in zip(self.sums, whole)])

    def deviations(self, x: np.ndarray) -> list[int]:
        """For each row, the exact sum over dimensions of (count * x - sum) squared."""
        largest = int(np.abs(x).max(initial=0)) * self.count + max(map(abs, self.sums), default=0)
        kind = np.int64 if largest ** 2 * x.shape[1] < 2 ** 63 else object
        apart = x.astype(kind) * self.count - np.array(self.sums, dtype=kind)
        return (apart * apart).sum(axis=1).tolist()


def _whole_steps(vectors: pa.Array, size: int) -> np.ndarray:
    entries = np.asarray(vectors.flatten(), dtype=np.float64).reshape(-1, size)
    return np.floor(np.clip(entries * _STEPS, -_FURTHEST, _FURTHEST)).astype(np.int64) + _OFFSET


def _usable(vector: Column) -> Column:
    """Neither null nor empty, and without null, infinite or undefined entries."""
    wrong = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, wrong), F.lit(False))


def _blocks(batches, column: str, size: int):
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            yield part, np.asarray(part[column].flatten()).reshape(part.num_rows, size)


def _summed(fit: DataFrame, size: int, rows_of) -> np.ndarray:
    """The sum over ``fit`` of the matrices that ``rows_of`` makes of its blocks.
    Each task sums its own; their entries meet in a distributed aggregate."""
    def task(batches):
        total = None
        for _, x in _blocks(batches, "x", size):
            own = rows_of(x)
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "value"])

    kind = "long" if rows_of(np.zeros((1, size), dtype=np.int64)).dtype == np.int64 else "double"
    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    sums = fit.mapInArrow(task, f"entry long, value {kind}").groupBy("entry").agg(F.sum(value).alias("value"))
    return np.array([r["value"] for r in sums.orderBy("entry").collect()])  # one number for each entry of the matrix


def fit_whitening(fit: DataFrame, size: int, most: int) -> Whitening:
    """Components of a table of distinct vectors (column x, whole numbers)."""
    count = fit.count()
    model = Whitening(count, [int(s) for s in _summed(fit, size, lambda x: x.sum(axis=0, keepdims=True))],
                      np.zeros((size, 0)), np.zeros(0))

    def products(x):
        centred = model.centred(x)
        return centred.T @ centred

    covariance = _summed(fit, size, products).reshape(size, size) / count
    covariance = (covariance + covariance.T) / 2
    values, vectors = principal_components(covariance)
    # What a constant direction has left by rounding is no variance.
    some = (values > max(values[0], 0) * 1e-12)[:most]
    values, vectors = values[:most][some], vectors[:, :most][:, some]
    model.components, model.explained = vectors / np.sqrt(values), values / max(np.trace(covariance), 1e-300)

    def whitened_products(x):
        projected = model.centred(x) @ model.components
        return projected.T @ projected

    if len(values):
        spread = _summed(fit, size, whitened_products).reshape(len(values), -1) / count
        model.identity_error = float(np.abs(spread - np.eye(len(values))).max())
    return model


def whiten(vectors: DataFrame, most: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component, up to ``most``: id, component
    (1: the most variance), n (distinct vectors), deviation, whitened, explained
    (the component's share of all variance) and identity_error.

    Entries are taken in whole steps of 1/64.  Components are fitted to each
    distinct vector once, so copies don't weigh.  A vector is left out if it is
    null or empty, holds a null, infinite or undefined entry, or is of another
    length than most.  Components without variance are left out; if all vectors
    are equal, there is none and no row.  deviation, a decimal, is the sum over
    dimensions of (n * entry - sum of the distinct vectors' entries) squared.
    Rows that repeat an id, and rows without one, each have their own results;
    other columns play no part.
    """
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        _usable(F.col("v")))
    lengths = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    size = lengths[0]["size"] if lengths else 1

    def to_steps(batches):
        for batch in batches:
            x = _whole_steps(batch["v"], size)
            lists = pa.ListArray.from_arrays(np.arange(0, x.size + 1, size, dtype=np.int32), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch["id"], lists], ["id", "x"])

    id_type = usable.schema["id"].dataType.simpleString()
    steps = saved(usable.where(F.size("v") == size).mapInArrow(to_steps, f"id {id_type}, x array<long>"), "whole-steps")
    fit = saved(steps.select("x").distinct(), "distinct-vectors")
    columns = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    schema = f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    if not lengths:
        return steps.select("id", *(F.lit(None).alias(c) for c in columns)).to(
            vectors.sparkSession.createDataFrame([], schema).schema).withColumnRenamed("id", id_col)
    model = fit_whitening(fit, size, most)

    def project(batches):
        found = model.components.shape[1]
        for part, x in _blocks(batches, "x", size):
            each = np.repeat(np.arange(len(x)), found)
            same = lambda value: np.full(len(each), value)
            deviation = pa.array(map(str, model.deviations(x))).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                 pa.array(same(model.count)), deviation.take(pa.array(each)),
                 pa.array((model.centred(x) @ model.components).ravel()), pa.array(np.tile(model.explained, len(x))),
                 pa.array(same(model.identity_error))], ["id", *columns])

    return steps.mapInArrow(project, schema).withColumnRenamed("id", id_col)
