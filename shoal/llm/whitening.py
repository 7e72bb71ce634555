"""Whitening of embeddings by mixed-precision refinement of eigenvectors.

Vectors are put on a fine grid of integers, so sums and products over all rows
are exact and do not depend on their order. The eigenvectors of the covariance
start in single precision. Ogita and Aishima's iteration corrects them with
matrix products in extended precision and doubles the number of right digits
each time. Where eigenvalues lie too close together for it, the small problem
of those vectors alone is solved again, around their common value.

Only tables as large as the covariance matrix reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.frames import saved
from shoal.sources.tables import read_table

GRID = 1024
OFFSET = 100_000
COMPONENTS = 8
ROUNDS = 12
# Sums of products below this are exact in double precision.
EXACT = 1 << 53


def orthogonal(x: np.ndarray) -> np.ndarray:
    """The nearest matrix with orthogonal unit columns to one that nearly has them."""
    for _ in range(4):
        r = np.eye(len(x)) - x.T @ x
        x = x + x @ r / 2
        if np.abs(r).max(initial=0) < 1e-11:  # the step just made squares it
            break
    return x


def refine(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of the symmetric matrix ``a``, largest first, and unit eigenvectors as columns, right to double precision.

    Each vector's largest entry is positive. Eigenvectors of equal eigenvalues
    are some orthogonal basis of their space.
    """
    a = np.asarray(a, np.longdouble)
    size = np.abs(a).max(initial=0) or np.longdouble(1)
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    finest = np.finfo(np.longdouble).eps * len(a)
    for _ in range(ROUNDS):
        x = orthogonal(x)
        s = x.T @ (a @ x)
        error = np.sqrt(((s - np.diag(np.diag(s))) ** 2).sum())
        if error <= 4 * finest:
            break
        order = np.argsort(-np.diag(s), kind="stable")
        x, s = x[:, order], s[np.ix_(order, order)]
        # Neighbours closer than the present error cannot be told apart by the iteration.
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(-np.diff(np.diag(s)) > 4 * error) + 1):
            if len(cluster) > 1:
                inner = s[np.ix_(cluster, cluster)] - np.diag(s)[cluster].mean() * np.eye(len(cluster))
                scale = np.abs(inner).max() or np.longdouble(1)
                turn = np.linalg.eigh((inner / scale).astype(np.float64))[1][:, ::-1]
                x[:, cluster] = x[:, cluster] @ turn
                s[:, cluster] = s[:, cluster] @ turn
                s[cluster] = turn.T @ s[cluster]
        gap = np.diag(s)[None, :] - np.diag(s)[:, None]
        apart = np.abs(gap) > finest
        turn = np.where(apart, s / np.where(apart, gap, 1), 0)
        # A turn beyond the reach of the iteration waits until its neighbours are right.
        x = x + x @ np.where(np.abs(turn) < 0.1, (turn - turn.T) / 2, 0)
    x = orthogonal(x)
    value = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-value, kind="stable")
    x = x[:, order]
    return value[order] * size, x * np.where(x.max(0, initial=0) < -x.min(0, initial=0), -1, 1)


def on_grid(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and the vector on the grid as ``x``.

    Null and empty vectors and those with null or non-finite entries are left
    out, and so are vectors of another length than most have (of equally
    frequent lengths the greatest counts).
    """
    sound = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    entry = lambda c: F.floor(c.cast("double") * GRID).cast("long") + OFFSET
    grid = rows.where(sound & (F.size(vector_col) > 0)).select(F.col(id_col).alias("vec_id"), F.transform(vector_col, entry).alias("x"))
    usual = grid.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return grid.where(F.size("x") == (usual["d"] if usual else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two integer matrices, as Python's integers."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    kind = np.float64 if most < EXACT else object
    out = a.astype(kind) @ b.astype(kind)
    return out if kind is object else out.astype(np.int64).astype(object)


@dataclass
class Moments:
    """Count, sums and covariance of vectors on the grid. Sums and products are those of ``x - centre``."""

    n: int
    centre: np.ndarray
    sums: np.ndarray
    covariance: np.ndarray


def _totals(grid: DataFrame, centre: np.ndarray | None) -> np.ndarray:
    """The sums of all vectors, or of the products of their entries around ``centre``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                y = np.ones((len(x), 1), np.int64) if centre is None else x - centre
                total = total + product(y.T, x if centre is None else y)
        if not isinstance(total, int):
            cells = [Decimal(int(v)) for v in total.ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(cells))), pa.array(cells, pa.decimal128(38, 0))], ["cell", "total"])

    cells = grid.select("x").mapInArrow(run, "cell long, total decimal(38,0)").groupBy("cell").agg(F.sum("total").alias("total"))
    return np.array([int(r["total"]) for r in cells.orderBy("cell").collect()], dtype=object)


def moments(grid: DataFrame) -> Moments:
    """The moments of ``x``; the driver receives as many numbers as the covariance has."""
    n, sums = grid.count(), _totals(grid, None)
    centre = np.array([round(s / n) for s in sums], dtype=np.int64)
    left = sums - n * centre.astype(object)
    squares = _totals(grid, centre).reshape(len(sums), len(sums)) if n else np.zeros((0, 0), object)
    return Moments(n, centre, left, (n * squares - np.outer(left, left)).astype(np.longdouble) / np.longdouble(max(n, 1)) ** 2)


def whiten(grid: DataFrame, known: Moments, components: int = COMPONENTS) -> tuple[DataFrame, list[float | None]]:
    """Project ``x`` on its strongest components and scale each to unit variance.

    Gives ``vec_id, whitened, deviation`` and the share of the variance that
    each component explains. ``deviation`` is the squared distance from the
    mean times the square of the number of vectors, an integer; it is null
    beyond 38 digits. A component in which the vectors do not differ has no
    scale: its values and its share are null.
    """
    value, vectors = refine(known.covariance)
    value, vectors, total = value[:components], vectors[:, :components], np.trace(known.covariance)
    varies = value > np.finfo(np.float64).eps * total
    turn = (vectors / np.sqrt(np.where(varies, value, 1))).astype(np.float64)
    n, centre, sums = known.n, known.centre, known.sums
    mean, around = (sums / max(n, 1)).astype(np.float64), sum(int(s) ** 2 for s in sums)
    none = np.flatnonzero(~varies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = _matrix(batch) - centre
            found = (y - mean) @ turn
            found[:, none] = np.nan
            squares = [int(s) for s in (y.astype(object) ** 2).sum(1)] if np.abs(y).max() > 1 << 26 else (y * y).sum(1).tolist()
            along = product(y, sums[:, None])[:, 0]
            far = [n * n * q - 2 * n * int(p) + around for q, p in zip(squares, along)]
            values = pa.array(found.ravel(), from_pandas=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * found.shape[1], pa.int32()), values),
                 pa.array([Decimal(v) if v < 10**38 else None for v in far], pa.decimal128(38, 0))], ["vec_id", "whitened", "deviation"])

    kind = grid.schema["vec_id"].dataType.simpleString()
    return (grid.mapInArrow(run, f"vec_id {kind}, whitened array<double>, deviation decimal(38,0)"),
            [float(v / total) if there else None for v, there in zip(value, varies)])


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most, over the components that vary."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.select([F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs) if c is not None), default=0.0)


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings in their eight strongest components, each of unit variance."""
    grid = on_grid(read_table(spark, base_dir, "embeddings"))
    known = moments(grid)
    found, explained = whiten(grid, known)
    found = saved(found, "whitened")
    return found.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation").select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(known.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(F.lit(explained) if explained else F.array(F.lit(0.0)), F.col("at")).alias("explained"),
        F.lit(identity_error(found, len(explained))).alias("identity_error"))
