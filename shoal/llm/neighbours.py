"""Nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times)
turns every unit vector; its bucket is the signed axis it then lies nearest to.
Several rotations give several tables, and a query looks into the buckets of
its nearest few axes in each. What it meets there is ranked by the exact inner
product of the original vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.llm.frames import saved, with_row_id
from shoal.sources.tables import read_table

BLOCK_ROWS = 50_000
# Vectors whose norms differ by less than this factor are hashed together.
NORM_RANGE = 1.25


@dataclass(frozen=True)
class Tables:
    """``tables`` rotations of ``width`` dimensions; a query probes ``probes`` buckets of each.

    The bucket number joins the nearest axis of the whole rotated vector with
    the nearest one of the first ``finer`` dimensions of a second rotation, so
    that buckets keep their size while the index grows (0: not needed yet).
    """

    width: int
    finer: int
    tables: int = 10
    probes: int = 24
    seed: int = 7

    @staticmethod
    def sized(dimensions: int, vectors: int, in_bucket: int = 1000) -> Tables:
        width = 1 << dimensions.bit_length()  # one dimension more than the vectors have
        over = vectors / (2 * width * in_bucket)
        return Tables(width, min(width, 1 << math.ceil(math.log2(over) - 1)) if over > 1 else 0)

    def _axes(self, x: np.ndarray, table: int, part: int, dimensions: int) -> np.ndarray:
        """How near the vectors are to each axis, then to each opposite axis."""
        signs = np.random.default_rng((self.seed, table, part)).choice((-1.0, 1.0), (3, self.width))
        for s in signs:
            x, h = x * s, 1
            while h < self.width:
                pairs = x.reshape(len(x), -1, 2, h)
                x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(len(x), -1)
                h *= 2
            x = x / math.sqrt(self.width)
        return np.concatenate((x[:, :dimensions], -x[:, :dimensions]), 1)

    def buckets(self, x: np.ndarray, table: int, probes: int) -> np.ndarray:
        """The numbers of the ``probes`` nearest buckets of each vector."""
        near = self._axes(x, table, 0, self.width)
        best = np.argsort(-near, axis=1, kind="stable")[:, :probes]
        if not self.finer:
            return best
        second = self._axes(x, table, 1, self.finer)
        fine = np.argsort(-second, axis=1, kind="stable")[:, :probes]
        score = np.take_along_axis(near, best, 1)[:, :, None] + np.take_along_axis(second, fine, 1)[:, None]
        both = (best[:, :, None] * 2 * self.finer + fine[:, None]).reshape(len(x), -1)
        return np.take_along_axis(both, np.argsort(-score.reshape(len(x), -1), axis=1, kind="stable")[:, :probes], 1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _nearest(queries: pd.DataFrame, index: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` best rows of one block of one bucket."""
    out = []
    if len(queries) and len(index):
        index = index.sort_values("vec_id", kind="stable")
        x, rows, ids = _matrix(index["vector"]), index["row"].to_numpy(), index["vec_id"].to_numpy()
        for start in range(0, len(queries), 256):
            part = queries.iloc[start : start + 256]
            q = _matrix(part["vector"])
            scores = q @ x.T
            scores[part["row"].to_numpy()[:, None] == rows] = -np.inf
            least = np.partition(scores, -min(k, len(x)), axis=1)[:, -min(k, len(x))]
            for i, (row, query) in enumerate(zip(part["row"], part["vec_id"])):
                near = np.flatnonzero((scores[i] >= least[i] - 1e-9) & (scores[i] > -np.inf))
                exact = (x[near] * q[i]).sum(axis=1)  # summed in one order, so equal vectors tie
                best = np.argsort(-exact, kind="stable")[:k]
                out.append((row, query, rows[near[best]], ids[near[best]], exact[best]))
    return pd.DataFrame(out, columns=["row", "query_id", "rows", "ids", "scores"])


def _merge(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """One query's best rows of all tables."""
    rows, first = np.unique(np.concatenate(found["rows"].tolist()), return_index=True)
    ids, scores = (np.concatenate(found[c].tolist())[first] for c in ("ids", "scores"))
    best = np.lexsort((ids, -scores))[:k]
    return pd.DataFrame({"row": found["row"].iloc[0], "query_id": found["query_id"].iloc[0], "rank": np.arange(1, len(best) + 1, dtype=np.int32),
                         "vec_id": ids[best], "score": scores[best]})


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    hashing: Tables | None = None,
) -> DataFrame:
    """The ``k`` rows with the largest inner product found for each query: ``query_id, rank, vec_id, score``.

    ``is_query`` is a condition on ``vec_id``. All rows but the query's own are
    candidates, rows that repeat it included. Ties go to the smaller id. Null,
    zero and non-finite vectors take no part, nor do vectors of another length
    than most have, nor rows without an id. An empty table gives an empty result.

    Inner products are brought to angles by scaling with the largest norm and
    adding the dimension that makes every vector one unit long. Each range of
    norms has tables and a largest norm of its own, so that a few long vectors
    do not press all others together. Queries that find fewer than ``k`` rows
    in their buckets are compared with all rows.
    """
    columns = [F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")]
    given = with_row_id(vectors.select(*columns), "row").where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
    norm = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    table = saved(given.withColumn("norm", F.sqrt(norm)), "vectors")
    dimensions = table.agg(F.mode(F.size("vector"))).first()[0] or 1
    table = table.where(F.size("vector") == dimensions)
    size = table.agg(F.max("norm").alias("m"), F.count(F.lit(1)).alias("n")).first()
    hashing = hashing or Tables.sized(dimensions, size["n"])
    longest = size["m"] or 1.0
    table = table.withColumn("range", F.floor(F.log(F.lit(longest) / F.col("norm")) / math.log(NORM_RANGE)).cast("int"))
    ranges = [r[0] for r in table.select("range").distinct().collect()]

    def hashed(probes: int):
        def run(batches):
            for whole in batches:
                for start in range(0, len(whole), 1000):
                    part = whole.iloc[start : start + 1000]
                    x = np.zeros((len(part), hashing.width))
                    v, norm = _matrix(part["vector"]), part["norm"].to_numpy()
                    own = part["range"].to_numpy()
                    most = longest / NORM_RANGE**own
                    x[:, : v.shape[1]] = v / (norm if probes > 1 else most)[:, None]
                    if probes == 1:
                        x[:, v.shape[1]] = np.sqrt(np.maximum(0, 1 - (norm / most) ** 2))
                    for t in range(hashing.tables):
                        b = hashing.buckets(x, t, probes)
                        out = part[["row", "vec_id", "vector"]].iloc[np.repeat(np.arange(len(part)), b.shape[1])]
                        for r in ranges if probes > 1 else [np.repeat(own, b.shape[1])]:
                            yield out.assign(table=r * hashing.tables + t, bucket=b.ravel())
        return run

    schema = "row long, vec_id long, vector array<float>, table int, bucket long"
    kinds = schema.replace("float", table.schema["vector"].dataType.elementType.simpleString())
    index = table.mapInPandas(hashed(1), kinds)
    # A bucket is searched in blocks, so one that holds many of all vectors is many tasks' work.
    blocks = index.groupBy("table", "bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = saved(blocks, "buckets")
    place = ["table", "bucket", "block"]
    index = index.join(blocks, place[:2]).withColumn("block", F.expr("cast(pmod(xxhash64(row), blocks) as int)"))
    queries = table.where(is_query).mapInPandas(hashed(hashing.probes), kinds).join(blocks.toDF(*blocks.columns), place[:2])
    queries = queries.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))

    def search(queries: DataFrame, index: DataFrame, place: list[str]) -> DataFrame:
        found = queries.groupBy(place).cogroup(index.groupBy(place)).applyInPandas(
            lambda q, x: _nearest(q, x, k), "row long, query_id long, rows array<long>, ids array<long>, scores array<double>")
        return saved(found.groupBy("row").applyInPandas(
            lambda f: _merge(f, k), "row long, query_id long, rank int, vec_id long, score double"), "neighbours")

    near = search(queries, index, place)
    few = saved(table.where(is_query).join(near.where(F.col("rank") == k), "row", "left_anti").select("row", "vec_id", "vector"), "queries")
    if not few.isEmpty():
        parts = -(-size["n"] // BLOCK_ROWS)
        everything = table.select("row", "vec_id", "vector", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int").alias("block"))
        asked = few.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        near = near.join(few.select("row"), "row", "left_anti").union(search(asked, everything, ["block"]))
    return near.drop("row")


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
