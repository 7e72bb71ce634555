"""Mixing sources to target weights by the cube method.

A source that shall give 1.3 times its words gives every document once and
each a second time with probability 0.3. The cube method moves those fractions
towards 0 or 1 along directions that leave the number of words and of documents
as they are, so the drawn documents hold the target almost exactly. Blocks of
a source are worked on side by side. Each passes on two open fractions at most
and a few documents of all sizes that it held back; these meet in fewer blocks
until one block of the source is left to land.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.frames import SAVED_ID, picked, saved, saved_id, with_row_id, with_saved_id
from shoal.sources.tables import read_table

BLOCK_ROWS = 4000
HELD_BACK = 16
WEIGHTS = (5, 2, 1)


def words(text: Column) -> Column:
    """Number of runs without white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of sources with ``source_size`` and ``weight``.

    All targets together are ``share`` of all sizes and none is over ``most``
    times its source's size; what those would have beyond it goes to the others
    by weight. ``level`` is a target by unit of weight; it rises until no
    further source is full.
    """
    limit, level, full = F.col("source_size") * most, 0.0, -1
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    while True:
        over = F.col("weight") * level >= limit
        s = sources.agg(F.count(F.when(over, 1)).alias("full"), F.sum(F.when(over, limit)).alias("kept"),
                        F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if s["full"] == full or not s["weight"]:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        full, level = s["full"], (total - (s["kept"] or 0.0)) / s["weight"]


def balance(size: np.ndarray, p: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move the fractions ``p`` to 0 or 1, keeping ``sum(p)`` and ``sum(p * size)``.

    Three open fractions always leave a direction that keeps both. With two
    left only the sizes are kept, and the last one is rounded; both happen only
    if ``land`` is set. What rounding adds or takes is then given back by
    documents of about that size.
    """
    given, p, s = p, p.tolist(), size.tolist()
    order = np.argsort(size, kind="stable").tolist()  # taken from its end
    if not land:
        del order[:: max(1, len(order) // HELD_BACK)]
    draws = iter(rng.random(len(s) + 3).tolist())
    active: list[int] = []
    while order or (land and active):
        while order and len(active) < 3:
            i = order.pop()
            if 0 < p[i] < 1:
                active.append(i)
        if len(active) == 3:
            a, b, c = (s[i] for i in active)
            u = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        elif not land or not active:
            break
        elif len(active) == 2:
            u = (s[active[1]], -s[active[0]]) if s[active[0]] and s[active[1]] else (1, -1)
        else:
            p[active[0]] = float(p[active[0]] >= 0.5)
            break
        up = min(((1 - p[i]) / v if v > 0 else -p[i] / v) for i, v in zip(active, u) if v)
        down = min((p[i] / v if v > 0 else (p[i] - 1) / v) for i, v in zip(active, u) if v)
        step = up if next(draws) * (up + down) < down else -down
        for i, v in zip(active, u):
            p[i] += step * v
            p[i] = 0.0 if p[i] < 1e-9 else 1.0 if p[i] > 1 - 1e-9 else p[i]
        active = [i for i in active if 0 < p[i] < 1]
    if land:
        over = float(np.dot(size, np.array(p) - given))
        for i in np.argsort(-size, kind="stable").tolist():
            if 0 < given[i] < 1 and 0 < s[i] <= abs(over) and p[i] == (over > 0):
                p[i] = 1 - p[i]
                over += s[i] if p[i] else -s[i]
    return np.array(p)


def _balance_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "row_id"])
    seed = abs(int(rows["order"].iloc[0]))
    p = balance(rows["size"].to_numpy(), rows["p"].to_numpy(), np.random.default_rng(seed), rows["blocks"].iloc[0] == 1)
    return rows.assign(p=p)


def mix(
    docs: DataFrame, share: float = 1.5, most: float = 2.0, weights: tuple[float, ...] = WEIGHTS,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    Gives ``row_id, doc_id, size, source_size, target, copies``. Sources in the
    order of their names, null last, have the ``weights`` in turn. A document's
    size is its number of words; null and empty texts have none, are drawn like
    the others and add nothing. A source without words gives each row once.
    Repeated rows are drawn one by one. The same table gives the same mix.
    """
    columns = [F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.col(text_col).alias("text")]
    read = with_row_id(docs.select(*saved_id(docs), *columns), "row_id")
    units = saved(read.select("row_id", "doc_id", "source", words(F.col("text")).alias("size"),
                              F.xxhash64("doc_id", "text").alias("order")), "units")
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    goal = saved(targets(saved(sources.withColumn("weight", weight), "sources"), share, most), "targets")

    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    left = units.join(goal.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).select(
        "row_id", "doc_id", "source", "size", "order", "source_size", "target", F.floor(times).cast("int").alias("base"),
        (times - F.floor(times)).alias("p"), F.ceil(F.col("n") / BLOCK_ROWS).cast("long").alias("blocks"))
    blocks = goal.agg(F.ceil(F.max("n") / BLOCK_ROWS)).first()[0] or 1
    done = []
    while True:
        moved = left.groupBy("source", F.pmod("order", "blocks").alias("block")).applyInPandas(_balance_block, left.schema)
        moved = saved(moved, "balanced")
        done.append(moved.where("p = 0 or p = 1"))
        if blocks == 1:
            break
        rest = 2 * HELD_BACK + 2  # at most, of each block
        left = moved.where("p > 0 and p < 1").withColumn("blocks", F.ceil(F.col("blocks") * rest / BLOCK_ROWS).cast("long"))
        blocks = -(-blocks * rest // BLOCK_ROWS)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("row_id", "doc_id", "size", "source_size", "target", (F.col("base") + F.col("p")).cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The words that a mix of one and a half times the corpus takes from each document."""
    drawn = mix(read_table(spark, base_dir, "documents"))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, all columns as they were."""
    rows = with_saved_id(docs)
    drawn = mix(rows).where("copies > 0").select(F.col("row_id").alias(SAVED_ID), F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return picked(rows, drawn).select(*[F.col(f"`{c}`") for c in docs.columns])
