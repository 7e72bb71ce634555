"""Frame helpers shared by the corpus operators: saved intermediate tables, row
ids and row numbers that never gather one key in one task."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDER_BITS = 12
SAVED_ID = "_saved_row_id"
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir``; where none is set, a new temporary folder if Spark runs on one machine."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines share")
        root = tempfile.mkdtemp(prefix="shoal-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    Later steps neither recompute it nor depend on the executors that made it.
    """
    spark = df.sparkSession
    path = os.path.join(scratch_root(spark), "shoal-llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    if (written := _written.get()) is not None:
        written.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def noted(paths: list[str]) -> Iterator[None]:
    """Add the paths of all tables that ``saved`` writes meanwhile to ``paths``."""
    token = _written.set(paths)
    try:
        yield
    finally:
        _written.reset(token)


def drop_unread(paths: list[str], reader: DataFrame) -> None:
    """Delete the tables in ``paths``, a list filled by ``noted``, that ``reader`` does not read, and take them off the list."""
    spark = reader.sparkSession
    read = {os.path.basename(os.path.dirname(f)) for f in reader.inputFiles()}
    for path in [p for p in paths if os.path.basename(p) not in read]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        paths.remove(path)


def with_row_id(df: DataFrame, name: str) -> DataFrame:
    """Add a unique row id, or take the one that ``with_saved_id`` gave.

    A new id depends on how the scan is split, so it may name another row when
    the table is read again: only what is saved with it may be joined by it.
    """
    if SAVED_ID in df.columns:
        return df.withColumnRenamed(SAVED_ID, name)
    return df.withColumn(name, F.monotonically_increasing_id())


def with_saved_id(df: DataFrame) -> DataFrame:
    """``df`` saved once with a unique row id in ``SAVED_ID``, which names the same row in every later read."""
    return df if SAVED_ID in df.columns else saved(with_row_id(df, SAVED_ID), "rows")


def saved_id(df: DataFrame) -> list[str]:
    """The column of the saved row id, if ``df`` has one."""
    return [SAVED_ID] if SAVED_ID in df.columns else []


def _with_bits(rows: DataFrame, chosen: DataFrame, id_col: str, how: str) -> DataFrame:
    """``rows`` with the other columns of ``chosen`` and ``_chosen``, whether the row's id is there with these.

    Ids of rows are mostly consecutive, so 64 of them make one row with a bit
    for each. Spark can hand this small table to all tasks, where a join by
    single ids would move all texts.
    """
    block, place = F.shiftright(id_col, 6), F.col(id_col).bitwiseAND(63).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    bits = saved(chosen.groupBy(block.alias("_block"), *[c for c in chosen.columns if c != id_col]).agg(F.bit_or(bit).alias("_bits")), "bits")
    return rows.join(bits, block == F.col("_block"), how).withColumn(
        "_chosen", F.coalesce(F.getbit("_bits", place) == 1, F.lit(False))).drop("_block", "_bits")


def picked(rows: DataFrame, chosen: DataFrame, id_col: str = SAVED_ID) -> DataFrame:
    """The saved ``rows`` whose id is in ``chosen``; once for each value of its other columns, which are added."""
    return _with_bits(rows, chosen, id_col, "inner").where("_chosen").drop("_chosen")


def parted(rows: DataFrame, chosen: DataFrame, id_col: str = SAVED_ID) -> tuple[DataFrame, DataFrame]:
    """The saved ``rows`` whose id is in ``chosen``, which has no other column, and all the others."""
    marked = _with_bits(rows, chosen, id_col, "left")
    return marked.where("_chosen").drop("_chosen"), marked.where("NOT _chosen").drop("_chosen")


def numbered(df: DataFrame, keys: list[str], order: Column, name: str, ties: list[str]) -> DataFrame:
    """Number the rows of each key from 0 in the order of ``order``, a 64-bit hash.

    The top bits of the hash cut every key into even ranges. Only a range is
    sorted in one task; the counts of the ranges before it give its offset, so
    a key that holds most rows is spread like any other. ``df`` is read twice.
    """
    part = df.withColumn("_order", order).withColumn("_range", F.shiftright("_order", 64 - ORDER_BITS))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        part.groupBy(*keys, "_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_range").alias("_r"),
                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy(*keys, "_range").orderBy("_order", *ties)
    placed = part.withColumn("_at", F.row_number().over(within) - 1)
    same = [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)] + [F.col("_range") == F.col("_r")]
    return placed.join(offsets, same).withColumn(name, F.col("_before") + F.col("_at")).select(*df.columns, name)
