"""Landing tables: the source list, telemetry documents and device registries.

A deployment keeps each source's landed documents as a Parquet table in one
folder. ``source_list`` names the sources, their priority (``source_rank``, 0
is the primary; lower wins) and whether the application may write to them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Source:
    name: str
    rank: int
    telemetry_table: str | None
    registry_table: str | None
    writable: bool = False


def table_path(base_dir: str, table: str) -> str:
    return os.path.join(base_dir, f"{table}.parquet")


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, table))


def read_sources(spark: SparkSession, base_dir: str) -> list[Source]:
    """The configured sources in priority order.

    The source list is a handful of configuration rows, so it is brought to
    the driver to decide which tables to read.
    """
    rows = read_table(spark, base_dir, "source_list").orderBy("source_rank", "source").collect()
    return [
        Source(r["source"], int(r["source_rank"]), r["telemetry_table"], r["registry_table"], bool(r["writable"]))
        for r in rows
    ]


def source_frame(spark: SparkSession, sources: list[Source]) -> DataFrame:
    """The source list as a small DataFrame (name, rank, writable)."""
    return spark.createDataFrame(
        [(s.name, s.rank, s.writable) for s in sources],
        "source string, source_rank int, writable boolean",
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def scan_telemetry(spark: SparkSession, base_dir: str, sources: list[Source] | None = None) -> DataFrame:
    """Landed telemetry of every source that has a telemetry table, tagged with
    ``source`` and ``source_rank``: ``source, source_rank, seq, landed_at, doc``."""
    sources = read_sources(spark, base_dir) if sources is None else sources
    frames = [
        read_table(spark, base_dir, s.telemetry_table).select(
            F.lit(s.name).alias("source"),
            F.lit(s.rank).cast("int").alias("source_rank"),
            "seq",
            "landed_at",
            "doc",
        )
        for s in sources
        if s.telemetry_table
    ]
    return spread(_union(frames))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan has fewer splits.

    Parsing documents is CPU-bound; a landing folder of a few unsplittable files
    would otherwise run on a few cores. Large inputs already have many splits
    and are left as they are (no shuffle).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def scan_registry(spark: SparkSession, base_dir: str, sources: list[Source] | None = None,
                  read: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """Registry documents of every source, original text kept:
    ``source, source_rank, device_key, doc``. ``read`` gives a table by its
    name; by default it is read from the landing folder."""
    sources = read_sources(spark, base_dir) if sources is None else sources
    read = read or (lambda table: read_table(spark, base_dir, table))
    frames = [
        read(s.registry_table).select(
            F.lit(s.name).alias("source"),
            F.lit(s.rank).cast("int").alias("source_rank"),
            "device_key",
            "doc",
        )
        for s in sources
        if s.registry_table
    ]
    return _union(frames)
