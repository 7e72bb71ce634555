"""The stored readings table, one folder for each local date and load.

A load writes only folders of its own: a reading that lands late goes under its
own date, next to what earlier loads stored there, and no stored file is read or
written again. Repeating a load replaces what it wrote before.
"""

from __future__ import annotations

import os
from urllib.parse import quote
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from shoal.sources.sinks import output_root

READING_COLUMNS = ["source", "source_rank", "seq", "record_id", "device_id", "ts", "date", "location", "sensors", "alerts"]
READINGS_SCHEMA = (
    "source string, source_rank int, seq bigint, record_id string, device_id string, ts timestamp_ntz, location string, "
    "sensors map<string,double>, alerts array<string>, date date, load string"
)


def landing_table(spark: SparkSession, base_dir: str, table: str) -> str:
    """Where a table made from the landing folder ``base_dir`` is stored; each landing folder has its own place."""
    name = quote(os.path.basename(base_dir.rstrip("/")), safe="")
    return os.path.join(output_root(spark), table, f"{name}-{crc32(base_dir.encode()):08x}")


def by_day(df: DataFrame) -> DataFrame:
    """``df`` with the rows of a date together in files of even size: a busy day has several, no task writes to every date."""
    return df.hint("rebalance", "date")


def write_load(df: DataFrame, path: str, load: str, partition_by: list[str], replace: bool = False) -> None:
    """Store ``df`` as the rows of one load; with ``replace`` as the only rows of the table."""
    writer = df.selectExpr("*", f"'{load}' AS load").write.partitionBy(*partition_by, "load").mode("overwrite")
    writer.option("partitionOverwriteMode", "static" if replace else "dynamic").parquet(path)


def read_loads(spark: SparkSession, path: str) -> DataFrame:
    """The stored readings with the ``load`` that brought them."""
    return spark.read.schema(READINGS_SCHEMA).parquet(path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The stored readings; filters on ``date`` choose folders."""
    return read_loads(spark, path).select(*READING_COLUMNS)
