"""Saved versions of edited tables, and which one is the newest.

A version is a folder of its own, never changed after it is written. Only then
is its path added to the list of versions, so readers see whole versions only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.sources.readings import landing_table

_LIST = "table string, number bigint, path string"


def versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All saved versions for the landing folder ``base_dir``: ``table, number, path``."""
    try:
        return spark.read.schema(_LIST).parquet(landing_table(spark, base_dir, "saved_versions"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LIST)


def newest_version(spark: SparkSession, base_dir: str, table: str) -> DataFrame | None:
    """The newest saved version of ``table``, or None if there is none."""
    last = versions(spark, base_dir).filter(F.col("table") == table).orderBy(F.desc("number"), F.desc("path")).first()
    return spark.read.parquet(last["path"]) if last else None


def save_version(df: DataFrame, base_dir: str, table: str) -> None:
    """Write ``df`` as the newest version of ``table``."""
    spark = df.sparkSession
    path = os.path.join(landing_table(spark, base_dir, "saved"), table, f"version={uuid.uuid4().hex}")
    df.write.parquet(path)
    number = versions(spark, base_dir).filter(F.col("table") == table).agg(F.coalesce(F.max("number"), F.lit(0))).first()[0] + 1
    spark.createDataFrame([(table, number, path)], _LIST).coalesce(1).write.mode("append").parquet(
        landing_table(spark, base_dir, "saved_versions"))
