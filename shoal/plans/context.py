"""Shared inputs of the jobs, built lazily from one landing folder.

Every job starts from the same few derived DataFrames (normalized readings,
valid readings, merged registry, device thresholds, global settings). ``Fleet``
names them once so each job is a short composition. Nothing here is cached or
collected except the handful of source-list rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.fields import UNKNOWN_DEVICE
from shoal.functions.times import DEFAULT_OFFSET
from shoal.operators.normalize import normalize_telemetry
from shoal.operators.registry import merge_registries, normalize_thresholds
from shoal.sources.readings import read_readings
from shoal.sources.tables import Source, read_sources, read_table, scan_registry, scan_telemetry
from shoal.sources.versions import newest_version

# Instant at which fleet reports are taken unless a job is given another one:
# the end of the four landed weeks of readings (local wall clock).
REPORT_AS_OF = "2026-03-30 00:00:00"


class Fleet:
    """The landing tables of one deployment folder and the frames derived from them.

    ``stored`` is the path of a readings table that an ingest job wrote. Jobs
    then read valid readings from there, only the dates and columns they need,
    instead of parsing the landed documents again. With ``edited`` the settings
    and registries are the newest versions that edits have saved, where there are any.
    """

    def __init__(self, spark: SparkSession, base_dir: str, offset: str = DEFAULT_OFFSET, stored: str | None = None,
                 edited: bool = False):
        self.spark = spark
        self.base_dir = base_dir
        self.offset = offset
        self.stored = stored
        self.edited = edited

    def table(self, name: str) -> DataFrame:
        if self.edited and (newest := newest_version(self.spark, self.base_dir, name)) is not None:
            return newest
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def sources(self) -> list[Source]:
        return read_sources(self.spark, self.base_dir)

    @property
    def raw_telemetry(self) -> DataFrame:
        return scan_telemetry(self.spark, self.base_dir, self.sources)

    @property
    def raw_registry(self) -> DataFrame:
        return scan_registry(self.spark, self.base_dir, self.sources, self.table)

    @property
    def readings(self) -> DataFrame:
        """normalize_telemetry over every source: one row per landed document."""
        return normalize_telemetry(self.raw_telemetry, self.offset)

    @property
    def valid_readings(self) -> DataFrame:
        """Readings with a usable time and device id, with their local ``date``."""
        if self.stored:
            return read_readings(self.spark, self.stored)
        return self.readings.filter(
            F.col("ts").isNotNull() & (F.col("device_id") != F.lit(UNKNOWN_DEVICE))
        ).withColumn("date", F.to_date("ts"))

    @property
    def devices(self) -> DataFrame:
        return merge_registries(self.raw_registry)

    @property
    def device_thresholds(self) -> DataFrame:
        return normalize_thresholds(self.raw_registry)

    @property
    def sensor_settings(self) -> DataFrame:
        return self.table("sensor_settings")
