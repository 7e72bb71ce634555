"""History jobs: trend and range selections, their filters, search and summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.params import TimeLike
from shoal.operators import history as H
from shoal.plans.context import REPORT_AS_OF, Fleet
from shoal.sources.sinks import materialize

HISTORY_COLUMNS = ["source", "seq", "record_id", "device_id", "ts", "location", "sensors", "alerts"]

# The history screen's default selection: one week of readings, all devices.
RANGE_START = "2026-03-09"
RANGE_END = "2026-03-15"
SEARCH_TEXT = "raceway"
# The trend load is audited at the middle of the report period, so that later readings show.
TREND_AUDIT_AS_OF = "2026-03-23 00:00:00"


def trend_rows(fleet: Fleet, as_of: TimeLike = REPORT_AS_OF, lookback: dt.timedelta = H.TREND_LOOKBACK) -> DataFrame:
    """Cleaned recent history (unordered): valid readings inside the trend horizon,
    impossible rows and corrupt clocks removed, ``humedad`` merged into ``humidity``."""
    df = H.snapshot_cutoff(fleet.valid_readings, as_of, lookback)
    df = H.drop_corrupt_times(H.drop_impossible(df))
    return H.unify_sensor_keys(df).select(*HISTORY_COLUMNS)


def range_rows(fleet: Fleet, start: TimeLike = RANGE_START, end: TimeLike = RANGE_END,
               ids: list[str] | None = None) -> DataFrame:
    """Valid readings of a date range and device list, outliers kept (unordered)."""
    df = H.filter_devices(fleet.valid_readings, ids)
    return H.filter_time_range(df, start, end).select(*HISTORY_COLUMNS)


def in_order(fleet: Fleet, rows: DataFrame, order: Column) -> DataFrame:
    """``rows`` sorted by ``order``. A sort reads its input twice, first to find even
    ranges, so rows that come from landed documents are saved instead of parsed again."""
    return (rows if fleet.stored else materialize(rows)).orderBy(order)


def trend_history(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF, stored: str | None = None) -> DataFrame:
    """Cleaned recent history, from the landed documents or from the ``stored`` readings table."""
    f = Fleet(spark, base_dir, stored=stored)
    return in_order(f, trend_rows(f, as_of), F.col("ts"))


def trend_audit(spark: SparkSession, base_dir: str, as_of: TimeLike = TREND_AUDIT_AS_OF) -> DataFrame:
    """Per configured source, what the trend load keeps and why it leaves out the rest."""
    f = Fleet(spark, base_dir)
    found = H.trend_audit(f.readings, as_of)
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in found.columns if c != "source"]
    return f.table("source_list").select("source").join(found, "source", "left").select("source", *counts)


def range_history(spark: SparkSession, base_dir: str, start: TimeLike = RANGE_START, end: TimeLike = RANGE_END,
                  ids: list[str] | None = None, stored: str | None = None) -> DataFrame:
    """History of a date range, from the landed documents or from the ``stored`` readings table."""
    f = Fleet(spark, base_dir, stored=stored)
    return in_order(f, range_rows(f, start, end, ids), F.col("ts").desc())


def filter_devices(spark: SparkSession, base_dir: str,
                   ids: list[str] | None = ("esp32_a7f3e9", "0AC4E1F04B22")) -> DataFrame:
    df = H.filter_devices(Fleet(spark, base_dir).valid_readings, list(ids) if ids else None)
    return df.select("source", "seq", "record_id", "device_id", "ts", "location", "sensors")


def filter_time_range(spark: SparkSession, base_dir: str, start: TimeLike = "2026-03-20",
                      end: TimeLike = "2026-03-21") -> DataFrame:
    df = H.filter_time_range(Fleet(spark, base_dir).valid_readings, start, end)
    return df.select("source", "seq", "record_id", "device_id", "ts")


def snapshot_cutoff(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    df = H.snapshot_cutoff(Fleet(spark, base_dir).valid_readings, as_of)
    return df.select("source", "seq", "record_id", "device_id", "ts")


def drop_impossible_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    df = H.drop_impossible(Fleet(spark, base_dir).valid_readings)
    return df.select("source", "seq", "record_id", "device_id", "ts", "sensors")


def drop_corrupt_times(spark: SparkSession, base_dir: str) -> DataFrame:
    df = H.drop_corrupt_times(Fleet(spark, base_dir).valid_readings)
    return df.select("source", "seq", "record_id", "device_id", "ts")


def search_history(spark: SparkSession, base_dir: str, text: str = SEARCH_TEXT, regex: bool = False) -> DataFrame:
    f = Fleet(spark, base_dir)
    m = H.search_history(range_rows(f), f.devices, text, regex)
    return m.select("source", "seq", "device_id", "ts", "location", "alias")


def recent_history(spark: SparkSession, base_dir: str, start: TimeLike = "2026-03-23",
                   end: TimeLike = "2026-03-29", limit: int = 5000) -> DataFrame:
    f = Fleet(spark, base_dir)
    names = [s.name for s in f.sources if s.telemetry_table]
    df = H.recent_history(f.readings, names, start, end, None, limit)
    return df.select("source", "seq", "record_id", "device_id", "ts", "location", "sensors")


def rejection_audit(spark: SparkSession, base_dir: str, start: TimeLike = RANGE_START,
                    end: TimeLike = RANGE_END) -> DataFrame:
    return H.rejection_audit(Fleet(spark, base_dir).readings, start, end)


def device_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.device_coverage(Fleet(spark, base_dir).valid_readings)


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.dataset_summary(range_rows(Fleet(spark, base_dir)))


def records_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return H.records_per_device(range_rows(f), f.devices)


def history_preview(spark: SparkSession, base_dir: str, n: int = 500) -> DataFrame:
    f = Fleet(spark, base_dir)
    return H.history_preview(range_rows(f), f.devices, n)


def history_report(spark: SparkSession, base_dir: str, text: str = SEARCH_TEXT) -> DataFrame:
    """The history screen: range selection, search, then per-device counts, span and share."""
    f = Fleet(spark, base_dir)
    matches = materialize(H.search_history(range_rows(f), f.devices, text))
    return H.history_report(matches, f.devices)


WIDE_SENSORS = ["temperature", "ph", "oxygen"]


def wide_history(spark: SparkSession, base_dir: str, sensors: list[str] | None = None) -> DataFrame:
    rows = range_rows(Fleet(spark, base_dir))
    return H.to_wide(rows, sensors or WIDE_SENSORS, ["source", "seq", "ts", "device_id", "location"])


def unify_sensor_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = range_rows(Fleet(spark, base_dir))
    wide = H.to_wide(rows, ["temperature", "ph", "oxygen", "humidity", "humedad"], ["source", "seq", "ts", "device_id"])
    return H.unify_sensor_columns(wide)
