"""Trend jobs: sensor discovery, labels, long form, windows, smoothing and statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoal.functions.params import TimeLike
from shoal.operators import days as D
from shoal.operators import history as H
from shoal.operators import trends as T
from shoal.operators.alarms import alarm_episodes, graded_readings
from shoal.plans.context import REPORT_AS_OF, Fleet
from shoal.plans.history import trend_rows
from shoal.plans.status import global_config
from shoal.sources.readings import by_day, landing_table, write_load

TREND_WINDOW = dt.timedelta(hours=24)


def discover_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.discover_sensors(Fleet(spark, base_dir).readings)


def device_sensors(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.device_sensors(Fleet(spark, base_dir).valid_readings)


def sensor_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return T.sensor_labels(T.discover_sensors(f.readings), f.sensor_settings)


def format_sensor_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.sensor_display_names(T.discover_sensors(Fleet(spark, base_dir).readings))


def measurements(fleet: Fleet, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    return T.measurements_long(trend_rows(fleet, as_of), fleet.devices)


def measurements_long(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    return measurements(Fleet(spark, base_dir), as_of)


def trailing_window(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF,
                    delta: dt.timedelta = TREND_WINDOW) -> DataFrame:
    df = T.trailing_window(trend_rows(Fleet(spark, base_dir), as_of), delta, "device_id")
    return df.select("source", "seq", "record_id", "device_id", "ts", "anchor", "sensors")


def moving_average(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    return T.moving_average(measurements(Fleet(spark, base_dir), as_of))


def trend_smoothing(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF,
                    delta: dt.timedelta = TREND_WINDOW) -> DataFrame:
    """The trend chart job: clean recent history, a trailing window per device
    (anchored before any sensor is dropped), long form, then smoothing sized on
    the windowed rows."""
    f = Fleet(spark, base_dir)
    windowed = T.trailing_window(trend_rows(f, as_of), delta, "device_id").drop("anchor")
    return T.moving_average(T.measurements_long(windowed, f.devices))


def sensor_stats(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    return T.sensor_stats(measurements(Fleet(spark, base_dir), as_of))


def sensor_means(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    return T.sensor_means(measurements(Fleet(spark, base_dir), as_of))


def sensor_range(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    return T.sensor_range(measurements(Fleet(spark, base_dir), as_of))


def sensor_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles of every sensor per device over the whole valid history."""
    f = Fleet(spark, base_dir)
    long = T.measurements_long(f.valid_readings)
    return T.sensor_quantiles(long, "device_id")


def sensor_alarm_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive critical readings per device and sensor over the whole
    valid history, graded against the thresholds in force."""
    f = Fleet(spark, base_dir)
    return alarm_episodes(graded_readings(f.valid_readings, f.device_thresholds, global_config(f)))


def daily_sensor_summary(spark: SparkSession, base_dir: str, stored: str | None = None) -> DataFrame:
    """Values and grades of each device, sensor and day over the whole cleaned history, written by date."""
    f = Fleet(spark, base_dir, stored=stored)
    clean = H.unify_sensor_keys(H.drop_corrupt_times(H.drop_impossible(H.distinct_readings(f.valid_readings))))
    summary = D.daily_sensor_summary(clean, f.device_thresholds, global_config(f))
    path = landing_table(spark, base_dir, "daily_sensor_summary")
    write_load(by_day(summary), path, "all", ["date"], replace=True)
    return spark.read.schema(summary.schema).parquet(path).select(*summary.columns)
