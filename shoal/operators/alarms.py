"""Alarm episodes: how long each sensor of each device stayed in its critical band.

Every valid reading is graded against the thresholds in force (the device's
record, else the global one). An episode is a maximal run of consecutive
critical readings of one device and sensor in time order. Only the readings of
one day are sorted together, so a busy device is not ranked in one task: each day
is reduced to its runs of critical and of other readings, and runs that
meet between two days are joined on that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.params import seconds_between
from shoal.operators import fleet as FL
from shoal.operators.series import HOUR_US, time_bucket

SERIES = ["device_id", "sensor"]


def graded_readings(readings: DataFrame, device_thresholds: DataFrame, sensor_config: DataFrame) -> DataFrame:
    """One row per reading and graded sensor:
    ``device_id, source, seq, record_id, ts, sensor, value, severity``.

    Sensors without a record in force (or with an empty device record) are
    left out, as they are never graded.
    """
    long = readings.select(
        "device_id", "source", "seq", "record_id", "ts", F.explode("sensors").alias("sensor", "value")
    ).withColumn("_key", F.lower("sensor"))
    j = long.join(FL.device_records(device_thresholds), ["device_id", "_key"], "left").join(
        FL.global_records(sensor_config), "_key", "left")
    dev = F.coalesce(F.col("_dev"), F.lit(False))
    graded = F.when(dev, ~F.col("_dev_empty")).otherwise(F.coalesce(F.col("_glob"), F.lit(False)))

    def bound(d: str, g: str, default: float):
        return F.coalesce(F.when(dev, F.col(d)).otherwise(F.col(g)), F.lit(default))

    sev = FL.severity_expr(
        F.col("value"),
        bound("_d_cmin", "_g_cmin", FL.LOW_DEFAULT), bound("_d_cmax", "_g_cmax", FL.HIGH_DEFAULT),
        bound("_d_omin", "_g_omin", FL.LOW_DEFAULT), bound("_d_omax", "_g_omax", FL.HIGH_DEFAULT),
    )
    return j.filter(graded).select(
        "device_id", "source", "seq", "record_id", "ts", "sensor", "value", sev.cast("int").alias("severity"))


def alarm_episodes(graded: DataFrame) -> DataFrame:
    """Runs of consecutive critical readings per device and sensor.

    Columns: ``device_id, sensor, episode`` (0-based, in time order),
    ``start_ts, end_ts, readings, min_value, max_value, duration_s``.
    """
    order = [F.col("ts"), F.col("record_id"), F.col("source"), F.col("seq")]
    days = graded.select(
        *SERIES, "ts", "record_id", "source", "seq", "value",
        F.coalesce(F.col("severity") == 2, F.lit(False)).alias("_critical"),
        time_bucket(F.col("ts"), 24 * HOUR_US).alias("_day"),
    )
    in_day = Window.partitionBy(*SERIES, "_day").orderBy(*order)
    turns = F.col("_critical") != F.lag("_critical", 1).over(in_day)
    runs = (
        days.withColumn("_turn", F.coalesce(turns, F.lit(False)).cast("int"))
        .withColumn("_run", F.sum("_turn").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*SERIES, "_day", "_run")
        .agg(
            F.max("_critical").alias("_critical"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    # A critical run goes on with the episode of the run before it when that one is critical too.
    series = Window.partitionBy(*SERIES).orderBy("_day", "_run")
    begins = F.col("_critical") & ~F.lag("_critical", 1, False).over(series)
    episodes = (
        runs.withColumn("_begins", begins.cast("int"))
        .withColumn("episode", F.sum("_begins").over(series.rowsBetween(Window.unboundedPreceding, 0)) - 1)
        .filter("_critical")
        .groupBy(*SERIES, "episode")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("readings").alias("readings"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )
    return episodes.select(
        *SERIES,
        F.col("episode").cast("int").alias("episode"),
        "start_ts", "end_ts", "readings", "min_value", "max_value",
        seconds_between(F.col("end_ts"), F.col("start_ts")).alias("duration_s"),
    )
