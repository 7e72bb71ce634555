"""Trend analysis: long-form measurements, trailing windows, smoothing and statistics.

Aggregations group by sensor and device (or display name) with map-side
partial aggregation. Anchors (a device's last reading, a sensor's row count)
are computed as small aggregates and joined back rather than as windows over
whole devices, so a device that holds a large share of all rows never has to
be sorted in one task just to find its maximum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.text import builtin_label, caption, format_sensor_name
from shoal.operators.series import trailing_mean
from shoal.sources.sinks import materialize

# Position fields reported among sensors but never charted.
POSITION_FIELDS = ["lat", "lon"]

# Moving-average window by the sensor's row count: (row count below, window).
SMOOTHING_STEPS = [(1000, 5), (10000, 20)]
SMOOTHING_MAX = 50

# Error allowed to approximate percentiles, as a fraction of the group size.
QUANTILE_RELATIVE_ERROR = 0.001


def with_device_name(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add ``device_name``: the registry alias, else the device id."""
    d = devices.select("device_id", F.col("alias").alias("_alias"))
    return df.join(d, "device_id", "left").withColumn(
        "device_name", F.coalesce(F.col("_alias"), F.col("device_id"))
    ).drop("_alias")


def measurements_long(readings: DataFrame, devices: DataFrame | None = None) -> DataFrame:
    """One row per reading and sensor key of its map, with ``sensor`` and ``value``.

    Row count equals the sum of map sizes; repeated readings repeat.
    """
    base = with_device_name(readings, devices) if devices is not None else readings.withColumn(
        "device_name", F.col("device_id"))
    return base.select(
        "source", "seq", "record_id", "device_id", "device_name", "ts",
        F.explode("sensors").alias("sensor", "value"),
    )


def trailing_window(df: DataFrame, delta: dt.timedelta | None, by: str | None = "device_id") -> DataFrame:
    """Keep rows with ``ts >= anchor - delta``, anchored at each group's own last reading.

    ``by=None`` anchors at the global last reading; ``delta=None`` keeps all
    rows. The anchor per group is an aggregate joined back on the group key.
    """
    if delta is None:
        return df.withColumn("anchor", F.lit(None).cast("timestamp_ntz"))
    # Read for the anchors and again for the rows.
    df = materialize(df)
    if by is None:
        anchor = df.agg(F.max("ts").alias("anchor")).first()["anchor"]
        return df.withColumn("anchor", F.lit(anchor).cast("timestamp_ntz")).filter(
            F.col("ts") >= F.col("anchor") - F.lit(delta))
    anchors = df.groupBy(by).agg(F.max("ts").alias("anchor"))
    return df.join(anchors, by, "inner").filter(F.col("ts") >= F.col("anchor") - F.lit(delta))


def smoothing_window(n: Column) -> Column:
    expr = None
    for limit, w in SMOOTHING_STEPS:
        expr = F.when(n < F.lit(limit), F.lit(w)) if expr is None else expr.when(n < F.lit(limit), F.lit(w))
    return expr.otherwise(F.lit(SMOOTHING_MAX))


def moving_average(measurements: DataFrame, by: str = "device_name") -> DataFrame:
    """Trailing mean over the last ``w`` rows of each (sensor, ``by``) series.

    ``w`` depends on the sensor's row count over all series (5 below 1,000 rows,
    20 below 10,000, else 50). Series are ordered by ts, record_id, source, seq;
    the first rows use shorter frames. A series with ``w`` rows or fewer gets a
    null average on every row. Long series are split into time buckets (see
    :mod:`shoal.operators.series`), so no series is sorted in one task.
    """
    counts = measurements.groupBy("sensor").agg(F.count(F.lit(1)).alias("_n_sensor"))
    m = measurements.join(counts, "sensor").withColumn("window", smoothing_window(F.col("_n_sensor")).cast("int"))
    sizes = [w for _, w in SMOOTHING_STEPS] + [SMOOTHING_MAX]
    order = [F.col("ts"), F.col("record_id"), F.col("source"), F.col("seq")]
    out = trailing_mean(m, ["sensor", by], order, "value", "window", sizes)
    return out.select(
        "sensor", by, "source", "seq", "record_id", "ts", "value", "window",
        F.when(F.col("_series_n") > F.col("window"), F.col("_mean")).alias("sma"),
    )


def sensor_stats(measurements: DataFrame, by: str = "device_name") -> DataFrame:
    """Min, mean, exact median, max and count per sensor and ``by``."""
    return measurements.groupBy("sensor", by).agg(
        F.min("value").alias("min"),
        F.avg("value").alias("mean"),
        F.median("value").alias("median"),
        F.max("value").alias("max"),
        F.count(F.lit(1)).alias("n"),
    )


def sensor_means(measurements: DataFrame, by: str = "device_name") -> DataFrame:
    """Per sensor: the mean of each ``by`` group and the overall mean of all rows
    (``by`` null), not a mean of means."""
    return (
        measurements.rollup("sensor", by)
        .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n"), F.grouping("sensor").alias("_gs"))
        .filter(F.col("_gs") == 0)
        .drop("_gs")
    )


def sensor_range(measurements: DataFrame) -> DataFrame:
    """Axis range per sensor: min and max padded by a tenth of the span, or by 1 when constant."""
    r = measurements.groupBy("sensor").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    span = F.col("max") - F.col("min")
    const = F.col("max") == F.col("min")
    return r.select(
        "sensor", "min", "max",
        F.when(const, F.col("min") - 1).otherwise(F.col("min") - span * 0.1).alias("lo"),
        F.when(const, F.col("max") + 1).otherwise(F.col("max") + span * 0.1).alias("hi"),
    )


def sensor_quantiles(measurements: DataFrame, by: str = "device_id",
                     relative_error: float = QUANTILE_RELATIVE_ERROR) -> DataFrame:
    """Approximate p50, p90, p99 per ``by`` and sensor with exact n, min and max.

    Uses Spark's mergeable quantile sketch, so partial sketches are built in
    every task and a hot device costs no more than a quiet one.
    """
    accuracy = int(round(1.0 / relative_error))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return measurements.groupBy(by, "sensor").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), q.alias("_q"), F.max("value").alias("max")
    ).select(by, "sensor", "n", "min", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
             F.col("_q")[2].alias("p99"), "max")


def discover_sensors(readings: DataFrame) -> DataFrame:
    """Every sensor key of the normalized maps with the number of rows carrying it."""
    return readings.select(F.explode(F.map_keys("sensors")).alias("sensor")).groupBy("sensor").agg(
        F.count(F.lit(1)).alias("readings"))


def device_sensors(readings: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Sorted distinct sensor keys each device reports, position fields excluded."""
    ex = exclude if exclude is not None else POSITION_FIELDS
    keys = readings.select("device_id", F.explode_outer(F.map_keys("sensors")).alias("k"))
    keys = keys.withColumn("k", F.when(~F.col("k").isin(*ex), F.col("k")))
    return keys.groupBy("device_id").agg(F.sort_array(F.collect_set("k")).alias("sensors"))


def sensor_labels(sensors: DataFrame, sensor_config: DataFrame) -> DataFrame:
    """Display label, unit and caption: stored settings, else built-in labels, else title case."""
    cfg = sensor_config.select("sensor", F.col("label").alias("_label"), F.col("unit").alias("_unit"),
                               F.lit(True).alias("_cfg"))
    j = sensors.select("sensor").join(cfg, "sensor", "left")
    b_label, b_unit = builtin_label(F.col("sensor"))
    hit = F.coalesce(F.col("_cfg"), F.lit(False))
    label = F.when(hit, F.col("_label")).otherwise(b_label)
    unit = F.when(hit, F.coalesce(F.col("_unit"), F.lit(""))).otherwise(b_unit)
    return j.select("sensor", label.alias("label"), unit.alias("unit")).withColumn(
        "caption", caption(F.col("label"), F.col("unit")))


def sensor_display_names(sensors: DataFrame) -> DataFrame:
    return sensors.select("sensor", format_sensor_name(F.col("sensor")).alias("display_name"))


def eligible_devices(candidates: DataFrame, status: DataFrame) -> DataFrame:
    """Devices offered for charts: the first non-empty tier of (1) registered and
    online, (2) registered, (3) all candidates, with the tier number."""
    c = candidates.select("device_id").distinct().join(
        status.select("device_id", "registered", "connection"), "device_id", "left")
    reg = F.coalesce(F.col("registered"), F.lit(False))
    tier = F.when(reg & (F.col("connection") == F.lit("online")), F.lit(1)).when(reg, F.lit(2)).otherwise(F.lit(3))
    # Read for the tiers present and again for the devices.
    t = materialize(c.select("device_id", tier.alias("tier")))
    present = {r["tier"] for r in t.select("tier").distinct().collect()}
    best = 1 if 1 in present else (2 if 2 in present else 3)
    return t.filter(F.col("tier") <= F.lit(best)).select("device_id", F.lit(best).cast("int").alias("tier"))
