"""Day-by-day reports over the whole history: fleet counters, uptime and sensor summaries.

Each starts with an aggregation whose keys hold a day or a minute, combined
before the shuffle, so the busiest device never reaches one task as a whole.
What is left is bounded by the length of the period, not by the readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.params import TimeLike, epoch_micros, ntz, to_datetime
from shoal.operators.fleet import (
    DEFAULT_TIMEOUT_S,
    connection_expr,
    device_band_maps,
    grade_snapshot,
    graded_entries,
    with_global_bands,
)

DAY = dt.timedelta(days=1)
MICROS = 1_000_000
SALTS = 32


def fleet_status_history(readings: DataFrame, devices: DataFrame, device_thresholds: DataFrame, sensor_config: DataFrame,
                         first: TimeLike, last: TimeLike, timeout_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Fleet counters at the end of each day from ``first`` to ``last``.

    A device's reading at the end of a day is its newest one up to then from
    the first source that has any; ties go to the greatest record_id, then seq.
    It holds until the next day that brings a better one, so every reading is
    looked at once, not once for each day. ``last_warning`` and ``last_critical``
    grade it whatever its age; the other grades count online devices only.
    """
    start, end = to_datetime(first), to_datetime(last) + DAY
    # A reading at midnight belongs to the day that ends then; readings before the first day count from that day on.
    day = F.greatest(F.to_date(F.col("ts") - F.expr("INTERVAL 1 MICROSECOND")), F.lit(start.date()))
    rank = F.struct(-F.col("source_rank"), "ts", "record_id", "seq")
    newest = (
        readings.filter((F.col("ts") <= ntz(end)) & (F.col("device_id") != "")).withColumn("day", day)
        .groupBy("device_id", "day").agg(F.max(rank).alias("_rank"), F.max_by(F.struct("ts", "sensors", "alerts"), rank).alias("_r"))
    )
    days = Window.partitionBy("device_id").orderBy("day")
    best = newest.withColumn("_r", F.max_by("_r", "_rank").over(days)).withColumn(
        "_until", F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit((end - DAY).date())))
    known = devices.select("device_id", F.lit(True).alias("registered"))
    states = best.select("device_id", "day", "_until", "_r.*").join(known, "device_id", "left")
    graded = grade_snapshot(states, device_thresholds, sensor_config).withColumn("day", F.explode(F.sequence("day", "_until")))
    # The end of each day is its own time of report.
    age = F.lit(end.date()).cast("timestamp_ntz") - (F.date_add("day", 1).cast("timestamp_ntz"))
    online = connection_expr(F.col("ts") + age, end, timeout_s) == "online"
    grade = lambda name: F.col("health") == name
    counts = graded.withColumn("_online", online).groupBy("day").agg(
        F.count_if(F.col("registered").isNull()).alias("_others"), F.count_if("_online").alias("online"),
        *[F.count_if(F.col("_online") & grade(g)).alias(g) for g in ("ok", "warning", "critical")],
        *[F.count_if(grade(g)).alias(f"last_{g}") for g in ("warning", "critical")])
    spark = readings.sparkSession
    calendar = spark.range((end - start).days).select(F.date_add(F.lit(start.date()), F.col("id").cast("int")).alias("day"))
    found = calendar.join(counts, "day", "left").fillna(0).withColumn("_registered", known.agg(F.count(F.lit(1))).scalar())
    total = F.col("_registered") + F.col("_others")
    return found.select("day", total.alias("total"), "online", (total - F.col("online")).alias("offline"), "ok", "warning", "critical",
                        "last_warning", "last_critical")


def device_uptime(readings: DataFrame, devices: DataFrame, start: TimeLike, end: TimeLike,
                  timeout_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """How long each device was online from ``start`` to ``end``, and its outages.

    A reading keeps its device online for ``timeout_s`` seconds. Readings
    within one such stretch of time leave no outage between them, so only the
    first and the last one of each stretch are kept.
    """
    width = int(timeout_s * MICROS)
    period = int((to_datetime(end) - to_datetime(start)) / dt.timedelta(microseconds=1))
    at = epoch_micros(F.col("ts")) - epoch_micros(ntz(start))
    online = readings.select("device_id", at.alias("at")).filter((F.col("at") > -width) & (F.col("at") < period))
    stretches = online.groupBy("device_id", F.floor(F.col("at") / width).alias("_n")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    after = F.lead("first").over(Window.partitionBy("device_id").orderBy("_n"))
    until = F.least(F.col("last") + width, F.coalesce(after, F.lit(period)), F.lit(period))
    # Before the first reading the device is offline from the start on.
    before = F.lag("last").over(Window.partitionBy("device_id").orderBy("_n"))
    rows = stretches.select(
        "device_id", (until - F.greatest("first", F.lit(0))).alias("online"),
        F.array(
            F.struct((F.coalesce(after, F.lit(period)) - until).alias("length"), (-until).alias("start")),
            F.struct(F.when(before.isNull(), F.col("first")).otherwise(F.lit(0)).alias("length"), F.lit(0).cast("long").alias("start")),
        ).alias("gaps"))
    gaps = F.filter("gaps", lambda g: g["length"] > 0)
    per_device = rows.select("device_id", "online", F.size(gaps).alias("n"), F.array_max(gaps).alias("longest")).groupBy("device_id").agg(
        F.sum("online").alias("online"), F.sum("n").alias("outages"), F.max("longest").alias("longest"))
    never = F.struct(F.lit(period).cast("long").alias("length"), F.lit(0).cast("long").alias("start"))
    ids = devices.select("device_id").union(readings.select("device_id")).distinct()
    found = ids.join(per_device, "device_id", "left").withColumn(
        "longest", F.when(F.col("online").isNull(), never).otherwise(F.col("longest")))
    online_s = F.coalesce("online", F.lit(0)) / MICROS
    began = ntz(start) + F.make_dt_interval(secs=(-F.col("longest.start") / MICROS).cast("decimal(18,6)"))
    return found.select(
        "device_id", online_s.alias("online_seconds"), (online_s / (period / MICROS)).alias("uptime"),
        F.coalesce("outages", F.lit(1)).alias("outages"),
        F.coalesce(F.col("longest.length") / MICROS, F.lit(0.0)).alias("longest_outage_seconds"), began.alias("longest_outage_start"))


def daily_sensor_summary(readings: DataFrame, device_thresholds: DataFrame, sensor_config: DataFrame) -> DataFrame:
    """Per device, sensor and local date: the values' number, range and mean, and how many had which grade.

    A device's bands are repeated a fixed number of times and its readings dealt
    over them, so the rows of a busy device are graded in many tasks.
    """
    salts = F.explode(F.array(*map(F.lit, range(SALTS)))).alias("_salt")
    bands = device_band_maps(device_thresholds).select("device_id", "_dev_bands", salts)
    rows = readings.select("device_id", "date", "sensors", F.pmod(F.xxhash64("source", "seq"), F.lit(SALTS)).cast("int").alias("_salt"))
    graded = with_global_bands(rows.join(bands, ["device_id", "_salt"], "left"), sensor_config)
    values = graded.select("device_id", "date", F.inline(graded_entries()))
    return values.groupBy("device_id", "sensor", "date").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max"),
        *[F.count_if(F.col("severity") == k).alias(g) for k, g in enumerate(("ok", "warning", "critical"))],
        F.count_if(F.col("severity").isNull()).alias("ungraded"))
