"""Fleet state: last reading per device, connection, health and status.

Telemetry is reduced to one row per device by a single aggregation on
``device_id`` with map-side partial aggregation (``max_by``), so a device that
holds a large share of all rows is pre-reduced in every task instead of being
sorted in one. Everything after that is device-sized.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.params import TimeLike, ntz, seconds_between
from shoal.functions.sensors import empty_sensor_map
from shoal.functions.fields import UNKNOWN_DEVICE

DEFAULT_TIMEOUT_S = 60.0

# Bounds used when a record does not set one.
LOW_DEFAULT = -9999.0
HIGH_DEFAULT = 9999.0

GRADES = ["ok", "warning", "critical"]

LATEST_COLUMNS = ["device_id", "source", "source_rank", "record_id", "ts", "location", "sensors", "alerts"]


def _latest_order(policy: str) -> Column:
    """Ordering key whose maximum is the reading to keep.

    ``source_priority``: lowest source rank first, then latest ts (nulls last),
    then greatest record_id. ``newest``: latest ts across sources.
    """
    has_ts = F.col("ts").isNotNull()
    if policy == "source_priority":
        return F.struct((-F.col("source_rank")).alias("r"), has_ts.alias("h"), F.col("ts").alias("t"),
                        F.col("record_id").alias("i"))
    if policy == "newest":
        return F.struct(has_ts.alias("h"), F.col("ts").alias("t"), (-F.col("source_rank")).alias("r"),
                        F.col("record_id").alias("i"))
    raise ValueError(f"unknown policy {policy!r}")


def latest_per_device(readings: DataFrame, policy: str = "source_priority") -> DataFrame:
    """Each device's reading to show, one row per device.

    With the default policy a newer reading in a later source never wins over
    an older one in an earlier source. Empty and 'unknown' ids are skipped;
    readings without time still count (after any with a time).
    """
    payload = F.struct(*[F.col(c) for c in LATEST_COLUMNS if c != "device_id"])
    return (
        readings.filter((F.col("device_id") != F.lit("")) & (F.col("device_id") != F.lit(UNKNOWN_DEVICE)))
        .groupBy("device_id")
        .agg(F.max_by(payload, _latest_order(policy)).alias("_r"))
        .select("device_id", *[F.col("_r")[c].alias(c) for c in LATEST_COLUMNS if c != "device_id"])
    )


def latest_for_device(readings: DataFrame, device_id: str) -> DataFrame:
    """Zero or one row: the reading of one device by source priority (exact id match)."""
    return latest_per_device(readings.filter(F.col("device_id") == F.lit(device_id))).select(
        "device_id", "source", "record_id", "ts", "location", "sensors", "alerts"
    )


def fleet_snapshot(latest: DataFrame, devices: DataFrame) -> DataFrame:
    """One row per device that is registered or has reported.

    Registry alias and location override the reading's (even 'Desconocido'
    hides a reading location). A device that never reported has a null time,
    an empty sensor map and an empty alert list.
    """
    reg = devices.select("device_id", F.col("alias").alias("_alias"), F.col("location").alias("_reg_loc"),
                         F.lit(True).alias("_registered"))
    j = latest.join(reg, "device_id", "full_outer")
    registered = F.coalesce(F.col("_registered"), F.lit(False))
    return j.select(
        "device_id",
        F.col("_alias").alias("alias"),
        registered.alias("registered"),
        F.when(registered, F.col("_reg_loc")).otherwise(F.col("location")).alias("location"),
        "ts",
        F.coalesce(F.col("sensors"), empty_sensor_map()).alias("sensors"),
        F.coalesce(F.col("alerts"), F.array().cast("array<string>")).alias("alerts"),
    )


def connection_expr(ts: Column, as_of: TimeLike, timeout_s: float = DEFAULT_TIMEOUT_S) -> Column:
    age = seconds_between(ntz(as_of), ts)
    return F.when(ts.isNull() | (F.abs(age) > F.lit(float(timeout_s))), F.lit("offline")).otherwise(F.lit("online"))


def connection_status(snapshot: DataFrame, as_of: TimeLike, timeout_s: float = DEFAULT_TIMEOUT_S) -> DataFrame:
    """Online when the last reading is at most ``timeout_s`` away from ``as_of``
    (either direction, fractions of a second count), else offline."""
    return snapshot.select(
        "device_id",
        "ts",
        seconds_between(ntz(as_of), F.col("ts")).alias("age_seconds"),
        connection_expr(F.col("ts"), as_of, timeout_s).alias("connection"),
    )


def device_records(device_thresholds: DataFrame) -> DataFrame:
    """Device records keyed by lowercased sensor (one per device and key)."""
    w = Window.partitionBy("device_id", "_key").orderBy(F.col("sensor").desc())
    return (
        device_thresholds.withColumn("_key", F.lower("sensor"))
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select(
            "device_id",
            "_key",
            F.lit(True).alias("_dev"),
            F.col("is_empty").alias("_dev_empty"),
            F.coalesce("critical_min", "min").alias("_d_cmin"),
            F.coalesce("critical_max", "max").alias("_d_cmax"),
            F.coalesce("min_value", "optimal_min").alias("_d_omin"),
            F.coalesce("max_value", "optimal_max").alias("_d_omax"),
        )
    )


def global_records(sensor_config: DataFrame) -> DataFrame:
    w = Window.partitionBy("_key").orderBy(F.col("sensor").desc())
    return (
        sensor_config.withColumn("_key", F.lower("sensor"))
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select(
            "_key",
            F.lit(True).alias("_glob"),
            F.col("min").alias("_g_cmin"),
            F.col("max").alias("_g_cmax"),
            F.col("optimal_min").alias("_g_omin"),
            F.col("optimal_max").alias("_g_omax"),
        )
    )


def effective_thresholds(snapshot: DataFrame, device_thresholds: DataFrame, sensor_config: DataFrame) -> DataFrame:
    """Bands in force for each sensor of each device's latest reading.

    A device record replaces the global record whole. Critical band:
    critical_min/max, else min/max; optimal band: min_value/max_value, else
    optimal_min/max; a missing bound is -9999 or 9999. ``origin`` is
    'device', 'global' or 'none'; with 'none' or an empty device record the
    sensor is not graded.
    """
    m = snapshot.select("device_id", F.explode("sensors").alias("sensor", "value")).withColumn(
        "_key", F.lower("sensor")
    )
    j = m.join(device_records(device_thresholds), ["device_id", "_key"], "left").join(
        global_records(sensor_config), "_key", "left"
    )
    dev = F.coalesce(F.col("_dev"), F.lit(False))
    glob = F.coalesce(F.col("_glob"), F.lit(False))
    origin = F.when(dev, F.lit("device")).when(glob, F.lit("global")).otherwise(F.lit("none"))
    graded = F.when(dev, ~F.col("_dev_empty")).otherwise(glob)

    def bound(d: str, g: str, default: float) -> Column:
        return F.when(graded, F.coalesce(F.when(dev, F.col(d)).otherwise(F.col(g)), F.lit(default)))

    return j.select(
        "device_id",
        "sensor",
        "value",
        origin.alias("origin"),
        graded.alias("graded"),
        bound("_d_cmin", "_g_cmin", LOW_DEFAULT).alias("critical_min"),
        bound("_d_cmax", "_g_cmax", HIGH_DEFAULT).alias("critical_max"),
        bound("_d_omin", "_g_omin", LOW_DEFAULT).alias("optimal_min"),
        bound("_d_omax", "_g_omax", HIGH_DEFAULT).alias("optimal_max"),
    )


def severity_expr(value: Column, cmin: Column, cmax: Column, omin: Column, omax: Column) -> Column:
    """2 outside the critical band, else 1 outside the optimal band, else 0; bounds are inside."""
    return (
        F.when((value < cmin) | (value > cmax), F.lit(2))
        .when((value < omin) | (value > omax), F.lit(1))
        .otherwise(F.lit(0))
    )


def grade_name(severity: Column) -> Column:
    return F.when(severity == 2, F.lit("critical")).when(severity == 1, F.lit("warning")).when(
        severity == 0, F.lit("ok")
    )


def classify_measurements(effective: DataFrame) -> DataFrame:
    """Grade each graded value: ok, warning or critical, with severity 0, 1, 2."""
    sev = severity_expr(F.col("value"), F.col("critical_min"), F.col("critical_max"),
                        F.col("optimal_min"), F.col("optimal_max"))
    return effective.filter(F.col("graded")).select(
        "device_id", "sensor", "value", grade_name(sev).alias("grade"), sev.cast("int").alias("severity")
    )


def device_band_maps(device_thresholds: DataFrame) -> DataFrame:
    """Per device, its records as ``map<lowercased sensor, band>`` (one row per device)."""
    recs = device_records(device_thresholds)
    band = F.struct(
        F.col("_d_cmin").alias("cmin"), F.col("_d_cmax").alias("cmax"),
        F.col("_d_omin").alias("omin"), F.col("_d_omax").alias("omax"),
        (~F.col("_dev_empty")).alias("graded"),
    )
    return recs.groupBy("device_id").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("_key"), band))).alias("_dev_bands")
    )


def with_global_bands(df: DataFrame, sensor_config: DataFrame) -> DataFrame:
    """Add ``_global_bands``: the global records as ``map<lowercased sensor, band>``, the same on every row.

    The settings have one row for each kind of sensor, so the map is small.
    """
    band = F.struct(F.col("_g_cmin").cast("double").alias("cmin"), F.col("_g_cmax").cast("double").alias("cmax"),
                    F.col("_g_omin").cast("double").alias("omin"), F.col("_g_omax").cast("double").alias("omax"),
                    F.lit(True).alias("graded"))
    bands = global_records(sensor_config).agg(F.map_from_entries(F.collect_list(F.struct(F.col("_key"), band))))
    return df.withColumn("_global_bands", bands.scalar())


def graded_entries() -> Column:
    """Per sensor of a reading with ``_dev_bands`` and ``_global_bands``: ``struct<severity, sensor, value>``.

    Severity is null when the sensor is not graded. The device record, when
    there is one, replaces the global one whole."""
    def one(e):
        key = F.lower(e["key"])
        dev = F.element_at(F.col("_dev_bands"), key)
        band = F.when(dev.isNotNull(), dev).otherwise(F.element_at(F.col("_global_bands"), key))
        sev = F.when(
            F.coalesce(band["graded"], F.lit(False)),
            severity_expr(
                e["value"],
                F.coalesce(band["cmin"], F.lit(LOW_DEFAULT)), F.coalesce(band["cmax"], F.lit(HIGH_DEFAULT)),
                F.coalesce(band["omin"], F.lit(LOW_DEFAULT)), F.coalesce(band["omax"], F.lit(HIGH_DEFAULT)),
            ),
        )
        return F.struct(sev.alias("severity"), e["key"].alias("sensor"), e["value"].alias("value"))

    return F.transform(F.map_entries(F.col("sensors")), one)


def grade_snapshot(snapshot: DataFrame, device_thresholds: DataFrame, sensor_config: DataFrame) -> DataFrame:
    """The snapshot with ``health``, ``graded_sensors`` and ``worst_sensor`` of each
    device's latest reading, regardless of connection.

    Grading is row-local: each device's records travel as one map joined on
    ``device_id`` and the global records as one map for all, so the telemetry
    side is never exploded, regrouped or joined with itself.
    """
    j = with_global_bands(snapshot.join(device_band_maps(device_thresholds), "device_id", "left"), sensor_config)
    graded = F.filter(graded_entries(), lambda x: x["severity"].isNotNull())
    worst = F.array_max(graded)
    health = F.when(F.size("alerts") > 0, F.lit("critical")).otherwise(
        grade_name(F.coalesce(worst["severity"], F.lit(0))))
    return j.withColumn("_graded", graded).select(
        *snapshot.columns,
        health.alias("health"),
        F.size("_graded").cast("bigint").alias("graded_sensors"),
        F.array_max("_graded")["sensor"].alias("worst_sensor"),
    )


def device_health(snapshot: DataFrame, device_thresholds: DataFrame, sensor_config: DataFrame) -> DataFrame:
    """Health of each device's latest reading, regardless of connection.

    Any alert (an empty-string item counts) is critical; else the worst sensor
    grade; 'ok' when nothing is graded. Devices without a reading are left out.
    """
    has_reading = F.col("ts").isNotNull() | (F.size("sensors") > 0)
    return grade_snapshot(snapshot.filter(has_reading), device_thresholds, sensor_config).select(
        "device_id", "health", "graded_sensors", "worst_sensor")


def fleet_status(
    snapshot: DataFrame,
    device_thresholds: DataFrame,
    sensor_config: DataFrame,
    as_of: TimeLike,
    timeout_s: float = DEFAULT_TIMEOUT_S,
) -> DataFrame:
    """Connection, health and status of every registered or reporting device.

    Offline devices have health 'unknown', even with alerts; ``status`` is
    'offline', else the health.
    """
    g = grade_snapshot(snapshot, device_thresholds, sensor_config)
    conn = connection_expr(F.col("ts"), as_of, timeout_s)
    online = F.col("connection") == F.lit("online")
    h = F.when(online, F.col("health")).otherwise(F.lit("unknown"))
    return g.withColumn("connection", conn).select(
        "device_id", "alias", "registered", "location", "ts", "sensors", "alerts", "connection",
        h.alias("health"),
        F.when(online, h).otherwise(F.lit("offline")).alias("status"),
    )


def fleet_summary(status: DataFrame) -> DataFrame:
    """Counters over all devices: total, online, offline, ok, warning, critical."""
    online = F.col("connection") == F.lit("online")
    return status.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(online).alias("online"),
        F.count_if(F.col("connection") == F.lit("offline")).alias("offline"),
        *[F.count_if(online & (F.col("health") == F.lit(g))).alias(g) for g in GRADES],
    )


def filter_fleet(
    status: DataFrame,
    show_offline: bool = False,
    statuses: list[str] | None = None,
    locations: list[str] | None = None,
    aliases: list[str] | None = None,
) -> DataFrame:
    """Fleet rows as the dashboard filters them, all criteria ANDed.

    Offline devices are hidden unless ``show_offline`` or 'offline' is among the
    asked statuses. Locations match exactly; aliases match the alias, or the id
    when there is no alias.
    """
    df = status
    if not show_offline and not (statuses and "offline" in statuses):
        df = df.filter(F.col("connection") != F.lit("offline"))
    if statuses:
        df = df.filter(F.col("status").isin(*statuses))
    if locations:
        df = df.filter(F.col("location").isin(*locations))
    if aliases:
        df = df.filter(F.coalesce(F.col("alias"), F.col("device_id")).isin(*aliases))
    return df


def text_match(columns: list[Column], text: str, regex: bool = False) -> Column:
    """Case-insensitive match of ``text`` against any column (nulls never match).

    Literal substring by default; a case-insensitive regular expression with
    ``regex=True``.
    """
    cond = F.lit(False)
    for c in columns:
        if regex:
            m = c.rlike("(?iu)" + text)
        else:
            m = F.lower(c).contains(F.lower(F.lit(text)))
        cond = cond | F.coalesce(m, F.lit(False))
    return cond


def search_fleet(status: DataFrame, text: str, devices: DataFrame | None = None) -> DataFrame:
    """Keep devices whose id, location, alias or registry location contains ``text``
    (literal, case-insensitive)."""
    cols = [F.col("device_id"), F.col("location"), F.col("alias")]
    df = status
    if devices is not None:
        df = df.join(devices.select("device_id", F.col("location").alias("_reg_loc")), "device_id", "left")
        cols.append(F.col("_reg_loc"))
    out = df.filter(text_match(cols, text)) if text else df
    return out.drop("_reg_loc") if devices is not None else out


def display_order_key() -> Column:
    return F.when(F.col("registered"), F.col("alias")).otherwise(F.lower(F.col("device_id")))


def fleet_page(status: DataFrame, page: int = 0, size: int = 9) -> DataFrame:
    """One page of devices in display order, with the 0-based position in the whole order.

    Registered devices sort by alias (by code point), others by lowercased id;
    ties by id. A page past the end gives page 0. The page is a top-k over the
    fleet (``offset`` + ``limit``), so no task ever sorts the whole fleet.
    """
    total = status.count()
    if page < 0 or page * size >= total:
        page = 0
    key = display_order_key()
    ordered = status.withColumn("_key", key).orderBy(F.col("_key").asc_nulls_first(), F.col("device_id").asc())
    rows = ordered.offset(page * size).limit(size)
    w = Window.orderBy(F.col("_key").asc_nulls_first(), F.col("device_id").asc())
    return rows.withColumn("position", (F.row_number().over(w) - 1 + page * size).cast("bigint")).drop("_key")


def fleet_facets(status: DataFrame) -> DataFrame:
    """Distinct locations and aliases of the given devices with device counts."""
    return (
        status.select(
            F.explode(
                F.array(
                    F.struct(F.lit("location").alias("facet"), F.col("location").alias("value")),
                    F.struct(F.lit("alias").alias("facet"), F.col("alias").alias("value")),
                )
            ).alias("f")
        )
        .select("f.facet", "f.value")
        .filter(F.col("value").isNotNull())
        .groupBy("facet", "value")
        .agg(F.count(F.lit(1)).alias("devices"))
    )
