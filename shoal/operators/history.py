"""History selections: filters, wide form, search, audits and summaries.

All filters are plain predicates on the normalized ``ts`` and ``device_id``
columns, so over a stored readings table they reach the Parquet scan (and the
``date`` partition column when present) instead of running after a full read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.fields import UNKNOWN_DEVICE
from shoal.functions.params import TimeLike, day_end, day_start, ntz, seconds_between, to_datetime
from shoal.operators.fleet import text_match

TREND_LOOKBACK = dt.timedelta(days=7, hours=1)

# Physically possible ranges; a reading outside one is discarded whole.
IMPOSSIBLE_BOUNDS = {"temperature": (0.0, 60.0), "ph": (0.0, 14.0)}

CLOCK_FLOOR = "2020-01-01 00:00:00"

# Wide-history alias columns merged into their canonical column.
COLUMN_ALIASES = {"humidity": ["humedad"]}


def drop_invalid(readings: DataFrame) -> DataFrame:
    """Keep rows with a time and a device id other than exactly 'unknown'."""
    return readings.filter(F.col("ts").isNotNull() & (F.col("device_id") != F.lit(UNKNOWN_DEVICE)))


def device_filter(ids: list[str] | None) -> Column:
    return F.col("device_id").isin(*ids) if ids else F.lit(True)


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Each reading of a source once, with the number of its ``copies``.

    Rows are copies when device, time, location, sensors and alerts are equal;
    the one that landed first (smallest seq) gives seq and record_id. Maps cannot
    be grouped, so sensors are compared as a list in order of their names.
    """
    same = readings.withColumn("sensors", F.array_sort(F.map_entries("sensors")))
    return (
        same.groupBy("source", "device_id", "ts", "date", "location", "sensors", "alerts")
        .agg(F.min(F.struct("seq", "record_id")).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select("source", "_first.seq", "_first.record_id", "device_id", "ts", "date", "location",
                F.map_from_entries("sensors").alias("sensors"), "alerts", "copies")
    )


def trend_audit(readings: DataFrame, as_of: TimeLike, lookback: dt.timedelta = TREND_LOOKBACK) -> DataFrame:
    """Per source, how many readings the trend load keeps and how many it leaves out for which first reason."""
    def outside(sensor: str) -> Column:
        low, high = IMPOSSIBLE_BOUNDS[sensor]
        return ~F.element_at("sensors", F.lit(sensor)).between(low, high)

    ts = F.col("ts")
    reasons = {
        "invalid": ts.isNull() | (F.col("device_id") == F.lit(UNKNOWN_DEVICE)),
        "after_cutoff": ts > ntz(as_of),
        "corrupt_clock": ts < ntz(CLOCK_FLOOR),
        "too_old": ts < ntz(to_datetime(as_of) - lookback),
        "impossible_temperature": outside("temperature"),
        "impossible_ph": outside("ph"),
    }
    first = F.coalesce(*[F.when(c, F.lit(name)) for name, c in reasons.items()], F.lit("kept"))
    return readings.select("source", first.alias("_first")).groupBy("source").agg(
        F.count(F.lit(1)).alias("loaded"), *[F.count_if(F.col("_first") == name).alias(name) for name in [*reasons, "kept"]])


def filter_devices(df: DataFrame, ids: list[str] | DataFrame | None) -> DataFrame:
    """Keep listed devices (exact match); an empty or missing list keeps all.
    A DataFrame of ids is applied as a semi join."""
    if isinstance(ids, DataFrame):
        return df.join(ids.select("device_id").distinct(), "device_id", "left_semi")
    return df.filter(device_filter(ids)) if ids else df


def _with_partition_hint(df: DataFrame, lo: dt.datetime | None, hi: dt.datetime | None) -> DataFrame:
    """Add the same bounds on a ``date`` column when there is one, for partition pruning."""
    if "date" not in df.columns:
        return df
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("date") >= F.lit(lo.date()))
    if hi is not None:
        cond = cond & (F.col("date") <= F.lit(hi.date()))
    return df.filter(cond)


def time_range_condition(start: dt.datetime | None, end: dt.datetime | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("ts") >= ntz(start))
    if end is not None:
        cond = cond & (F.col("ts") <= ntz(end))
    return cond


def filter_time_range(df: DataFrame, start: TimeLike | None = None, end: TimeLike | None = None) -> DataFrame:
    """Keep rows with ``start <= ts <= end``. Dates (or ``datetime.date``) widen to
    00:00:00 and 23:59:59.999999; a missing side is open."""
    lo = day_start(start) if start is not None and _is_date(start) else (to_datetime(start) if start is not None else None)
    hi = day_end(end) if end is not None and _is_date(end) else (to_datetime(end) if end is not None else None)
    return _with_partition_hint(df, lo, hi).filter(time_range_condition(lo, hi))


def _is_date(x: TimeLike) -> bool:
    if isinstance(x, dt.datetime):
        return False
    if isinstance(x, dt.date):
        return True
    return len(str(x).strip()) <= 10


def snapshot_cutoff(df: DataFrame, as_of: TimeLike, lookback: dt.timedelta = TREND_LOOKBACK) -> DataFrame:
    """Keep rows with ``as_of - lookback <= ts <= as_of`` (one cutoff for all sources)."""
    hi = to_datetime(as_of)
    lo = hi - lookback
    return _with_partition_hint(df, lo, hi).filter(time_range_condition(lo, hi))


def drop_impossible(df: DataFrame, bounds: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Drop the whole reading when a bounded sensor is present and outside its range
    (bounds are inside); absent sensors pass."""
    cond = F.lit(True)
    for sensor, (lo, hi) in (bounds or IMPOSSIBLE_BOUNDS).items():
        v = F.element_at(F.col("sensors"), F.lit(sensor))
        cond = cond & (v.isNull() | v.between(F.lit(lo), F.lit(hi)))
    return df.filter(cond)


def drop_corrupt_times(df: DataFrame, floor: TimeLike = CLOCK_FLOOR) -> DataFrame:
    """Keep rows with ``ts >= floor``, removing unsynchronized (epoch-zero) clocks."""
    return _with_partition_hint(df, to_datetime(floor), None).filter(F.col("ts") >= ntz(floor))


def merge_sensor_alias(sensors: Column, canonical: str, alias: str) -> Column:
    """Move ``alias`` to ``canonical`` in a sensor map; an existing canonical value wins."""
    without = F.map_filter(sensors, lambda k, v: k != F.lit(alias))
    a = F.element_at(sensors, F.lit(alias))
    c = F.element_at(sensors, F.lit(canonical))
    return F.when(a.isNotNull() & c.isNull(), F.map_concat(without, F.create_map(F.lit(canonical), a))).otherwise(
        without
    )


def unify_sensor_keys(df: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    m = F.col("sensors")
    for canonical, names in (aliases or COLUMN_ALIASES).items():
        for alias in names:
            m = merge_sensor_alias(m, canonical, alias)
    return df.withColumn("sensors", m)


def to_wide(df: DataFrame, sensors: list[str], keep: list[str]) -> DataFrame:
    """One numeric column per chosen sensor (null where a reading lacks it); one row per input row."""
    return df.select(*keep, *[F.element_at(F.col("sensors"), F.lit(s)).alias(s) for s in sensors])


def unify_sensor_columns(wide: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Merge alias columns into their canonical column; the canonical value wins.
    Idempotent: applied twice it changes nothing."""
    df = wide
    for canonical, names in (aliases or COLUMN_ALIASES).items():
        present = [n for n in names if n in df.columns]
        if not present:
            continue
        base = [F.col(canonical)] if canonical in df.columns else []
        merged = F.coalesce(*base, *[F.col(n) for n in present]).alias(canonical)
        cols = []
        for c in df.columns:
            if c in present:
                if canonical not in df.columns and c == present[0]:
                    cols.append(merged)
                continue
            cols.append(merged if c == canonical else F.col(c))
        df = df.select(*cols)
    return df


def search_history(history: DataFrame, devices: DataFrame, text: str, regex: bool = False) -> DataFrame:
    """Rows whose device id, reading location or registry alias matches ``text``.

    Literal, case-insensitive substring by default; a case-insensitive regular
    expression with ``regex=True``. Adds ``alias`` (null for unregistered devices).
    """
    j = history.join(devices.select("device_id", "alias"), "device_id", "left")
    cols = [F.col("device_id"), F.col("location"), F.col("alias")]
    return j.filter(text_match(cols, text, regex)) if text else j


def recent_history(
    readings: DataFrame,
    sources: list[str],
    start: TimeLike | None,
    end: TimeLike | None,
    ids: list[str] | None = None,
    limit: int = 5000,
) -> DataFrame:
    """Quick history: per source its ``limit // len(sources) + 100`` newest rows
    (nulls last, ties by record_id then seq), then the date filter.

    Each source's budget is a distributed top-k (``orderBy().limit()``), so no
    task sorts a whole source.
    """
    per_source = limit // max(len(sources), 1) + 100
    order = [F.col("ts").desc_nulls_last(), F.col("record_id").desc(), F.col("seq").desc()]
    base = filter_devices(readings, ids)
    frames = [base.filter(F.col("source") == F.lit(s)).orderBy(*order).limit(per_source) for s in sources]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return filter_time_range(out, start, end)


def rejection_audit(
    readings: DataFrame, start: TimeLike, end: TimeLike, ids: list[str] | None = None
) -> DataFrame:
    """Per source: loaded, valid and rejected rows for a history range, with the
    first matching reason (invalid, device_filter, out_of_range)."""
    lo = day_start(start) if _is_date(start) else to_datetime(start)
    hi = day_end(end) if _is_date(end) else to_datetime(end)
    invalid = F.col("ts").isNull() | (F.col("device_id") == F.lit(UNKNOWN_DEVICE))
    reason = (
        F.when(invalid, F.lit("invalid"))
        .when(~device_filter(ids), F.lit("device_filter"))
        .when(~time_range_condition(lo, hi), F.lit("out_of_range"))
    )
    r = readings.select("source", reason.alias("reason"))
    return r.groupBy("source").agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason") == "invalid").alias("invalid"),
        F.count_if(F.col("reason") == "device_filter").alias("device_filter"),
        F.count_if(F.col("reason") == "out_of_range").alias("out_of_range"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )


def device_coverage(readings: DataFrame) -> DataFrame:
    """First time, last time and row count per device."""
    return readings.groupBy("device_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")
    )


def dataset_summary(history: DataFrame) -> DataFrame:
    """Row count, time span and distinct devices of a selection (one row)."""
    return history.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.when(F.count(F.lit(1)) > 0, F.count_distinct("device_id")).alias("devices"),
    ).withColumn("span_hours", seconds_between(F.col("last_ts"), F.col("first_ts")) / F.lit(3600.0))


def display_alias(devices: DataFrame) -> DataFrame:
    return devices.select("device_id", F.col("alias").alias("_alias"))


def records_per_device(history: DataFrame, devices: DataFrame) -> DataFrame:
    """Row count per device with its display alias, largest first."""
    counts = history.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.join(display_alias(devices), "device_id", "left")
        .select("device_id", F.coalesce("_alias", "device_id").alias("alias"), "n")
        .orderBy(F.col("n").desc(), F.col("device_id"))
    )


def history_preview(history: DataFrame, devices: DataFrame, n: int = 500) -> DataFrame:
    """The newest ``n`` rows (ties by source, then greatest seq) with display alias, newest first."""
    order = [F.col("ts").desc(), F.col("source").asc(), F.col("seq").desc()]
    top = history.orderBy(*order).limit(n)
    return (
        top.join(display_alias(devices), "device_id", "left")
        .select("ts", "device_id", F.coalesce("_alias", "device_id").alias("alias"), "location", "sensors",
                "source", "seq")
        .orderBy(*order)
    )


def history_report(matches: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device of a searched selection: alias, rows, span and share of all rows."""
    per = matches.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    # The grand total is a single number, taken by one aggregation job.
    total = matches.count()
    return (
        per.join(display_alias(devices), "device_id", "left")
        .select("device_id", F.coalesce("_alias", "device_id").alias("alias"), "n", "first_ts", "last_ts",
                (F.col("n") / F.lit(float(max(total, 1)))).alias("share"))
    )
