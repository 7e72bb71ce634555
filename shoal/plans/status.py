"""Fleet status jobs: the snapshot, grading, the dashboard views and reports.

One lazy plan per job: telemetry is normalized per file split, reduced to one
row per device by a single aggregation, and everything after that is
device-sized. Thresholds (registries and global settings) are read fresh on
every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.params import TimeLike
from shoal.functions.text import last_seen_text, two_decimals
from shoal.operators import config as C
from shoal.operators import days as D
from shoal.operators import fleet as FL
from shoal.operators.registry import UNKNOWN_LOCATION
from shoal.operators.trends import eligible_devices as eligible
from shoal.plans.context import REPORT_AS_OF, Fleet
from shoal.plans.history import trend_rows
from shoal.sources.catalog import load_sensor_catalog
from shoal.sources.sinks import materialize, write_version

STATUS_COLUMNS = ["device_id", "alias", "registered", "location", "ts", "sensors", "alerts", "connection",
                  "health", "status"]

# The weeks that the daily reports cover, by local date.
FIRST_DAY, LAST_DAY = "2026-03-02", "2026-03-29"

# The report in print carries the values of the previous evening.
PRINT_REPORT_AS_OF = "2026-03-29 18:00:00"


def global_config(fleet: Fleet) -> DataFrame:
    """The global configuration in force: stored settings, else the catalog."""
    return C.resolve_sensor_config(fleet.sensor_settings, load_sensor_catalog(fleet.spark))


def snapshot(fleet: Fleet) -> DataFrame:
    return FL.fleet_snapshot(FL.latest_per_device(fleet.readings), fleet.devices)


def status_frame(fleet: Fleet, as_of: TimeLike = REPORT_AS_OF, timeout_s: float = FL.DEFAULT_TIMEOUT_S,
                 device_thresholds: DataFrame | None = None) -> DataFrame:
    th = fleet.device_thresholds if device_thresholds is None else device_thresholds
    return FL.fleet_status(snapshot(fleet), th, global_config(fleet), as_of, timeout_s)


def fleet_status(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF,
                 timeout_s: float = FL.DEFAULT_TIMEOUT_S, edited: bool = False) -> DataFrame:
    """Connection, health and status of every device, saved as a new version of
    the status table and returned as written. With ``edited`` saved edits count."""
    status = status_frame(Fleet(spark, base_dir, edited=edited), as_of, timeout_s)
    path = write_version(status, spark, "fleet_status")
    return spark.read.parquet(path).select(*STATUS_COLUMNS)


def fleet_summary(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    return FL.fleet_summary(status_frame(Fleet(spark, base_dir), as_of))


def latest_per_device(spark: SparkSession, base_dir: str) -> DataFrame:
    return FL.latest_per_device(Fleet(spark, base_dir).readings)


def fleet_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot(Fleet(spark, base_dir))


def connection_status(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    return FL.connection_status(snapshot(Fleet(spark, base_dir)), as_of)


def effective_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return FL.effective_thresholds(snapshot(f), f.device_thresholds, global_config(f))


def classify_measurements(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return FL.classify_measurements(FL.effective_thresholds(snapshot(f), f.device_thresholds, global_config(f)))


def device_health(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return FL.device_health(snapshot(f), f.device_thresholds, global_config(f))


def silent_devices(spark: SparkSession, base_dir: str, scan_limit: int = 2000) -> DataFrame:
    """Registered devices absent from every source's ``scan_limit`` newest rows,
    with their last known time ('historical_fetch') or none ('registry_fallback')."""
    f = Fleet(spark, base_dir)
    r = f.readings
    order = [F.col("ts").desc_nulls_last(), F.col("record_id").desc(), F.col("seq").desc()]
    recent = None
    for s in f.sources:
        top = r.filter(F.col("source") == F.lit(s.name)).orderBy(*order).limit(scan_limit).select("device_id")
        recent = top if recent is None else recent.unionByName(top)
    silent = f.devices.select("device_id").join(recent.distinct(), "device_id", "left_anti")
    latest = FL.latest_per_device(r).select("device_id", "ts", F.lit(True).alias("_seen"))
    return silent.join(latest, "device_id", "left").select(
        "device_id",
        F.when(F.col("_seen"), F.lit("historical_fetch")).otherwise(F.lit("registry_fallback")).alias("kind"),
        "ts",
    )


def latest_for_device(spark: SparkSession, base_dir: str, device_id: str = "esp32_a7f3e9") -> DataFrame:
    return FL.latest_for_device(Fleet(spark, base_dir).readings, device_id)


def filter_fleet(spark: SparkSession, base_dir: str, show_offline: bool = False,
                 statuses: list[str] | None = ("critical", "offline"), locations: list[str] | None = None,
                 aliases: list[str] | None = None, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    status = status_frame(Fleet(spark, base_dir), as_of)
    return FL.filter_fleet(status, show_offline, list(statuses) if statuses else None, locations, aliases).select(
        "device_id", "alias", "registered", "location", "ts", "connection", "health", "status")


def search_fleet(spark: SparkSession, base_dir: str, text: str = "Estanque",
                 as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    f = Fleet(spark, base_dir)
    visible = FL.filter_fleet(status_frame(f, as_of), show_offline=True)
    return FL.search_fleet(visible, text, f.devices).select("device_id", "alias", "location", "status")


def fleet_page(spark: SparkSession, base_dir: str, page: int = 3, size: int = 9,
               as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    # Counted, then paged: computed once.
    status = materialize(status_frame(Fleet(spark, base_dir), as_of))
    return FL.fleet_page(status, page, size).select("position", "device_id", "alias", "registered", "status")


def fleet_facets(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    status = FL.filter_fleet(status_frame(Fleet(spark, base_dir), as_of), show_offline=True)
    return FL.fleet_facets(status)


def status_board(spark: SparkSession, base_dir: str, text: str = "", page: int = 0, size: int = 9,
                 as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    """The fleet screen: counters over all devices, then the visible (online),
    searched and paged device cards, each card carrying the counters."""
    f = Fleet(spark, base_dir)
    status = materialize(status_frame(f, as_of))
    counters = FL.fleet_summary(status).first().asDict()
    visible = FL.search_fleet(FL.filter_fleet(status), text, f.devices)
    cards = FL.fleet_page(visible, page, size).select("position", "device_id", "alias", "location", "status")
    return cards.select("*", *[F.lit(v).cast("bigint").alias(k) for k, v in counters.items()])


def with_device_info(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alias (else id), registry location (else 'Desconocido') and a caption
    ('alias (id)', or the id when they are equal) of each reporting device."""
    f = Fleet(spark, base_dir)
    latest = FL.latest_per_device(f.readings).select("device_id")
    reg = f.devices.select("device_id", F.col("alias").alias("_a"), F.col("location").alias("_l"))
    j = latest.join(reg, "device_id", "left")
    alias = F.coalesce(F.col("_a"), F.col("device_id"))
    return j.select(
        "device_id",
        alias.alias("alias"),
        F.coalesce(F.col("_l"), F.lit(UNKNOWN_LOCATION)).alias("location"),
        F.when(alias == F.col("device_id"), F.col("device_id"))
        .otherwise(F.format_string("%s (%s)", alias, F.col("device_id"))).alias("caption"),
    )


def device_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every known device id with reporting and registered flags."""
    f = Fleet(spark, base_dir)
    rep = (
        f.readings.filter(~F.col("device_id").isin("", "unknown"))
        .select("device_id").distinct().withColumn("reporting", F.lit(True))
    )
    reg = f.devices.select("device_id").withColumn("registered", F.lit(True))
    return rep.join(reg, "device_id", "full_outer").select(
        "device_id", F.coalesce("reporting", F.lit(False)).alias("reporting"),
        F.coalesce("registered", F.lit(False)).alias("registered"))


def eligible_devices(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    f = Fleet(spark, base_dir)
    return eligible(trend_rows(f, as_of).select("device_id"), status_frame(f, as_of))


def format_report(spark: SparkSession, base_dir: str, as_of: TimeLike = PRINT_REPORT_AS_OF) -> DataFrame:
    """Each latest sensor value with two decimals and a last-seen text relative to the report day."""
    snap = snapshot(Fleet(spark, base_dir))
    rows = snap.select("device_id", "ts", F.explode_outer("sensors").alias("sensor", "value"))
    return rows.select(
        "device_id", "sensor",
        F.when(F.col("value").isNotNull(), two_decimals(F.col("value"))).alias("value_text"),
        last_seen_text(F.col("ts"), as_of).alias("last_seen"),
    )


def edited_fleet_status(spark: SparkSession, base_dir: str, as_of: TimeLike = REPORT_AS_OF) -> DataFrame:
    """Fleet status after the accepted per-device bound edits, and whether each
    device's status changed."""
    f = Fleet(spark, base_dir)
    records, _ = threshold_edit_records(f)
    edited_th = C.apply_threshold_records(f.device_thresholds, records)
    # Both gradings share one snapshot plan; its shuffle is reused.
    snap = snapshot(f)
    cfg = global_config(f)
    before = FL.fleet_status(snap, f.device_thresholds, cfg, as_of).select(
        "device_id", F.col("status").alias("_before"))
    after = FL.fleet_status(snap, edited_th, cfg, as_of)
    return after.join(before, "device_id", "left").select(
        "device_id", "status", "health", "connection",
        (~F.col("status").eqNullSafe(F.col("_before"))).alias("changed"))


def threshold_edit_records(f: Fleet) -> tuple[DataFrame, DataFrame]:
    edits = f.table("bound_edits")
    routed = C.route_edits(f.raw_registry, edits.select("edit_id", "device_id", "requested_at"), f.sources)
    return C.upsert_device_thresholds(f.device_thresholds, global_config(f), edits, routed)


def fleet_status_history(spark: SparkSession, base_dir: str, first: TimeLike = FIRST_DAY, last: TimeLike = LAST_DAY,
                         stored: str | None = None) -> DataFrame:
    """Fleet counters at the end of each day, from the landed documents or the ``stored`` readings."""
    f = Fleet(spark, base_dir, stored=stored)
    return D.fleet_status_history(f.valid_readings, f.devices, f.device_thresholds, global_config(f), first, last)


def device_uptime(spark: SparkSession, base_dir: str, start: TimeLike = FIRST_DAY, end: TimeLike = REPORT_AS_OF,
                  stored: str | None = None) -> DataFrame:
    """Time online and outages of every device, from the landed documents or the ``stored`` readings."""
    f = Fleet(spark, base_dir, stored=stored)
    return D.device_uptime(f.valid_readings, f.devices, start, end)
