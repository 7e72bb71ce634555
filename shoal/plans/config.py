"""Configuration jobs: global sensor settings and per-device edits, saved as new versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.operators import config as C
from shoal.operators import fleet as FL
from shoal.operators.trends import discover_sensors
from shoal.plans.context import REPORT_AS_OF, Fleet
from shoal.plans.status import global_config, snapshot, threshold_edit_records
from shoal.sources.catalog import CATALOG_COLUMNS, load_sensor_catalog
from shoal.sources.sinks import write_version
from shoal.sources.versions import save_version

# Sensors retired from the global settings by the standard clean-up.
RETIRED_SENSORS = ["turbidity", "conductivity", "salinity"]

# The same checks and selections in plain SQL over the landing tables (views
# named after the tables), used to cross-check the jobs.
VALIDATE_DEVICE_THRESHOLDS_SQL = """
SELECT edit_id, device_id, sensor, error IS NULL AS valid, error
FROM (
  SELECT *, CASE
    WHEN critical_min IS NULL OR min_value IS NULL OR max_value IS NULL OR critical_max IS NULL THEN 'missing_bound'
    WHEN critical_min >= min_value THEN 'Crit Min >= Opt Min'
    WHEN min_value >= max_value THEN 'Opt Min >= Opt Max'
    WHEN max_value >= critical_max THEN 'Opt Max >= Crit Max'
  END AS error
  FROM bound_edits
) t
"""

VALIDATE_SENSOR_CONFIG_SQL = """
SELECT edit_id, batch_id, regexp_replace(lower(sensor), '^\\s+|\\s+$', '', 'g') AS sensor,
       reason IS NULL AS valid, reason
FROM (
  SELECT *, CASE
    WHEN label IS NULL OR unit IS NULL OR min IS NULL OR max IS NULL OR optimal_min IS NULL OR optimal_max IS NULL
      THEN 'missing_field'
    WHEN NOT (min <= optimal_min AND optimal_min <= optimal_max AND optimal_max <= max) THEN 'bounds_order'
  END AS reason
  FROM config_edits
) t
"""

RETIRED_SENSOR_CONFIG_SQL = """
SELECT sensor, label, unit, min, max, optimal_min, optimal_max
FROM sensor_settings
WHERE sensor NOT IN ('turbidity', 'conductivity', 'salinity')
"""


def resolve_sensor_config(spark: SparkSession, base_dir: str) -> DataFrame:
    return global_config(Fleet(spark, base_dir))


def validate_sensor_config(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.validate_sensor_config(Fleet(spark, base_dir).table("config_edits"))


def validate_device_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.validate_device_thresholds(Fleet(spark, base_dir).table("bound_edits"))


def upsert_sensor_config(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the requested batches, save the configuration and the rejected edits
    as new versions, and return the configuration as written."""
    f = Fleet(spark, base_dir)
    base = global_config(f).drop("origin").join(
        f.sensor_settings.select("sensor", "updated_at"), "sensor", "left")
    result, rejected = C.upsert_sensor_config(base, f.table("config_edits"))
    path = write_version(result, spark, "sensor_settings")
    write_version(rejected, spark, "sensor_settings_rejected")
    return spark.read.parquet(path)


def delete_sensor_config(spark: SparkSession, base_dir: str, sensors: list[str] | None = None) -> DataFrame:
    f = Fleet(spark, base_dir)
    remaining = C.delete_sensor_config(f.sensor_settings, RETIRED_SENSORS if sensors is None else sensors)
    path = write_version(remaining, spark, "sensor_settings")
    return spark.read.parquet(path).select(*CATALOG_COLUMNS)


def default_sensor_config(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    return C.default_sensor_config(discover_sensors(f.readings), load_sensor_catalog(spark))


def sync_sensor_config(spark: SparkSession, base_dir: str) -> DataFrame:
    f = Fleet(spark, base_dir)
    synced = C.sync_sensor_config(f.sensor_settings, discover_sensors(f.readings), load_sensor_catalog(spark))
    path = write_version(synced, spark, "sensor_settings")
    return spark.read.parquet(path)


def upsert_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route and apply the alias and location edits; write a new version of each
    changed registry (unchanged documents byte for byte); return the outcomes."""
    f = Fleet(spark, base_dir)
    outcomes, registry = C.upsert_devices(f.raw_registry, f.table("device_edits"), f.sources)
    changed = outcomes.filter(F.col("outcome").isin("created", "updated")).select("source").distinct()
    for row in changed.collect():
        name = row["source"]
        part = registry.filter(F.col("source") == F.lit(name)).select("device_key", "doc")
        write_version(part, spark, f"registry_{name}")
    return outcomes


def upsert_device_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gate, route and apply the per-device bound edits; write the new device
    thresholds version and the rejected edits; return the edited records."""
    f = Fleet(spark, base_dir)
    records, rejected = threshold_edit_records(f)
    write_version(C.apply_threshold_records(f.device_thresholds, records), spark, "device_thresholds")
    write_version(rejected, spark, "device_thresholds_rejected")
    return records.drop("extra")


def save_fleet_edits(f: Fleet) -> None:
    """Apply all requested changes to the settings and registries of ``f`` and save every changed table.

    ``rejected_edits`` lists the changes without effect: ``kind, edit_id, reason``.
    """
    config = global_config(f).drop("origin").join(
        f.sensor_settings.select("sensor", *[c for c in ("updated_at", "last_batch") if c in f.sensor_settings.columns]), "sensor", "left")
    settings, bad_settings = C.upsert_sensor_config(config, f.table("config_edits"))

    registry = f.raw_registry
    device_edits = C.route_edits(registry, f.table("device_edits"), f.sources)
    bounds = f.table("bound_edits")
    routed = C.route_edits(registry, bounds.select("edit_id", "device_id", "requested_at"), f.sources)
    records, bad_bounds = C.upsert_device_thresholds(f.device_thresholds, global_config(f), bounds, routed)
    changes = C.device_changes(device_edits).join(C.threshold_changes(records, routed), ["device_id", "source"], "full_outer")
    edited = C.edit_registry(registry, changes, f.sources)
    changed = {r["source"] for r in changes.select("source").distinct().collect()}  # names of sources

    reason = F.coalesce("reason", F.lit("rejected_batch"))
    bad_devices = device_edits.filter(F.col("outcome").startswith("rejected")).select("edit_id", F.col("outcome").alias("reason"))
    rejected = [df.select(F.lit(kind).alias("kind"), "edit_id", reason.alias("reason")) for kind, df in (
        ("settings", bad_settings), ("device", bad_devices), ("thresholds", bad_bounds))]

    save_version(settings.withColumnRenamed("last_updated", "updated_at"), f.base_dir, "sensor_settings")
    for source in f.sources:
        if source.name in changed:
            mine = edited.filter(F.col("source") == F.lit(source.name)).select("device_key", "doc")
            save_version(mine, f.base_dir, source.registry_table)
    save_version(rejected[0].unionByName(rejected[1]).unionByName(rejected[2]), f.base_dir, "rejected_edits")


def apply_fleet_edits(spark: SparkSession, base_dir: str, edited: bool = False) -> DataFrame:
    """Save all requested changes, then the state of every device under the saved settings and registries.

    The changes apply to the landed tables, or with ``edited`` to the newest saved versions.
    """
    save_fleet_edits(Fleet(spark, base_dir, edited=edited))
    f = Fleet(spark, base_dir, edited=True)
    graded = FL.grade_snapshot(snapshot(f), f.device_thresholds, global_config(f))
    connection = FL.connection_expr(F.col("ts"), REPORT_AS_OF)
    seen = F.col("ts").isNotNull() | (F.size("sensors") > 0)
    return graded.select(
        "device_id", "alias", "registered", "location", connection.alias("connection"),
        F.when(connection == "online", F.col("health")).otherwise("offline").alias("status"), F.when(seen, F.col("health")).alias("grade"))
