"""Registry jobs: normalized and merged devices, thresholds, ingest and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions.fields import UNKNOWN_DEVICE
from shoal.operators import normalize as N
from shoal.operators import registry as R
from shoal.plans.context import Fleet
from shoal.sources.sinks import replace_table, table_location

DEVICE_COLUMNS = ["device_id", "alias", "location", "source", "source_rank"]

CHECKED_ITEMS = ["timestamp", "device_id", "sensors", "registry_id", "registry_alias"]


def normalize_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.normalize_devices(Fleet(spark, base_dir).raw_registry)


def merge_registries(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fleet(spark, base_dir).devices


def merge_legacy_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.merge_legacy_thresholds(Fleet(spark, base_dir).raw_registry)


def normalize_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    return Fleet(spark, base_dir).device_thresholds


def ingest_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the devices table and the device thresholds table and return the
    devices as written. Documents that are not JSON objects are also quarantined;
    their devices stay known by id."""
    f = Fleet(spark, base_dir)
    raw = f.raw_registry
    bad = raw.filter(F.json_object_keys(F.col("doc")).isNull()).select("source", "device_key", "doc", F.lit("not_a_json_object").alias("reason"))
    devices_path = replace_table(R.merge_registries(raw), table_location(spark, "devices"))
    replace_table(R.normalize_thresholds(raw), table_location(spark, "device_thresholds"))
    replace_table(bad, table_location(spark, "registry_quarantine"))
    return spark.read.parquet(devices_path).select(*DEVICE_COLUMNS)


def schema_provenance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which dialect fields each merged device's winning document carries."""
    f = Fleet(spark, base_dir)
    flags = R.registry_doc_fields(f.raw_registry).select(
        "device_id", "has_alias", "has_nombre", "has_location", "has_ubicacion")
    devices = f.devices
    total = devices.count()
    return devices.join(flags, "device_id").select(
        "device_id", "source", "alias", "location", "has_alias", "has_nombre", "has_location", "has_ubicacion",
        F.lit(total).cast("bigint").alias("total"))


def source_profile(spark: SparkSession, base_dir: str, recent: int = 5000) -> DataFrame:
    """Per source: registry size, telemetry size and the raw device ids (both
    dialect fields, present and not null) in its ``recent`` newest documents.

    The newest documents of each source are a distributed top-k.
    """
    f = Fleet(spark, base_dir)
    order = [F.col("ts").desc_nulls_last(), F.col("record_id").desc(), F.col("seq").desc()]
    norm = N.normalize_telemetry(f.raw_telemetry, f.offset, keep=["doc"])
    tops = None
    for s in f.sources:
        top = norm.filter(F.col("source") == F.lit(s.name)).orderBy(*order).limit(recent)
        tops = top if tops is None else tops.unionByName(top)
    ids = tops.select(
        "source",
        F.explode(F.array(
            F.get_json_object(F.col("doc"), "$.device_id"),
            F.get_json_object(F.col("doc"), "$.dispositivo_id"),
        )).alias("id"),
    )
    recent_ids = ids.groupBy("source").agg(F.sort_array(F.collect_set("id")).alias("recent_ids"))
    telemetry = f.raw_telemetry.groupBy("source").agg(F.count(F.lit(1)).alias("telemetry_docs"))
    registry = f.raw_registry.groupBy("source").agg(F.count(F.lit(1)).alias("registry_docs"))
    listed = f.table("source_list").select("source")
    return (
        listed.join(registry, "source", "left")
        .join(telemetry, "source", "left")
        .join(recent_ids, "source", "left")
        .select(
            "source",
            F.coalesce("registry_docs", F.lit(0)).alias("registry_docs"),
            F.coalesce("telemetry_docs", F.lit(0)).alias("telemetry_docs"),
            F.size(F.coalesce("recent_ids", F.array().cast("array<string>"))).cast("bigint").alias("n_recent_ids"),
            F.coalesce("recent_ids", F.array().cast("array<string>")).alias("recent_ids"),
        )
    )


def integration_checklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per configured source, how many of its documents have each field that the fleet jobs need."""
    f = Fleet(spark, base_dir)
    time = N.parse_timestamps(f.raw_telemetry, f.offset).select("source", F.col("ts").isNotNull().alias("timestamp"))
    readings = f.readings.select("source", (F.col("device_id") != F.lit(UNKNOWN_DEVICE)).alias("device_id"),
                                 (F.size("sensors") > 0).alias("sensors"))
    # A document without either name is displayed by its key.
    named = R.has_alias(F.col("doc"))
    registry = f.raw_registry.select("source", (F.col("device_key") != "").alias("registry_id"), named.alias("registry_alias"))
    rows = f.table("source_list").select("source", F.explode(F.array(*map(F.lit, CHECKED_ITEMS))).alias("item"))
    counts = None
    for table in (time, readings, registry):
        names = [c for c in table.columns if c != "source"]
        part = table.groupBy("source").agg(F.count(F.lit(1)).alias("total"), *[F.count_if(c).alias(c) for c in names])
        part = part.unpivot(["source", "total"], names, "item", "passed")
        counts = part if counts is None else counts.unionByName(part)
    number = [F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "passed")]
    return rows.join(counts, ["source", "item"], "left").select("source", "item", *number).withColumn(
        "failed", F.col("total") - F.col("passed"))
