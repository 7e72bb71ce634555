"""Global sensor settings and per-device edits as bulk table operations.

Each operator takes the current table and a table of requested changes and
returns the next version, so a whole fleet is edited in one job; saving is a
write of a new version, never an in-place update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.json_text import edit_documents
from shoal.functions.sensors import strip_space
from shoal.functions.text import format_sensor_name
from shoal.operators.registry import FLAT_SENSOR_ALIASES
from shoal.sources.catalog import CATALOG_COLUMNS
from shoal.sources.tables import Source

CONFIG_FIELDS = ["label", "unit", "min", "max", "optimal_min", "optimal_max"]

# Generic record for a detected sensor the catalog does not know.
GENERIC_BANDS = {"min": 0.0, "max": 100.0, "optimal_min": 20.0, "optimal_max": 80.0}


def clean_sensor(c: Column) -> Column:
    """Sensor name as edits are keyed: lowercased and stripped."""
    return strip_space(F.lower(c))


def resolve_sensor_config(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """The configuration in force: the stored rows when there is any, else the whole catalog.

    The two are never mixed. Deciding which is a one-row probe of the stored
    table.
    """
    if not stored.isEmpty():
        return stored.select(*CATALOG_COLUMNS, F.lit("stored").alias("origin"))
    return catalog.select(*CATALOG_COLUMNS, F.lit("catalog").alias("origin"))


def validate_sensor_config(edits: DataFrame) -> DataFrame:
    """Check global sensor changes: all six fields present and
    ``min <= optimal_min <= optimal_max <= max`` (equal neighbours allowed)."""
    missing = F.lit(False)
    for f in CONFIG_FIELDS:
        missing = missing | F.col(f).isNull()
    ordered = (F.col("min") <= F.col("optimal_min")) & (F.col("optimal_min") <= F.col("optimal_max")) & (
        F.col("optimal_max") <= F.col("max")
    )
    reason = F.when(missing, F.lit("missing_field")).when(~ordered, F.lit("bounds_order"))
    return edits.select(
        "edit_id", "batch_id", clean_sensor(F.col("sensor")).alias("sensor"),
        reason.isNull().alias("valid"), reason.alias("reason"),
    )


DEVICE_BOUNDS = ["critical_min", "min_value", "max_value", "critical_max"]


def device_threshold_error() -> Column:
    """First failing pair of ``critical_min < min_value < max_value < critical_max``."""
    col = F.col
    missing = F.lit(False)
    for f in DEVICE_BOUNDS:
        missing = missing | col(f).isNull()
    return (
        F.when(missing, F.lit("missing_bound"))
        .when(col("critical_min") >= col("min_value"), F.lit("Crit Min >= Opt Min"))
        .when(col("min_value") >= col("max_value"), F.lit("Opt Min >= Opt Max"))
        .when(col("max_value") >= col("critical_max"), F.lit("Opt Max >= Crit Max"))
    )


def validate_device_thresholds(edits: DataFrame) -> DataFrame:
    """Check per-device bound changes for strictly increasing bounds (equal bounds fail)."""
    err = device_threshold_error()
    return edits.select("edit_id", "device_id", "sensor", err.isNull().alias("valid"), err.alias("error"))


def upsert_sensor_config(config: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply batches of whole-record changes to the global configuration.

    A batch with any invalid edit is rejected whole. Within an accepted batch
    the latest edit per sensor wins (requested_at, then edit_id); a later batch
    replaces an earlier one. ``last_updated`` is the batch's latest
    requested_at; untouched records keep ``updated_at``.

    Returns ``(next_config, rejected_edits)``; the second lists every edit of a
    rejected batch with the reason of each failing edit.
    """
    checked = validate_sensor_config(edits).select("edit_id", "valid", "reason")
    e = edits.join(checked, "edit_id").withColumn("sensor", clean_sensor(F.col("sensor")))
    batches = e.groupBy("batch_id").agg(
        F.bool_and("valid").alias("_ok"), F.max("requested_at").alias("_batch_at")
    )
    e = e.join(batches, "batch_id")
    accepted = e.filter(F.col("_ok"))
    order = F.struct("batch_id", "requested_at", "edit_id")
    rec = F.struct(*CONFIG_FIELDS, F.col("_batch_at").alias("last_updated"), F.col("batch_id").alias("last_batch"))
    latest = accepted.groupBy("sensor").agg(F.max_by(rec, order).alias("_r")).select(
        "sensor", *[F.col("_r")[f].alias(f) for f in CONFIG_FIELDS + ["last_updated", "last_batch"]]
    )
    base = config.select(
        *CATALOG_COLUMNS,
        (F.col("updated_at") if "updated_at" in config.columns else F.lit(None).cast("timestamp")).alias("last_updated"),
        (F.col("last_batch") if "last_batch" in config.columns else F.lit(None).cast("bigint")).alias("last_batch"),
    )
    kept = base.join(latest.select("sensor"), "sensor", "left_anti")
    result = kept.unionByName(latest.select(*base.columns))
    rejected = e.filter(~F.col("_ok")).select("batch_id", "edit_id", "sensor", "valid", "reason")
    return result, rejected


def delete_sensor_config(config: DataFrame, sensors: list[str] | None = None) -> DataFrame:
    """Remove the named sensors (exact match); absent names change nothing.
    ``sensors=None`` deletes everything, after which the catalog is in force."""
    if sensors is None:
        return config.limit(0)
    return config.filter(~F.col("sensor").isin(*sensors))


def default_sensor_config(sensors: DataFrame, catalog: DataFrame) -> DataFrame:
    """A record for every detected sensor: the catalog's, else generic defaults
    (title-cased label, no unit, critical 0 to 100, optimal 20 to 80)."""
    cat = catalog.select(*CATALOG_COLUMNS, F.lit(True).alias("from_catalog"))
    j = sensors.select("sensor").join(cat, "sensor", "left")
    hit = F.coalesce(F.col("from_catalog"), F.lit(False))
    generic_label = F.initcap(F.replace(F.col("sensor"), F.lit("_"), F.lit(" ")))
    return j.select(
        "sensor",
        F.when(hit, F.col("label")).otherwise(generic_label).alias("label"),
        F.when(hit, F.col("unit")).otherwise(F.lit("")).alias("unit"),
        *[F.when(hit, F.col(k)).otherwise(F.lit(v)).alias(k) for k, v in GENERIC_BANDS.items()],
        hit.alias("from_catalog"),
    ).select("sensor", "label", "unit", "min", "max", "optimal_min", "optimal_max", "from_catalog")


def sync_sensor_config(stored: DataFrame, detected: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add default records for detected sensors the stored configuration lacks.

    Stored records are never overwritten. While nothing is stored the catalog
    is in force and nothing is added.
    """
    cols = CATALOG_COLUMNS
    if stored.isEmpty():
        return stored.select(*cols, F.lit(False).alias("added"))
    missing = detected.select("sensor").join(stored.select("sensor"), "sensor", "left_anti")
    added = default_sensor_config(missing, catalog).select(*cols, F.lit(True).alias("added"))
    return stored.select(*cols, F.lit(False).alias("added")).unionByName(added)


def route_edits(raw_registry: DataFrame, edits: DataFrame, sources: list[Source]) -> DataFrame:
    """Each edit with the source it routes to and its outcome.

    Owner: the lowest-rank source whose registry holds the id. A read-only
    owner gives 'rejected_read_only'. An id held nowhere is 'created' in the
    lowest-rank writable source ('rejected_no_writable' when there is none);
    later edits of that device, in (requested_at, edit_id) order, find it there
    and are 'updated'. Otherwise 'updated' in the owner.
    """
    w = Window.partitionBy("device_key").orderBy("source_rank", "source")
    owners = (
        raw_registry.filter(F.col("device_key").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select(F.col("device_key").alias("device_id"), F.col("source").alias("_owner"))
    )
    writable_names = [s.name for s in sources if s.writable]
    creators = sorted((s for s in sources if s.writable), key=lambda s: s.rank)
    new_name = creators[0].name if creators else None
    owner_writable = F.col("_owner").isin(*writable_names) if writable_names else F.lit(False)
    outcome = (
        F.when(F.col("_owner").isNull() & F.lit(new_name is None), F.lit("rejected_no_writable"))
        .when(F.col("_owner").isNull(), F.lit("created"))
        .when(~owner_writable, F.lit("rejected_read_only"))
        .otherwise(F.lit("updated"))
    )
    first = Window.partitionBy("device_id").orderBy("requested_at", "edit_id")
    return (
        edits.join(owners, "device_id", "left")
        .withColumn("outcome", outcome)
        .withColumn(
            "outcome",
            F.when((F.col("outcome") == "created") & (F.row_number().over(first) > 1), F.lit("updated"))
            .otherwise(F.col("outcome")),
        )
        .withColumn("source", F.coalesce(F.col("_owner"), F.lit(new_name).cast("string")))
        .drop("_owner")
    )


def upsert_devices(
    raw_registry: DataFrame, edits: DataFrame, sources: list[Source]
) -> tuple[DataFrame, DataFrame]:
    """Apply alias and location changes to the registries, routed by :func:`route_edits`.

    A non-null alias or location replaces that field (empty and blank texts
    included); null leaves it; other document fields are kept.

    Returns ``(outcomes, next_registry)``: one outcome row per edit
    (``edit_id, device_id, source, outcome``) and the registry documents after
    the accepted edits (``source, source_rank, device_key, doc``), untouched
    documents kept byte for byte.
    """
    o = route_edits(raw_registry, edits, sources)
    outcomes = o.select("edit_id", "device_id", "source", "outcome")
    return outcomes, edit_registry(raw_registry, device_changes(o), sources)


def device_changes(routed: DataFrame) -> DataFrame:
    """The last accepted alias and location of each device: ``device_id, source, fields``."""
    order = F.struct("requested_at", "edit_id")
    accepted = routed.filter(F.col("outcome").isin("created", "updated"))
    last = accepted.groupBy("device_id", "source").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in ("alias", "location")])
    fields = F.create_map(F.lit("alias"), F.col("alias"), F.lit("location"), F.col("location"))
    return last.select("device_id", "source", F.map_filter(fields, lambda k, v: v.isNotNull()).alias("fields"))


def threshold_changes(records: DataFrame, routed: DataFrame) -> DataFrame:
    """The new threshold records of each device: ``device_id, source, records``."""
    numbers = F.struct("min", "max", "optimal_min", "optimal_max", *DEVICE_BOUNDS)
    record = F.struct("sensor", F.to_json(numbers).alias("bounds"), F.to_json("extra").alias("extra"))
    owners = routed.filter(F.col("outcome").isin("created", "updated")).select("device_id", "source").distinct()
    return records.join(owners, "device_id").groupBy("device_id", "source").agg(F.array_sort(F.collect_list(record)).alias("records"))


def edit_registry(raw_registry: DataFrame, changes: DataFrame, sources: list[Source]) -> DataFrame:
    """The registry documents after ``changes`` (``device_id, source`` and ``fields`` or ``records`` or both).

    Devices that the source lacks are created. Untouched documents, fields and
    threshold entries keep their exact text.
    """
    edits = changes.select(F.col("device_id").alias("device_key"), "source", F.to_json(F.struct(
        *[c for c in ("fields", "records") if c in changes.columns])).alias("_changes"))
    rank_of = F.create_map(*[x for s in sources for x in (F.lit(s.name), F.lit(s.rank))])
    rank = F.coalesce("source_rank", F.element_at(rank_of, F.col("source")).cast("int")).alias("source_rank")
    doc = F.coalesce("doc", F.to_json(F.struct(F.col("device_key").alias("_id"))))
    edited = raw_registry.join(edits, ["device_key", "source"], "right").select(
        "source", rank, "device_key", edit_documents(FLAT_SENSOR_ALIASES)(doc, F.col("_changes")).alias("doc"))
    untouched = raw_registry.join(edits, ["device_key", "source"], "left_anti")
    return untouched.select(*edited.columns).unionByName(edited)


def upsert_device_thresholds(
    device_thresholds: DataFrame,
    sensor_config: DataFrame,
    edits: DataFrame,
    routed: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Apply per-device bound changes.

    Invalid edits and edits whose device routes to a read-only source (or to no
    writable source) are skipped. Per device and sensor (lowercased, stripped)
    the last accepted edit (requested_at, then edit_id) wins. Its record copies
    the device's current record for that sensor, else the global record, else
    nothing; then the four bounds come from the edit and the label is the
    sensor's display name. ``extra`` holds the record's label and other fields.

    ``routed`` holds ``edit_id, outcome`` as :func:`route_edits` gives them.
    Returns ``(records, rejected)``, the second with a reason per skipped edit.
    """
    e = (
        edits.withColumn("sensor", clean_sensor(F.col("sensor")))
        .withColumn("_error", device_threshold_error())
        .join(routed.select("edit_id", "outcome"), "edit_id", "left")
    )
    reason = F.coalesce(F.col("_error"), F.when(F.col("outcome").startswith("rejected"), F.col("outcome")))
    e = e.withColumn("reason", reason)
    rejected = e.filter(F.col("reason").isNotNull()).select("edit_id", "device_id", "sensor", "reason")
    ok = e.filter(F.col("reason").isNull())
    rec = F.struct("edit_id", *DEVICE_BOUNDS)
    last = (
        ok.groupBy("device_id", "sensor")
        .agg(F.max_by(rec, F.struct("requested_at", "edit_id")).alias("_r"))
        .select("device_id", "sensor", "_r.*")
    )
    w = Window.partitionBy("device_id", "_key").orderBy(F.col("_orig").desc())
    dev = (
        device_thresholds.select(
            "device_id", F.col("sensor").alias("_orig"), F.lower("sensor").alias("_key"),
            F.col("min").alias("_d_min"), F.col("max").alias("_d_max"),
            F.col("optimal_min").alias("_d_omin"), F.col("optimal_max").alias("_d_omax"),
            F.col("extra").alias("_d_extra"),
        )
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select(F.col("device_id"), F.col("_key").alias("sensor"), F.lit(True).alias("_dev"),
                "_d_min", "_d_max", "_d_omin", "_d_omax", "_d_extra")
    )
    glob = sensor_config.select(
        "sensor", F.col("min").alias("_g_min"), F.col("max").alias("_g_max"),
        F.col("optimal_min").alias("_g_omin"), F.col("optimal_max").alias("_g_omax"),
        F.create_map(F.lit("unit"), F.col("unit")).alias("_g_extra"),
    )
    j = last.join(dev, ["device_id", "sensor"], "left").join(glob, "sensor", "left")
    from_dev = F.coalesce(F.col("_dev"), F.lit(False))

    def pick(d: str, g: str) -> Column:
        return F.when(from_dev, F.col(d)).otherwise(F.col(g))

    label = format_sensor_name(F.col("sensor"))
    copied = F.coalesce(pick("_d_extra", "_g_extra"), F.create_map().cast("map<string,string>"))
    records = j.select(
        "device_id", "sensor", "edit_id",
        label.alias("label"),
        *DEVICE_BOUNDS,
        pick("_d_min", "_g_min").alias("min"),
        pick("_d_max", "_g_max").alias("max"),
        pick("_d_omin", "_g_omin").alias("optimal_min"),
        pick("_d_omax", "_g_omax").alias("optimal_max"),
        F.map_concat(F.map_filter(copied, lambda k, v: k != F.lit("label")), F.create_map(F.lit("label"), label)).alias("extra"),
    )
    return records, rejected


def apply_threshold_records(device_thresholds: DataFrame, records: DataFrame) -> DataFrame:
    """Device thresholds with each edited (device, sensor) record replaced by the new one."""
    edited = records.select("device_id", F.col("sensor").alias("_key"))
    kept = device_thresholds.withColumn("_key", F.lower("sensor")).join(
        edited, ["device_id", "_key"], "left_anti").drop("_key")
    new = records.select(
        "device_id", "sensor", "min", "max", "optimal_min", "optimal_max", "critical_min", "critical_max",
        "min_value", "max_value", "extra",
        F.lit(False).alias("is_empty"),
    )
    return kept.unionByName(new.select(*kept.columns))
