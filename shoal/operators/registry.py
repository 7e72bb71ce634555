"""Device registries: normalization, merge across sources and per-device thresholds.

Registries are device-sized (one document per device and source), far smaller
than telemetry, but they still run as ordinary distributed jobs: the merge is a
window over ``device_id`` and thresholds are reshaped with joins and
aggregations, never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoal.functions.documents import (
    dict_entries,
    is_number,
    is_object,
    is_string,
    nonempty,
    parse_registry_doc,
    variant_text,
)

UNKNOWN_LOCATION = "Desconocido"

# Threshold fields a device record may carry, in display order.
BOUND_FIELDS = [
    "min", "max", "optimal_min", "optimal_max", "critical_min", "critical_max", "min_value", "max_value",
]

# Flat threshold keys name the sensor before the last underscore; these sensor
# spellings are mapped (nested records are taken as named).
FLAT_SENSOR_ALIASES = {"temp": "temperature", "temperatura": "temperature"}


def normalize_devices(raw_registry: DataFrame) -> DataFrame:
    """One row per registry document: ``source, source_rank, device_id, alias, location``.

    alias is the first non-empty of alias, nombre, else the id; location the
    first non-empty of location, ubicacion, else 'Desconocido'. Texts are kept
    byte for byte (white space is not trimmed).
    """
    p = parse_registry_doc(F.col("doc"))
    return raw_registry.select(
        "source", "source_rank", F.col("device_key").alias("device_id"), p.alias("_p")
    ).select(
        "source",
        "source_rank",
        "device_id",
        F.coalesce(
            nonempty(variant_text(F.col("_p.alias"))), nonempty(variant_text(F.col("_p.nombre"))), F.col("device_id")
        ).alias("alias"),
        F.coalesce(
            nonempty(variant_text(F.col("_p.location"))),
            nonempty(variant_text(F.col("_p.ubicacion"))),
            F.lit(UNKNOWN_LOCATION),
        ).alias("location"),
    )


def has_alias(doc: Column) -> Column:
    """Whether a registry document names its device: a non-empty alias or nombre."""
    p = parse_registry_doc(doc)
    names = [nonempty(variant_text(p[name])) for name in ("alias", "nombre")]
    return F.json_object_keys(doc).isNotNull() & F.coalesce(*names).isNotNull()


def winning_documents(raw_registry: DataFrame) -> DataFrame:
    """Per device id, the registry row of the lowest-rank source, whole.

    Empty ids are dropped. Ranks are unique per source and ids unique within a
    source, so the winner is deterministic.
    """
    w = Window.partitionBy("device_key").orderBy(F.col("source_rank").asc(), F.col("source").asc())
    return (
        raw_registry.filter(F.col("device_key") != F.lit(""))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def merge_registries(raw_registry: DataFrame) -> DataFrame:
    """One registry for the fleet: ``device_id, alias, location, source, source_rank``.

    The first source's whole record wins per id; fields are never mixed across
    sources, even when the winning record's own fields were empty.
    """
    return normalize_devices(winning_documents(raw_registry)).select(
        "device_id", "alias", "location", "source", "source_rank"
    )


def registry_doc_fields(raw_registry: DataFrame) -> DataFrame:
    """Winning documents with their presence flags for the dialect fields."""
    keys = F.json_object_keys(F.col("doc"))
    return winning_documents(raw_registry).select(
        F.col("device_key").alias("device_id"),
        "source",
        "source_rank",
        "doc",
        F.coalesce(F.array_contains(keys, "alias"), F.lit(False)).alias("has_alias"),
        F.coalesce(F.array_contains(keys, "nombre"), F.lit(False)).alias("has_nombre"),
        F.coalesce(F.array_contains(keys, "location"), F.lit(False)).alias("has_location"),
        F.coalesce(F.array_contains(keys, "ubicacion"), F.lit(False)).alias("has_ubicacion"),
    )


def _threshold_entries(doc: Column, field: str) -> Column:
    """Entries of one threshold object, document order kept, with their raw JSON text.

    A field that is not a JSON object counts as empty.
    """
    typed = F.from_json(doc, f"{field} map<string, variant>")[field]
    texts = F.map_from_entries(dict_entries(F.from_json(doc, f"{field} map<string, string>")[field]))
    return F.coalesce(
        F.transform(
            dict_entries(typed),
            lambda e: F.struct(
                e["key"].alias("key"),
                e["value"].alias("value"),
                F.when(is_string(e["value"]), F.to_json(e["value"]))
                .otherwise(F.coalesce(F.element_at(texts, e["key"]), F.lit("null"))).alias("value_json"),
            ),
        ),
        F.array().cast("array<struct<key:string,value:variant,value_json:string>>"),
    )


def merged_threshold_entries(raw_registry: DataFrame) -> DataFrame:
    """Per winning document, the entries of ``umbrales`` overlaid on legacy ``thresholds``.

    Result: ``device_id, pos, key, value (variant), value_json, from_legacy``;
    ``umbrales`` keys come first in document order, then the legacy keys that
    ``umbrales`` lacks. Keys compare exactly.
    """
    docs = winning_documents(raw_registry).select(
        F.col("device_key").alias("device_id"),
        _threshold_entries(F.col("doc"), "umbrales").alias("cur"),
        _threshold_entries(F.col("doc"), "thresholds").alias("old"),
    )
    legacy_only = F.filter(
        F.col("old"), lambda e: ~F.exists(F.col("cur"), lambda c: c["key"] == e["key"])
    )
    tagged = F.concat(
        F.transform(F.col("cur"), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"),
                                                     e["value_json"].alias("value_json"),
                                                     F.lit(False).alias("from_legacy"))),
        F.transform(legacy_only, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"),
                                                   e["value_json"].alias("value_json"),
                                                   F.lit(True).alias("from_legacy"))),
    )
    return docs.select("device_id", F.posexplode(tagged).alias("pos", "e")).select(
        "device_id", "pos", "e.key", "e.value", "e.value_json", "e.from_legacy"
    )


def merge_legacy_thresholds(raw_registry: DataFrame) -> DataFrame:
    """``device_id, key, value_json, from_legacy`` for the merged threshold object."""
    return merged_threshold_entries(raw_registry).select("device_id", "key", "value_json", "from_legacy")


def bound_value(v: Column) -> Column:
    """A threshold bound as double: numbers and numeric text, else null."""
    return F.when(is_number(v), F.call_function("try_variant_get", v, F.lit("$"), F.lit("double"))).when(
        is_string(v), F.call_function("try_variant_get", v, F.lit("$"), F.lit("string")).try_cast("double")
    )


def normalize_thresholds(raw_registry: DataFrame) -> DataFrame:
    """Per-device threshold records in long form.

    Keys are applied in order. An object value sets the record of the sensor
    named by its key, replacing anything earlier. A scalar key with an
    underscore splits at its last underscore into sensor and parameter (sensor
    ``temp`` or ``temperatura`` becomes ``temperature``); ``min`` and ``max``
    set those fields, any other parameter goes to ``extra``; later keys
    overwrite earlier fields. Scalar keys without an underscore are dropped.

    Columns: ``device_id, sensor, <BOUND_FIELDS>, extra map<string,string>, is_empty``.
    """
    e = merged_threshold_entries(raw_registry)
    obj = is_object(F.col("value"))
    flat_sensor = F.regexp_extract(F.col("key"), r"^(.*)_([^_]*)$", 1)
    for alias, canonical in FLAT_SENSOR_ALIASES.items():
        flat_sensor = F.when(flat_sensor == F.lit(alias), F.lit(canonical)).otherwise(flat_sensor)
    events = e.filter(obj | F.col("key").contains("_")).select(
        "device_id",
        "pos",
        "value",
        "value_json",
        obj.alias("is_obj"),
        F.when(obj, F.col("key")).otherwise(flat_sensor).alias("sensor"),
        F.when(obj, F.lit(None).cast("string"))
        .otherwise(F.regexp_extract(F.col("key"), r"^(.*)_([^_]*)$", 2)).alias("param"),
    )
    # Every step below groups by device first, so one hash partitioning on the
    # device id serves all of them without further shuffles.
    events = events.repartition("device_id")
    # Events after the last whole-record replacement are the ones that count.
    w = Window.partitionBy("device_id", "sensor")
    live = events.withColumn(
        "_base", F.max(F.when(F.col("is_obj"), F.col("pos"))).over(w)
    ).filter(F.col("_base").isNull() | (F.col("pos") >= F.col("_base")))

    # The replacing object's own fields, as (param, value, pos) entries, so that
    # later flat keys overwrite them by position.
    obj_entries = F.when(
        F.col("is_obj"),
        F.transform(
            F.map_entries(F.from_json(F.col("value_json"), "map<string, variant>")),
            lambda kv: F.struct(kv["key"].alias("param"), kv["value"].alias("value")),
        ),
    ).otherwise(F.array(F.struct(F.col("param").alias("param"), F.col("value").alias("value"))))
    params = live.select(
        "device_id", "sensor", "pos", F.explode_outer(obj_entries).alias("kv")
    ).select("device_id", "sensor", "pos", F.col("kv.param").alias("param"), F.col("kv.value").alias("value"))
    # Last write per parameter wins; an empty record keeps one row with no parameter.
    wp = Window.partitionBy("device_id", "sensor", "param").orderBy(F.col("pos").desc())
    ranked = params.withColumn("_last", F.col("param").isNotNull() & (F.row_number().over(wp) == 1))
    last = F.col("_last")
    text = F.when(is_string(F.col("value")), F.call_function("try_variant_get", F.col("value"), F.lit("$"),
                                                             F.lit("string"))).otherwise(F.to_json(F.col("value")))
    agg = [F.max(F.when(last & (F.col("param") == F.lit(f)), bound_value(F.col("value")))).alias(f)
           for f in BOUND_FIELDS]
    extra = F.collect_list(F.when(last & ~F.col("param").isin(*BOUND_FIELDS),
                                  F.struct(F.col("param").alias("key"), text.alias("value"))))
    return ranked.groupBy("device_id", "sensor").agg(
        *agg, F.map_from_entries(extra).alias("extra"), F.count_if(last).alias("_n")
    ).select(
        "device_id",
        "sensor",
        *BOUND_FIELDS,
        F.coalesce(F.col("extra"), F.create_map().cast("map<string,string>")).alias("extra"),
        (F.col("_n") == 0).alias("is_empty"),
    )
