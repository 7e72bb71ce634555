"""Raw documents to normalized readings and devices.

``normalize_telemetry`` is the one normalizer used on every path (status,
trends, history, ingest and streaming), so both dialects, every time encoding
and every payload shape are handled the same everywhere. It is a single
projection: no shuffle, no Python, and it runs per file split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoal.functions.documents import (
    PAYLOAD_VARIANT_SCHEMA,
    is_json_object_doc,
    may_hold,
    parse_telemetry_doc,
    variant_type,
)
from shoal.functions.fields import (
    device_id_field,
    normalize_alerts,
    record_id,
    resolve_device_id,
    resolve_location,
)
from shoal.functions.sensors import coerce_sensor_map, empty_sensor_map, last_wins_map, sensor_entries
from shoal.functions.times import (
    DEFAULT_OFFSET,
    local_time,
    parse_time_parts,
    parts_from_inputs,
    time_inputs,
    unwrap_date,
)

READING_COLUMNS = [
    "source", "source_rank", "seq", "record_id", "device_id", "ts", "location", "sensors", "alerts",
]


def _truthy(v: Column) -> Column:
    """Python truthiness of a non-object JSON value (empty list, '', 0, false and null are false)."""
    kind = variant_type(v)
    num = F.call_function("try_variant_get", v, F.lit("$"), F.lit("double"))
    return F.coalesce(
        F.when(kind.startswith("ARRAY"), F.size(F.call_function("try_variant_get", v, F.lit("$"), F.lit("array<variant>"))) > 0)
        .when(kind == F.lit("STRING"), F.length(F.call_function("try_variant_get", v, F.lit("$"), F.lit("string"))) > 0)
        .when(kind == F.lit("BOOLEAN"), F.call_function("try_variant_get", v, F.lit("$"), F.lit("boolean")))
        .when(kind == F.lit("VOID"), F.lit(False))
        .when(num.isNotNull(), num != F.lit(0.0))
        .otherwise(F.lit(True)),
        F.lit(False),
    )


def payload_choice(p: Column, doc: Column) -> tuple[Column, Column]:
    """(usable, map) of a parsed document's sensor payload.

    The payload is ``sensors`` when non-empty, else ``datos``; it is usable
    when the document is a JSON object and the chosen field is an object (or
    absent). A field of the wrong shape nulls its typed map, so only those
    documents are read again as variants to tell which field it was.
    """
    is_obj = is_json_object_doc(p)
    doubtful = is_obj & (p["sensors"].isNull() & may_hold(doc, "sensors") | p["datos"].isNull() & may_hold(doc, "datos"))
    alt = F.when(doubtful, F.from_json(doc, PAYLOAD_VARIANT_SCHEMA))
    sensors_bad = doubtful & p["sensors"].isNull() & alt["sensors"].isNotNull() & ~F.coalesce(
        F.call_function("is_variant_null", alt["sensors"]), F.lit(True))
    datos_bad = doubtful & p["datos"].isNull() & alt["datos"].isNotNull() & ~F.coalesce(
        F.call_function("is_variant_null", alt["datos"]), F.lit(True))
    use_sensors = F.coalesce(F.size(p["sensors"]) > 0, F.lit(False)) | (sensors_bad & _truthy(alt["sensors"]))
    ok = is_obj & F.when(use_sensors, ~sensors_bad).otherwise(~datos_bad)
    return ok, F.when(use_sensors, p["sensors"]).otherwise(p["datos"])


def with_parsed_doc(raw: DataFrame, doc_col: str = "doc") -> DataFrame:
    """Add ``_p`` (the parsed envelope), then ``_payload``: the chosen sensor payload
    (``map``) and whether it is usable (``ok``). Two projections, so the parse
    is done once."""
    df = raw.withColumn("_p", parse_telemetry_doc(F.col(doc_col)))
    ok, payload = payload_choice(F.col("_p"), F.col(doc_col))
    return df.withColumn("_payload", F.struct(ok.alias("ok"), payload.alias("map")))


def seal(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Project ``columns`` through a one-row generator.

    Catalyst pushes filters below projections by substituting each column's
    defining expression into the filter. For document parsing that would
    re-parse the JSON once per reference in every later filter, so the
    normalized row is emitted by ``inline`` of a one-element array, which
    filters on its output cannot cross.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def normalize_telemetry(raw: DataFrame, offset: str = DEFAULT_OFFSET, keep: list[str] | None = None,
                        measured: bool = True) -> DataFrame:
    """Raw telemetry (``source, source_rank, seq, doc``) to one reading per row.

    * device_id: first non-empty of device_id, dispositivo_id, metadata.device_id, else 'unknown';
    * ts: naive local time at ``offset`` (see :mod:`shoal.functions.times`); null when
      the document is not a JSON object or its chosen payload is not an object;
    * location: non-empty location, else non-empty ubicacion, else 'Sin Asignar';
    * sensors: ``sensors`` when non-empty, else ``datos``, coerced to canonical numeric values;
    * alerts: list items as text, a string as one item, else empty;
    * record_id: the document ``_id`` as text, '' when absent.

    Repeated documents are kept: this is one row per landed row. ``keep`` names
    input columns to carry along (such as the raw ``doc``); without ``measured``
    the rows have no sensors and alerts. The work is staged in projections that
    each compute one step once and carry only small columns forward. Payloads
    come last, so filters on time or device spare the payloads of other rows.
    """
    keep = keep or []
    carry = ["source", "source_rank", "seq", *keep]
    p = F.col("_p")
    parsed = raw.select(*dict.fromkeys([*carry, "doc"]), parse_telemetry_doc(F.col("doc")).alias("_p"))
    ok, payload = payload_choice(p, F.col("doc"))
    measures = [payload.alias("_payload"), p["alerts"].alias("_alerts")] if measured else []
    fields = parsed.select(
        *carry,
        record_id(p).alias("record_id"),
        resolve_device_id(p).alias("device_id"),
        resolve_location(p).alias("location"),
        ok.alias("_ok"),
        *measures,
        unwrap_date(p["timestamp"]).alias("_tv"),
    )
    _, text, num = time_inputs(F.col("_tv"))
    small = [*carry, *[c for c in fields.columns if c not in [*carry, "_tv"]]]
    staged = fields.select(*small, text.alias("_tt"), num.alias("_tn")).select(
        *small, parts_from_inputs(F.col("_tt"), F.col("_tn")).alias("_parts"),
    )
    head = ["source", "source_rank", "seq", "record_id", "device_id", "ts", "location"]
    timed = seal(staged, [
        *[F.when(F.col("_ok"), local_time(F.col("_parts"), offset)).alias("ts") if c == "ts" else F.col(c) for c in head],
        *([F.when(F.col("_ok"), F.col("_payload")).alias("_payload"), F.col("_alerts")] if measured else []),
        *[F.col(c) for c in keep],
    ])
    if not measured:
        return timed
    entries = timed.select(*head, *keep, "_alerts", sensor_entries(F.col("_payload")).alias("_entries"))
    # Only the map is sealed: filters on the other columns pass it.
    mapped = entries.select(
        *head, *keep, "_alerts", F.inline(F.array(F.struct(last_wins_map(F.col("_entries")).alias("sensors")))))
    return mapped.select(*head, "sensors", normalize_alerts(F.col("_alerts")).alias("alerts"), *keep)


def resolve_device_ids(raw: DataFrame) -> DataFrame:
    """Device id of every document and the field that supplied it."""
    p = F.col("_p")
    return raw.withColumn("_p", parse_telemetry_doc(F.col("doc"))).select(
        "source", "seq", resolve_device_id(p).alias("device_id"), device_id_field(p).alias("id_field")
    )


def parse_timestamps(raw: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """Raw time text, whether it was an instant, and the local time of every document."""
    p = F.col("_p")
    parts = F.col("_t")
    return (
        raw.withColumn("_p", parse_telemetry_doc(F.col("doc")))
        .withColumn("_t", parse_time_parts(p["timestamp"]))
        .select(
            "source",
            "seq",
            F.to_json(p["timestamp"]).alias("raw"),
            parts["zoned"].alias("zoned"),
            local_time(parts, offset).alias("ts"),
        )
    )


def coerce_sensor_values(raw: DataFrame) -> DataFrame:
    """Usable numeric values of each payload under canonical names, and how many entries were dropped."""
    pay = F.col("_payload")
    m = F.when(pay["ok"], coerce_sensor_map(pay["map"])).otherwise(empty_sensor_map())
    n = F.coalesce(F.size(F.array_distinct(F.map_keys(F.when(pay["ok"], pay["map"])))), F.lit(0))
    n = F.when(n < 0, F.lit(0)).otherwise(n)
    return with_parsed_doc(raw).select(
        "source", "seq", m.alias("sensors"), (n - F.size(m)).cast("int").alias("dropped")
    )


def normalized_alerts(raw: DataFrame) -> DataFrame:
    """Alerts of every document as a list, its headline and whether there is any."""
    a = normalize_alerts(F.col("_p")["alerts"])
    return (
        raw.withColumn("_p", parse_telemetry_doc(F.col("doc")))
        .select("source", "seq", a.alias("alerts"))
        .select("source", "seq", "alerts", F.get(F.col("alerts"), 0).alias("headline"),
                (F.size("alerts") > 0).alias("has_alert"))
    )


def raw_sensor_keys(raw: DataFrame) -> DataFrame:
    """One row per entry of each document's chosen payload: ``raw_key``."""
    pay = F.col("_payload")
    return with_parsed_doc(raw).select(
        F.explode(F.array_distinct(F.map_keys(F.when(pay["ok"], pay["map"])))).alias("raw_key")
    )
