"""Envelope fields of telemetry documents: device id, location, record id, alerts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.functions.documents import nonempty

UNKNOWN_DEVICE = "unknown"
UNASSIGNED_LOCATION = "Sin Asignar"


def device_id_candidates(p: Column) -> list[tuple[str, Column]]:
    """Non-empty id candidates in priority order, as (field name, text)."""
    return [
        ("device_id", nonempty(p["device_id"])),
        ("dispositivo_id", nonempty(p["dispositivo_id"])),
        ("metadata", nonempty(F.element_at(p["metadata"], F.lit("device_id")))),
    ]


def resolve_device_id(p: Column) -> Column:
    """First non-empty of device_id, dispositivo_id, metadata.device_id, else 'unknown'.

    Nothing is trimmed or case-folded; null and missing count as empty; a
    non-string id counts as its JSON text.
    """
    return F.coalesce(*[c for _, c in device_id_candidates(p)], F.lit(UNKNOWN_DEVICE))


def device_id_field(p: Column) -> Column:
    """Name of the field that supplied the device id, null when none did."""
    expr = None
    for name, c in device_id_candidates(p):
        expr = F.when(c.isNotNull(), F.lit(name)) if expr is None else expr.when(c.isNotNull(), F.lit(name))
    return expr


def resolve_location(p: Column) -> Column:
    return F.coalesce(
        nonempty(p["location"]),
        nonempty(p["ubicacion"]),
        F.lit(UNASSIGNED_LOCATION),
    )


def record_id(p: Column) -> Column:
    """The document ``_id`` as text, '' when absent."""
    return F.coalesce(p["_id"], F.lit(""))


def normalize_alerts(a: Column) -> Column:
    """Alerts as ``array<string>``.

    A list gives its items as text (strings as themselves, anything else as its
    JSON text); a string, even empty, is one item; anything else is empty.
    """
    items = F.call_function("try_variant_get", a, F.lit("$"), F.lit("array<variant>"))
    as_text = F.transform(
        items,
        lambda x: F.when(
            F.call_function("schema_of_variant", x) == F.lit("STRING"),
            F.call_function("try_variant_get", x, F.lit("$"), F.lit("string")),
        ).otherwise(F.to_json(x)),
    )
    kind = F.call_function("schema_of_variant", a)
    return (
        F.when(kind.startswith("ARRAY"), as_text)
        .when(kind == F.lit("STRING"), F.array(F.call_function("try_variant_get", a, F.lit("$"), F.lit("string"))))
        .otherwise(F.array().cast("array<string>"))
    )
