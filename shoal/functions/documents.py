"""Column expressions that read raw telemetry and registry documents.

Telemetry lands as JSON text in two dialects. The envelope is parsed once
with ``from_json`` into a fixed struct; open-ended fields stay ``variant`` so a
new sensor, an odd time encoding or a stray alert shape never changes a
schema. The two payload fields are parsed as ``map<string, variant>`` because a
map keeps the document's key order, which decides "last entry wins" when two
spellings of one sensor collide (a variant object sorts its keys).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text fields are read as strings: a JSON string gives its text, any other
# value its JSON text, which is how ids and locations of other types count.
TELEMETRY_DOC_SCHEMA = (
    "_id string, device_id string, dispositivo_id string, metadata map<string, string>, "
    "timestamp variant, location string, ubicacion string, "
    "sensors map<string, variant>, datos map<string, variant>, alerts variant"
)

# Second look at a document whose payload field was not an object: the typed
# parse nulls the whole map, so the raw shape is read again as variants.
PAYLOAD_VARIANT_SCHEMA = "sensors variant, datos variant"

REGISTRY_DOC_SCHEMA = (
    "_id variant, alias variant, nombre variant, location variant, ubicacion variant, "
    "umbrales map<string, variant>, thresholds map<string, variant>, "
    "_corrupt_record string"
)

REGISTRY_RAW_SCHEMA = "umbrales variant, thresholds variant"


def parse_object(doc: Column, schema: str) -> Column:
    """The fields of a JSON document; null when it is not exactly one JSON object.

    The parser stops at the end of the first value. As the first of two elements
    of an array, a document counts only if it can be read to its end and nothing
    follows it. The lambda binds the parsed array, which is then computed once.
    """
    parsed = F.from_json(F.concat(F.lit("["), doc, F.lit(",null]")), f"array<struct<{schema}>>")
    whole = F.transform(F.array(parsed), lambda p: F.when(F.size(p) == 2, F.get(p, F.lit(0))))
    return F.get(whole, F.lit(0))


def parse_telemetry_doc(doc: Column) -> Column:
    """The fields of a telemetry document; null when it is not exactly one JSON object."""
    return parse_object(doc, TELEMETRY_DOC_SCHEMA)


def may_hold(doc: Column, key: str) -> Column:
    """False when the document's text cannot have the key, however it is written."""
    return doc.contains(f'"{key}"') | doc.contains("\\u")


def parse_registry_doc(doc: Column) -> Column:
    return F.from_json(doc, REGISTRY_DOC_SCHEMA, {"mode": "PERMISSIVE"})


def variant_type(v: Column) -> Column:
    """Type name of a variant value (STRING, BIGINT, DECIMAL(p,s), OBJECT<...>, ...)."""
    return F.call_function("schema_of_variant", v)


NUMBER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"]


def kind_is_number(kind: Column) -> Column:
    """True for the type name of a JSON number (booleans excluded)."""
    return F.coalesce(kind.isin(*NUMBER_KINDS) | kind.startswith("DECIMAL"), F.lit(False))


def kind_is_string(kind: Column) -> Column:
    return F.coalesce(kind == F.lit("STRING"), F.lit(False))


def kind_is_object(kind: Column) -> Column:
    return F.coalesce(kind.startswith("OBJECT"), F.lit(False))


def is_number(v: Column) -> Column:
    """True when the variant holds a JSON number (booleans excluded)."""
    return kind_is_number(variant_type(v))


def is_string(v: Column) -> Column:
    return kind_is_string(variant_type(v))


def is_object(v: Column) -> Column:
    return kind_is_object(variant_type(v))


def variant_text(v: Column) -> Column:
    """A JSON string as itself, any other non-null value as its JSON text."""
    return F.when(v.isNull() | F.call_function("is_variant_null", v), F.lit(None)).when(
        is_string(v), F.call_function("try_variant_get", v, F.lit("$"), F.lit("string"))
    ).otherwise(F.to_json(v))


def nonempty(c: Column) -> Column:
    """The text when it is not null and not empty, else null."""
    return F.when(c != F.lit(""), c)


def is_json_object_doc(parsed: Column) -> Column:
    """True when :func:`parse_telemetry_doc` found a JSON object; one whose payload
    field has the wrong shape counts and keeps its other fields."""
    return parsed.isNotNull()


def dict_entries(m: Column) -> Column:
    """Entries of a parsed JSON object as a dictionary holds them.

    A key repeated inside one object keeps the position of its first
    occurrence and the value of its last, as JSON readers build
    dictionaries. Objects without repeated keys (nearly all) take the fast
    path.
    """
    entries = F.map_entries(m)
    unique = F.size(F.array_distinct(F.map_keys(m))) == F.size(entries)
    merged = F.filter(
        F.transform(
            entries,
            lambda e, i: F.struct(
                e["key"].alias("key"),
                F.get(F.filter(F.reverse(entries), lambda x: x["key"] == e["key"]), 0)["value"].alias("value"),
                (~F.exists(F.slice(entries, F.lit(1), i), lambda x: x["key"] == e["key"])).alias("_first"),
            ),
        ),
        lambda x: x["_first"],
    )
    return F.when(unique, entries).otherwise(
        F.transform(merged, lambda x: F.struct(x["key"].alias("key"), x["value"].alias("value"))))
