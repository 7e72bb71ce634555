"""Sensor names and values.

Payloads name one physical quantity in several ways (``Temp``, `` temp``,
``temperatura``, ``OD``...) and carry values as numbers, numeric text wrapped in
``{"value": ...}``, booleans, nulls or NaN. These expressions canonicalize the
names and keep only usable numbers, all as native higher-order functions so the
work stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.functions.documents import dict_entries, kind_is_number

# Spellings that name the same sensor in raw payloads: alias -> canonical name.
PAYLOAD_ALIASES: Mapping[str, str] = {
    "temp": "temperature",
    "temperatura": "temperature",
    "oxigeno": "oxygen",
    "od": "oxygen",
    "do": "oxygen",
}

# Every character Python's str.strip() removes by default (Unicode white space
# plus the ASCII separator controls), derived from the Unicode tables.
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (a character set, no regex)."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def _alias_map(aliases: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv]) if aliases else \
        F.create_map().cast("map<string,string>")


def canonical_sensor_name(c: Column, aliases: Mapping[str, str] = PAYLOAD_ALIASES) -> Column:
    """Lowercase, strip, then map known alias spellings to the canonical name."""
    return canonical_of_clean(strip_space(F.lower(c)), aliases)


def canonical_of_clean(k: Column, aliases: Mapping[str, str] = PAYLOAD_ALIASES) -> Column:
    """Alias lookup of an already lowercased and stripped name."""
    return F.coalesce(F.element_at(_alias_map(aliases), k), k)


def value_of(kind: Column, v: Column) -> Column:
    """Usable double from one payload value of variant type ``kind``, else null.

    A bare JSON number is kept (NaN included, dropped later). Inside
    ``{"value": x}`` anything that converts to double is kept, so ``"7.2"`` is
    7.2 and ``true`` is 1.0. Bare strings, booleans and nulls are dropped; a
    path into a non-object gives null, so only numbers need the type check.
    """
    return F.when(
        kind_is_number(kind), F.call_function("try_variant_get", v, F.lit("$"), F.lit("double"))
    ).otherwise(F.call_function("try_variant_get", v, F.lit("$.value"), F.lit("double")))


def sensor_value(v: Column) -> Column:
    """:func:`value_of` for a single variant value."""
    return value_of(F.call_function("schema_of_variant", v), v)


def sensor_entries(payload: Column, aliases: Mapping[str, str] = PAYLOAD_ALIASES) -> Column:
    """Payload entries as ``array<struct<key, value>>`` under canonical names, in
    document order, keeping only entries with a usable value (NaN included).

    Two passes over the entries: the first computes each entry's cleaned name
    and value type once, the second only reads those fields.
    """
    prepared = F.transform(
        dict_entries(payload),
        lambda e: F.struct(
            strip_space(F.lower(e["key"])).alias("k"),
            F.call_function("schema_of_variant", e["value"]).alias("t"),
            e["value"].alias("v"),
        ),
    )
    entries = F.transform(
        prepared,
        lambda x: F.struct(canonical_of_clean(x["k"], aliases).alias("key"), value_of(x["t"], x["v"]).alias("value")),
    )
    return F.filter(entries, lambda e: e["value"].isNotNull())


def last_wins_map(entries: Column) -> Column:
    """``map<string, double>`` from entries where a later entry wins a name
    collision; NaN is removed after that choice.

    ``entries`` should be a column reference (a staged column): it is read
    once per element.
    """
    rev = F.reverse(entries)
    last_wins = F.filter(
        rev,
        lambda e, i: ~F.exists(F.slice(rev, F.lit(1), i), lambda o: o["key"] == e["key"]),
    )
    # Most payloads name each sensor once; only those with a collision pay for
    # the pairwise pass.
    unique = F.size(F.array_distinct(F.transform(entries, lambda e: e["key"]))) == F.size(entries)
    as_map = F.when(unique, F.map_from_entries(entries)).otherwise(F.map_from_entries(F.reverse(last_wins)))
    return F.coalesce(F.map_filter(as_map, lambda k, v: ~F.isnan(v)), empty_sensor_map())


def coerce_sensor_map(payload: Column, aliases: Mapping[str, str] = PAYLOAD_ALIASES) -> Column:
    """``map<string, variant>`` payload to ``map<string, double>`` under canonical names.

    When two entries share a canonical name the last valid one in document
    order wins; NaN is removed after that choice. For large inputs stage
    :func:`sensor_entries` as a column and apply :func:`last_wins_map` to it.
    """
    return last_wins_map(sensor_entries(payload, aliases))


def empty_sensor_map() -> Column:
    return F.create_map().cast("map<string,double>")
