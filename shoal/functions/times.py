"""Timestamp parsing for raw telemetry.

Devices report time in many encodings. Every one is turned into a naive wall
clock at a fixed local offset (no daylight saving), independent of the Spark
session time zone:

* a ``{"$date": x}`` wrapper is removed once; a deeper wrapper gives null;
* numbers above 1e11 are epoch milliseconds, others epoch seconds, both UTC;
  results outside the range of a signed 64-bit nanosecond clock (about the
  years 1677 to 2262) are null;
* ISO-8601 text with a zone (``Z`` or ``+hh:mm``) is an instant;
* ``YYYY/MM/DD HH:MM:SS`` text is a UTC instant;
* naive ISO-8601 text is already local wall-clock time and is kept as written;
* anything else is null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.functions.documents import is_object, kind_is_number, kind_is_string

DEFAULT_OFFSET = "-03:00"

# Largest magnitude of a signed 64-bit nanosecond count.
_NS_LIMIT = 9.223372036854775e18

_ISO = r"^(\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)?)(Z|[+-]\d{2}:?\d{2})?$"
_SLASH = r"^\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}:\d{2}$"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def offset_micros(offset: str) -> int:
    """Microseconds east of UTC for a fixed offset such as ``-03:00``."""
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", offset)
    if not m:
        raise ValueError(f"offset must look like -03:00, got {offset!r}")
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60) * 1_000_000


def ntz_from_micros(micros: Column) -> Column:
    """Naive timestamp at ``micros`` after 1970-01-01 00:00:00 (no time zone)."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def unwrap_date(v: Column) -> Column:
    """Remove one ``$date`` wrapper; an object without ``$date`` stays an object."""
    inner = F.call_function("try_variant_get", v, F.lit('$["$date"]'))
    return F.when(is_object(v) & inner.isNotNull(), inner).otherwise(v)


def _epoch_micros_utc(num: Column) -> Column:
    """UTC epoch microseconds of a JSON number: milliseconds above 1e11, else seconds."""
    is_ms = num > F.lit(1e11)
    ns = F.when(is_ms, num * F.lit(1e6)).otherwise(num * F.lit(1e9))
    micros = F.when(is_ms, num * F.lit(1e3)).otherwise(num * F.lit(1e6))
    ok = ~F.isnan(num) & (F.abs(ns) <= F.lit(_NS_LIMIT))
    return F.when(ok, F.round(micros).cast("bigint"))


def parse_time_parts(raw: Column) -> Column:
    """Parse a raw ``timestamp`` variant into ``struct<zoned, utc_micros, naive>``.

    ``zoned`` is true for instants, whose UTC epoch microseconds are in
    ``utc_micros``; naive ISO text is returned as written in ``naive``.
    """
    return time_parts(unwrap_date(raw))


def time_inputs(v: Column) -> tuple[Column, Column, Column]:
    """(type name, text, number) of an unwrapped time value; stage these as
    columns before :func:`parts_from_inputs` so each is computed once."""
    kind = F.call_function("schema_of_variant", v)
    text = F.when(kind_is_string(kind), F.call_function("try_variant_get", v, F.lit("$"), F.lit("string")))
    num = F.when(kind_is_number(kind), F.call_function("try_variant_get", v, F.lit("$"), F.lit("double")))
    return kind, text, num


def parts_from_inputs(text: Column, num: Column) -> Column:
    """``struct<zoned, utc_micros, naive>`` from the text or number of a time value."""
    s = text
    zone = F.regexp_extract(s, _ISO, 2)
    is_iso = s.rlike(_ISO)
    zoned_iso = is_iso & (zone != F.lit(""))
    naive_iso = is_iso & (zone == F.lit(""))
    utc_micros = (
        F.when(num.isNotNull(), _epoch_micros_utc(num))
        .when(zoned_iso, F.unix_micros(s.try_cast("timestamp")))
        .when(s.rlike(_SLASH), F.unix_micros(
            F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit("yyyy/M/d H:mm:ss Z"))))
    )
    naive = F.when(naive_iso, s.try_cast("timestamp_ntz"))
    return F.struct(
        F.when(utc_micros.isNotNull(), F.lit(True))
        .when(naive.isNotNull(), F.lit(False))
        .alias("zoned"),
        utc_micros.alias("utc_micros"),
        naive.alias("naive"),
    )


def time_parts(v: Column) -> Column:
    """:func:`parse_time_parts` of an already unwrapped value."""
    _, text, num = time_inputs(v)
    return parts_from_inputs(text, num)


def local_time(parts: Column, offset: str = DEFAULT_OFFSET) -> Column:
    """Naive local wall clock at the fixed ``offset`` from parsed time parts."""
    return F.when(
        parts["zoned"], ntz_from_micros(parts["utc_micros"] + F.lit(offset_micros(offset)))
    ).otherwise(parts["naive"])


def utc_wall_time(parts: Column) -> Column:
    """Naive UTC wall clock for instants; naive text kept as written."""
    return F.when(parts["zoned"], ntz_from_micros(parts["utc_micros"])).otherwise(parts["naive"])


def parse_timestamp(raw: Column, offset: str = DEFAULT_OFFSET) -> Column:
    """Raw ``timestamp`` variant to a naive local timestamp (null when unparsable)."""
    return local_time(parse_time_parts(raw), offset)
