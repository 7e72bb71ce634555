"""Display texts: sensor names, labels, numbers and last-seen times."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.functions.params import TimeLike, ntz, to_datetime

# Display names that do not follow the generic title-case rule.
SPECIAL_NAMES: Mapping[str, str] = {"ph": "pH", "temperature": "Temperatura"}

# Labels and units shown for well-known sensors that have no stored settings.
BUILTIN_LABELS: Mapping[str, tuple[str, str]] = {
    "temperature": ("Temperatura", "°C"),
    "ph": ("pH", ""),
    "oxygen": ("Oxígeno Disuelto", "mg/L"),
    "humidity": ("Humedad", "%"),
}


def title_words(c: Column) -> Column:
    """Underscores to spaces, each word with an upper-case first letter and lower-case rest."""
    return F.initcap(F.replace(c, F.lit("_"), F.lit(" ")))


def format_sensor_name(c: Column) -> Column:
    """Human display name of a sensor: 'ph' is 'pH', 'temperature' is 'Temperatura',
    otherwise title-cased words."""
    low = F.lower(c)
    expr = title_words(c)
    for name, shown in SPECIAL_NAMES.items():
        expr = F.when(low == F.lit(name), F.lit(shown)).otherwise(expr)
    return expr


def builtin_label(c: Column) -> tuple[Column, Column]:
    """(label, unit) of a well-known sensor, else (title-cased name, '')."""
    label = title_words(c)
    unit = F.lit("")
    for name, (lab, un) in BUILTIN_LABELS.items():
        label = F.when(c == F.lit(name), F.lit(lab)).otherwise(label)
        unit = F.when(c == F.lit(name), F.lit(un)).otherwise(unit)
    return label, unit


def caption(label: Column, unit: Column) -> Column:
    return F.when(F.coalesce(unit, F.lit("")) != F.lit(""), F.format_string("%s (%s)", label, unit)).otherwise(label)


def two_decimals(v: Column) -> Column:
    """A value with exactly two decimals, halves rounded away from zero on its decimal form.

    A negative value keeps its sign even where it rounds to zero.
    """
    return F.when(v.isNotNull(), F.concat(F.when(v < 0, "-").otherwise(""), F.format_string("%.2f", F.abs(F.round(v, 2)))))


def last_seen_text(ts: Column, as_of: TimeLike) -> Column:
    """'HH:mm:ss' on the report day, else 'dd/MM HH:mm:ss'; '--' when never seen."""
    day = to_datetime(as_of).date()
    return (
        F.when(ts.isNull(), F.lit("--"))
        .when(F.to_date(ts) == F.to_date(ntz(day)), F.date_format(ts, "HH:mm:ss"))
        .otherwise(F.date_format(ts, "dd/MM HH:mm:ss"))
    )
