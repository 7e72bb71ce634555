"""The built-in sensor catalog: default label, unit and bands per known sensor.

The catalog ships as ``sensor_catalog.json`` beside this module (an object keyed
by sensor name). It is the configuration in force while no global settings are
stored, and the source of defaults for newly detected sensors.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CATALOG_PATH = os.path.join(os.path.dirname(__file__), "sensor_catalog.json")

CATALOG_COLUMNS = ["sensor", "label", "unit", "min", "max", "optimal_min", "optimal_max"]

_ENTRY = "map<string, struct<label:string, unit:string, min:double, max:double, optimal_min:double, optimal_max:double>>"


def load_sensor_catalog(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Catalog rows ``sensor, label, unit, min, max, optimal_min, optimal_max``.

    Missing fields default to: label = sensor name, unit '', bands 0 to 100.
    The built-in catalog is part of this package, so Python reads it; another
    ``path`` may be anywhere that Spark can read.
    """
    if path:
        text = spark.read.text(path, wholetext=True)
    else:
        with open(DEFAULT_CATALOG_PATH, encoding="utf-8") as f:
            text = spark.createDataFrame([(f.read(),)], "value string")
    return text.select(F.explode(F.from_json("value", _ENTRY)).alias("sensor", "m")).select(
        "sensor",
        F.coalesce("m.label", "sensor").alias("label"),
        F.coalesce("m.unit", F.lit("")).alias("unit"),
        F.coalesce("m.min", F.lit(0.0)).alias("min"),
        F.coalesce("m.max", F.lit(100.0)).alias("max"),
        F.coalesce("m.optimal_min", F.lit(0.0)).alias("optimal_min"),
        F.coalesce("m.optimal_max", F.lit(100.0)).alias("optimal_max"),
    )
