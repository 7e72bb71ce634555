"""Display texts, text search and the sensor catalog on hand-made values."""

import json

from pyspark.sql import functions as F

from shoal.functions.text import format_sensor_name, two_decimals
from shoal.operators.fleet import text_match
from shoal.sources.catalog import DEFAULT_CATALOG_PATH, load_sensor_catalog


def test_two_decimals(spark):
    values = {-0.004: "-0.00", 0.004: "0.00", 1.005: "1.01", -2.345: "-2.35", 12.0: "12.00", -1234.5: "-1234.50", 0.0: "0.00"}
    rows = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    assert {r.v: r.t for r in rows.select("v", two_decimals(F.col("v")).alias("t")).collect()} == values | {None: None}


def test_sensor_names(spark):
    names = {"ph": "pH", "temperature": "Temperatura", "biofloc_index": "Biofloc Index", "OXYGEN": "Oxygen"}
    rows = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r.n: r.t for r in rows.select("n", format_sensor_name(F.col("n")).alias("t")).collect()} == names


def test_search_ignores_the_case_of_all_letters(spark):
    rows = spark.createDataFrame([("ÑANDÚ 1", None), (None, "ñandú.2"), ("nandu", "x")], "a string, b string")
    for text, regex, n in (("ñandú", False, 2), ("ñandú", True, 2), ("ñandú.\\d", True, 2), ("ñandú.2", False, 1), ("NANDU", True, 1)):
        assert rows.where(text_match([F.col("a"), F.col("b")], text, regex)).count() == n, (text, regex)


def test_catalog(spark, tmp_path):
    with open(DEFAULT_CATALOG_PATH, encoding="utf-8") as f:
        built_in = json.load(f)
    assert {r.sensor: (r.label, r.min) for r in load_sensor_catalog(spark).collect()} == {
        k: (v.get("label", k), v.get("min", 0.0)) for k, v in built_in.items()}
    (tmp_path / "own.json").write_text('{"flow": {"max": 7}}')
    assert [tuple(r) for r in load_sensor_catalog(spark, str(tmp_path / "own.json")).collect()] == [("flow", "flow", "", 0.0, 7.0, 0.0, 100.0)]
